"""Delivery-level monitoring: per-file health, manifest reconciliation, lateness, resends.

A delivery is a distinct (feed_file, landed_at) pair: a file landed twice is two
deliveries under one name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard import config
from feedguard.functions.money import percentage
from feedguard.functions.parse import timestamp_value
from feedguard.operators.gate import AMOUNT_VALUE, REASON, flag_name
from feedguard.operators.gate import TIMESTAMP_VALUE as TS_VALUE

DAY_MICROS = 86_400_000_000


def file_health(tagged: DataFrame) -> DataFrame:
    """Per delivery: raw, clean, rejected and duplicate rows, and the pass rate.

    Rows are judged by the gate over the whole feed, so a duplicate is judged against
    every earlier arrival, also in other deliveries.
    """
    dup = flag_name(config.DUPLICATE_TRANSACTION_ID)
    out = tagged.groupBy("feed_file", "landed_at").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(REASON) == "").alias("clean_rows"),
        F.count_if(F.col(REASON) != "").alias("rejected_rows"),
        F.count_if(F.col(dup)).alias("duplicate_rows"),
    )
    return out.withColumn("pass_rate_pct", percentage(F.col("clean_rows"), F.col("raw_rows"))).orderBy(
        "landed_at", "feed_file"
    )


def manifest_reconciliation(manifest: DataFrame, feed: DataFrame) -> DataFrame:
    """Announced deliveries against landed rows, one row per file name in either table.

    Identical repeated announcements count once. Outcome is the first that holds:
    missing, unannounced, unknown_count, count_mismatch, ok. Both sides are reduced to
    one row per file name before the full outer join.
    """
    announced = (
        manifest.select("feed_file", "sender", "announced_at", "declared_rows")
        .distinct()
        .groupBy("feed_file")
        .agg(
            F.count(F.lit(1)).alias("announcements"),
            F.when(F.count_if(F.col("declared_rows").isNull()) == 0, F.sum("declared_rows")).alias("declared_rows"),
        )
    )
    landed = feed.groupBy("feed_file").agg(
        F.count_distinct("landed_at").alias("deliveries"), F.count(F.lit(1)).alias("landed_rows")
    )
    j = announced.join(landed, "feed_file", "full_outer")
    announcements = F.coalesce(F.col("announcements"), F.lit(0)).cast("long")
    deliveries = F.coalesce(F.col("deliveries"), F.lit(0)).cast("long")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    outcome = (
        F.when((announcements > 0) & (landed_rows == 0), "missing")
        .when((landed_rows > 0) & (announcements == 0), "unannounced")
        .when(F.col("declared_rows").isNull(), "unknown_count")
        .when(F.col("declared_rows") != landed_rows, "count_mismatch")
        .otherwise("ok")
    )
    return j.select(
        "feed_file",
        announcements.alias("announcements"),
        F.col("declared_rows").cast("long").alias("declared_rows"),
        deliveries.alias("deliveries"),
        landed_rows.alias("landed_rows"),
        outcome.alias("outcome"),
    ).orderBy("feed_file")


def lateness_days(ts, landed_at):
    """Whole 24-hour periods from ``ts`` to ``landed_at``, rounded down (exact integer math)."""
    diff = F.timestamp_diff("MICROSECOND", ts, landed_at)
    return ((diff - F.pmod(diff, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("long")


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Rows and deliveries per whole day of lateness, over rows with a timestamp value.

    Deliveries are counted distinct by a two-level aggregate (lateness, delivery) first,
    which stays small however many rows a delivery has.
    """
    ts = timestamp_value("transaction_timestamp")
    per_delivery = (
        feed.where(ts.isNotNull())
        .groupBy(lateness_days(ts, F.col("landed_at")).alias("lateness_days"), "feed_file", "landed_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_delivery.groupBy("lateness_days")
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("deliveries"))
        .orderBy("lateness_days")
    )


def duplicate_id_groups(feed: DataFrame) -> DataFrame:
    """Every transaction id sent more than once (null ids form one group).

    copies, distinct deliveries, distinct versions of the eight source columns (null
    equal to null, exact text), first arrival and first/last landing time. Versions and
    deliveries are counted over structs, which Spark aggregates in two phases.

    Ids sent once are removed first by a semi join with the narrow table of repeated
    ids (broadcast when small), so the distinct counting only sees repeated rows.
    """
    version = F.struct(*[F.col(c) for c in config.SOURCE_COLUMNS])
    delivery = F.struct("feed_file", "landed_at")
    repeated = (
        feed.groupBy(F.col("transaction_id").alias("_rid")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    )
    rows = feed.join(repeated, feed["transaction_id"].eqNullSafe(repeated["_rid"]), "left_semi")
    return (
        rows.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(delivery).alias("deliveries"),
            F.count_distinct(version).alias("versions"),
            F.min("ingest_seq").alias("first_ingest_seq"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") > 1)
    )


def sender_quality(tagged: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per sending system: files announced and landed, and the gate outcome of their rows.

    Rows are judged by the gate over the whole feed and counted per file first (one row
    per file), then attributed to every sender that announced the file; files nobody
    announced fall under a null sender. Both sides are file-level tables, so the join
    is small whatever the feed size.
    """
    per_file = tagged.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(REASON) == "").alias("clean_rows"),
        F.count_if(F.col(REASON) != "").alias("rejected_rows"),
    )
    senders = manifest.select("feed_file", "sender").distinct()
    j = senders.join(per_file, "feed_file", "full_outer")
    out = j.groupBy("sender").agg(
        F.count_if(F.col("sender").isNotNull()).alias("files_announced"),
        F.count_if(F.col("raw_rows").isNotNull()).alias("files_landed"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("raw_rows", "clean_rows", "rejected_rows")],
    )
    return out.withColumn("pass_rate_pct", percentage(F.col("clean_rows"), F.col("raw_rows"))).orderBy(
        F.asc_nulls_last("sender"))


def late_row_restatements(tagged: DataFrame) -> DataFrame:
    """Days whose published daily figures change when a later delivery adds rows to them.

    Clean rows are counted per (date, delivery) first; a running sum per date in landing
    order gives the figures before and after each delivery. A window partition holds the
    deliveries that touched one day, never the rows. One row per (delivery, date) that
    changes a day already published by an earlier delivery.
    """
    from pyspark.sql import Window

    clean = tagged.where(F.col(REASON) == "")
    per = clean.groupBy(F.to_date(TS_VALUE).alias("transaction_date"), "landed_at", "feed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(AMOUNT_VALUE), F.lit(0)).cast("decimal(22,2)").alias("value"),
    )
    w = Window.partitionBy("transaction_date").orderBy("landed_at", "feed_file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = per.select(
        "transaction_date", "feed_file", "landed_at",
        F.sum("rows").over(w).cast("long").alias("count_after"),
        F.sum("value").over(w).cast("decimal(22,2)").alias("total_after"),
        "rows", "value",
    )
    return cum.select(
        "feed_file", "landed_at", "transaction_date",
        (F.col("count_after") - F.col("rows")).alias("count_before"),
        (F.col("total_after") - F.col("value")).cast("decimal(22,2)").alias("total_before"),
        "count_after", "total_after",
    ).where(F.col("count_before") > 0)


# ---- reference SQL (DuckDB) -------------------------------------------------------------

def _delivery_sql():
    from feedguard.functions.money import duckdb_percentage
    from feedguard.operators.gate import GATED_FEED_SQL as G, _duck_timestamp

    src = ", ".join(config.SOURCE_COLUMNS)
    return {
        "file_health": G + f"""
SELECT feed_file, landed_at, raw_rows, clean_rows, rejected_rows, duplicate_rows,
  {duckdb_percentage("clean_rows", "raw_rows")} AS pass_rate_pct
FROM (SELECT feed_file, landed_at, count(*) AS raw_rows,
  count(*) FILTER (WHERE reject_reason = '') AS clean_rows,
  count(*) FILTER (WHERE reject_reason <> '') AS rejected_rows,
  count(*) FILTER (WHERE duplicate_transaction_id) AS duplicate_rows
  FROM tagged GROUP BY feed_file, landed_at)""",
        "manifest_reconciliation": """
WITH a AS (
  SELECT feed_file, count(*) AS announcements,
    CASE WHEN count(*) = count(declared_rows) THEN sum(declared_rows) END AS declared_rows
  FROM (SELECT DISTINCT feed_file, sender, announced_at, declared_rows FROM feed_manifest) GROUP BY feed_file
), l AS (
  SELECT feed_file, count(DISTINCT landed_at) AS deliveries, count(*) AS landed_rows FROM txn_feed GROUP BY feed_file
), j AS (
  SELECT coalesce(a.feed_file, l.feed_file) AS feed_file, coalesce(a.announcements, 0) AS announcements,
    a.declared_rows, coalesce(l.deliveries, 0) AS deliveries, coalesce(l.landed_rows, 0) AS landed_rows
  FROM a FULL OUTER JOIN l ON a.feed_file = l.feed_file
)
SELECT feed_file, CAST(announcements AS BIGINT) AS announcements, CAST(declared_rows AS BIGINT) AS declared_rows,
  CAST(deliveries AS BIGINT) AS deliveries, CAST(landed_rows AS BIGINT) AS landed_rows,
  CASE WHEN announcements > 0 AND landed_rows = 0 THEN 'missing'
       WHEN landed_rows > 0 AND announcements = 0 THEN 'unannounced'
       WHEN declared_rows IS NULL THEN 'unknown_count'
       WHEN declared_rows <> landed_rows THEN 'count_mismatch' ELSE 'ok' END AS outcome
FROM j""",
        "late_arrivals": f"""
WITH t AS (SELECT *, {_duck_timestamp()} AS ts FROM txn_feed)
SELECT CAST(floor((epoch_us(landed_at) - epoch_us(ts)) / {DAY_MICROS}.0) AS BIGINT) AS lateness_days,
  count(*) AS rows, count(DISTINCT (feed_file, landed_at)) AS deliveries
FROM t WHERE ts IS NOT NULL GROUP BY 1""",
        "duplicate_id_groups": f"""
SELECT transaction_id, count(*) AS copies, count(DISTINCT (feed_file, landed_at)) AS deliveries,
  count(DISTINCT ({src})) AS versions, min(ingest_seq) AS first_ingest_seq, min(landed_at) AS first_landed_at,
  max(landed_at) AS last_landed_at
FROM txn_feed GROUP BY transaction_id HAVING count(*) > 1""",
    }


_DELIVERY_SQL = _delivery_sql()


def _sender_sql() -> str:
    from feedguard.functions.money import duckdb_percentage
    from feedguard.operators.gate import GATED_FEED_SQL

    return GATED_FEED_SQL + f""", per_file AS (
  SELECT feed_file, count(*) AS raw_rows, count(*) FILTER (WHERE reject_reason = '') AS clean_rows,
    count(*) FILTER (WHERE reject_reason <> '') AS rejected_rows
  FROM tagged GROUP BY feed_file
), senders AS (SELECT DISTINCT feed_file, sender FROM feed_manifest),
j AS (SELECT s.sender, p.raw_rows, p.clean_rows, p.rejected_rows
      FROM senders s FULL OUTER JOIN per_file p ON s.feed_file = p.feed_file),
g AS (
  SELECT sender, count(sender) AS files_announced, count(raw_rows) AS files_landed,
    CAST(coalesce(sum(raw_rows), 0) AS BIGINT) AS raw_rows, CAST(coalesce(sum(clean_rows), 0) AS BIGINT) AS clean_rows,
    CAST(coalesce(sum(rejected_rows), 0) AS BIGINT) AS rejected_rows
  FROM j GROUP BY sender
)
SELECT *, {duckdb_percentage("clean_rows", "raw_rows")} AS pass_rate_pct FROM g"""


SENDER_QUALITY_SQL = _sender_sql()


def _restatement_sql() -> str:
    from feedguard.operators.gate import GATED_FEED_SQL

    return GATED_FEED_SQL + """, per AS (
  SELECT CAST(timestamp_value AS DATE) AS transaction_date, landed_at, feed_file, count(*) AS rows,
    CAST(coalesce(sum(amount_value), 0) AS DECIMAL(22,2)) AS value
  FROM tagged WHERE reject_reason = '' GROUP BY ALL
), cum AS (
  SELECT *, sum(rows) OVER w AS count_after, sum(value) OVER w AS total_after FROM per
  WINDOW w AS (PARTITION BY transaction_date ORDER BY landed_at, feed_file
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT feed_file, landed_at, transaction_date, CAST(count_after - rows AS BIGINT) AS count_before,
  CAST(total_after - value AS DECIMAL(22,2)) AS total_before, CAST(count_after AS BIGINT) AS count_after,
  CAST(total_after AS DECIMAL(22,2)) AS total_after
FROM cum WHERE count_after - rows > 0"""


LATE_ROW_RESTATEMENTS_SQL = _restatement_sql()
FILE_HEALTH_SQL = _DELIVERY_SQL["file_health"]
MANIFEST_RECONCILIATION_SQL = _DELIVERY_SQL["manifest_reconciliation"]
LATE_ARRIVALS_SQL = _DELIVERY_SQL["late_arrivals"]
DUPLICATE_ID_GROUPS_SQL = _DELIVERY_SQL["duplicate_id_groups"]
