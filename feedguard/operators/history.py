"""Every version of each transaction with the time it was valid.

The ledger gives the first state of a transaction, the feed's copies its later ones. A copy
that changes nothing adds no version. All states of an id are compared in one task, with one
shuffle of the rows. The few ids with very many copies are spread by delivery instead: states are
compared inside each delivery, and deliveries by their last states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedguard.functions.text import blank_to_null, normalize_category
from feedguard.operators.profiles import PROFILES_SQL, TYPED_COLUMNS, staging_rows

STATE = [c for c in TYPED_COLUMNS if c != "transaction_id"]

# An id with more copies than this is spread over several tasks. Few ids can have so many.
MOST_COPIES = 100_000


def transaction_history(ledger: DataFrame, feed: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per version: its number from 1, the cleaned columns, ``valid_from`` (null for
    the ledger's state), ``valid_to`` (null for the last) and ``is_current``. Rejected feed
    rows count too; rows without an id don't."""
    start = ledger.withColumns({
        "account_id": blank_to_null("account_id"), "channel": normalize_category("channel"), "status": normalize_category("status"),
        "ingest_seq": F.lit(0).cast("long"), "landed_at": F.lit(None).cast("timestamp_ntz")})
    later = staging_rows(feed, keep=("landed_at",))
    columns = ["transaction_id", "landed_at", "ingest_seq", F.struct(*STATE).alias("state")]
    states = start.select(*columns).unionByName(later.select(*columns)).where("transaction_id != ''")

    copies = states.groupBy("transaction_id").agg(F.count("*").alias("n"))
    frequent = F.broadcast(copies.where(F.col("n") > most_copies).select("transaction_id"))
    return versions_by_id(states.join(frequent, "transaction_id", "left_anti")).unionByName(
        versions_by_delivery(states.join(frequent, "transaction_id", "left_semi")))


def versions_by_id(states: DataFrame) -> DataFrame:
    """The versions of each id, from (transaction_id, landed_at, ingest_seq, state) rows."""
    order = Window.partitionBy("transaction_id").orderBy(F.col("landed_at").asc_nulls_first(), "ingest_seq")
    versions = states.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return versions.select(
        "transaction_id", F.row_number().over(order).alias("version_no"), "state", F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(order).alias("valid_to"), F.lead("ingest_seq").over(order).isNull().alias("is_current")).select(
        "transaction_id", "version_no", "state.*", "valid_from", "valid_to", "is_current")


def versions_by_delivery(states: DataFrame) -> DataFrame:
    """The same versions, without bringing all states of an id together."""
    delivery = ["transaction_id", "landed_at"]
    inside = Window.partitionBy(*delivery).orderBy("ingest_seq")
    across = Window.partitionBy("transaction_id").orderBy(F.col("landed_at").asc_nulls_first())

    def joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
        groups = groups.withColumnsRenamed({"transaction_id": "_id", "landed_at": "_landed"})
        return rows.join(groups, (F.col("transaction_id") == F.col("_id")) & F.col("landed_at").eqNullSafe(F.col("_landed"))).drop("_id", "_landed")

    last = states.groupBy(*delivery).agg(F.max_by("state", "ingest_seq").alias("last"))
    earlier = last.select(*delivery, F.lag("last").over(across).alias("earlier"))
    before = F.coalesce(F.lag("state").over(inside), F.col("earlier"))
    versions = joined(states, earlier).withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before"))).drop("before", "earlier")

    counts = versions.groupBy(*delivery).agg(F.count("*").alias("n"))
    placed = counts.select(
        *delivery, "n", F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shift"),
        F.lead("landed_at").over(across).alias("next"))
    own = F.col("own")
    valid_to = F.when(own < F.col("n"), F.col("landed_at")).otherwise(F.col("next"))
    return joined(versions.withColumn("own", F.row_number().over(inside)), placed).select(
        "transaction_id", (own + F.col("shift")).cast("int").alias("version_no"), "state.*", F.col("landed_at").alias("valid_from"),
        valid_to.alias("valid_to"), ((own == F.col("n")) & F.col("next").isNull()).alias("is_current"))


def _history_sql() -> str:
    from feedguard.functions.text import duckdb_unicode_trim as trim

    state = ", ".join(STATE)
    return PROFILES_SQL + f""", states AS (
  SELECT s.transaction_id, {", ".join("s." + c for c in STATE)}, f.landed_at, f.ingest_seq FROM staged_rows s JOIN txn_feed f USING (ingest_seq)
  UNION ALL
  SELECT transaction_id, nullif({trim("account_id")}, ''), transaction_type, upper({trim("channel")}), amount, currency,
    upper({trim("status")}), transaction_timestamp, NULL, 0 FROM txn_ledger
), compared AS (
  SELECT *, row({state}) AS state, lag(row({state})) OVER w AS before, row_number() OVER w AS place FROM states
  WHERE transaction_id <> '' WINDOW w AS (PARTITION BY transaction_id ORDER BY landed_at NULLS FIRST, ingest_seq)
), versions AS (SELECT * FROM compared WHERE place = 1 OR state IS DISTINCT FROM before)
SELECT transaction_id, CAST(row_number() OVER v AS INTEGER) AS version_no, {state}, landed_at AS valid_from,
  lead(landed_at) OVER v AS valid_to, lead(place) OVER v IS NULL AS is_current
FROM versions WINDOW v AS (PARTITION BY transaction_id ORDER BY landed_at NULLS FIRST, ingest_seq)"""


TRANSACTION_HISTORY_SQL = _history_sql()
