"""The mart's assertion results as they would be after each landed delivery.

Building the mart again for every delivery would read the feed once per delivery. Instead,
each transaction's staged copy is followed through the deliveries: a copy counts from the
delivery that makes it the staged one until a later delivery replaces it. Failures of a build
are the sum of what started failing and stopped failing up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedguard.operators.assertions import STAGING_ACCEPTED, SUITE_ORDER
from feedguard.operators.profiles import PROFILES_SQL, TYPED_COLUMNS, mart_fact_filter, staging_rows

DELIVERY = ("landed_at", "feed_file")


def staged_copies(feed: DataFrame) -> DataFrame:
    """Each copy that the staging model holds after some delivery, with the delivery that
    brought it (``since``) and the one that replaces it (``until``, null if none does).

    One copy per id and delivery is left before ids are followed through the deliveries."""
    rows = staging_rows(feed, keep=DELIVERY).withColumn("since", F.struct(*DELIVERY)).withColumn(
        "rank", F.struct(F.col("transaction_timestamp").isNull().alias("undated"), "transaction_timestamp", "ingest_seq"))
    best = rows.groupBy("transaction_id", "since").agg(
        F.min("rank").alias("rank"), F.min_by(F.struct(*[c for c in TYPED_COLUMNS if c != "transaction_id"]), "rank").alias("row"))
    order = Window.partitionBy("transaction_id").orderBy("since")
    before = F.min("rank").over(order.rowsBetween(Window.unboundedPreceding, -1))
    staged = best.withColumn("before", before).where("before is null or rank < before")
    return staged.withColumn("until", F.lead("since").over(order)).select("transaction_id", "row.*", "since", "until")


def assertion_history(feed: DataFrame) -> DataFrame:
    """Nine rows per delivery: assertion, failures, whether it passes, and the change since the
    build before. Deliveries are ordered by landing time, then file name. Staging holds every
    id once, so the assertions on unique ids never fail."""
    fact = F.coalesce(mart_fact_filter(), F.lit(False))
    one = F.lit("")
    failing = {
        "not_null_stg_transactions_transaction_id": (F.col("transaction_id").isNull(), one),
        **{f"accepted_values_stg_transactions_{c}": (~F.col(c).isin(list(v)), F.col(c)) for c, v in STAGING_ACCEPTED.items()},
        **{f"not_null_fct_transactions_{c}": (fact & F.col(c).isNull(), one) for c in ("transaction_id", "account_id", "amount")},
        "no_negative_deposits": (fact & (F.col("transaction_type") == "DEPOSIT") & (F.col("amount") < 0), one),
    }
    found = F.array_compact(F.array(*[
        F.when(test, F.struct(F.lit(name).alias("assertion"), value.alias("value"))) for name, (test, value) in failing.items()]))
    ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))
    steps = staged_copies(feed).select("since", "until", F.explode(found).alias("f")).select("f.*", F.explode(ends).alias("e")).where(
        "e.at is not null").groupBy("assertion", "value", F.col("e.at").alias("at")).agg(F.sum("e.step").alias("step"))

    # A value outside its list fails once, however many rows hold it.
    so_far = F.sum("step").over(Window.partitionBy("assertion", "value").orderBy("at"))
    present = (so_far > 0).cast("int") - (so_far - F.col("step") > 0).cast("int")
    change = F.when(F.col("assertion").startswith("accepted_values"), present).otherwise(F.col("step"))
    changes = steps.withColumn("change", change).groupBy("assertion", "at").agg(F.sum("change").alias("change"))

    builds = feed.select(F.struct(*DELIVERY).alias("at")).distinct().select("at", F.explode(F.array(*map(F.lit, SUITE_ORDER))).alias("assertion"))
    failures = F.sum("failures_change").over(Window.partitionBy("assertion").orderBy("at"))
    return builds.join(changes, ["assertion", "at"], "left").withColumn(
        "failures_change", F.coalesce("change", F.lit(0)).cast("long")).withColumn("failures", failures).select(
        "at.feed_file", "at.landed_at", "assertion", "failures", (F.col("failures") == 0).alias("passed"), "failures_change")


def _history_sql() -> str:
    def outside(column: str) -> str:
        listed = ", ".join(f"'{v}'" for v in STAGING_ACCEPTED[column])
        return f"count(DISTINCT {column}) FILTER (WHERE {column} NOT IN ({listed}))"

    names = ", ".join(f"'{n}'" for n in SUITE_ORDER)
    return PROFILES_SQL + f""", builds AS (
  SELECT *, row_number() OVER (ORDER BY landed_at, feed_file) AS build FROM (SELECT DISTINCT landed_at, feed_file FROM txn_feed)
), landed AS (
  SELECT s.*, b.build AS landed_in FROM staged_rows s JOIN txn_feed f USING (ingest_seq)
  JOIN builds b ON b.landed_at = f.landed_at AND b.feed_file = f.feed_file
), built AS (
  SELECT *, coalesce(account_id IS NOT NULL AND transaction_timestamp IS NOT NULL
    AND NOT (transaction_type = 'DEPOSIT' AND amount < 0), false) AS in_fact
  FROM (SELECT landed.*, build, row_number() OVER (PARTITION BY build, transaction_id
      ORDER BY transaction_timestamp NULLS LAST, ingest_seq) AS place FROM builds JOIN landed ON landed_in <= build)
  WHERE place = 1
), counted AS (
  SELECT build, unnest([{names}]) AS assertion, unnest([0, count(*) FILTER (WHERE transaction_id IS NULL),
    {outside("status")}, {outside("channel")}, 0, count(*) FILTER (WHERE in_fact AND transaction_id IS NULL),
    count(*) FILTER (WHERE in_fact AND account_id IS NULL), count(*) FILTER (WHERE in_fact AND amount IS NULL),
    count(*) FILTER (WHERE in_fact AND transaction_type = 'DEPOSIT' AND amount < 0)]) AS failures
  FROM built GROUP BY build
)
SELECT feed_file, landed_at, assertion, failures, failures = 0 AS passed,
  failures - coalesce(lag(failures) OVER (PARTITION BY assertion ORDER BY build), 0) AS failures_change
FROM counted JOIN builds USING (build)"""


ASSERTION_HISTORY_SQL = _history_sql()
