"""Patterns across several transactions that no rule on single rows sees.

Both reports follow transactions over time. One account may hold a large share of all rows,
so rows are first combined by instant or by day, and time is cut into days: a task holds one
account's day, never its whole history. What spans days is joined from the days' summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedguard.functions.derive import HIGH_VALUE_THRESHOLD

DAY_MICROS = 86_400_000_000
# What makes two postings alike.
ALIKE = ("account_id", "transaction_type", "amount", "currency")
# Statuses of transactions that move money.
MOVING_STATUSES = ("COMPLETED", "PENDING")


def micros(ts: str) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def day_number(at: Column) -> Column:
    return F.floor(at / F.lit(DAY_MICROS)).cast("long")


def split_high_value(clean: DataFrame, threshold: int | float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Spells in which an account moves more than ``threshold`` within 24 hours by
    transactions that each stay at or below it.

    A transaction's total is the sum of absolute amounts of the account's transactions of
    the 24 hours up to it, both ends included. A case is a longest run of transactions with
    totals above the threshold: its first and last time, their number and the highest total.
    Rows without an amount and those flagged high value take no part.
    """
    # Transactions of one instant have the same total, so they stay together from here on.
    instants = clean.where("amount is not null and not is_high_value").groupBy("account_id", F.col("transaction_timestamp").alias("ts")).agg(
        F.sum(F.abs("amount")).alias("value"), F.count("*").alias("n")).withColumn("at", micros("ts"))
    # Each instant adds to its own day, and leaves the total 24 hours later, on the next day.
    moves = instants.select("account_id", "ts", "n", "value", F.explode(F.array(
        F.struct(F.col("at"), F.lit(False).alias("leaves")), F.struct((F.col("at") + DAY_MICROS).alias("at"), F.lit(True).alias("leaves")))).alias("move")
    ).select("*", "move.*").withColumn("day", day_number(F.col("at")))
    day = Window.partitionBy("account_id", "day")
    so_far = day.orderBy("at", "leaves").rowsBetween(Window.unboundedPreceding, 0)
    opening = F.coalesce(F.sum(F.when(F.col("leaves"), F.col("value"))).over(day), F.lit(0))
    total = opening + F.sum(F.when(F.col("leaves"), -F.col("value")).otherwise(F.col("value"))).over(so_far)
    judged = moves.withColumn("total", total).where("not leaves").withColumn("alert", F.col("total") > threshold)

    # Runs of equal judgement inside each day, then alerting runs with no calm one between them.
    turn = F.coalesce((F.col("alert") != F.lag("alert").over(day.orderBy("at"))).cast("int"), F.lit(0))
    runs = judged.withColumn("turn", turn).withColumn("run", F.sum("turn").over(day.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "account_id", "day", "run", "alert").agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.sum("n").alias("n"), F.max("total").alias("peak"))
    history = Window.partitionBy("account_id").orderBy("started_at").rowsBetween(Window.unboundedPreceding, 0)
    return runs.withColumn("case", F.count_if(~F.col("alert")).over(history)).where("alert").groupBy("account_id", "case").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("transactions"),
        F.max("peak").cast("decimal(22,2)").alias("peak_total")).drop("case")


def double_postings(transactions: DataFrame) -> DataFrame:
    """Groups of transactions that may be one payment posted again under another id.

    Transactions are alike when account, type, amount and currency are equal (null equals
    null). Alike ones form a group while each follows the one before within 24 hours. Only
    completed and pending transactions with an amount other than zero count. Returns groups of two or more
    with their ids in ascending order and the amount that is posted too much.
    """
    rows = transactions.where(F.col("status").isin(*MOVING_STATUSES) & (F.col("amount") != 0)).withColumn("at", micros("transaction_timestamp"))
    # Rows of one day are always less than 24 hours apart, so gaps can only lie between days.
    days = rows.groupBy(*ALIKE, day_number(F.col("at")).alias("day")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("transaction_timestamp").alias("first_at"),
        F.max("transaction_timestamp").alias("last_at"), F.count("*").alias("postings"), F.collect_list("transaction_id").alias("ids"))
    history = Window.partitionBy(*ALIKE).orderBy("day")
    gap = F.coalesce(F.col("first") - F.lag("last").over(history) > DAY_MICROS, F.lit(False)).cast("int")
    groups = days.withColumn("gap", gap).withColumn("group", F.sum("gap").over(history.rowsBetween(Window.unboundedPreceding, 0)))
    found = groups.groupBy(*ALIKE, "group").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("postings").alias("postings"),
        F.array_sort(F.flatten(F.collect_list("ids"))).alias("transaction_ids")).where("postings > 1")
    return found.select(*ALIKE, "first_at", "last_at", "postings", "transaction_ids",
                        (F.col("amount") * (F.col("postings") - 1)).cast("decimal(22,2)").alias("excess_amount"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------

def _split_sql() -> str:
    from feedguard.operators.gate import GATED_FEED_SQL

    return GATED_FEED_SQL + """, judged AS (
  SELECT account_id, transaction_timestamp AS ts, sum(abs(amount)) OVER (
    PARTITION BY account_id ORDER BY transaction_timestamp RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS total
  FROM clean WHERE amount IS NOT NULL AND NOT is_high_value
), cases AS (
  SELECT *, count(*) FILTER (WHERE total <= 10000) OVER (PARTITION BY account_id ORDER BY ts) AS calm FROM judged
)
SELECT account_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS transactions, CAST(max(total) AS DECIMAL(22,2)) AS peak_total
FROM cases WHERE total > 10000 GROUP BY account_id, calm"""


def _double_sql() -> str:
    from feedguard.operators.ledger import MERGED_LEDGER_SQL

    head, rows = MERGED_LEDGER_SQL.split("\nSELECT * EXCLUDE (feed_file, landed_at) FROM clean", 1)
    alike = ", ".join(ALIKE)
    return head + f""", merged AS (
  SELECT * EXCLUDE (feed_file, landed_at) FROM clean{rows}
), placed AS (
  SELECT *, coalesce(transaction_timestamp - lag(transaction_timestamp) OVER w > INTERVAL 24 HOURS, false) AS gap
  FROM merged WHERE status IN ('COMPLETED', 'PENDING') AND amount <> 0
  WINDOW w AS (PARTITION BY {alike} ORDER BY transaction_timestamp)
), grouped AS (
  SELECT *, count(*) FILTER (WHERE gap) OVER (PARTITION BY {alike} ORDER BY transaction_timestamp) AS place FROM placed
)
SELECT {alike}, min(transaction_timestamp) AS first_at, max(transaction_timestamp) AS last_at, count(*) AS postings,
  coalesce(list_sort(list(transaction_id) FILTER (WHERE transaction_id IS NOT NULL)), []) AS transaction_ids,
  CAST(amount * (count(*) - 1) AS DECIMAL(22,2)) AS excess_amount
FROM grouped GROUP BY {alike}, place HAVING count(*) > 1"""


SPLIT_HIGH_VALUE_SQL = _split_sql()
DOUBLE_POSTINGS_SQL = _double_sql()
