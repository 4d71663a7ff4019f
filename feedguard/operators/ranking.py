"""Top accounts by total value, without ranking every account in one task.

A global ``rank()`` window puts every account into a single partition. Both reports
only need the top ten, so they first take the ten best rows with ``orderBy().limit()``
(a per-partition top-k merged on the driver side of the plan, ten rows per task), then
rank those ten. Every account with a larger total sorts before a given row, so the
rank computed among the ten equals the rank among all accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10


def _value_order():
    return [F.desc_nulls_last("total_value"), F.asc("account_id")]


def top_accounts_limit(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """Exactly min(k, accounts) rows, ranked by exact total; ties at the cut go to account_id."""
    per_account = clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast("decimal(22,2)").alias("total_value")
    )
    top = per_account.orderBy(*_value_order()).limit(k)
    w = Window.orderBy(F.desc_nulls_last("total_value"))
    return top.withColumn("value_rank", F.rank().over(w).cast("int")).orderBy("value_rank", "account_id")


def top_accounts_with_ties(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Every account whose rank (1 + accounts strictly larger; null totals last) is at most k.

    The k best rows fix the set of totals that can rank within k; their ranks are
    computed on those k rows, then every account holding one of those totals is kept by
    a join with a table of at most k rows.
    """
    top = totals.orderBy(*_value_order()).limit(k)
    w = Window.orderBy(F.desc_nulls_last("total_value"))
    ranked_values = top.select("total_value", F.rank().over(w).cast("int").alias("rank")).distinct()
    kept = totals.join(
        F.broadcast(ranked_values.withColumnRenamed("total_value", "_tv")),
        totals["total_value"].eqNullSafe(F.col("_tv")),
        "inner",
    )
    return kept.select("account_id", "total_value", "rank").orderBy("rank", "account_id")
