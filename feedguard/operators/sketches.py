"""Approximate reports from mergeable sketches.

Each aggregate is a fixed-size, mergeable summary, so Spark combines it map-side and
the shuffle carries one small sketch per group and task, however skewed the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^16 buckets, about 0.4% relative standard error; exact (list and
# set modes) while a day has up to a few thousand accounts.
HLL_LG_K = 16
# Rank accuracy of the quantile summary: error at most n / QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10000


def approx_distinct_accounts_daily(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day: exact row count and the estimated number of distinct accounts.

    Daily sketches are kept mergeable (``hll_union_agg``) for weekly or monthly rollups;
    the estimate is capped at the day's row count, which bounds it from above.
    """
    daily = clean.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.hll_sketch_agg("account_id", lg_k).alias("accounts_sketch"),
    )
    est = F.round(F.hll_sketch_estimate("accounts_sketch")).cast("long")
    return daily.select(
        "transaction_date", "transaction_count", F.least(est, F.col("transaction_count")).alias("approx_accounts")
    ).orderBy("transaction_date")


def approx_amount_quantiles_by_channel(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per channel: the number of amounts and approximate p50, p90 and p99 of signed amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = clean.where(F.col("amount").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("amounts"), q.alias("q")
    )
    return out.select(
        "channel",
        "amounts",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )


def top_accounts_by_count(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest accounts by row count, without sorting every account.

    Counts are combined map-side per account (a hot account is one row per task after
    the partial aggregate), then ``orderBy().limit(k)`` keeps the k best per partition and
    merges them; no global sort or single-partition window runs. The counts are exact,
    which is within any error bound.
    """
    counts = clean.groupBy("account_id").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc("account_id")).limit(k)


# ---- reference SQL (DuckDB) -------------------------------------------------------------

def _top_accounts_sql() -> str:
    from feedguard.operators.gate import GATED_FEED_SQL

    return GATED_FEED_SQL + """
SELECT account_id, count(*) AS est_count FROM clean GROUP BY account_id
ORDER BY est_count DESC, account_id LIMIT 10"""


# The exact ten busiest accounts (what ``top_accounts_by_count`` returns).
TOP_ACCOUNTS_BY_COUNT_SQL = _top_accounts_sql()
