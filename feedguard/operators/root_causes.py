"""Where the failures of each gate rule concentrate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedguard import config
from feedguard.operators.gate import GATED_FEED_SQL, flag_name

# Columns whose values may explain a failure.
ATTRIBUTES = ("feed_file", "transaction_type", "channel", "currency", "status")


def reject_root_causes(tagged: DataFrame) -> DataFrame:
    """Per rule, attribute and value: all rows with the value, those that fail the rule, and ``lift``.

    Values are taken exactly as given; null is one of them. ``lift`` is the value's share of
    failures over that of all rows: above 1, the value fails the rule more often than others.
    Only values with a failure are returned. Rows are counted once per combination of the
    attributes; everything after that works on these counts.
    """
    flags = [flag_name(c) for c in config.RULE_CODES]
    counts = tagged.groupBy(*ATTRIBUTES).agg(F.count("*").alias("feed_rows"), *[F.count_if(F.col(f)).alias(f) for f in flags])
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])).alias("v")
    by_value = counts.select("feed_rows", *flags, values).groupBy("v.attribute", "v.value").agg(*[F.sum(c).alias(c) for c in ("feed_rows", *flags)])
    rules = F.explode(F.array(*[F.struct(F.lit(c).alias("rule"), F.col(flag_name(c)).alias("failures")) for c in config.RULE_CODES])).alias("r")
    all_rows = Window.partitionBy("rule", "attribute")
    share = F.sum("failures").over(all_rows) / F.sum("feed_rows").over(all_rows)
    return by_value.select("attribute", "value", "feed_rows", rules).select("r.rule", "attribute", "value", "feed_rows", "r.failures").withColumn(
        "share", share).where("failures > 0").withColumn("lift", F.col("failures") / F.col("feed_rows") / F.col("share")).drop("share")


def _root_causes_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS rule, '{a}' AS attribute, {a} AS value, count(*) AS feed_rows, count(*) FILTER (WHERE {flag_name(c)}) AS failures, "
        f"(SELECT avg({flag_name(c)}::INT) FROM tagged) AS share FROM tagged GROUP BY {a}" for c in config.RULE_CODES for a in ATTRIBUTES)
    return GATED_FEED_SQL + f"SELECT rule, attribute, value, feed_rows, failures, failures / feed_rows / share AS lift FROM ({parts}) WHERE failures > 0"


REJECT_ROOT_CAUSES_SQL = _root_causes_sql()
