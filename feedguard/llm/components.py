"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard.llm.common import stored


def connected(links: DataFrame, folder: str, name: str) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has the long columns ``a`` and ``b``. Two steps alternate until the links no
    longer change: each id links its larger neighbours to its smallest one, then its
    smaller neighbours. The links end as stars around the smallest ids, after about
    as many rounds as the logarithm of the longest path. Each round's links are written to
    ``folder``. An id with many links is pre-aggregated and joined back, never collected.
    Returns ``id`` and ``component`` for each id that has a link to another.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, f"{name}-0")
    before, turn = None, 0
    while True:
        turn += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        edges = stored(small.where("a != b").distinct(), folder, f"{name}-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return stars.union(edges.select("b", "b").distinct())
        before = now
