"""Exact search for the vectors with the highest inner products.

Query vectors and all vectors are packed into tiles of bounded size. Every query tile meets
every tile of vectors once; a task multiplies the two matrices and keeps each query's best
few of that tile. The short lists are then merged in groups, level by level, like a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedguard.session import ship_package

TILE = 2048
MERGE = 16
# Products of whole numbers up to this sum are exact in double precision.
EXACT = float(1 << 53)


def quantised(vector: Column, steps: int = 64) -> Column:
    """Each component x as floor(steps * x), x as a double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(steps)) * x.cast("double")))


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def best_of_tile(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` highest products (all, if fewer): query row, vector row and
    score. Of equal scores at the border the first vectors win. ``own`` marks pairs to skip."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    scores = (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64) if bound < EXACT else queries @ vectors.T
    scores[own] = np.iinfo(np.int64).min
    if scores.shape[1] > k:
        border = np.partition(scores, -k, axis=1)[:, -k][:, None]
        above, equal = scores > border, scores == border
        taken = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
    else:
        taken = np.ones(scores.shape, bool)
    q, v = np.nonzero(taken & ~own)
    return q, v, scores[q, v]


def _tile_matches(k: int):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                row = batch.slice(pair, 1).to_pylist()[0]
                queries, rows = row["queries"], sorted(row["vectors"], key=lambda r: r["id"])
                width = max(len(r["vector"]) for r in queries + rows)
                ids, query_ids = np.array([r["id"] for r in rows]), np.array([r["id"] for r in queries])
                q, v, scores = best_of_tile(_matrix([r["vector"] for r in queries], width), _matrix([r["vector"] for r in rows], width),
                                            query_ids[:, None] == ids[None, :], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(np.full(len(q), row["tile"], np.int64)), pa.array(ids[v]), pa.array(scores)],
                    ["query_id", "tile", "vec_id", "score"])
    return matches


def _tiles(vectors: DataFrame, count: int, name: str) -> DataFrame:
    tile = F.pmod(F.xxhash64("id"), F.lit(-(-count // TILE) or 1))
    return vectors.groupBy(tile.alias(name)).agg(F.collect_list(F.struct("id", "vector")).alias(name + "_rows"))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query, its own id left out.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers); shorter vectors
    count as filled up with zeros. Null ids and vectors take no part; ids are expected once.
    Ties go to the smaller id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    which is exact while it fits a long. Empty tables give an empty result.
    """
    ship_package(vectors.sparkSession)
    vectors, queries = (t.select("id", "vector").where("id is not null and vector is not null") for t in (vectors, queries))
    asked, held = queries.count(), vectors.count()
    groups = _tiles(queries, asked, "query_tile").withColumnRenamed("query_tile_rows", "queries")
    # Each tile of vectors goes to each of the numbered query tiles.
    tiles = _tiles(vectors, held, "tile").withColumnRenamed("tile_rows", "vectors").withColumn(
        "query_tile", F.explode(F.sequence(F.lit(0), F.lit((-(-asked // TILE) or 1) - 1)).cast("array<long>")))
    # A pair of tiles is little data but much work, so the pairs are spread by number, not size.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = tiles.join(groups, "query_tile").repartition(tasks, "tile", "query_tile")
    found = pairs.select("tile", "queries", "vectors").mapInArrow(
        _tile_matches(k), "query_id long, tile long, vec_id long, score long")
    order = [F.desc("score"), F.asc("vec_id")]
    left = -(-held // TILE)
    while left > MERGE:
        left = -(-left // MERGE)
        found = found.withColumn("tile", F.pmod("tile", F.lit(left))).withColumn(
            "rank", F.row_number().over(Window.partitionBy("query_id", "tile").orderBy(*order))).where(F.col("rank") <= k).drop("rank")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
