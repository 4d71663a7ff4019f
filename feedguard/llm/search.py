"""Ranked search: the documents that best match each of many query texts, by exact scores.

Every document is indexed in blocks of a few hundred. Inside a block, the lists of a query's
rare terms are read in full and summed into accumulators. These then act as one more list, whose
bound is its largest sum, next to the long lists of frequent terms. Documents whose
accumulator and the bounds of all lists still unread can't reach the query's last place are
skipped, so long lists are only looked up for the few documents left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedguard.llm.common import PLAIN_WORDS, stored, text_slices
from feedguard.session import run_dir, ship_package

# How much a document's length lowers its score (percent), and how fast repeats of a term stop counting.
LENGTH_SHARE, SATURATION, UNIT = 75, 8, 1_000_000_000
INDEX = ("ids array<long>, lengths array<long>, filled long, words long, "
         "terms array<int>, sizes array<int>, places array<int>, times array<int>")


def counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each query with their number of occurrences."""
    for part in text_slices(batches, "text"):
        hashes, counts = PLAIN_WORDS.hashes(part.column("text"))
        pairs, times = np.unique(np.stack([np.repeat(np.arange(part.num_rows, dtype=np.uint64), counts), hashes], 1), axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [part.column("query").take(pa.array(pairs[:, 0].astype(np.int64))), pa.array(pairs[:, 1].view(np.int64)), pa.array(times)],
            ["query", "term", "times"])


def indexed(part: pa.RecordBatch, wanted: np.ndarray) -> list[pa.Array]:
    """One row of the index: the lists of all ``wanted`` terms (ascending hashes) in some documents."""
    rows = part.num_rows
    hashes, lengths = PLAIN_WORDS.hashes(part.column("text"))
    at = np.searchsorted(wanted, hashes)
    hit = at < len(wanted)
    hit[hit] = wanted[at[hit]] == hashes[hit]
    pairs, times = np.unique(at[hit] * rows + np.repeat(np.arange(rows), lengths)[hit], return_counts=True)
    terms, sizes = np.unique(pairs // rows, return_counts=True)

    def row(values, kind) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], pa.array(values, kind))

    return [row(part.column("id"), pa.int64()), row(lengths, pa.int64()), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
            *[row(x, pa.int32()) for x in (terms, sizes, pairs % rows, times)]]


class Queries:
    """Some queries with their terms, and the best documents that a task found for each."""

    def __init__(self, table: pa.Table, top: int):
        self.names, query = np.unique(table["query"].to_numpy(), return_inverse=True)
        self.wanted, term = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
        order = np.argsort(query, kind="stable")
        self.terms, self.times = term[order], table["times"].to_numpy()[order]
        self.starts = np.searchsorted(query[order], np.arange(len(self.names) + 1))
        self.top = top

    def weigh(self, holders: np.ndarray, documents: int, words: int, short: float) -> None:
        """Set every term's weight by the number of documents that hold it. Lists of up to a
        share ``short`` of all documents are short."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        self.long = holders > short * documents
        self.documents, self.words = documents, words

    def search(self, blocks: Iterator[dict]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The best documents of all blocks for each query: its name, their ids and scores."""
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(self.names)
        least = np.ones(len(self.names), np.int64)
        for block in blocks:
            self.search_block(block, best, least)
        for name, (ids, scores) in zip(self.names.tolist(), best):
            if len(ids):
                yield name, ids, scores

    def search_block(self, block: dict, best: list, least: np.ndarray) -> None:
        ids, usable = block["ids"]
        terms, sizes, places, times = (block[c].astype(np.int64) for c in ("terms", "sizes", "places", "times"))
        if not len(terms):
            return
        # Python's integers, as products of counts over a large corpus don't fit 64 bits.
        shares = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * self.documents // self.words for n in block["lengths"].tolist()], np.int64)
        gains = np.repeat(self.weights[terms], sizes) * (UNIT * times // (1000 * times + SATURATION * shares[places]))
        ends = np.cumsum(sizes)
        starts = ends - sizes
        bounds = np.maximum.reduceat(gains, starts)
        row = np.full(len(self.wanted), -1)
        row[terms] = np.arange(len(terms))
        for q in range(len(self.names)):
            own = slice(self.starts[q], self.starts[q + 1])
            lists, repeats, long = row[self.terms[own]], self.times[own], self.long[self.terms[own]]
            here = lists >= 0
            sums = np.zeros(len(ids), np.int64)
            for k in np.flatnonzero(here & ~long).tolist():
                span = slice(starts[lists[k]], ends[lists[k]])
                sums[places[span]] += repeats[k] * gains[span]
            unread = np.flatnonzero(here & long)
            reach = bounds[lists[unread]] * repeats[unread]
            left = int(reach.sum())
            if sums.max() + left < least[q]:
                continue
            alive = np.flatnonzero(usable & (sums + left >= least[q]))
            for j in np.argsort(-reach, kind="stable").tolist():
                if not len(alive):
                    break
                span = slice(starts[lists[unread[j]]], ends[lists[unread[j]]])
                at = np.searchsorted(places[span], alive)
                found = at < sizes[lists[unread[j]]]
                found[found] = places[span][at[found]] == alive[found]
                sums[alive[found]] += repeats[unread[j]] * gains[span][at[found]]
                left -= int(reach[j])
                alive = alive[sums[alive] + left >= least[q]]
            if len(alive):
                names, scores = np.concatenate([best[q][0], ids[alive]]), np.concatenate([best[q][1], sums[alive]])
                order = np.lexsort((names, -scores))[:self.top]
                best[q] = names[order], scores[order]
                if len(order) == self.top:
                    least[q] = scores[order[-1]]


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = {c: batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("lengths", "terms", "sizes", "places", "times")}
            ids = batch.column("ids")[i].values
            yield block | {"ids": (ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False))}


def ranked_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", query: str = "item_id", text: str = "text",
                     top: int = 10, short: float = 0.02, most_terms: int = 1_000_000) -> DataFrame:
    """The ``top`` best documents for every row of ``queries``: ``query``, ``rank`` (from 1),
    ``document`` and ``score``, best first, equal scores by ascending document id.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    read as a-z; both texts are read whole. A query's repeated terms count as often as they
    occur. Only scores above 0 are returned, so queries without terms, and those whose terms no document
    has, have no rows. Equal queries are ranked each by itself. ``key`` is a
    whole number; documents without one count in the statistics but are never returned.
    Terms are compared by 64-bit hashes. Queries are handled in parts of about ``most_terms``
    terms, so what tasks receive stays bounded however many queries there are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "search")
    asked = stored(queries.select(F.col(query).alias("name"), F.col(text).alias("text")).withColumn("query", F.monotonically_increasing_id()), folder, "queries")
    terms = stored(asked.select("query", "text").mapInArrow(counted_terms, "query long, term long, times long"), folder, "terms")
    parts = max(-(-terms.count() // most_terms), 1)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = None
    for k in range(parts):
        some = Queries(terms.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == k).toArrow(), top)
        best = _best_of_part(texts, some, short, folder, f"index-{k}")
        found = best if found is None else found.union(best)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "document"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).join(asked.select("query", "name"), "query").select(
        F.col("name").alias("query"), "rank", "document", "score")


def _best_of_part(texts: DataFrame, queries: Queries, short: float, folder: str, name: str) -> DataFrame:
    """Index all texts for some queries, weigh the terms, and search every block."""
    spark = texts.sparkSession
    wanted = spark.sparkContext.broadcast(queries.wanted)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(indexed(part, wanted.value), names=[f.split()[0] for f in INDEX.split(", ")])

    blocks = stored(texts.mapInArrow(index, INDEX), folder, name)
    totals = blocks.agg(F.sum("filled"), F.sum("words")).first()
    held = blocks.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).groupBy("x.terms").agg(F.sum("x.sizes").alias("n")).toArrow()
    holders = np.zeros(len(queries.wanted), np.int64)
    holders[held["terms"].to_numpy()] = held["n"].to_numpy()
    queries.weigh(holders, totals[0] or 0, totals[1] or 0, short)
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query, ids, scores in shared.value.search(blocks_of(batches)):
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["query", "document", "score"])

    return blocks.select("ids", "lengths", "terms", "sizes", "places", "times").mapInArrow(search, "query long, document long, score long")
