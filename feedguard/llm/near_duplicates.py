"""Near-duplicate detection with compressed minimum hashes and exact confirmation.

Each text becomes its set of five-word shingles, and the set a HyperMinHash sketch:
registers that keep the leading-zero count and ten further bits of a minimum hash.

1. Texts with equal shingle sets are one class; only one member goes on.
2. Bands of registers put similar sets into common buckets. Buckets join sets into
   clusters, which hold every pair that may be similar.
3. A cluster's sets are compared in blocks of bounded size: the sketches estimate each
   pair's similarity, corrected for registers that agree by chance, and all sets that have
   an estimate near or above the threshold are compared on their full shingles.
4. Confirmed links make the components.

A pair of exactly the threshold's similarity shares no bucket with a probability of
about 2e-5 (40 bands of 5 registers); its estimate is too low with one of about 1e-8. More
similar pairs are missed far more rarely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard.llm.common import SPACED_WORDS, gram_hashes, mix, stored, text_slices
from feedguard.llm.components import connected
from feedguard.session import run_dir, ship_package

SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Sets and shingles that a block holds at most; a larger set is a block of its own.
BLOCK_SETS, BLOCK_SHINGLES = 256, 400_000
# Sets with no estimate above this far below the threshold are not compared: six standard
# deviations.
MARGIN = 6 * (0.75 * 0.25 / REGISTERS) ** 0.5

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text of fewer words than
    a shingle has its whole word sequence as one, a text without words has none."""
    words, counts = SPACED_WORDS.hashes(texts)
    grams = gram_hashes(words, SHINGLE_WORDS)
    start = 0
    for n in counts.tolist():
        if n >= SHINGLE_WORDS:
            yield np.unique(grams[start:start + n - SHINGLE_WORDS + 1])
        else:
            yield gram_hashes(words[start:start + n], n) if n else np.empty(0, np.uint64)
        start += n


def _compressed(minima: np.ndarray) -> np.ndarray:
    """Registers of 32-bit minimum hashes: leading zeros, then the bits after the first one."""
    part, power = np.frexp(minima.astype(np.float64))
    fine = ((2 * part - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return np.where(minima == 0, 32 << MANTISSA_BITS, ((32 - power).astype(np.int64) << MANTISSA_BITS) | fine).astype(">u2")


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a sorted shingle set. A hash's upper half picks its register and
    its place there; a register that no hash picks takes the minimum of a hash of its own
    over the whole set, so small sets are compared as reliably as large ones."""
    spread = (shingles >> np.uint64(32)) * np.uint64(REGISTERS)
    used, first = np.unique(spread >> np.uint64(32), return_index=True)
    minima = np.empty(REGISTERS, np.uint64)
    minima[used.astype(np.int64)] = spread[first] & np.uint64(0xFFFFFFFF)
    unused = np.setdiff1d(np.arange(REGISTERS), used.astype(np.int64), assume_unique=True)
    step = max(1, 200_000 // len(shingles))
    for at in range(0, len(unused), step):
        some = unused[at:at + step]
        minima[some] = (mix(shingles[None, :] ^ _SEEDS[some, None]) >> np.uint64(32)).min(axis=1)
    return _compressed(minima)


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        counts, digests, registers = [], [], []
        for s in shingle_sets(part.column("text")):
            counts.append(len(s))
            digests.append(_digest(s))
            registers.append(sketch(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())],
            ["id", "n_shingles", "set_digest", "registers"])


def estimated_similarity(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of all pairs: the share of equal registers, less those
    expected to agree by chance. Two unrelated minima fall into one cell of width about
    0.72 * x / 2**MANTISSA_BITS around x with probability 0.72 * ab / (a + b)**2 / 2**MANTISSA_BITS
    for sets of a and b elements."""
    equal = np.stack([(registers == r).mean(axis=1) for r in registers])
    a, b = sizes[:, None].astype(float), sizes[None, :].astype(float)
    chance = 0.7213 * a * b / (a + b) ** 2 / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The exact intersection size of all pairs, as products of membership matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[column] > 1
    owner, column = owner[common], (np.cumsum(uses > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)))
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[a:b], column[a:b] - start] = 1
        total += member @ member.T
    return total


def similar_links(ids: list, sets: list[np.ndarray], registers: np.ndarray, percent: int) -> list[tuple]:
    """Links that join the same sets as all pairs of at least ``percent`` similarity do."""
    sizes = np.array([len(s) for s in sets])
    may = estimated_similarity(registers, sizes) >= percent / 100 - MARGIN
    some = np.flatnonzero(may.sum(axis=1) > 1)
    if not len(some):
        return []
    shared = shared_counts([sets[i] for i in some])
    n = sizes[some]
    near = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
    links, reached = [], np.zeros(len(some), bool)
    for root in range(len(some)):
        edge = [] if reached[root] else [root]
        reached[root] = True
        while edge:
            at = edge.pop()
            new = np.flatnonzero(near[at] & ~reached)
            reached[new] = True
            edge.extend(new.tolist())
            links += [(ids[some[at]], ids[some[k]]) for k in new]
    return links


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Join the rows of equal keys, which arrive one after another, across batches."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _block_links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, ["cluster", "low", "high"]):
            if block.num_rows < 2:
                continue
            sets = list(shingle_sets(block.column("text").combine_chunks()))
            # Where an id was given several texts, only the one that was sketched counts.
            own = [i for i, d in enumerate(block.column("set_digest").to_pylist()) if _digest(sets[i]) == d]
            registers = np.stack([np.frombuffer(r, ">u2") for r in block.column("registers").to_pylist()])
            ids = block.column("id").to_pylist()
            found = similar_links([ids[i] for i in own], [sets[i] for i in own], registers[own], percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])
    return links


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns one row per distinct id: the id, ``n_shingles``, ``component_id`` (the smallest
    id of the group) and ``kept`` (true for that document). Documents without words belong
    to no group but their own. Rows with a null id are left out; of rows that repeat an id
    one with the most shingles counts. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    sketches = texts.mapInArrow(_sketches, "id long, n_shingles long, set_digest binary, registers binary")
    rows = stored(sketches.groupBy("id").agg(F.max(F.struct("n_shingles", "set_digest", "registers")).alias("row")).select("id", "row.*"), folder, "sketches")

    classes = stored(rows.where("set_digest is not null").groupBy("set_digest").agg(
        F.min("id").alias("first"), F.any_value("registers").alias("registers"), F.any_value("n_shingles").alias("n")), folder, "classes")
    width = 2 * BAND_REGISTERS
    keyed = classes.select(F.col("first").alias("id"), "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        "id", F.xxhash64("band", F.substring("registers", F.col("band") * width + 1, F.lit(width))).alias("bucket"))
    hubs = keyed.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("other")).where("hub < other")
    near = stored(keyed.join(hubs, "bucket").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), folder, "buckets")
    clusters = stored(connected(near, folder, "clusters"), folder, "clusters")

    # Every set of a cluster meets every other in exactly one or more pairs of blocks.
    members = clusters.withColumnRenamed("component", "cluster").join(
        classes.select(F.col("first").alias("id"), "set_digest", "registers", "n"), "id")
    blocks = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / F.lit(BLOCK_SETS), F.sum("n") / F.lit(BLOCK_SHINGLES))).cast("int").alias("blocks"))
    placed = members.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).join(texts, "id")
    paired = placed.withColumn("with", F.explode(F.expr(
        "if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != own))"))).select(
        "cluster", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "id", "set_digest", "registers", "text")
    order = ["cluster", "low", "high"]
    links = stored(paired.repartition(*order).sortWithinPartitions(*order).mapInArrow(_block_links(percent), "a long, b long"), folder, "links")
    joined = stored(connected(links, folder, "components"), folder, "components")

    of_class = classes.join(joined.withColumnRenamed("id", "first"), "first", "left").select(
        "set_digest", F.coalesce("component", "first").alias("component"))
    return rows.select("id", "n_shingles", "set_digest").join(of_class, "set_digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))
