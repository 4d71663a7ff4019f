"""Find benchmark passages inside training documents with winnowed fingerprints.

A passage is ``WINDOW`` consecutive words of a benchmark item, or a whole shorter item.
Of every ``WINDOW - GRAM + 1`` consecutive word grams the one with the smallest hash is a
fingerprint (the rightmost of equal ones). The choice depends on these words alone, so a
passage that occurs in a document has a fingerprint in common with it. Shorter items are
looked up whole. Documents and items that share a fingerprint are then compared word for
word over all of their windows, which turns fingerprints into exact spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedguard.llm.common import PLAIN_WORDS, gram_hashes, stored, text_slices
from feedguard.session import run_dir, ship_package

WINDOW, GRAM = 13, 5
# Size of the bit filter that spares documents the lookup of most fingerprints. It has a
# fixed size: with more items it lets more through, but never stops a shared fingerprint.
FILTER_BITS = 1 << 22


def fingerprints(words: np.ndarray) -> np.ndarray:
    """The smallest gram hash of every window of ``WINDOW`` words, each choice once."""
    grams = gram_hashes(words, GRAM)
    width = WINDOW - GRAM + 1
    if len(grams) < width:
        return grams[:0]
    return np.unique(np.lib.stride_tricks.sliding_window_view(grams, width).min(axis=1))


def _split(words: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return np.split(words, np.cumsum(counts)[:-1]) if len(counts) else []


def _item_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprints of items; ``length`` is WINDOW, or a shorter item's number of words."""
    for part in text_slices(batches, "text"):
        lengths, marks = [], []
        for words in _split(*PLAIN_WORDS.hashes(part.column("text"))):
            short = 0 < len(words) < WINDOW
            lengths.append(min(len(words), WINDOW))
            marks.append((gram_hashes(words, len(words)) if short else fingerprints(words)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [part.column("item"), part.column("text"), pa.array(lengths, pa.int32()), pa.array(marks, pa.list_(pa.int64()))],
            ["item", "text", "length", "marks"])


def _document_marks(lengths: list[int], bits):
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.unpackbits(np.frombuffer(bits.value, np.uint8)).astype(bool)
        for part in text_slices(batches, "text"):
            found, sizes = [], []
            for words in _split(*PLAIN_WORDS.hashes(part.column("text"))):
                marks = np.concatenate([fingerprints(words), *(np.unique(gram_hashes(words, n)) for n in lengths if n < WINDOW)])
                marks = marks[listed[(marks % np.uint64(FILTER_BITS)).astype(np.int64)]]
                sizes.append(len(words))
                found.append(np.unique(marks).view(np.int64))
            texts = part.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64())),
                 pa.array([t if len(m) else None for t, m in zip(texts, found)], pa.string())],
                ["id", "n_words", "marks", "text"])
    return marked


def hit_words(document: np.ndarray, items: list[np.ndarray]) -> tuple[int, list[int]]:
    """How many words of a document lie inside occurring windows, and which items occur."""
    hit, present = np.zeros(len(document) + 1, np.int64), []
    grams = {}
    for at, words in enumerate(items):
        n = min(WINDOW, len(words))
        if not n or n > len(document):
            continue
        if n not in grams:
            grams[n] = gram_hashes(document, n)
        starts = np.flatnonzero(np.isin(grams[n], gram_hashes(words, n)))
        if len(starts):
            present.append(at)
            hit[starts] += 1
            np.subtract.at(hit, starts + n, 1)
    return int((np.cumsum(hit)[:-1] > 0).sum()), present


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        counts, names = [], []
        documents = _split(*PLAIN_WORDS.hashes(part.column("text")))
        for words, items in zip(documents, part.column("items").to_pylist()):
            own = _split(*PLAIN_WORDS.hashes(pa.array([i["text"] for i in items], pa.string())))
            n, present = hit_words(words, own)
            counts.append(n)
            names.append(sorted(items[k]["item"] for k in present))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(counts, pa.int64()), pa.array(names, pa.list_(pa.string()))], ["id", "n_hit", "items"])


def contaminated_words(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """Words of each document that repeat benchmark passages.

    Both tables have a ``text`` column. Returns one row per document id: the id, ``n_words``,
    ``n_hit`` (words inside passages) and ``items`` (sorted ids, as text, of the items that
    occur). Words are runs of ASCII letters, digits and characters beyond ASCII; case of A-Z
    is ignored. Null or empty texts have no words and no hits, as do all documents if the
    benchmark is empty. Rows with a null id are left out; of rows that repeat an id the one
    with the most words counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "contamination")
    named = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("item is not null and text is not null")
    items = stored(named.distinct().mapInArrow(_item_marks, "item string, text string, length int, marks array<long>"), folder, "items")

    # One bit for each fingerprint of the benchmark, gathered as at most FILTER_BITS bits.
    place = F.expr(f"cast(pmod(mark, {FILTER_BITS}) as int)")
    in_bytes = items.select(F.explode("marks").alias("mark")).select(place.alias("bit")).distinct().select(
        F.expr("bit div 8").alias("byte"), F.expr("shiftright(128, bit % 8)").alias("value")).groupBy("byte").agg(F.sum("value").alias("value"))
    table = in_bytes.toPandas()
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    filled[table["byte"].astype(int)] = table["value"].astype(int)
    lengths = sorted(r[0] for r in items.where("length > 0").select("length").distinct().collect())

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
    marked = texts.mapInArrow(_document_marks(lengths, spark.sparkContext.broadcast(filled.tobytes())), "id long, n_words long, marks array<long>, text string")
    rows = stored(marked, folder, "documents")

    pairs = rows.select("id", F.explode("marks").alias("mark")).join(
        items.select("item", F.explode("marks").alias("mark")), "mark").select("id", "item").distinct()
    gathered = pairs.join(items.select("item", "text"), "item").groupBy("id").agg(F.collect_list(F.struct("item", "text")).alias("items"))
    flagged = rows.where("text is not null").select("id", "text").join(gathered, "id")
    hits = flagged.mapInArrow(_confirmed, "id long, n_hit long, items array<string>")
    joined = rows.select("id", "n_words").join(hits, "id", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return joined.groupBy("id").agg(F.max(F.struct("n_words", "n_hit", "items")).alias("row")).select(F.col("id").alias(id_column), "row.*")


def is_contaminated() -> Column:
    """At least a twentieth of a document's words lie inside benchmark passages."""
    return F.expr("n_hit > 0 and 20 * n_hit >= n_words")
