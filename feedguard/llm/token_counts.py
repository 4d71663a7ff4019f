"""Token counts of texts, kept in a cache by content.

A count depends on a text and on the tokenizer alone, so it is stored under the digests of
both. Counting joins the texts' digests with the cache, encodes each text that is missing
there once, and appends its count. Texts are counted exactly as given: the tokenizer's own
normalisation is part of its version, so nothing else may be folded together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard.llm.codepoints import Remembered
from feedguard.llm.common import text_slices
from feedguard.llm.ledger import append, seen
from feedguard.llm.pieces import Pieces, cuts_like, read_settings, specials
from feedguard.session import ship_package

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


@lru_cache(maxsize=2)
def counter(content: bytes, kind: str) -> Callable[[list[str]], np.ndarray]:
    """A function that counts tokens as the tokenizer's own library does, without begin,
    end or other added tokens, truncation or padding. ``kind`` is ``json`` for files of the
    tokenizers library and ``model`` for those of sentencepiece."""
    if kind == "model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: np.array([len(x) for x in model.encode(texts, num_threads=1)], np.int64)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(texts: list[str]) -> np.ndarray:
        return np.array([len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], np.int64)

    settings = read_settings(content)
    if not cuts_like(settings):
        return lengths

    known, special = Remembered(), specials(settings)

    def by_word(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return lengths(words), np.ones(len(words), np.int64)

    def by_piece(texts: list[str]) -> np.ndarray:
        # Such tokenizers encode each piece of a text by itself: equal pieces are encoded once.
        pieces = Pieces(texts, special)
        if not len(pieces.which):
            return np.zeros(len(texts), np.int64)
        starts, _ = known.find(pieces, by_word)
        ends = np.concatenate([[0], np.cumsum(known.values[starts][pieces.which])])
        return np.diff(ends[np.cumsum(pieces.counts)], prepend=0)

    return by_piece


def token_counts(docs: DataFrame, tokenizer: bytes, cache: str, kind: str = "json", text: str = "text") -> DataFrame:
    """Add ``n_tokens`` to every row of ``docs``, counting only texts that ``cache`` lacks.

    ``cache`` is the path of a Parquet folder, created at the first use; any number of
    tables and tokenizers can share it. Null texts count as empty. Repeated rows stay
    repeated. A column named ``n_tokens`` or ``content`` in the input is replaced or dropped.
    """
    spark = docs.sparkSession
    ship_package(spark)
    version = hashlib.sha256(kind.encode() + tokenizer).hexdigest()
    shared = spark.sparkContext.broadcast(tokenizer)
    keyed = docs.drop("n_tokens").withColumn("content", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    known = seen(spark, cache, CACHE_SCHEMA).where(F.col("tokenizer") == version)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value, kind)
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("content"), pa.array([version] * part.num_rows, pa.string()), pa.array(count(part.column("text").to_pylist()), pa.int64())],
                ["content", "tokenizer", "n_tokens"])

    missing = keyed.select("content", F.coalesce(F.col(text), F.lit("")).alias("text")).join(known, "content", "left_anti")
    append(missing.dropDuplicates(["content"]).mapInArrow(counted, CACHE_SCHEMA), cache)
    counts = seen(spark, cache, CACHE_SCHEMA).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "content").drop("content")
