"""Helpers shared by the text operators: stored tables, sliced batches, word hashes."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Text handled at once inside a task; a longer text is handled on its own.
SLICE_BYTES = 2 << 20


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and read it back: what is computed once is kept in
    the shared folder, so later steps and retries after a lost executor read it there."""
    path = posixpath.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of a slice hold about ``most`` bytes, or the
    lists of a list column about as many values."""
    for batch in batches:
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_ODD = np.uint64(0x9E3779B97F4A7C13)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 4096), _ODD, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run of ``values``; runs begin at ``starts`` (the first is 0)."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(values)))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values * powers(int(lengths.max()))[place], starts) + lengths.astype(np.uint64))


class WordBytes:
    """Words as runs of certain UTF-8 bytes, with A-Z read as a-z."""

    def __init__(self, inside: np.ndarray):
        self.inside = inside
        low = np.arange(256)
        low[ord("A"):ord("Z") + 1] += 32
        self.values = mix((low + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word of all texts in order, and each text's number of words."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or ends[-1] == ends[0]:
            return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
        data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        inside = self.inside[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = ends[:-1][ends[:-1] < ends[1:]]
        first[heads] = inside[heads]
        counts = np.diff(np.searchsorted(np.flatnonzero(first), ends))
        return run_hashes(self.values[data[inside]], np.flatnonzero(first[inside])), counts


def _bytes_where(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)])


# Words parted by ASCII white space.
SPACED_WORDS = WordBytes(_bytes_where(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D))
# Words of ASCII letters, digits and all characters beyond ASCII.
PLAIN_WORDS = WordBytes(_bytes_where(lambda b: b >= 0x80 or chr(b).isalnum()))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words."""
    total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        total += words[k:k + len(total)] * powers(n + 1)[k + 1]
    return mix(total + np.uint64(n))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row (null as empty), and where each text starts, with the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]
