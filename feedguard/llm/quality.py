"""Text quality by a linear-chain conditional random field over the lines of each document.

Every line is good or bad. What speaks for either are traits of the line and of its two neighbours
(length, capitals, symbols, repeated words and lines), cut into bins, and the state
of the line before. Documents carry one label, so each line of a training document has
it. A document's quality is the mean probability that its lines are good, weighted by
their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedguard.llm.common import SPACED_WORDS, run_hashes, text_bytes, text_slices
from feedguard.session import ship_package

# Kinds of bytes. All characters beyond ASCII count as small letters.
SMALL, CAPITAL, DIGIT, SPACE, STOP, SYMBOL = range(6)
BINS = 8
# Parameters of two states in a row: bad-bad, bad-good, good-bad, good-good.
PAIRS = 4


def _kind(b: int) -> int:
    c = chr(b)
    if b >= 0x80 or c.islower():
        return SMALL
    return CAPITAL if c.isupper() else DIGIT if c.isdigit() else SPACE if b <= 0x20 else STOP if c in ".,;:?!'\"()-" else SYMBOL


KINDS = np.array([_kind(b) for b in range(256)])


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lines of all texts in a row, and where each text's lines start, with the end. Null
    and empty texts have one empty line."""
    lines = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    counts = pc.list_value_length(lines).to_numpy(zero_copy_only=False)
    return pc.list_flatten(lines), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def repeats(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the same value came before for the same owner."""
    order = np.lexsort((values, owner))
    again = np.zeros(len(values), bool)
    again[order[1:]] = (values[order[1:]] == values[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return again


def traits(lines: pa.Array, ends: np.ndarray) -> np.ndarray:
    """What is measured of every line: a row of numbers for each."""
    data, edges = text_bytes(lines)
    n, size = len(lines), np.diff(edges)
    kind = KINDS[data]
    line = np.repeat(np.arange(n), size)
    counts = np.bincount(line * 6 + kind, minlength=6 * n).reshape(n, 6)
    glued = np.flatnonzero((kind[:-1] <= DIGIT) & (kind[1:] == SYMBOL))
    hashes, words = SPACED_WORDS.hashes(lines)
    word_line, text = np.repeat(np.arange(n), words), np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    twice = np.zeros(len(hashes), bool)
    twice[1:] = (hashes[1:] == hashes[:-1]) & (word_line[1:] == word_line[:-1])
    heads = np.cumsum(words) - words
    whole = np.zeros(n, np.uint64)
    whole[words > 0] = run_hashes(hashes, heads[words > 0])
    last = np.zeros(n, np.int64)
    last[size > 0] = kind[edges[1:][size > 0] - 1]

    def per_word(hits: np.ndarray) -> np.ndarray:
        return np.bincount(hits, minlength=n) / np.maximum(words, 1)

    letters = counts[:, SMALL] + counts[:, CAPITAL]
    return np.stack([
        np.log1p(size), size / np.maximum(words, 1), counts[:, CAPITAL] / np.maximum(letters, 1),
        *[counts[:, k] / np.maximum(size, 1) for k in (DIGIT, STOP, SYMBOL)], per_word(line[glued]), per_word(word_line[twice]),
        per_word(word_line[repeats(word_line, hashes)]), repeats(text, whole) & (words > 0), last == STOP], axis=1)


def running_products(steps: np.ndarray, most: int, back: bool = False) -> np.ndarray:
    """The product of each 2 x 2 matrix with the ``most`` before it (or after it), up to a factor."""
    (a, b, c, d), span = np.moveaxis(steps, 0, 2).reshape(4, -1).copy(), 1
    while span < most:
        first, then = slice(None, -span), slice(span, None)
        e, f, g, h = a[then], b[then], c[then], d[then]
        product = np.stack([a[first] * e + b[first] * g, a[first] * f + b[first] * h, c[first] * e + d[first] * g, c[first] * f + d[first] * h])
        a[first if back else then], b[first if back else then], c[first if back else then], d[first if back else then] = product / product.sum(axis=0)
        span *= 2
    return np.stack([a, b, c, d], axis=1).reshape(-1, 2, 2)


def chain_states(good: np.ndarray, pairs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and that of each pair of states of a line and
    the one before it (zeros at the first line of a text)."""
    own = np.stack([np.zeros(len(good)), good], 1)
    own = np.exp(own - own.max(axis=1, keepdims=True))
    steps = np.exp(pairs - pairs.max()).reshape(1, 2, 2) * own[:, None, :]
    # At the first line of a text what came before has no say, so one pass handles all texts.
    steps[ends[:-1]] = own[ends[:-1], None, :]
    most = int(np.diff(ends).max())
    forward = running_products(steps, most).sum(axis=1)
    after = np.concatenate([steps[1:], np.ones((1, 2, 2))])
    backward = running_products(after, most, back=True).sum(axis=2)
    state = forward * backward
    both = np.zeros_like(steps)
    both[1:] = forward[:-1, :, None] * steps[1:] * backward[1:, None, :]
    both /= np.maximum(both.sum(axis=(1, 2), keepdims=True), 1e-300)
    both[ends[:-1]] = 0
    return state[:, 1] / state.sum(axis=1), both


@dataclass
class QualityModel:
    """``edges`` parts each trait into bins; ``weights`` has one entry for each bin of each trait
    of the line before, the line and the line after, then those of pairs of states."""

    edges: np.ndarray
    weights: np.ndarray

    def places(self, measured: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The entries of ``weights`` that hold for each line. Missing neighbours have a bin of their own."""
        bins = np.stack([np.searchsorted(e, x) for e, x in zip(self.edges, measured.T)], axis=1)
        before, after = np.roll(bins, 1, axis=0), np.roll(bins, -1, axis=0)
        before[ends[:-1]] = BINS
        after[ends[1:] - 1] = BINS
        every = np.concatenate([before, bins, after], axis=1)
        return every + np.arange(every.shape[1]) * (BINS + 1)

    def states(self, places: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return chain_states(self.weights[places].sum(axis=1), self.weights[-PAIRS:], ends)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The quality of each text, from 0 to 1."""
        if not len(texts):
            return np.empty(0)
        lines, ends = split_lines(texts)
        good, _ = self.states(self.places(traits(lines, ends), ends), ends)
        length = pc.binary_length(lines).to_numpy(zero_copy_only=False) + 1.0
        return np.clip(np.add.reduceat(good * length, ends[:-1]) / np.add.reduceat(length, ends[:-1]), 0, 1)


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 100, rate: float = 0.1, decay: float = 1e-4) -> QualityModel:
    """Maximise the likelihood of the labels by gradient steps of adapted size (Adam)."""
    parts = [split_lines(p.column("text")) for p in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text")]
    measured = np.concatenate([traits(*part) for part in parts])
    ends = np.cumsum(np.concatenate([[0], *[np.diff(ends) for _, ends in parts]]))
    # Quantiles of distinct values, so that rare ones have bins too.
    edges = np.stack([np.quantile(np.unique(x.round(2)), np.arange(1, BINS) / BINS) for x in measured.T])
    model = QualityModel(edges, np.zeros(3 * len(edges) * (BINS + 1) + PAIRS))
    places = model.places(measured, ends)
    wanted = np.repeat(labels, np.diff(ends)).astype(float)
    inner = np.diff(ends) - 1
    pairs = np.array([inner[labels == 0].sum(), 0, 0, inner[labels == 1].sum()], float)
    mean, spread = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for k in range(1, rounds + 1):
        good, both = model.states(places, ends)
        slope = np.bincount(places.ravel(), np.repeat(wanted - good, places.shape[1]), len(model.weights))
        slope[-PAIRS:] = pairs - both.sum(axis=0).ravel()
        slope = slope / len(labels) - decay * model.weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        model.weights += rate * (1 - k / (rounds + 1)) * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          documents: int = 4000, size: int = 16 << 20) -> QualityModel | None:
    """Fit a model on a bounded sample of labelled documents.

    ``labels`` has 0 or 1 for some keys. At most ``documents`` distinct texts are drawn by
    their hash, of ``size`` bytes together, and read whole. Those of more than a sixteenth of
    ``size`` come last, so that one huge text never takes the place of all others. Texts and labels
    that are null take no part; if equal texts have different labels, the more frequent one
    counts. Returns None if nothing is labelled, or only texts larger than ``size``.
    """
    narrow = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), F.octet_length(text).alias("size"))
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    drawn = narrow.join(known, "key").groupBy("content").agg(
        F.min("key").alias("key"), F.avg("label").alias("label"), F.max("size").alias("size")).orderBy("content").limit(documents)
    order = Window.orderBy(F.col("size") > size // 16, "content").rowsBetween(Window.unboundedPreceding, 0)
    fits = drawn.withColumn("total", F.sum("size").over(order)).where(F.col("total") <= size)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("content")).join(
        F.broadcast(fits.select("key", "content", "label")), ["key", "content"]).dropDuplicates(["content"]).orderBy("content").select("text", "label").toArrow()
    if not sample.num_rows:
        return None
    return fit(sample["text"].combine_chunks(), (sample["label"].to_numpy() >= 0.5).astype(int))


def quality_score(docs: DataFrame, model: QualityModel | None, text: str = "text") -> Column:
    """A column with the quality of each row's whole text, from 0 to 1. A null text counts as an
    empty one. Without a model every text has 0.5."""
    if model is None:
        return F.lit(0.5)
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = text_slices([pa.RecordBatch.from_arrays([batch], ["text"])], "text")
            yield pa.array(np.concatenate([np.empty(0), *[shared.value.scores(p.column("text")) for p in parts]]))

    return score(F.col(text))
