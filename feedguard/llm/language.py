"""Language identification: known words first, then ever shorter character n-grams.

Training counts words per language and, from these, character n-grams of padded words.
A text's score for a language is the sum of its words' scores. A word that any language
knows scores its log frequency there. Other words score the mean log frequency of their
longest n-grams that any language knows. A language that lacks a unit which others know
gets the log frequency of half an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from feedguard.llm.codepoints import LETTER, MARK, Remembered, Runs, joined, kinds
from feedguard.llm.common import text_slices
from feedguard.session import ship_package

UNDETERMINED = "und"
# Text judged at once, and words remembered, inside a task: both bound its memory.
SLICE_BYTES, WORDS = 1 << 20, 250_000
# Lengths of the n-grams, in the order they are tried. Words are kept as length 0.
GRAM_LENGTHS = (4, 3, 2, 1)


@dataclass
class LanguageModel:
    """``places`` maps a unit to its row of ``scores``, which has a column per language.
    Units are words, written with a leading 0, and n-grams, with their length in front."""

    languages: list[str]
    places: dict[str, int]
    scores: np.ndarray
    known: Remembered = field(default_factory=lambda: Remembered(WORDS))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores per language for each word; zeros where no unit of it is known."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        find = self.places.get
        rows = np.array([find(f"0{w}", -1) for w in words], np.int64)
        out[rows >= 0] = self.scores[rows[rows >= 0]]
        left = np.flatnonzero(rows < 0)
        for n in GRAM_LENGTHS:
            padded = [f" {words[i]} " for i in left.tolist()]
            counts = np.array([max(len(p) - n + 1, 0) for p in padded], np.int64)
            rows = np.array([find(f"{n}{p[i:i + n]}", -1) for p in padded for i in range(len(p) - n + 1)], np.int64)
            owner = np.repeat(np.arange(len(left)), counts)[rows >= 0]
            found = np.bincount(owner, minlength=len(left))
            rows = rows[rows >= 0]
            hit = found > 0
            for k in range(len(self.languages)):
                total = np.bincount(owner, self.scores[rows, k], len(left))
                out[left[hit], k] = total[hit] / found[hit]
            left = left[~hit]
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its posterior probability (equal priors)."""
        whole, points, ends = joined([(t or "").lower() for t in texts])
        kind = kinds()[points]
        inside = (kind == LETTER) | (kind == MARK)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = ends[:-1][ends[:-1] < ends[1:]]
        first[heads] = inside[heads]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        letters = np.diff(np.concatenate([[0], np.cumsum(kind == LETTER)])[ends])
        words = Runs(whole, points, starts, stops)
        owner = np.searchsorted(ends, starts, "right") - 1
        if not self.languages or not len(starts):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        found, _ = self.known.find(words, lambda new: (self.word_scores(new), np.ones(len(new), np.int64)))
        each = self.known.values[found][words.which]
        totals = np.stack([np.bincount(owner, each[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
        best = totals.argmax(axis=1)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best.tolist(), letters.tolist())]
        return names, np.where(letters > 0, share, 0.0)


def text_shares(sizes: dict[str, int], documents: int) -> dict[str, int]:
    """How many texts each language gives to a sample of ``documents``: equal shares, at least
    one. What a language with few texts leaves goes to the others."""
    shares = {}
    for done, lang in enumerate(sorted(sizes, key=sizes.get)):
        shares[lang] = min(sizes[lang], max(documents // (len(sizes) - done), 1))
        documents -= shares[lang]
    return shares


def sampled(known: DataFrame, documents: int) -> DataFrame:
    """About ``documents`` distinct texts of ``known`` (``text``, ``lang``), some of each language."""
    keyed = known.withColumn("key", F.xxhash64("text"))
    sizes = {r["lang"]: r["n"] for r in keyed.select("lang", "key").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    shares = text_shares(sizes, documents)
    # Somewhat more texts than needed are drawn by their hash, so that none is lacking.
    drawn = [min(1.0, (n + 6 * n ** 0.5 + 20) / sizes[lang]) for lang, n in shares.items()]
    table = pa.table({"lang": pa.array(shares, pa.string()), "share": pa.array(shares.values(), pa.int64()), "drawn": pa.array(drawn, pa.float64())})
    some = keyed.join(F.broadcast(known.sparkSession.createDataFrame(table)), "lang").where(
        F.pmod("key", F.lit(1 << 40)) < F.col("drawn") * (1 << 40))
    texts = some.groupBy("lang", "key", "share").agg(F.any_value("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("key", F.lit(1 << 40)), "key"))
    return texts.withColumn("place", place).where("place <= share").select("text", "lang")


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", documents: int = 5000, units: int = 20_000) -> LanguageModel:
    """Fit a model on a bounded sample of labelled rows.

    About ``documents`` distinct texts are taken, a share of each language, and read
    whole. Of each language's words and n-grams of each length, the ``units`` most frequent
    are kept, which bounds the model that tasks receive. A unit that one language
    keeps is kept with its counts in all languages.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    words = sampled(known, documents).select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}]+', 0)")).alias("unit")).groupBy("lang", "unit").agg(F.count("*").alias("n"))
    padded = F.concat(F.lit(" "), "unit", F.lit(" "))

    def grams(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i: F.concat(F.lit(str(n)), F.substring(padded, i, F.lit(n))))

    pieces = words.select("lang", "n", F.explode(F.concat(F.array(F.concat(F.lit("0"), "unit")), *[
        F.when(F.length(padded) >= n, grams(n)).otherwise(F.array().cast("array<string>")) for n in GRAM_LENGTHS])).alias("unit"))
    counts = pieces.groupBy("lang", "unit").agg(F.sum("n").alias("n")).withColumn("size", F.substring("unit", 1, 1))
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "unit")
    best = F.min("place").over(Window.partitionBy("unit"))
    top = counts.withColumn("place", F.row_number().over(order)).withColumn("best", best).where(F.col("best") <= units).join(F.broadcast(totals), ["lang", "size"])
    rows = top.select("lang", "unit", "size", "n", "total").toPandas()
    languages = sorted(rows["lang"].unique())
    names = rows["unit"].drop_duplicates().tolist()
    places = {u: i for i, u in enumerate(names)}
    sums = {(r.lang, r.size_): r.total for r in rows.rename(columns={"size": "size_"}).drop_duplicates(["lang", "size_"]).itertuples()}
    floor = np.array([[np.log(0.5 / sums.get((lang, size), 1.0)) for lang in languages] for size in "01234"]).reshape(5, len(languages))
    scores = floor[[int(u[0]) for u in names]] if names else np.zeros((0, len(languages)))
    column = {lang: k for k, lang in enumerate(languages)}
    scores[rows["unit"].map(places).astype(int), rows["lang"].map(column).astype(int)] = np.log(rows["n"].astype(float) / rows["total"].astype(float))
    return LanguageModel(languages, places, scores.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    Whole texts are read. A text that is null or has no letter is ``und`` with score 0.
    Ties go to the alphabetically first language. Input columns named like the added ones
    are replaced; all others pass through unchanged, repeated rows stay repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    judged = StructType().add("lang_pred", StringType()).add("score", DoubleType())

    # Only the texts go to Python; all other columns stay where they are.
    @F.arrow_udf(judged)
    def predicted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            names, scores = [], [np.empty(0)]
            for part in text_slices([pa.RecordBatch.from_arrays([batch], ["text"])], "text", SLICE_BYTES):
                some, sure = shared.value.predict(part.column("text").to_pylist())
                names += some
                scores.append(sure)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    added = docs.drop("lang_pred", "score").withColumn("_judged", predicted(F.col(text)))
    return added.select("*", "_judged.lang_pred", "_judged.score").drop("_judged")
