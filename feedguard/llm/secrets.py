"""Secret scans that read every distinct text once per version of the rules.

Texts are addressed by their digest. A ledger stores what each version of the rules found
in each text, so a scan reads only texts that this version hasn't seen, whatever table or
path they come from, and its findings are joined back to all rows that hold the text.
Everything runs as SQL functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedguard.llm.ledger import append, seen


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count, from left to right without overlap, if the text of
    ``group`` (0: the whole match) has at least ``least`` characters. ``hint`` is a cheaper
    pattern that occurs in every text with a match."""

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


# Assigned passwords and keys, access key ids, and long hexadecimal strings.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "[:=]"),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20, "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24, "[0-9a-f]{24}"),
)

LEDGER_SCHEMA = "content string, rules string, spans array<struct<start:int,place:int,end:int,kind:string>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """The spans of a rule's findings in code points, end exclusive. SQL has no function for
    the places of matches; they follow from the lengths of the matches and the text between."""
    pattern = F.lit(rule.pattern)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else lengths
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.arrays_zip(between.alias("gap"), lengths.alias("size"), tested.alias("tested"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(m["tested"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(rule.hint), spans).otherwise(none)


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add ``spans``, the findings in every whole text, ordered by start and then by rule.

    ``ledger`` is the path of a Parquet folder, created at the first use, that keeps findings
    for later scans. A null text counts as empty and has none. Repeated rows stay repeated.
    Input columns named ``spans`` or ``content`` are replaced or dropped.
    """
    spark, version = docs.sparkSession, rules_version(rules)
    keyed = docs.drop("spans").withColumn("content", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    known = seen(spark, ledger, LEDGER_SCHEMA).where(F.col("rules") == version)
    new = keyed.select("content", F.coalesce(F.col(text), F.lit("")).alias("text")).join(known, "content", "left_anti").dropDuplicates(["content"])
    spans = F.array_sort(F.concat(*[rule_spans(F.col("text"), r, i) for i, r in enumerate(rules)]))
    append(new.select("content", F.lit(version).alias("rules"), spans.alias("spans")), ledger)
    found = seen(spark, ledger, LEDGER_SCHEMA).where(F.col("rules") == version).groupBy("content").agg(F.any_value("spans").alias("spans"))
    return keyed.join(found, "content").drop("content")


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each stretch covered by spans replaced by ``mask``."""
    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = F.when(s["start"] >= state["at"], F.concat(state["out"], before, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), new.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
