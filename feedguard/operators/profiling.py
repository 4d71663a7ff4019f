"""Profiles of raw feed values: parse failures and category drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard import config
from feedguard.functions.parse import amount_unparseable, timestamp_unparseable
from feedguard.functions.text import normalize_category


def amount_parse_audit(feed: DataFrame) -> DataFrame:
    """Rows whose amount text is present but not a numeral (lenient parsing makes it null)."""
    return feed.where(amount_unparseable("amount")).select(
        "ingest_seq", "feed_file", "transaction_id", F.col("amount").alias("amount_text")
    )


def strict_cast_failures(feed: DataFrame) -> DataFrame:
    """Per row and column, present text on which a strict amount or timestamp cast would fail."""
    pairs = F.array(
        F.when(amount_unparseable("amount"), F.struct(F.lit("amount").alias("column_name"),
                                                      F.col("amount").alias("raw_value"))),
        F.when(
            timestamp_unparseable("transaction_timestamp"),
            F.struct(F.lit("transaction_timestamp").alias("column_name"),
                     F.col("transaction_timestamp").alias("raw_value")),
        ),
    )
    return (
        feed.select("ingest_seq", F.explode(F.array_compact(pairs)).alias("f"))
        .select("ingest_seq", "f.column_name", "f.raw_value")
    )


def category_normalization_profile(
    feed: DataFrame,
    accepted: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Raw channel and status values against their normalised forms, with row counts.

    Both columns are unpivoted in one scan and counted in one grouped aggregate.
    """
    accepted = accepted or {"channel": config.VALID_CHANNELS, "status": config.VALID_STATUSES}
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in accepted])
    )
    counted = (
        feed.select(pairs.alias("p"))
        .groupBy("p.column_name", "p.raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    normalized = normalize_category("raw_value")

    def valid(value):
        out = F.lit(False)
        for c, values in accepted.items():
            out = out | ((F.col("column_name") == c) & F.coalesce(value.isin(list(values)), F.lit(False)))
        return out

    return counted.select(
        "column_name",
        "raw_value",
        normalized.alias("normalized_value"),
        valid(F.col("raw_value")).alias("raw_valid"),
        valid(normalized).alias("normalized_valid"),
        "rows",
    ).orderBy("column_name", F.desc("rows"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------

def _profiling_sql():
    from feedguard.functions.text import duckdb_unicode_trim as tr
    from feedguard.operators.gate import _duck_amount, _duck_timestamp

    def lst(values):
        return ", ".join(f"'{v}'" for v in values)

    amount_bad = f"(coalesce(amount, '') <> '' AND ({_duck_amount()}) IS NULL)"
    ts_bad = f"(coalesce(transaction_timestamp, '') <> '' AND ({_duck_timestamp()}) IS NULL)"
    prof = f"""
WITH v AS (
  SELECT 'channel' AS column_name, channel AS raw_value FROM txn_feed
  UNION ALL SELECT 'status', status FROM txn_feed
), c AS (SELECT column_name, raw_value, count(*) AS rows FROM v GROUP BY ALL)
SELECT column_name, raw_value, upper({tr("raw_value")}) AS normalized_value,
  coalesce(CASE column_name WHEN 'channel' THEN raw_value IN ({lst(config.VALID_CHANNELS)})
                            ELSE raw_value IN ({lst(config.VALID_STATUSES)}) END, false) AS raw_valid,
  coalesce(CASE column_name WHEN 'channel' THEN upper({tr("raw_value")}) IN ({lst(config.VALID_CHANNELS)})
                            ELSE upper({tr("raw_value")}) IN ({lst(config.VALID_STATUSES)}) END, false)
    AS normalized_valid,
  rows
FROM c"""
    return {
        "amount_parse_audit": f"""
SELECT ingest_seq, feed_file, transaction_id, amount AS amount_text FROM txn_feed WHERE {amount_bad}""",
        "strict_cast_failures": f"""
SELECT ingest_seq, 'amount' AS column_name, amount AS raw_value FROM txn_feed WHERE {amount_bad}
UNION ALL
SELECT ingest_seq, 'transaction_timestamp', transaction_timestamp FROM txn_feed WHERE {ts_bad}""",
        "category_normalization_profile": prof,
    }


_PROFILING_SQL = _profiling_sql()
AMOUNT_PARSE_AUDIT_SQL = _PROFILING_SQL["amount_parse_audit"]
STRICT_CAST_FAILURES_SQL = _PROFILING_SQL["strict_cast_failures"]
CATEGORY_NORMALIZATION_PROFILE_SQL = _PROFILING_SQL["category_normalization_profile"]


# Account ids as the sender issues them: 'ACC' followed by nine digits.
ACCOUNT_ID_PATTERN = r"^ACC[0-9]{9}\z"


def account_id_format_audit(feed: DataFrame) -> DataFrame:
    """Feed rows whose account id is not 'ACC' plus nine digits, by kind of defect.

    The gate only rejects null or empty accounts, so ids of spaces, padded or malformed
    ids reach the clean table; this lists every such row with its defect kind:
    ``blank`` (only white space), ``padded`` (valid once trimmed), ``malformed``.
    """
    from feedguard.functions.text import unicode_trim

    acc = F.col("account_id")
    trimmed = unicode_trim(acc)
    kind = (
        F.when(trimmed == "", "blank")
        .when(trimmed.rlike(ACCOUNT_ID_PATTERN), "padded")
        .otherwise("malformed")
    )
    return feed.where(acc.isNotNull() & (acc != "") & ~acc.rlike(ACCOUNT_ID_PATTERN)).select(
        "ingest_seq", "feed_file", "transaction_id", F.col("account_id"), kind.alias("defect")
    )


def _account_audit_sql() -> str:
    from feedguard.functions.text import duckdb_unicode_trim as tr

    t = tr("account_id")
    return f"""
SELECT ingest_seq, feed_file, transaction_id, account_id,
  CASE WHEN {t} = '' THEN 'blank' WHEN regexp_full_match({t}, 'ACC[0-9]{{9}}') THEN 'padded' ELSE 'malformed' END
    AS defect
FROM txn_feed
WHERE account_id IS NOT NULL AND account_id <> '' AND NOT regexp_full_match(account_id, 'ACC[0-9]{{9}}')"""


ACCOUNT_ID_FORMAT_AUDIT_SQL = _account_audit_sql()
