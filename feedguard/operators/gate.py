"""The validation gate of the primary (quarantine) profile.

Every feed row is judged by seven rules, each on the row's untouched values:

1. ``MISSING_ACCOUNT_ID``: account_id null or exactly empty (spaces pass);
2. ``MISSING_TIMESTAMP``: timestamp text null or empty;
3. ``DUPLICATE_TRANSACTION_ID``: an earlier-arriving row has the same transaction_id
   (compared exactly, null ids equal to each other); a first arrival never fails it,
   even when it fails other rules;
4. ``INVALID_STATUS``: status not exactly an accepted status (null fails);
5. ``INVALID_CHANNEL``: the same for channels;
6. ``NEGATIVE_DEPOSIT_AMOUNT``: type exactly ``DEPOSIT`` and amount value below zero;
7. ``INVALID_TIMESTAMP``: timestamp text present but not a valid date-time.

A row failing none is clean; the others are quarantined with every failed code, each
followed by ``;``, in rule order. Nothing is dropped: clean plus rejected is the input.

Plan shape: the rules are one projection. The duplicate rule needs, per id, the first
arrival. Ids that occur once cannot be duplicates, so a narrow aggregate (id, first
arrival, copies) keeps only repeated ids and is joined back. The aggregate combines
map-side, so a hot id costs one row per task; adaptive execution broadcasts the
repeated-id table when it is measured small and otherwise splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedguard import config
from feedguard.functions.derive import HIGH_VALUE_THRESHOLD, derived_columns
from feedguard.functions.money import percentage
from feedguard.functions.parse import amount_is_negative, amount_value, is_blank, timestamp_value

AMOUNT_VALUE = "amount_value"
TIMESTAMP_VALUE = "timestamp_value"
REASON = "reject_reason"
FAILED_RULES = "failed_rules"

RULE_FLAGS = tuple(code.lower() for code in config.RULE_CODES)


def flag_name(code: str) -> str:
    return code.lower()


def first_arrivals(feed: DataFrame, id_col: str = "transaction_id", order_col: str = "ingest_seq",
                   prior_arrivals: DataFrame | None = None) -> DataFrame:
    """Ids that occur more than once, with the arrival key of their first row.

    ``prior_arrivals`` (id and arrival-key columns) adds rows that arrived before the
    feed, e.g. earlier deliveries already loaded. Columns: ``_dup_id`` (the id, null for
    the null-id group), ``_first_arrival``.
    """
    arrivals = feed.select(id_col, order_col)
    if prior_arrivals is not None:
        arrivals = arrivals.unionByName(prior_arrivals.select(id_col, order_col))
    return (
        arrivals.groupBy(F.col(id_col).alias("_dup_id"))
        .agg(F.min(order_col).alias("_first_arrival"), F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .drop("_copies")
    )


def with_duplicate_flag(feed: DataFrame, id_col: str = "transaction_id", order_col: str = "ingest_seq",
                        flag: str = flag_name(config.DUPLICATE_TRANSACTION_ID),
                        prior_arrivals: DataFrame | None = None) -> DataFrame:
    """Add a boolean column: an earlier-arriving row has the same id (null-safe)."""
    return mark_repeats(feed, first_arrivals(feed, id_col, order_col, prior_arrivals), id_col, order_col, flag)


def mark_repeats(feed: DataFrame, firsts: DataFrame, id_col: str = "transaction_id", order_col: str = "ingest_seq",
                 flag: str = flag_name(config.DUPLICATE_TRANSACTION_ID)) -> DataFrame:
    """``with_duplicate_flag`` for a known result of ``first_arrivals``."""
    joined = feed.join(firsts, feed[id_col].eqNullSafe(firsts["_dup_id"]), "left")
    return joined.withColumn(flag, F.coalesce(F.col(order_col) > F.col("_first_arrival"), F.lit(False))).drop(
        "_dup_id", "_first_arrival"
    )


def _accepted(value: Column, accepted: Iterable[str]) -> Column:
    return F.coalesce(value.isin(list(accepted)), F.lit(False))


@dataclass(frozen=True)
class GateSettings:
    """Accepted values of the gate. Lists can instead come from a code-list table."""

    statuses: tuple[str, ...] = config.VALID_STATUSES
    channels: tuple[str, ...] = config.VALID_CHANNELS


def _with_accepted(df: DataFrame, column: str, codes: DataFrame | None, fixed: Iterable[str], flag: str) -> DataFrame:
    """Add ``flag``: the value is not an accepted one. A code list of any length is joined."""
    if codes is None:
        return df.withColumn(flag, ~_accepted(F.col(column), fixed))
    listed = codes.select(F.col("code").alias("_code")).where("_code is not null").distinct()
    return df.join(listed, F.col(column) == F.col("_code"), "left").withColumn(flag, F.col("_code").isNull()).drop("_code")


def tag(
    feed: DataFrame,
    settings: GateSettings = GateSettings(),
    *,
    status_codes: DataFrame | None = None,
    channel_codes: DataFrame | None = None,
    id_col: str = "transaction_id",
    order_col: str = "ingest_seq",
    prior_arrivals: DataFrame | None = None,
    duplicate_col: str | None = None,
) -> DataFrame:
    """Judge every feed row by the seven rules.

    Adds ``amount_value`` (DECIMAL(12,2)), ``timestamp_value`` (TIMESTAMP_NTZ), one
    boolean per rule (lower-cased code), ``reject_reason`` (never null; empty when the
    row passes) and ``failed_rules``. Input columns are kept unchanged.

    ``status_codes`` / ``channel_codes``: optional frames with a ``code`` column that
    replace the fixed accepted values (exact, case-sensitive comparison).
    ``prior_arrivals``: rows (id, arrival key) that arrived before ``feed``; a feed row
    repeating one of their ids is a duplicate.
    ``duplicate_col``: a boolean column already holding the duplicate rule (computed
    elsewhere, e.g. from streaming state); no join is made then.
    """
    dup = flag_name(config.DUPLICATE_TRANSACTION_ID)
    if duplicate_col is not None:
        df = feed if duplicate_col == dup else feed.withColumnRenamed(duplicate_col, dup)
    else:
        df = with_duplicate_flag(feed, id_col, order_col, prior_arrivals=prior_arrivals)
    df = _with_accepted(df, "status", status_codes, settings.statuses, flag_name(config.INVALID_STATUS))
    df = _with_accepted(df, "channel", channel_codes, settings.channels, flag_name(config.INVALID_CHANNEL))

    amount = amount_value("amount")
    ts = timestamp_value("transaction_timestamp")
    df = df.withColumns({AMOUNT_VALUE: amount, TIMESTAMP_VALUE: ts})
    flags = {
        flag_name(config.MISSING_ACCOUNT_ID): is_blank("account_id"),
        flag_name(config.MISSING_TIMESTAMP): is_blank("transaction_timestamp"),
        flag_name(config.NEGATIVE_DEPOSIT_AMOUNT): F.coalesce(
            (F.col("transaction_type") == "DEPOSIT") & amount_is_negative("amount"), F.lit(False)
        ),
        flag_name(config.INVALID_TIMESTAMP): ~is_blank("transaction_timestamp") & F.col(TIMESTAMP_VALUE).isNull(),
    }
    df = df.withColumns(flags)
    reason = F.concat_ws("", *[F.when(F.col(flag_name(c)), F.lit(c + ";")) for c in config.RULE_CODES])
    failed = sum((F.col(flag_name(c)).cast("int") for c in config.RULE_CODES), F.lit(0))
    return df.withColumns({REASON: reason, FAILED_RULES: failed.cast("int")})


def output_columns(extra: tuple[str, ...] = ()) -> list[str]:
    """Columns of a tagged frame that the clean table, the quarantine and the report
    need (plus ``extra``); caching only these keeps free text such as the memo out of
    memory."""
    return ["ingest_seq", *config.SOURCE_COLUMNS, AMOUNT_VALUE, TIMESTAMP_VALUE, *RULE_FLAGS, REASON,
            FAILED_RULES, *extra]


def is_clean() -> Column:
    return F.col(REASON) == ""


def clean_rows(tagged: DataFrame, threshold: int | float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The published clean table: source text as given, typed amount and timestamp, derived fields."""
    return tagged.where(is_clean()).select(*clean_columns(threshold))


def clean_columns(threshold: int | float = HIGH_VALUE_THRESHOLD) -> list[Column]:
    derived = derived_columns(ts=TIMESTAMP_VALUE, amount=AMOUNT_VALUE, threshold=threshold)
    return [
        F.col("transaction_id"),
        F.col("account_id"),
        F.col("transaction_type"),
        F.col("channel"),
        F.col(AMOUNT_VALUE).alias("amount"),
        F.col("currency"),
        F.col("status"),
        F.col(TIMESTAMP_VALUE).alias("transaction_timestamp"),
        *[expr.alias(name) for name, expr in derived.items()],
    ]


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """The quarantine: every failing row, source text as given (typed amount), with its reason."""
    return tagged.where(~is_clean()).select(*rejected_columns())


def rejected_columns() -> list[Column]:
    return [
        F.col("ingest_seq"),
        F.col("transaction_id"),
        F.col("account_id"),
        F.col("transaction_type"),
        F.col("channel"),
        F.col(AMOUNT_VALUE).alias("amount"),
        F.col("currency"),
        F.col("status"),
        F.col("transaction_timestamp"),
        F.col(REASON),
    ]


def reason_tags(tagged: DataFrame) -> DataFrame:
    """One row per feed row: arrival key, reject reason (empty when clean), number of failed rules."""
    return tagged.select("ingest_seq", REASON, FAILED_RULES)


def quality_report(tagged: DataFrame) -> DataFrame:
    """One-row report: totals, passed, failed, one count per rule and the pass rate.

    Rule counts overlap, so they may sum past ``failed_records``. One aggregate; on an
    empty feed every count is 0 and the pass rate 0.0.
    """
    counts = [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(is_clean()).alias("passed_records"),
        F.count_if(~is_clean()).alias("failed_records"),
        *[F.count_if(F.col(flag_name(c))).alias(flag_name(c)) for c in config.RULE_CODES],
    ]
    agg = tagged.agg(*counts)
    return agg.withColumn(
        "pass_rate_pct", F.coalesce(percentage(F.col("passed_records"), F.col("total_records")), F.lit(0.0))
    )


def format_quality_report(row) -> str:
    """Summary of a quality-report row for people: a sentence with the pass rate, then the
    share of rows that each rule rejects, highest first; rates to one decimal."""
    total = row["total_records"]

    def share(n: int) -> str:
        return f"{100 * n / total:.1f} %" if total else "0.0 %"

    text = f"{row['passed_records']} of {total} feed rows are clean ({share(row['passed_records'])})."
    failed = sorted(((row[flag], flag) for flag in RULE_FLAGS if row[flag]), key=lambda x: (-x[0], x[1]))
    return "\n".join([text, *(f"{share(n):>8} {flag.replace('_', ' ')} ({n})" for n, flag in failed)])


# ---- reference SQL (DuckDB) ------------------------------------------------------------
# The gate written as plain SQL over a table ``txn_feed``, used by the tests to check the
# Spark plan. ``GATED_FEED_SQL`` is a WITH-clause prefix defining ``tagged``, ``clean`` and
# ``rejected``; each report's reference SQL appends its final SELECT.

def _duck_amount() -> str:
    from feedguard.functions.parse import DUCKDB_NUMERAL_PATTERN
    from feedguard.functions.text import duckdb_unicode_trim

    t = duckdb_unicode_trim("amount")
    return (f"CASE WHEN regexp_full_match({t}, '{DUCKDB_NUMERAL_PATTERN}') "
            f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END")


def _duck_timestamp() -> str:
    from feedguard.functions.parse import DUCKDB_TIMESTAMP_PATTERN

    return (f"CASE WHEN regexp_full_match(transaction_timestamp, '{DUCKDB_TIMESTAMP_PATTERN}') "
            f"THEN TRY_CAST(replace(transaction_timestamp, 'T', ' ') AS TIMESTAMP) END")


def _duck_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CLEAN_COLUMNS_SQL = """transaction_id, account_id, transaction_type, channel, amount_value AS amount, currency, status,
    timestamp_value AS transaction_timestamp,
    CAST(timestamp_value AS DATE) AS transaction_date,
    CAST(hour(timestamp_value) AS INTEGER) AS transaction_hour,
    dayname(timestamp_value) AS day_of_week,
    isodow(timestamp_value) IN (6, 7) AS is_weekend,
    coalesce(abs(amount_value) > 10000, false) AS is_high_value"""

GATED_FEED_SQL = f"""
WITH typed AS (
  SELECT *,
    {_duck_amount()} AS amount_value,
    {_duck_timestamp()} AS timestamp_value,
    row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) AS arrival
  FROM txn_feed
), flagged AS (
  SELECT *,
    (account_id IS NULL OR account_id = '') AS missing_account_id,
    (transaction_timestamp IS NULL OR transaction_timestamp = '') AS missing_timestamp,
    arrival > 1 AS duplicate_transaction_id,
    coalesce(status NOT IN ({_duck_list(config.VALID_STATUSES)}), true) AS invalid_status,
    coalesce(channel NOT IN ({_duck_list(config.VALID_CHANNELS)}), true) AS invalid_channel,
    coalesce(transaction_type = 'DEPOSIT' AND amount_value < 0, false) AS negative_deposit_amount,
    (coalesce(transaction_timestamp, '') <> '' AND timestamp_value IS NULL) AS invalid_timestamp
  FROM typed
), tagged AS (
  SELECT *,
    concat({", ".join(f"CASE WHEN {c.lower()} THEN '{c};' ELSE '' END" for c in config.RULE_CODES)}) AS reject_reason,
    CAST({" + ".join(f"CAST({c.lower()} AS INTEGER)" for c in config.RULE_CODES)} AS INTEGER) AS failed_rules
  FROM flagged
), clean AS (
  SELECT {CLEAN_COLUMNS_SQL}, feed_file, landed_at
  FROM tagged WHERE reject_reason = ''
), rejected AS (
  SELECT ingest_seq, transaction_id, account_id, transaction_type, channel, amount_value AS amount, currency,
    status, transaction_timestamp, reject_reason
  FROM tagged WHERE reject_reason <> ''
)
"""

CLEAN_ROWS_SQL = GATED_FEED_SQL + "SELECT * EXCLUDE (feed_file, landed_at) FROM clean"
REJECTED_ROWS_SQL = GATED_FEED_SQL + "SELECT * FROM rejected"
REASON_TAGS_SQL = GATED_FEED_SQL + "SELECT ingest_seq, reject_reason, failed_rules FROM tagged"


def _duck_report_sql() -> str:
    from feedguard.functions.money import duckdb_percentage

    counts = ",\n  ".join(f"count(*) FILTER (WHERE {c.lower()}) AS {c.lower()}" for c in config.RULE_CODES)
    return GATED_FEED_SQL + f"""
SELECT total_records, passed_records, failed_records, {", ".join(c.lower() for c in config.RULE_CODES)},
  coalesce({duckdb_percentage("passed_records", "total_records")}, 0.0) AS pass_rate_pct
FROM (
  SELECT count(*) AS total_records,
  count(*) FILTER (WHERE reject_reason = '') AS passed_records,
  count(*) FILTER (WHERE reject_reason <> '') AS failed_records,
  {counts}
  FROM tagged
) t
"""


QUALITY_REPORT_SQL = _duck_report_sql()
