"""Table assertions: each returns the violating rows or counts; empty or zero means pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard import config


def assert_unique(df: DataFrame, column: str = "transaction_id") -> DataFrame:
    """Non-null values occurring in more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: model, column_name, null_rows, passed. One scan of ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    )
    return agg.select(stacked.alias("s")).select(
        F.lit(model).alias("model"), "s.column_name", "s.null_rows", (F.col("s.null_rows") == 0).alias("passed")
    )


def assert_accepted_values(df: DataFrame, accepted: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per checked column, each non-null value outside its list with its row count. Nulls pass.

    The checked columns are unpivoted in one pass, so the table is scanned once.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in accepted])
    )
    outside = F.lit(False)
    for c, values in accepted.items():
        outside = outside | ((F.col("column_name") == c) & ~F.col("value").isin(list(values)))
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull() & outside)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


STAGING_ACCEPTED = {"status": config.STAGING_STATUSES, "channel": config.STAGING_CHANNELS}


def assert_no_negative_deposits(fact: DataFrame) -> DataFrame:
    """Fact rows that are deposits (exactly ``DEPOSIT``) with a negative amount."""
    return fact.where((F.col("transaction_type") == "DEPOSIT") & (F.col("amount") < 0)).select(
        "transaction_id", "transaction_type", "amount"
    )


def _unpivot(one_row: DataFrame, named: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame of counters into (assertion, failures) rows."""
    rows = F.explode(
        F.array(*[F.struct(F.lit(n).alias("assertion"), F.col(c).cast("long").alias("failures")) for n, c in named])
    )
    return one_row.select(rows.alias("r")).select("r.assertion", "r.failures")


SUITE_ORDER = (
    "unique_stg_transactions_transaction_id",
    "not_null_stg_transactions_transaction_id",
    "accepted_values_stg_transactions_status",
    "accepted_values_stg_transactions_channel",
    "unique_fct_transactions_transaction_id",
    "not_null_fct_transactions_transaction_id",
    "not_null_fct_transactions_account_id",
    "not_null_fct_transactions_amount",
    "no_negative_deposits",
)


def assertion_suite(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """The nine mart assertions: name, failures, passed.

    Each check is a small aggregate over its model (one counter row per scan), and the
    counters are unpivoted and stacked with ``unionByName``; no join is needed.
    """
    stg_dup = assert_unique(staging).agg(F.count(F.lit(1)).alias("n"))
    fct_dup = assert_unique(fact).agg(F.count(F.lit(1)).alias("n"))
    accepted = assert_accepted_values(staging, STAGING_ACCEPTED).agg(
        F.count_if(F.col("column_name") == "status").alias("status"),
        F.count_if(F.col("column_name") == "channel").alias("channel"),
    )
    stg_counts = staging.agg(F.count_if(F.col("transaction_id").isNull()).alias("null_id"))
    fct_counts = fact.agg(
        F.count_if(F.col("transaction_id").isNull()).alias("null_id"),
        F.count_if(F.col("account_id").isNull()).alias("null_account"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if((F.col("transaction_type") == "DEPOSIT") & (F.col("amount") < 0)).alias("neg_dep"),
    )
    parts = [
        _unpivot(stg_dup, [(SUITE_ORDER[0], "n")]),
        _unpivot(stg_counts, [(SUITE_ORDER[1], "null_id")]),
        _unpivot(accepted, [(SUITE_ORDER[2], "status"), (SUITE_ORDER[3], "channel")]),
        _unpivot(fct_dup, [(SUITE_ORDER[4], "n")]),
        _unpivot(
            fct_counts,
            [(SUITE_ORDER[5], "null_id"), (SUITE_ORDER[6], "null_account"), (SUITE_ORDER[7], "null_amount"),
             (SUITE_ORDER[8], "neg_dep")],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def failed_assertions(suite: DataFrame) -> list[str]:
    """Names of failing assertions (the suite is nine rows, so collecting it is bounded)."""
    return [r["assertion"] for r in suite.where(~F.col("passed")).select("assertion").collect()]


class AssertionFailure(RuntimeError):
    """Raised when a build's assertion suite has failures."""


# ---- reference SQL (DuckDB), over the mart relations of ``profiles.PROFILES_SQL`` ---------

def _assertion_sql():
    from feedguard.operators.profiles import PROFILES_SQL as P

    def lst(values):
        return ", ".join(f"'{v}'" for v in values)

    accepted = f"""
  SELECT 'status' AS column_name, status AS value, count(*) AS occurrences FROM staging
  WHERE status IS NOT NULL AND status NOT IN ({lst(STAGING_ACCEPTED["status"])}) GROUP BY ALL
  UNION ALL
  SELECT 'channel', channel, count(*) FROM staging
  WHERE channel IS NOT NULL AND channel NOT IN ({lst(STAGING_ACCEPTED["channel"])}) GROUP BY ALL"""
    neg = "SELECT transaction_id, transaction_type, amount FROM fact WHERE transaction_type = 'DEPOSIT' AND amount < 0"

    def dups(rel):
        return (f"(SELECT count(*) FROM (SELECT transaction_id FROM {rel} WHERE transaction_id IS NOT NULL "
                f"GROUP BY transaction_id HAVING count(*) > 1))")

    suite = P + f""", acc AS ({accepted}
), s(assertion, failures) AS (
  SELECT 'unique_stg_transactions_transaction_id', {dups("staging")}
  UNION ALL SELECT 'not_null_stg_transactions_transaction_id', (SELECT count(*) FROM staging WHERE transaction_id IS NULL)
  UNION ALL SELECT 'accepted_values_stg_transactions_status', (SELECT count(*) FROM acc WHERE column_name = 'status')
  UNION ALL SELECT 'accepted_values_stg_transactions_channel', (SELECT count(*) FROM acc WHERE column_name = 'channel')
  UNION ALL SELECT 'unique_fct_transactions_transaction_id', {dups("fact")}
  UNION ALL SELECT 'not_null_fct_transactions_transaction_id', (SELECT count(*) FROM fact WHERE transaction_id IS NULL)
  UNION ALL SELECT 'not_null_fct_transactions_account_id', (SELECT count(*) FROM fact WHERE account_id IS NULL)
  UNION ALL SELECT 'not_null_fct_transactions_amount', (SELECT count(*) FROM fact WHERE amount IS NULL)
  UNION ALL SELECT 'no_negative_deposits', (SELECT count(*) FROM ({neg}))
)
SELECT assertion, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM s"""
    not_null = P + """, n(model, column_name, null_rows) AS (
  SELECT 'stg_transactions', 'transaction_id', (SELECT count(*) FROM staging WHERE transaction_id IS NULL)
  UNION ALL SELECT 'fct_transactions', 'transaction_id', (SELECT count(*) FROM fact WHERE transaction_id IS NULL)
  UNION ALL SELECT 'fct_transactions', 'account_id', (SELECT count(*) FROM fact WHERE account_id IS NULL)
  UNION ALL SELECT 'fct_transactions', 'amount', (SELECT count(*) FROM fact WHERE amount IS NULL)
)
SELECT model, column_name, CAST(null_rows AS BIGINT) AS null_rows, null_rows = 0 AS passed FROM n"""
    return {
        "assertion_suite": suite,
        "assert_not_null": not_null,
        "assert_accepted_values": P + accepted,
        "assert_no_negative_deposits": P + neg,
        "assert_unique_ids": """
SELECT transaction_id, count(*) AS occurrences FROM txn_feed WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1""",
    }


_ASSERT_SQL = _assertion_sql()
ASSERTION_SUITE_SQL = _ASSERT_SQL["assertion_suite"]
ASSERT_NOT_NULL_SQL = _ASSERT_SQL["assert_not_null"]
ASSERT_ACCEPTED_VALUES_SQL = _ASSERT_SQL["assert_accepted_values"]
ASSERT_NO_NEGATIVE_DEPOSITS_SQL = _ASSERT_SQL["assert_no_negative_deposits"]
ASSERT_UNIQUE_IDS_SQL = _ASSERT_SQL["assert_unique_ids"]
