"""Ledger maintenance: change sets, upserts and checks of the loaded ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard.config import CLEAN_COLUMNS
from feedguard.functions.derive import derived_columns

COMPARED_COLUMNS = tuple(sorted(c for c in CLEAN_COLUMNS if c != "transaction_id"))


def ledger_changes(clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per clean feed row: insert, unchanged or update against the ledger, and the changed columns.

    Ids match exactly; a null id matches nothing. Columns compare null-safe. One left
    join on the id; both sides are shuffled by id (or the ledger broadcast when small).
    """
    old = ledger.select(*[F.col(c).alias("_old_" + c) for c in CLEAN_COLUMNS])
    j = clean.join(old, clean["transaction_id"] == old["_old_transaction_id"], "left")
    matched = F.col("_old_transaction_id").isNotNull()
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_old_" + c)), F.lit(c)) for c in COMPARED_COLUMNS])
    )
    change_type = F.when(~matched, "insert").when(F.size(diffs) == 0, "unchanged").otherwise("update")
    return j.select(
        "transaction_id",
        change_type.alias("change_type"),
        F.when(matched, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def merge_clean_into_ledger(ledger: DataFrame, clean: DataFrame) -> DataFrame:
    """Upsert by transaction id: every clean row, plus ledger rows whose id no clean row has.

    Ids compare null-safe, so no id appears twice. A left anti join removes the replaced
    ledger rows; the result is the union. Running it again with the same clean rows
    gives the same table.
    """
    cols = list(CLEAN_COLUMNS)
    kept = ledger.join(
        clean.select(F.col("transaction_id").alias("_new_id")),
        ledger["transaction_id"].eqNullSafe(F.col("_new_id")),
        "left_anti",
    )
    return kept.select(*cols).unionByName(clean.select(*cols))


def derived_field_check(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose stored derived columns differ from values recomputed from the row.

    A null stored value counts as different; the mismatched names are in ascending order.
    """
    recomputed = derived_columns()
    names = sorted(recomputed)
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(n).eqNullSafe(recomputed[n]), F.lit(n)) for n in names])
    )
    return (
        ledger.select("transaction_id", diffs.alias("mismatched_columns"))
        .where(F.size("mismatched_columns") > 0)
    )


NOT_NULL_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "channel",
    "amount",
    "currency",
    "status",
    "transaction_timestamp",
)


def clean_schema_check(ledger: DataFrame) -> DataFrame:
    """Declared constraints of the clean table checked on a loaded table.

    Primary key: null ids plus rows beyond the first of each repeated id. Not null: one
    row per declared column. Two aggregates: one grouped by id for the key, one for the
    null counts.
    """
    pk = (
        ledger.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("transaction_id").isNull(), F.col("n")).otherwise(F.col("n") - 1)), F.lit(0)
            ).cast("long").alias("violations")
        )
        .select(F.lit("primary_key").alias("constraint_kind"), F.lit("transaction_id").alias("column_name"),
                "violations")
    )
    nulls = ledger.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_COLUMNS])
    stacked = nulls.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations"))
                      for c in NOT_NULL_COLUMNS])
        ).alias("s")
    ).select(F.lit("not_null").alias("constraint_kind"), "s.column_name", "s.violations")
    return pk.unionByName(stacked).withColumn("passed", F.col("violations") == 0)


def incomplete_rows(ledger: DataFrame) -> DataFrame:
    """Rows that lack a value the declared schema requires, each with ``reject_reason``: a code
    followed by ``;`` for every missing column. Only null counts as missing."""
    reason = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit(f"MISSING_{c.upper()};")) for c in NOT_NULL_COLUMNS])
    return ledger.withColumn("reject_reason", reason).where("reject_reason != ''")


def repaired_rows(ledger: DataFrame) -> DataFrame:
    """All other rows, with the derived columns computed anew from timestamp and amount."""
    complete = ledger.where(" and ".join(f"{c} is not null" for c in NOT_NULL_COLUMNS))
    return complete.withColumns(derived_columns()).select(*CLEAN_COLUMNS)


def ledger_status_transitions(clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Status changes a merge applies: per (ledger status, feed status), the transactions
    whose clean feed row replaces a ledger row with a different status (null-safe).

    Only the id and status of each side are joined, so the shuffle stays narrow.
    """
    old = ledger.select(F.col("transaction_id").alias("_old_id"), F.col("status").alias("from_status"))
    new = clean.select("transaction_id", F.col("status").alias("to_status"))
    j = new.join(old, new["transaction_id"] == old["_old_id"], "inner")
    return (
        j.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy(F.desc("transactions"))
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------------

def _ledger_sql():
    from feedguard.operators.gate import GATED_FEED_SQL as G

    def changed(prefix_new: str, prefix_old: str) -> str:
        parts = ", ".join(
            f"CASE WHEN {prefix_new}.{c} IS NOT DISTINCT FROM {prefix_old}.{c} THEN NULL ELSE '{c}' END"
            for c in COMPARED_COLUMNS
        )
        return f"list_filter([{parts}], lambda x: x IS NOT NULL)"

    derived = {
        "day_of_week": "dayname(transaction_timestamp)",
        "is_high_value": "coalesce(abs(amount) > 10000, false)",
        "is_weekend": "isodow(transaction_timestamp) IN (6, 7)",
        "transaction_date": "CAST(transaction_timestamp AS DATE)",
        "transaction_hour": "CAST(hour(transaction_timestamp) AS INTEGER)",
    }
    mism = ", ".join(f"CASE WHEN {c} IS NOT DISTINCT FROM {e} THEN NULL ELSE '{c}' END" for c, e in sorted(derived.items()))
    nn = "\n  UNION ALL ".join(
        f"SELECT 'not_null', '{c}', (SELECT count(*) FROM txn_ledger WHERE {c} IS NULL)" for c in NOT_NULL_COLUMNS
    )
    return {
        "ledger_changes": G + f"""
SELECT c.transaction_id,
  CASE WHEN l.transaction_id IS NULL THEN 'insert'
       WHEN len({changed("c", "l")}) = 0 THEN 'unchanged' ELSE 'update' END AS change_type,
  CASE WHEN l.transaction_id IS NULL THEN []::VARCHAR[] ELSE {changed("c", "l")} END AS changed_columns
FROM clean c LEFT JOIN txn_ledger l ON c.transaction_id = l.transaction_id""",
        "derived_field_check": f"""
SELECT transaction_id, m AS mismatched_columns FROM (
  SELECT transaction_id, list_filter([{mism}], lambda x: x IS NOT NULL) AS m FROM txn_ledger) WHERE len(m) > 0""",
        "clean_schema_check": f"""
WITH k(constraint_kind, column_name, violations) AS (
  SELECT 'primary_key', 'transaction_id',
    (SELECT count(*) FILTER (WHERE transaction_id IS NULL)
            + count(transaction_id) - count(DISTINCT transaction_id) FROM txn_ledger)
  UNION ALL {nn}
)
SELECT constraint_kind, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM k""",
        "incremental_feed_merge": G + f"""
SELECT * EXCLUDE (feed_file, landed_at) FROM clean
UNION ALL
SELECT {", ".join(CLEAN_COLUMNS)} FROM txn_ledger l
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.transaction_id IS NOT DISTINCT FROM l.transaction_id)""",
    }


_LEDGER_SQL = _ledger_sql()
LEDGER_REPAIR_SQL = f"""
SELECT {", ".join(NOT_NULL_COLUMNS)}, CAST(transaction_timestamp AS DATE) AS transaction_date, CAST(hour(transaction_timestamp) AS INTEGER) AS transaction_hour,
  dayname(transaction_timestamp) AS day_of_week, isodow(transaction_timestamp) IN (6, 7) AS is_weekend, abs(amount) > 10000 AS is_high_value
FROM txn_ledger WHERE {" AND ".join(f"{c} IS NOT NULL" for c in NOT_NULL_COLUMNS)}"""
LEDGER_CHANGES_SQL = _LEDGER_SQL["ledger_changes"]
DERIVED_FIELD_CHECK_SQL = _LEDGER_SQL["derived_field_check"]
CLEAN_SCHEMA_CHECK_SQL = _LEDGER_SQL["clean_schema_check"]
MERGED_LEDGER_SQL = _LEDGER_SQL["incremental_feed_merge"]


def _transitions_sql() -> str:
    from feedguard.operators.gate import GATED_FEED_SQL

    return GATED_FEED_SQL + """
SELECT l.status AS from_status, c.status AS to_status, count(*) AS transactions
FROM clean c JOIN txn_ledger l ON c.transaction_id = l.transaction_id
WHERE l.status IS DISTINCT FROM c.status
GROUP BY ALL"""


LEDGER_STATUS_TRANSITIONS_SQL = _transitions_sql()


def _merged_kpis_sql() -> str:
    from feedguard.functions.money import duckdb_mean_to_cents

    merged = MERGED_LEDGER_SQL.split("\nSELECT * EXCLUDE (feed_file, landed_at) FROM clean", 1)
    return merged[0] + """, merged AS (
SELECT * EXCLUDE (feed_file, landed_at) FROM clean
UNION ALL
SELECT """ + ", ".join(CLEAN_COLUMNS) + """ FROM txn_ledger l
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.transaction_id IS NOT DISTINCT FROM l.transaction_id)
)
SELECT transaction_date, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_value,
  """ + duckdb_mean_to_cents("sum(amount)", "count(amount)") + """ AS avg_transaction_value
FROM merged GROUP BY transaction_date"""


MERGED_LEDGER_DAILY_KPIS_SQL = _merged_kpis_sql()
