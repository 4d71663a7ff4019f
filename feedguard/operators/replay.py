"""Recover quarantined rows that fail only by spelling or by a bad earlier copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard import config
from feedguard.functions.parse import timestamp_value
from feedguard.functions.text import duckdb_unicode_trim, normalize_category
from feedguard.operators import gate
from feedguard.sources.schemas import CLEAN_SCHEMA

# Rules that a repair can lift; any other failed rule keeps a row in quarantine.
REPAIRABLE = (config.DUPLICATE_TRANSACTION_ID, config.INVALID_STATUS, config.INVALID_CHANNEL)


def recoverable_rows(rejected: DataFrame, clean: DataFrame, settings: gate.GateSettings = gate.GateSettings()) -> DataFrame:
    """Quarantined rows to add to the clean table, with their ``ingest_seq``.

    Channel and status are trimmed and upper-cased; nothing else is repaired. A row then has
    to pass every rule but the duplicate one. Ids that the clean table holds are left out, and
    of several rows with one id the earliest is taken (null ids equal each other).
    """
    others = F.regexp_replace("reject_reason", "|".join(f"{code};" for code in REPAIRABLE), "")
    repaired = rejected.withColumns({"channel": normalize_category("channel"), "status": normalize_category("status")}).where(
        (others == "") & F.col("status").isin(*settings.statuses) & F.col("channel").isin(*settings.channels))
    typed = repaired.withColumn(gate.AMOUNT_VALUE, F.col("amount")).withColumn(gate.TIMESTAMP_VALUE, timestamp_value("transaction_timestamp"))
    rows = typed.select("ingest_seq", *gate.clean_columns())
    earliest = rows.groupBy(F.col("transaction_id").alias("_id")).agg(F.min_by(F.struct(*rows.columns), "ingest_seq").alias("row"))
    held = clean.select(F.col("transaction_id").alias("_held"))
    return earliest.join(held, F.col("_id").eqNullSafe(F.col("_held")), "left_anti").select("row.*")


def _recovered_sql() -> str:
    def repaired(column: str) -> str:
        return f"upper({duckdb_unicode_trim(column)}) AS {column}"

    def listed(values) -> str:
        return ", ".join(f"'{v}'" for v in values)

    return gate.GATED_FEED_SQL + f""", repaired AS (
  SELECT * REPLACE ({repaired("channel")}, {repaired("status")}) FROM tagged WHERE reject_reason <> ''
), passing AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) AS place FROM repaired
  WHERE NOT (missing_account_id OR missing_timestamp OR negative_deposit_amount OR invalid_timestamp)
    AND status IN ({listed(config.VALID_STATUSES)}) AND channel IN ({listed(config.VALID_CHANNELS)})
)
SELECT {gate.CLEAN_COLUMNS_SQL} FROM passing
WHERE place = 1 AND NOT EXISTS (SELECT 1 FROM clean WHERE clean.transaction_id IS NOT DISTINCT FROM passing.transaction_id)"""


RECOVERED_ROWS_SQL = _recovered_sql()
RECOVERED_COLUMNS = CLEAN_SCHEMA.fieldNames()
