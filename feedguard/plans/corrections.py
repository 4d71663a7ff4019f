"""Runs that correct or add to published tables: recovered quarantine rows, euro amounts, the
ungated transform and the repaired ledger. Each writes new folders below ``out_dir``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedguard.functions.derive import transform_transactions
from feedguard.functions.parse import amount_unparseable, timestamp_unparseable
from feedguard.operators.currency import in_eur
from feedguard.operators.ledger import incomplete_rows, repaired_rows
from feedguard.operators.replay import RECOVERED_COLUMNS, recoverable_rows
from feedguard.plans.quarantine import CLEAN_TABLE, REJECTED_TABLE, read_clean, read_rejected
from feedguard.sources import sinks
from feedguard.sources.schemas import CLEAN_SCHEMA


def _written(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = posixpath.join(out_dir, name)
    sinks.write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replay_quarantine(spark: SparkSession, run_dir: str, out_dir: str) -> DataFrame:
    """Recover rows from the quarantine of the run in ``run_dir``.

    Writes the clean table with the recovered rows and the rejected table without them below
    ``out_dir``, which must be another folder. Together they still hold every feed row, and a
    replay of ``out_dir`` recovers nothing more. Returns the recovered rows.
    """
    clean, rejected = read_clean(spark, run_dir), read_rejected(spark, run_dir)
    recovered = _written(recoverable_rows(rejected, clean), out_dir, "recovered")
    rows = recovered.select(*RECOVERED_COLUMNS)
    _written(clean.unionByName(rows), out_dir, CLEAN_TABLE)
    _written(rejected.join(recovered.select("ingest_seq"), "ingest_seq", "left_anti"), out_dir, REJECTED_TABLE)
    return rows


def publish_in_eur(clean: DataFrame, rates: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean rows in euros, daily and account totals, and the rows without a rate."""
    converted = _written(in_eur(clean, rates), out_dir, "transactions_eur")
    total = F.sum("eur_amount").cast("decimal(28,2)").alias("total_eur")
    for key, name in (("transaction_date", "daily_totals_eur"), ("account_id", "account_totals_eur")):
        _written(converted.groupBy(key).agg(F.count("eur_amount").alias("converted_rows"), total), out_dir, name)
    _written(converted.where("eur_rate is null"), out_dir, "without_rate")
    return converted


def run_strict_transform(feed: DataFrame, out_dir: str) -> DataFrame:
    """Set rows with untypable amounts or timestamps aside, and transform all others."""
    untypable = amount_unparseable("amount") | timestamp_unparseable("transaction_timestamp")
    _written(feed.where(untypable), out_dir, "untypable")
    typed = transform_transactions(feed.where(~untypable))
    return _written(typed.select("ingest_seq", *CLEAN_SCHEMA.fieldNames()), out_dir, "transformed")


def repair_ledger(ledger: DataFrame, out_dir: str) -> DataFrame:
    """Write the repaired ledger and, apart from it, the rows that lack a required value, each
    with its reason. ``out_dir`` must not hold the ledger that is read."""
    _written(incomplete_rows(ledger), out_dir, "ledger_rejected")
    return _written(repaired_rows(ledger), out_dir, "ledger")
