"""Full-refresh run of the primary profile.

Validate the landed feed, quarantine failing rows with every reason, derive the
reporting fields and publish both tables. Clean and rejected rows come from one
persisted gate result, so the two tables always describe the same run and a rerun
replaces both.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from feedguard.operators import gate
from feedguard.sources import sinks
from feedguard.sources.schemas import CLEAN_SCHEMA, REJECTED_SCHEMA

CLEAN_TABLE = "transactions_clean"
REJECTED_TABLE = "transactions_rejected"
QUARANTINE_FILE = "quarantine_csv"
REPORT_TABLE = "quality_report"


@dataclass
class EtlRun:
    out_dir: str
    report: Row
    report_text: str

    def path(self, name: str) -> str:
        return posixpath.join(self.out_dir, name)


def run_quarantine_etl(feed: DataFrame, out_dir: str, settings: gate.GateSettings = gate.GateSettings()) -> EtlRun:
    """Gate ``feed`` and publish the clean table, the rejected table, the quarantine CSV
    and the one-row quality report under ``out_dir``, each replaced in full."""
    tagged = gate.tag(feed, settings).select(*gate.output_columns()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report_df = gate.quality_report(tagged)
        sinks.write_parquet(report_df, posixpath.join(out_dir, REPORT_TABLE))
        rejected = gate.rejected_rows(tagged)
        sinks.write_parquet(rejected, posixpath.join(out_dir, REJECTED_TABLE))
        sinks.write_text_csv(rejected, posixpath.join(out_dir, QUARANTINE_FILE))
        sinks.write_parquet(gate.clean_rows(tagged), posixpath.join(out_dir, CLEAN_TABLE))
    finally:
        tagged.unpersist()
    spark = feed.sparkSession
    report = spark.read.parquet(posixpath.join(out_dir, REPORT_TABLE)).first()
    return EtlRun(out_dir, report, gate.format_quality_report(report))


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(posixpath.join(out_dir, CLEAN_TABLE))


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REJECTED_SCHEMA).parquet(posixpath.join(out_dir, REJECTED_TABLE))


def read_quarantine_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_text_csv(spark, posixpath.join(out_dir, QUARANTINE_FILE), REJECTED_SCHEMA.fieldNames())
