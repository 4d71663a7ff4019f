"""Runs of the mart and lean profiles that publish their tables."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedguard.operators import assertions, profiles, ranking, reports
from feedguard.sources import sinks
from feedguard.sources.schemas import CLEAN_SCHEMA, TYPED_SCHEMA


@dataclass
class MartBuild:
    out_dir: str
    failed: list[str]


def build_mart(spark: SparkSession, feed: DataFrame, out_dir: str, *, fail_on_assertion: bool = True,
               fact_table: str | None = None) -> MartBuild:
    """Load the raw feed as a named table, publish staging as a view and the fact as a
    table, then run the nine assertions. Their results and whether the build failed on any
    are stored with it; the fact stays published. With ``fail_on_assertion`` a failing assertion raises ``AssertionFailure``.
    ``fact_table`` also registers the fact under that name in the session catalog."""
    feed.createOrReplaceTempView("raw_transactions")
    staging = profiles.mart_staging(spark.table("raw_transactions"))
    staging.createOrReplaceTempView("stg_transactions")
    # The view is read by the fact and by four assertions; keep it for the build.
    cached = spark.table("stg_transactions").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact_path = posixpath.join(out_dir, "fct_transactions")
        sinks.write_parquet(profiles.mart_fact(cached), fact_path)
        fact = spark.read.schema(CLEAN_SCHEMA).parquet(fact_path)
        if fact_table:
            sinks.register_table(spark, fact_table, fact_path)
        suite_path = posixpath.join(out_dir, "assertion_results")
        sinks.write_parquet(assertions.assertion_suite(cached, fact), suite_path)
    finally:
        cached.unpersist()
    results = spark.read.parquet(suite_path)
    status = results.agg(F.count_if(~F.col("passed")).alias("failed_assertions")).withColumn("failed", F.col("failed_assertions") > 0)
    sinks.write_parquet(status, posixpath.join(out_dir, "build_status"))
    failed = assertions.failed_assertions(results)
    if failed and fail_on_assertion:
        raise assertions.AssertionFailure(f"failing assertions: {', '.join(failed)}")
    return MartBuild(out_dir, failed)


def read_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(posixpath.join(out_dir, "fct_transactions"))


def read_assertions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("assertion string, failures long, passed boolean").parquet(posixpath.join(out_dir, "assertion_results"))


@dataclass
class LeanRun:
    out_dir: str
    funnel: dict


def run_lean(spark: SparkSession, feed: DataFrame, out_dir: str) -> LeanRun:
    """Dedup, filter, count the stages, publish clean rows and the channel summary as
    Parquet (overwriting), and so the top accounts with ties. The clean rows are
    written once and every report reads the written table, not the lineage."""
    clean_path = posixpath.join(out_dir, "clean_transactions")
    # One dedup serves both the clean rows and the stage counts.
    flagged = profiles.lean_flagged(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_parquet(profiles.lean_clean_from_flagged(flagged), clean_path)
        funnel = profiles.stage_counts(flagged).first().asDict()
    finally:
        flagged.unpersist()
    clean = spark.read.schema(TYPED_SCHEMA).parquet(clean_path)
    sinks.write_parquet(reports.channel_summary(clean), posixpath.join(out_dir, "channel_summary"))
    sinks.write_parquet(ranking.top_accounts_with_ties(reports.account_totals(clean)), posixpath.join(out_dir, "top_accounts"))
    return LeanRun(out_dir, funnel)


def read_lean_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(TYPED_SCHEMA).parquet(posixpath.join(out_dir, "clean_transactions"))
