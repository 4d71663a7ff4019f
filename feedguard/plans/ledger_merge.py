"""Upsert a run's clean transactions into the ledger table.

The ledger is a folder of committed versions (``version=000001``, ...). A merge reads
the newest committed version, writes the merged result as the next version and the
commit marker makes it current. Readers never see a half-written ledger, a failed
merge leaves the previous version current, and rerunning a merge with the same inputs
produces a version with the same rows. Older versions are kept for audit; pruning them
is left to the table's owner.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from feedguard.operators import gate
from feedguard.operators.ledger import merge_clean_into_ledger
from feedguard.sources import sinks
from feedguard.sources.schemas import CLEAN_SCHEMA, select_schema

VERSION_PREFIX = "version="


def _version_path(root: str, n: int) -> str:
    return posixpath.join(root, f"{VERSION_PREFIX}{n:06d}")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed ledger version under {root}")
    return spark.read.schema(CLEAN_SCHEMA).parquet(_version_path(root, versions[-1]))


def initialise(spark: SparkSession, root: str, snapshot: DataFrame) -> None:
    """Publish a starting snapshot as the first version, unless the ledger exists."""
    if not committed_versions(spark, root):
        sinks.write_parquet(select_schema(snapshot, CLEAN_SCHEMA), _version_path(root, 1))


def merge(spark: SparkSession, root: str, clean: DataFrame) -> int:
    """Merge clean rows into the current version; returns the new version number."""
    versions = committed_versions(spark, root)
    current = read_current(spark, root)
    merged = merge_clean_into_ledger(current, select_schema(clean, CLEAN_SCHEMA))
    nxt = versions[-1] + 1
    sinks.write_parquet(merged, _version_path(root, nxt))
    return nxt


def run_incremental_merge(spark: SparkSession, feed: DataFrame, ledger_snapshot: DataFrame, work_dir: str) -> int:
    """Gate the feed, keep its rejected rows, and upsert its clean rows into the ledger."""
    root = posixpath.join(work_dir, "ledger")
    initialise(spark, root, ledger_snapshot)
    tagged = gate.tag(feed).select(*gate.output_columns()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_parquet(gate.rejected_rows(tagged), posixpath.join(work_dir, "transactions_rejected"))
        return merge(spark, root, gate.clean_rows(tagged))
    finally:
        tagged.unpersist()
