"""Readers of the input tables.

Every reader takes the folder that holds the tables and names no fixed location.
Parquet scans are declared with column names only, so Catalyst prunes columns and
pushes filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedguard.config import SOURCE_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed feed: one row per delivered line, every source value kept as text."""
    return read_table(spark, base_dir, "txn_feed")


def read_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_ledger")


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_manifest")


def read_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fx_rates")


def read_code_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "code_lists")


# Field texts that senders' tools write for a missing value.
NULL_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
)


def read_feed_csv(spark: SparkSession, path: str, null_markers: tuple[str, ...] | None = None) -> DataFrame:
    """Read headed CSV deliveries as a feed, every source column as text.

    Columns are taken by their header names, in any order; deliveries read together must
    have equal headers, else the read fails. A missing source column raises; ``memo`` may be
    absent. White space, quotes and line breaks inside values are kept. An unquoted empty
    field is null; with ``null_markers`` every empty field and every field that is exactly
    one of them is.

    Adds ``feed_file`` (the file name), ``landed_at`` (its modification time) and
    ``ingest_seq``, which follows the file paths and then the lines.
    """
    named = spark.read.options(
        header=True, enforceSchema=False, escape='"', multiLine=True,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    missing = [c for c in SOURCE_COLUMNS if c not in named.columns]
    if missing:
        raise ValueError(f"the CSV header lacks {', '.join(missing)}")

    def value(name: str) -> Column:
        if name not in named.columns:
            return F.lit(None).cast("string").alias(name)
        if null_markers is None:
            return F.col(name)
        return F.when(~F.col(name).isin("", *null_markers), F.col(name)).alias(name)

    # A file with line breaks inside values is read by one task, so the row's number in the
    # task (the lower 33 bits of its id) follows the lines. Files are numbered by path: the
    # list of files is short, and their content isn't read for it.
    lines = named.select(
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        *[value(c) for c in (*SOURCE_COLUMNS, "memo")])
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("_path"))
    numbered = files.withColumn("_file", F.row_number().over(Window.orderBy("_path")).cast("long"))
    return lines.join(F.broadcast(numbered), "_path").select(
        (F.shiftleft("_file", 33) + F.col("_line")).alias("ingest_seq"),
        F.element_at(F.split("_path", "/"), -1).alias("feed_file"), "landed_at", *SOURCE_COLUMNS, "memo")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV letting the reader infer each column's type (one extra pass)."""
    return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').option("multiLine", True).csv(path)
