"""Writers of published tables, exports and stage hand-offs.

Every writer takes its target path from the caller. Writes go through Spark's commit
protocol, so a folder is complete exactly when its ``_SUCCESS`` marker exists; the
restartable jobs use that marker to decide what is already done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that keep CSV text exactly as it was: no white-space trimming and doubled quotes
# for embedded quotes. Null is written as nothing and empty text as ``""``.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A dataset folder whose write committed (it has Spark's ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` in full."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_text_csv(df: DataFrame, path: str) -> None:
    """Write every column as text to headed CSV, replacing what was there (also when empty)."""
    as_text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    as_text.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by ``write_text_csv``: every column text, values exactly as written.

    The reader gives quoted empty text a name of its own, random so that no value has it;
    it becomes empty text again, and only absent values stay null.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    empty = uuid.uuid4().hex
    read = spark.read.schema(schema).options(multiLine=True, emptyValue=empty, **CSV_OPTIONS).csv(path)
    return read.select([F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) for c in columns])


def export_partitioned(df: DataFrame, path: str, column: str, order_key: str | None = None,
                       partitions: int | None = None) -> None:
    """Replace a folder with one sub-folder per value of ``column``.

    Rows are range-partitioned on (column, order_key) first, so each task writes a
    narrow band of values: the file count stays near the task count instead of tasks
    times values, and a value holding a large share of the rows is split across tasks
    by the second key. Without ``partitions`` the task count is left to adaptive
    execution, which sizes the range partitions by the data (advisory partition size).
    """
    keys = [column] + ([order_key] if order_key else [])
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged.write.mode("overwrite").partitionBy(column).parquet(path)


def _quarantine_csv_sql() -> str:
    from feedguard.operators.gate import GATED_FEED_SQL

    return GATED_FEED_SQL + """
SELECT CAST(ingest_seq AS VARCHAR) AS ingest_seq, transaction_id, account_id, transaction_type, channel,
  CAST(amount AS VARCHAR) AS amount, currency, status, transaction_timestamp, reject_reason
FROM rejected"""


# The quarantine CSV read back as text: the rejected rows with every value as written.
QUARANTINE_CSV_SQL = _quarantine_csv_sql()


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a published Parquet folder as a named table of the session catalog.

    The table is external: dropping the name on re-registration never deletes data.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
