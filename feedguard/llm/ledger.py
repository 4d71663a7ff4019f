"""Append-only Parquet tables of work that was done before, keyed by content."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def seen(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored at ``path``; none if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fields = StructType.fromDDL(schema).fields
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def append(new: DataFrame, path: str) -> None:
    """Add rows in one committed write: a job that fails adds none of them. Two writers may
    add the same key, so readers take one row for each."""
    new.write.mode("append").parquet(path)
