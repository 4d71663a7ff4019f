"""The primary profile as four separately re-runnable steps.

extract -> validate -> transform -> load. Each step reads only the previous steps'
stored Parquet output, so types (dates, exact amounts, the arrival key) survive every
hand-off. A step writes all of its output into a new folder and then adds one row to the
step log, which makes the folder current. A step stopped before that leaves the earlier
output in place, whether it ran for the first time or again. ``run_staged_etl(resume=True)``
skips steps that the log lists.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedguard.operators import gate
from feedguard.plans.quarantine import CLEAN_TABLE, REJECTED_TABLE
from feedguard.sources import sinks
from feedguard.sources.schemas import CLEAN_SCHEMA, FEED_SCHEMA, select_schema

STEPS = ("extract", "validate", "transform", "load")


def _p(work_dir: str, *parts: str) -> str:
    return posixpath.join(work_dir, *parts)


LOG_SCHEMA = "step string, folder string, finished long"


def current_folder(spark: SparkSession, work_dir: str, step: str) -> str | None:
    """The folder of a step's last finished run."""
    if not sinks.path_exists(spark, _p(work_dir, "steps")):
        return None
    row = spark.read.schema(LOG_SCHEMA).parquet(_p(work_dir, "steps")).where(F.col("step") == step).agg(
        F.max_by("folder", "finished")).first()
    return row[0] and _p(work_dir, row[0])


def _output(spark: SparkSession, work_dir: str, step: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    folder = current_folder(spark, work_dir, step)
    if folder is None:
        raise FileNotFoundError(f"the step {step} has not finished in {work_dir}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(_p(folder, name))


def _finish(spark: SparkSession, work_dir: str, step: str, outputs: dict[str, DataFrame]) -> None:
    folder = f"{step}-{uuid.uuid4().hex}"
    for name, rows in outputs.items():
        sinks.write_parquet(rows, _p(work_dir, folder, name))
    done = spark.range(1).select(F.lit(step).alias("step"), F.lit(folder).alias("folder"), F.lit(time.time_ns()).alias("finished"))
    done.coalesce(1).write.mode("append").parquet(_p(work_dir, "steps"))


def extract(spark: SparkSession, feed_path: str, work_dir: str) -> None:
    """Keep all feed text and the arrival key, typed by the explicit feed schema."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(feed_path)
    _finish(spark, work_dir, "extract", {"rows": select_schema(feed, FEED_SCHEMA)})


def validate(spark: SparkSession, work_dir: str) -> None:
    """Gate the extracted rows; store the tagged rows and the quality report."""
    tagged = gate.tag(_output(spark, work_dir, "extract", "rows", FEED_SCHEMA)).drop("memo").persist()
    try:
        _finish(spark, work_dir, "validate", {"rows": tagged, "quality_report": gate.quality_report(tagged)})
    finally:
        tagged.unpersist()


def transform(spark: SparkSession, work_dir: str) -> None:
    """Add the five derived columns to the clean rows."""
    _finish(spark, work_dir, "transform", {"rows": gate.clean_rows(_output(spark, work_dir, "validate", "rows"))})


def load(spark: SparkSession, work_dir: str) -> None:
    """Publish the clean and rejected tables together from the stored step outputs."""
    _finish(spark, work_dir, "load", {
        CLEAN_TABLE: _output(spark, work_dir, "transform", "rows", CLEAN_SCHEMA),
        REJECTED_TABLE: gate.rejected_rows(_output(spark, work_dir, "validate", "rows"))})


def step_done(spark: SparkSession, work_dir: str, step: str) -> bool:
    return current_folder(spark, work_dir, step) is not None


def run_staged_etl(spark: SparkSession, feed_path: str, work_dir: str, *, resume: bool = True,
                   stop_after: str | None = None) -> list[str]:
    """Run the four steps in order; returns the steps that ran.

    ``resume``: skip steps whose output is complete. ``stop_after``: stop after the
    named step, as an interrupted run would.
    """
    ran = []
    actions = {
        "extract": lambda: extract(spark, feed_path, work_dir),
        "validate": lambda: validate(spark, work_dir),
        "transform": lambda: transform(spark, work_dir),
        "load": lambda: load(spark, work_dir),
    }
    for step in STEPS:
        if not (resume and step_done(spark, work_dir, step)):
            actions[step]()
            ran.append(step)
        if step == stop_after:
            break
    return ran


def read_published_clean(spark: SparkSession, work_dir: str) -> DataFrame:
    return _output(spark, work_dir, "load", CLEAN_TABLE, CLEAN_SCHEMA)


def read_quality_report(spark: SparkSession, work_dir: str) -> DataFrame:
    return _output(spark, work_dir, "validate", "quality_report")
