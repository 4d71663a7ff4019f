"""Load landed deliveries one by one, in landing order, resumably.

A delivery is a distinct (feed_file, landed_at) pair; a re-landed file is a new
delivery. The duplicate rule compares each row with every row of earlier deliveries and
earlier rows of the same delivery. A delivery's clean and rejected rows are written to their
own partition of the two tables (replacing only that partition, so a repeated attempt cannot
load a row twice), and only then is the delivery recorded in the load log. A restart skips
logged deliveries.

Scale: duplicates depend on arrival order alone, so a run finds those of all waiting
deliveries at once, before it loads the first. The steps after that read only their own
deliveries. A few waiting deliveries are loaded one by one; a long backlog is loaded in
``MOST_STEPS`` steps of consecutive deliveries, since every step has a fixed cost.
"""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedguard import config
from feedguard.operators import gate
from feedguard.sources import sinks
from feedguard.sources.schemas import CLEAN_SCHEMA

DELIVERY_KEY = "delivery_key"
STEP = "load_step"
DUPLICATE = gate.flag_name(config.DUPLICATE_TRANSACTION_ID)

# A run loads its waiting deliveries in at most so many steps.
MOST_STEPS = 10

# What later deliveries need of the rows already loaded, and the load log.
ARRIVAL_SCHEMA = f"transaction_id string, ingest_seq long, {DELIVERY_KEY} string"
LOG_SCHEMA = f"{DELIVERY_KEY} string, feed_file string, landed_at timestamp_ntz"


def delivery_key_column() -> Column:
    """The key of a delivery: its file name and landing time. The time has a fixed form and
    comes last, so different deliveries have different keys."""
    return F.concat_ws("|", F.col("feed_file"), F.col("landed_at").cast("string"))


def stage_landing(feed: DataFrame, steps: DataFrame, path: str, prior_arrivals: DataFrame | None = None) -> DataFrame:
    """Write the rows of waiting deliveries once, partitioned by load step, and return them read back.

    ``steps`` has the step of each waiting delivery. Each row carries the result of the
    duplicate rule, so a step needs only its own partition. The staged copy is the landing
    area the load owns.
    """
    waiting = feed.withColumn(DELIVERY_KEY, delivery_key_column()).join(F.broadcast(steps), DELIVERY_KEY)  # one row per delivery
    judged = gate.with_duplicate_flag(waiting.select("ingest_seq", *config.SOURCE_COLUMNS, DELIVERY_KEY, STEP), flag=DUPLICATE,
                                      prior_arrivals=prior_arrivals)
    # A delivery's rows stay together, and every step has work for all cores.
    parts = MOST_STEPS * feed.sparkSession.sparkContext.defaultParallelism
    judged.repartitionByRange(parts, STEP, "ingest_seq").write.mode("overwrite").partitionBy(STEP).parquet(path)
    return feed.sparkSession.read.schema(judged.schema).parquet(path)


def _paths(work_dir: str) -> dict[str, str]:
    return {n: posixpath.join(work_dir, n) for n in ("clean", "rejected", "load_log", "never_landed", "landing")}


def _load_log(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Keys of the loaded deliveries; None before the first is loaded."""
    log = _paths(work_dir)["load_log"]
    if not sinks.path_exists(spark, log):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(log).select(DELIVERY_KEY).distinct()


def loaded_keys(spark: SparkSession, work_dir: str) -> set[str]:
    log = _load_log(spark, work_dir)
    return {r[DELIVERY_KEY] for r in log.collect()} if log is not None else set()


def _loaded_arrivals(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Arrival keys of all loaded rows.

    A stopped step can leave partitions of deliveries that it didn't log. They are loaded
    again, so only the rows of logged deliveries count.
    """
    log = _load_log(spark, work_dir)
    if log is None:
        return None
    p = _paths(work_dir)
    clean, rejected = (spark.read.schema(ARRIVAL_SCHEMA).parquet(p[n]).join(F.broadcast(log), DELIVERY_KEY, "left_semi")
                       for n in ("clean", "rejected"))
    return clean.unionByName(rejected).select("transaction_id", "ingest_seq")


def load_deliveries(spark: SparkSession, staged: DataFrame, work_dir: str, step: list) -> None:
    """Gate consecutive deliveries, write their partitions and record them in the load log.

    ``step`` holds their (feed_file, landed_at, delivery key) rows, ``staged`` the rows of
    the landing area that belong to them.
    """
    chosen = spark.createDataFrame(step, f"feed_file string, landed_at timestamp_ntz, {DELIVERY_KEY} string")
    tagged = gate.tag(staged, duplicate_col=DUPLICATE)
    p = _paths(work_dir)
    for name, frame in (
        ("clean", tagged.where(gate.is_clean()).select(*gate.clean_columns(), "ingest_seq", DELIVERY_KEY)),
        ("rejected", tagged.where(~gate.is_clean()).select(*gate.rejected_columns(), DELIVERY_KEY)),
    ):
        (frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DELIVERY_KEY).parquet(p[name]))
    chosen.select(DELIVERY_KEY, "feed_file", "landed_at").write.mode("append").parquet(p["load_log"])


def run_resumable_load(spark: SparkSession, feed: DataFrame, manifest: DataFrame | None, work_dir: str,
                       *, max_deliveries: int | None = None, deliveries_per_step: int | None = None) -> list[str]:
    """Load every delivery not yet in the log, in landing order; returns the loaded keys.

    ``deliveries_per_step`` consecutive deliveries are written together, by default as few as
    ``MOST_STEPS`` steps allow; each still gets its own partitions and log row.
    ``max_deliveries`` stops after that many deliveries, as an interrupted run would.
    The delivery list (one row per delivery) is the only thing brought to the driver.
    """
    deliveries = (
        feed.select("feed_file", "landed_at", delivery_key_column().alias(DELIVERY_KEY)).distinct()
        .orderBy("landed_at", "feed_file").collect()
    )
    done = loaded_keys(spark, work_dir)
    pending = [(d["feed_file"], d["landed_at"], d[DELIVERY_KEY]) for d in deliveries if d[DELIVERY_KEY] not in done]
    if max_deliveries is not None:
        pending = pending[:max_deliveries]
    loaded = []
    if pending:
        size = deliveries_per_step or math.ceil(len(pending) / MOST_STEPS)
        steps = spark.createDataFrame([(d[2], i // size) for i, d in enumerate(pending)], f"{DELIVERY_KEY} string, {STEP} int")
        landing = stage_landing(feed, steps, _paths(work_dir)["landing"], _loaded_arrivals(spark, work_dir))
        for i in range(0, len(pending), size):
            step = pending[i:i + size]
            load_deliveries(spark, landing.where(F.col(STEP) == i // size), work_dir, step)
            loaded.extend(k for _, _, k in step)
    if manifest is not None:
        landed = feed.select("feed_file").distinct()
        never = manifest.join(landed, "feed_file", "left_anti").select(
            "feed_file", "sender", "announced_at", "declared_rows").distinct()
        sinks.write_parquet(never, _paths(work_dir)["never_landed"])
    return loaded


def read_loaded_clean(spark: SparkSession, work_dir: str) -> DataFrame:
    """The clean table after the loaded deliveries, in the thirteen published columns."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(_paths(work_dir)["clean"]).select(*CLEAN_SCHEMA.fieldNames())


def read_never_landed(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(_paths(work_dir)["never_landed"])
