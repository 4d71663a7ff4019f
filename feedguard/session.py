"""Session settings and the shared folder used for written tables and lineage cuts."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the jobs are written for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions (one account may hold a large share of
# all rows) and turns a join into a broadcast only after measuring the small side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables, exports and streaming checkpoints go below it, so
    every executor and a restarted driver see them. When the setting is absent and
    Spark runs in local mode (tests, a laptop), a private folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        # Spark appends a per-application sub-folder; use its parent, the configured folder.
        return posixpath.dirname(current.rstrip("/"))
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="feedguard-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of a job."""
    return posixpath.join(shared_dir(spark), "feedguard-runs", f"{name}-{uuid.uuid4().hex[:12]}")


# Rows go to Python workers in batches of about this size. By default only their number is
# limited, and ten thousand long texts at once take much of a worker's memory.
ARROW_BATCH = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by the pandas-backed
    operators): zip it once into the shared folder and add it with ``addPyFile``. Also bounds
    the batches that workers receive, unless the session sets a bound of its own."""
    import os
    import zipfile

    spark.conf.set(ARROW_BATCH[0], spark.conf.get(*ARROW_BATCH))
    sc = spark.sparkContext
    marker = "_feedguard_shipped"
    if getattr(sc, marker, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target_dir = posixpath.join(shared_dir(spark), "feedguard-lib", uuid.uuid4().hex[:12])
    local_zip = None
    if "://" not in target_dir or target_dir.startswith("file:"):
        os.makedirs(target_dir.replace("file:", ""), exist_ok=True)
        local_zip = posixpath.join(target_dir.replace("file:", ""), "feedguard.zip")
    else:
        local_zip = os.path.join(tempfile.mkdtemp(prefix="feedguard-zip-"), "feedguard.zip")
    with zipfile.ZipFile(local_zip, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(local_zip)
    setattr(sc, marker, True)
