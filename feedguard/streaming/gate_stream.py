"""The primary gate as a Structured Streaming job over landing deliveries.

Deliveries land as Parquet files in a folder; the file source reads them in landing
order. Each micro-batch goes through the batch gate in ``foreachBatch``. For the duplicate
rule, the first arrival of every id is stored with the micro-batch that brought it, and a batch
is compared with those stored before it. Each output is a Parquet table partitioned by
``batch_id`` and every micro-batch replaces only its own partition, so a batch replayed
after a restart (same id, same input, from the checkpoint) rewrites identical rows:
each row is output exactly once.

Outputs (choose any subset):

* ``clean`` / ``rejected``: the two sides of the gate (rejected rows keep their reasons);
* ``daily_kpis``: per batch and date, count, exact sum and amount count; the current
  figures sum the partials, so a late row updates its day whenever it arrives;
* ``file_quality``: per batch and delivery, the four row counters;
* ``alerts``: clean high-value rows with their delivery;
* ``ledger``: clean rows as upsert deltas over a starting ledger (merge on read, see
  ``read_ledger``; ``compact_ledger`` folds the deltas into a new base).
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedguard import config
from feedguard.functions.money import mean_to_cents, percentage
from feedguard.operators import gate
from feedguard.operators.ledger import merge_clean_into_ledger
from feedguard.sources import sinks
from feedguard.sources.schemas import CLEAN_SCHEMA, FEED_SCHEMA, REJECTED_SCHEMA, select_schema

ALL_OUTPUTS = ("clean", "rejected", "daily_kpis", "file_quality", "alerts", "ledger")
BATCH = "batch_id"
DUPLICATE = gate.flag_name(config.DUPLICATE_TRANSACTION_ID)


def read_landing(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the delivery files under ``landing_glob`` in landing (modification-time) order."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_glob)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def _earlier_arrivals(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    """First arrivals of all ids in earlier batches, each id once. The batch's own are left out, so
    a batch that is processed again after a restart gives the same result."""
    path = posixpath.join(out_dir, "arrivals")
    if not sinks.path_exists(spark, path):
        return None
    stored = spark.read.schema(f"transaction_id string, ingest_seq long, {BATCH} long").parquet(path)
    return stored.where(F.col(BATCH) < batch_id).drop(BATCH)


def _batch_writer(out_dir: str, outputs: tuple[str, ...]):
    duplicate = F.col(DUPLICATE)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Spark reads every column of a micro-batch whenever it reads one, so the ids are kept.
        ids = batch.select("transaction_id", "ingest_seq").persist(StorageLevel.MEMORY_AND_DISK)
        # The few ids that repeat are found once. Counted first, so that Spark knows how few they are
        # and doesn't shuffle the whole rows to join them.
        earlier = _earlier_arrivals(batch.sparkSession, out_dir, batch_id)
        firsts = gate.first_arrivals(ids, prior_arrivals=earlier).persist(StorageLevel.MEMORY_AND_DISK)
        tagged = gate.tag(gate.mark_repeats(batch, firsts), duplicate_col=DUPLICATE).select(*gate.output_columns(("feed_file", "landed_at")))
        try:
            firsts.count()
            if len(outputs) > 1:
                tagged.persist(StorageLevel.MEMORY_AND_DISK)
            clean = tagged.where(gate.is_clean()).select(*gate.clean_columns(), "ingest_seq", "feed_file", "landed_at")

            def p(name: str) -> str:
                return posixpath.join(out_dir, name)

            if "clean" in outputs:
                _write_batch_partition(clean, p("clean"), batch_id)
            if "rejected" in outputs:
                _write_batch_partition(tagged.where(~gate.is_clean()).select(*gate.rejected_columns()),
                                       p("rejected"), batch_id)
            if "daily_kpis" in outputs:
                partial = clean.groupBy("transaction_date").agg(
                    F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total"),
                    F.count("amount").alias("amounts"))
                _write_batch_partition(partial, p("daily_kpis"), batch_id)
            if "file_quality" in outputs:
                partial = tagged.groupBy("feed_file", "landed_at").agg(
                    F.count(F.lit(1)).alias("raw_rows"),
                    F.count_if(gate.is_clean()).alias("clean_rows"),
                    F.count_if(~gate.is_clean()).alias("rejected_rows"),
                    F.count_if(duplicate).alias("duplicate_rows"))
                _write_batch_partition(partial, p("file_quality"), batch_id)
            if "alerts" in outputs:
                alerts = clean.where(F.col("is_high_value")).select(
                    "transaction_id", "account_id", "amount", "channel", "status", "transaction_timestamp",
                    "feed_file", "landed_at")
                _write_batch_partition(alerts, p("alerts"), batch_id)
            if "ledger" in outputs:
                _write_batch_partition(clean.select(*CLEAN_SCHEMA.fieldNames()), p("ledger_deltas"), batch_id)
            # Last, since Spark drops the cached rows when a folder they were read from changes.
            arrivals = gate.mark_repeats(ids, firsts).where(~duplicate)
            _write_batch_partition(arrivals.select("transaction_id", "ingest_seq"), p("arrivals"), batch_id)
        finally:
            tagged.unpersist()
            firsts.unpersist()
            ids.unpersist()

    return process


def start_gate_stream(
    spark: SparkSession,
    landing_glob: str,
    out_dir: str,
    checkpoint_dir: str,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
    *,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the streaming gate; returns the ``StreamingQuery``.

    ``available_now`` processes everything landed so far and stops (a scheduled,
    restartable run); otherwise the query keeps running on a ``processing_time`` trigger.
    """
    w = read_landing(spark, landing_glob, max_files_per_trigger).writeStream.foreachBatch(_batch_writer(out_dir, tuple(outputs))).option(
        "checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


# Columns of the outputs, so that an output without rows can be read too.
OUTPUT_SCHEMAS = {
    "clean": CLEAN_SCHEMA,
    "rejected": REJECTED_SCHEMA,
    "ledger_deltas": CLEAN_SCHEMA,
    "daily_kpis": "transaction_date date, rows long, total decimal(22,2), amounts long",
    "file_quality": "feed_file string, landed_at timestamp_ntz, raw_rows long, clean_rows long, rejected_rows long, duplicate_rows long",
    "alerts": "transaction_id string, account_id string, amount decimal(12,2), channel string, status string, "
              "transaction_timestamp timestamp_ntz, feed_file string, landed_at timestamp_ntz",
}


def _read(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An output as it stands, without the batch number that its folders carry."""
    return spark.read.schema(OUTPUT_SCHEMAS[name]).parquet(posixpath.join(out_dir, name)).drop(BATCH)


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return select_schema(_read(spark, out_dir, "clean"), CLEAN_SCHEMA)


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return select_schema(_read(spark, out_dir, "rejected"), REJECTED_SCHEMA)


def read_daily_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily figures: the per-batch partials summed per date."""
    d = _read(spark, out_dir, "daily_kpis").groupBy("transaction_date").agg(
        F.sum("rows").cast("long").alias("transaction_count"),
        F.sum("total").cast("decimal(22,2)").alias("total_value"),
        F.sum("amounts").alias("_n"))
    return d.select("transaction_date", "transaction_count", "total_value",
                    mean_to_cents(F.col("total_value"), F.col("_n")).alias("avg_transaction_value"))


def read_file_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    d = _read(spark, out_dir, "file_quality").groupBy("feed_file", "landed_at").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("raw_rows", "clean_rows", "rejected_rows", "duplicate_rows")])
    return d.withColumn("pass_rate_pct", percentage(F.col("clean_rows"), F.col("raw_rows")))


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "alerts")


def read_ledger(spark: SparkSession, out_dir: str, base: DataFrame) -> DataFrame:
    """The ledger as of the last batch: the starting ledger with every delta upserted.

    Clean rows have unique ids across the whole stream (later copies are duplicates),
    so the deltas never conflict with each other and the upsert is one anti join.
    """
    deltas = select_schema(_read(spark, out_dir, "ledger_deltas"), CLEAN_SCHEMA)
    return merge_clean_into_ledger(select_schema(base, CLEAN_SCHEMA), deltas)


def compact_ledger(spark: SparkSession, out_dir: str, base: DataFrame, target: str) -> None:
    """Write the merged ledger as a new base table at ``target``."""
    sinks.write_parquet(read_ledger(spark, out_dir, base), target)
