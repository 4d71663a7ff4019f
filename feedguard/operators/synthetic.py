"""Synthetic transaction feeds with planted defects, for testing the gate at any size.

``generate_feed`` draws clean rows from ``spark.range``; ``inject_defects`` degrades any
text-valued feed (generated, or rendered from a loaded table with ``render_as_feed``).
Every random choice is a hash of (seed, row key, step), so the output does not depend
on partitioning or task order and is the same on every run and cluster size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedguard import config

TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT")
SCALE = 1_000_000


def _u(seed: int, key: Column, step: str) -> Column:
    """A uniform draw in [0, 1) from a hash of (seed, key, step)."""
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(step)), F.lit(SCALE)) / F.lit(float(SCALE))


def _pick(seed: int, key: Column, step: str, values) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(F.xxhash64(F.lit(seed), key, F.lit(step)), F.lit(len(values))) + 1).cast("int"))


def generate_feed(spark: SparkSession, n_rows: int, *, seed: int = 42, accounts: int = 2000,
                  anchor: str = "2026-03-31 00:00:00", days: int = 30) -> DataFrame:
    """Clean feed rows: uniform type, channel, status and account; amount uniform in
    -5,000 to 50,000 at two decimals; a timestamp within ``days`` before ``anchor``; EUR."""
    key = F.col("id")
    hexid = F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256)
    uuid = F.concat_ws("-", F.substring(hexid, 1, 8), F.substring(hexid, 9, 4), F.substring(hexid, 13, 4),
                       F.substring(hexid, 17, 4), F.substring(hexid, 21, 12))
    cents = F.pmod(F.xxhash64(F.lit(seed), key, F.lit("amount")), F.lit(5_500_001)) - F.lit(500_000)
    seconds = F.pmod(F.xxhash64(F.lit(seed), key, F.lit("ts")), F.lit(days * 86400))
    ts = F.timestamp_seconds(F.unix_timestamp(F.lit(anchor)) - seconds)
    return spark.range(n_rows).select(
        uuid.alias("transaction_id"),
        F.concat(F.lit("ACC"), F.lpad((F.pmod(F.xxhash64(F.lit(seed), key, F.lit("acct")), F.lit(accounts))
                                       + 100000).cast("string"), 6, "0")).alias("account_id"),
        _pick(seed, key, "type", TYPES).alias("transaction_type"),
        _pick(seed, key, "channel", config.VALID_CHANNELS).alias("channel"),
        (cents / 100).cast("decimal(12,2)").cast("string").alias("amount"),
        F.lit("EUR").alias("currency"),
        _pick(seed, key, "status", config.VALID_STATUSES).alias("status"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss").alias("transaction_timestamp"),
    )


def render_as_feed(table: DataFrame) -> DataFrame:
    """Render a typed transaction table (such as the ledger) as feed text."""
    return table.select(
        "transaction_id", "account_id", "transaction_type", "channel",
        F.col("amount").cast("string").alias("amount"), "currency", "status",
        F.translate(F.col("transaction_timestamp").cast("string"), " ", "T").alias("transaction_timestamp"),
    )


@dataclass(frozen=True)
class DefectRates:
    """Shares of rows receiving each defect, applied in this order."""

    blank_account: float = 0.01
    negative_deposit: float = 0.005
    retry_copy: float = 0.01
    missing_timestamp: float = 0.003
    unknown_status: float = 0.002


def inject_defects(feed: DataFrame, *, seed: int = 42, rates: DefectRates = DefectRates()) -> DataFrame:
    """Plant defects in order: blank accounts, negative deposits, retry copies (which
    carry the first two), missing timestamps and unknown statuses on originals only,
    then shuffle the arrival order. Adds ``ingest_seq`` and ``is_copy``.

    The arrival key is a 64-bit hash of (seed, id, copy), so the shuffle needs no sort;
    ties (vanishingly rare) are broken by the id when ordering.
    """
    key = F.coalesce(F.col("transaction_id"), F.lit(""))
    step1 = feed.withColumn(
        "account_id", F.when(_u(seed, key, "blank_account") < rates.blank_account, F.lit("")).otherwise(
            F.col("account_id")))
    neg = _u(seed, key, "negative_deposit") < rates.negative_deposit
    amount_num = F.col("amount").try_cast("decimal(12,2)")
    step2 = step1.withColumns({
        "transaction_type": F.when(neg, F.lit("DEPOSIT")).otherwise(F.col("transaction_type")),
        "amount": F.when(neg & amount_num.isNotNull(), (-F.abs(amount_num)).cast("string")).otherwise(F.col("amount")),
    })
    originals = step2.withColumn("is_copy", F.lit(False))
    copies = step2.where(_u(seed, key, "retry_copy") < rates.retry_copy).withColumn("is_copy", F.lit(True))
    both = originals.unionByName(copies)
    first_only = ~F.col("is_copy")
    step4 = both.withColumns({
        "transaction_timestamp": F.when(
            first_only & (_u(seed, key, "missing_timestamp") < rates.missing_timestamp), F.lit("")).otherwise(
            F.col("transaction_timestamp")),
        "status": F.when(
            first_only & (_u(seed, key, "unknown_status") < rates.unknown_status), F.lit("UNKNOWN_STATUS")).otherwise(
            F.col("status")),
    })
    seq = F.xxhash64(F.lit(seed), key, F.col("is_copy"), F.lit("arrival"))
    return step4.select(seq.alias("ingest_seq"), *config.SOURCE_COLUMNS, "is_copy")
