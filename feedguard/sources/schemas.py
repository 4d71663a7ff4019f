"""Explicit schemas of the feed, the published tables, the manifest and the code lists."""

from __future__ import annotations

from pyspark.sql import types as T

from feedguard.config import SOURCE_COLUMNS

# The landed feed: delivery bookkeeping, then the eight source columns as text, then the memo.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType(), False),
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS]
    + [T.StructField("memo", T.StringType(), True)]
)

AMOUNT = T.DecimalType(12, 2)

# The clean transaction table (also the ledger).
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("account_id", T.StringType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("amount", AMOUNT, True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("transaction_timestamp", T.TimestampNTZType(), True),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("transaction_hour", T.IntegerType(), True),
        T.StructField("day_of_week", T.StringType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
        T.StructField("is_high_value", T.BooleanType(), True),
    ]
)

# The eight typed columns of the staging model and of the lean profile's clean rows.
TYPED_SCHEMA = T.StructType(CLEAN_SCHEMA.fields[:8])

# The rejected (quarantine) table: arrival order, source text with a typed amount, reason.
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("account_id", T.StringType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("amount", AMOUNT, True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("transaction_timestamp", T.StringType(), True),
        T.StructField("reject_reason", T.StringType(), False),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("sender", T.StringType(), False),
        T.StructField("announced_at", T.TimestampNTZType(), False),
        T.StructField("declared_rows", T.LongType(), True),
    ]
)

CODE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType(), False),
        T.StructField("code", T.StringType(), False),
        T.StructField("used_by", T.StringType(), False),
    ]
)


def select_schema(df, schema: T.StructType):
    """Project and cast a frame onto a schema, in the schema's column order."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
