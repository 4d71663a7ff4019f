"""Derived reporting columns of the clean transaction table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedguard.functions.parse import amount_unparseable, amount_value, timestamp_unparseable, timestamp_value
from feedguard.functions.text import normalize_category

# Absolute amount above which a transaction is flagged high value (strictly above).
HIGH_VALUE_THRESHOLD = 10000

DERIVED_COLUMNS = ("transaction_date", "transaction_hour", "day_of_week", "is_weekend", "is_high_value")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transaction_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def transaction_hour(ts: Column | str) -> Column:
    return F.hour(_col(ts)).cast("int")


def day_name(ts: Column | str) -> Column:
    """Full English day name with a capital first letter, e.g. ``Saturday``."""
    return F.date_format(_col(ts), "EEEE")


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday; false for a null timestamp. ``weekday`` counts Monday as 0."""
    return F.coalesce(F.weekday(_col(ts)) >= 5, F.lit(False))


def is_high_value(amount: Column | str, threshold: int | float = HIGH_VALUE_THRESHOLD) -> Column:
    """Absolute amount strictly above the threshold; false for a null amount."""
    return F.coalesce(F.abs(_col(amount)) > F.lit(threshold), F.lit(False))


def derived_columns(ts: Column | str = "transaction_timestamp", amount: Column | str = "amount",
                    threshold: int | float = HIGH_VALUE_THRESHOLD) -> dict[str, Column]:
    return {
        "transaction_date": transaction_date(ts),
        "transaction_hour": transaction_hour(ts),
        "day_of_week": day_name(ts),
        "is_weekend": is_weekend(ts),
        "is_high_value": is_high_value(amount, threshold),
    }


def add_derived_columns(df: DataFrame, threshold: int | float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Add the five reporting columns from a typed ``transaction_timestamp`` and ``amount``."""
    return df.withColumns(derived_columns(threshold=threshold))


def transform_transactions(df: DataFrame, threshold: int | float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Type a text-valued transaction frame and add the reporting columns.

    Strict: an amount or timestamp text that is present but has no value stops the job.
    Null and empty text become null. Channel and status are trimmed and upper-cased; the
    transaction type is left alone.
    """
    def strict(column: str, unparseable: Column, value: Column) -> Column:
        return F.when(unparseable, F.raise_error(F.concat(F.lit(f"untypable {column}: "), F.col(column)))).otherwise(value)

    typed = df.withColumns({
        "transaction_timestamp": strict(
            "transaction_timestamp", timestamp_unparseable("transaction_timestamp"), timestamp_value("transaction_timestamp")),
        "amount": strict("amount", amount_unparseable("amount"), amount_value("amount")),
        "channel": normalize_category("channel"),
        "status": normalize_category("status"),
    })
    return add_derived_columns(typed, threshold)
