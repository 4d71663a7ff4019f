"""Lenient parsing of the feed's amount and timestamp text.

The feed carries every value as text. The gate needs two typed values from it:

* the *amount value*: the text with outer white space removed, read as a plain signed
  decimal numeral (``-1234.56``, ``42``); anything else (``oops``, ``N/A``, ``NaN``,
  decimal commas, exponents) is null;
* the *timestamp value*: ``YYYY-MM-DD``, ``T`` or one space, ``HH:MM:SS``, an optional
  fraction of 1 to 6 digits, and a real calendar time; anything else is null.

Both are built from a regular-expression guard plus ``try_cast``: ``try_cast`` alone
accepts too much (``1e5``, ``NaN``, ``2026-1-5``), the guard alone cannot tell
``2026-02-30`` from a real day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedguard.functions.text import unicode_trim

AMOUNT_TYPE = "decimal(12,2)"

# A plain signed decimal numeral: optional sign, digits, optional fraction.
NUMERAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same, and below zero.
NEGATIVE_PATTERN = r"^-[0-9.]*[1-9][0-9.]*\z"

# ISO 8601 local date-time without zone: date, 'T' or one space, time, optional 1-6 fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_value(text: Column | str) -> Column:
    """DECIMAL(12,2) amount of a text value, or null when it is not a plain numeral or has
    more than ten whole digits."""
    trimmed = unicode_trim(_col(text))
    return F.when(trimmed.rlike(NUMERAL_PATTERN), trimmed.try_cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)


def amount_is_numeral(text: Column | str) -> Column:
    """The text, without outer white space, is a plain signed decimal numeral of any length."""
    return F.coalesce(unicode_trim(_col(text)).rlike(NUMERAL_PATTERN), F.lit(False))


def amount_is_negative(text: Column | str) -> Column:
    """The text is a numeral below zero. Never null; holds for amounts of any length."""
    return amount_is_numeral(text) & unicode_trim(_col(text)).rlike(NEGATIVE_PATTERN)


def timestamp_value(text: Column | str) -> Column:
    """TIMESTAMP_NTZ value of an ISO 8601 local date-time text, or null."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz")).cast("timestamp_ntz")


def is_blank(text: Column | str) -> Column:
    """Null or exactly empty (a value of spaces is not blank). Never null."""
    t = _col(text)
    return t.isNull() | (t == "")


def amount_unparseable(text: Column | str) -> Column:
    """The text is present (not null, not empty) but no plain numeral."""
    return ~is_blank(text) & ~amount_is_numeral(text)


def timestamp_unparseable(text: Column | str, value: Column | str | None = None) -> Column:
    """The text is present (not null, not empty) but has no timestamp value."""
    t = _col(text)
    v = timestamp_value(t) if value is None else _col(value)
    return ~is_blank(t) & v.isNull()


DUCKDB_NUMERAL_PATTERN = "[+-]?[0-9]+(\\.[0-9]+)?"
DUCKDB_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?"
