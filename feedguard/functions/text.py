"""Text clean-up expressions shared by the gate, the mart profile and the profilers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property, in code point order:
# TAB, LF, VT, FF, CR, SPACE, NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK,
# EN QUAD through HAIR SPACE (U+2000-U+200A), LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included).

    Uses Spark's character-set ``trim`` rather than a regular expression, so it
    stays a cheap code-generated expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(UNICODE_WHITE_SPACE))


def normalize_category(col: Column | str) -> Column:
    """Trim Unicode white space and upper-case, as applied to channel and status."""
    return F.upper(unicode_trim(col))


def blank_to_null(col: Column | str) -> Column:
    """Trim Unicode white space; an empty result becomes null."""
    trimmed = unicode_trim(col)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def duckdb_unicode_trim(expr: str) -> str:
    """The same trim written for DuckDB, used by the reference SQL of the tests."""
    cls = "".join(f"\\x{{{ord(ch):X}}}" for ch in UNICODE_WHITE_SPACE)
    return f"regexp_replace({expr}, '^[{cls}]+|[{cls}]+$', '', 'g')"
