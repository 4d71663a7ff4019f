"""Exact money arithmetic.

Sums of DECIMAL(12,2) are exact in Spark. Means and percentages must be rounded half
away from zero from their *exact* value; ``round(avg(x), 2)`` rounds twice (``avg``
first rounds to six places) and ``div`` on decimals silently overflows to BIGINT.
``rounded_quotient`` therefore works on integer-valued decimals and uses the exact
decimal remainder to floor-divide.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _int_units(c: Column) -> Column:
    return c.cast(WIDE)


def rounded_quotient(num: Column, den: Column, scale: int) -> Column:
    """``round(num / den, scale)``, half away from zero, computed exactly.

    ``num`` and ``den`` must be integer-valued (BIGINT or a decimal of scale 0).
    Returns a decimal of the given scale; null when either side is null or ``den`` is 0.
    """
    n = _int_units(num)
    d = _int_units(den)
    an = F.abs(n) * F.lit(10**scale).cast(WIDE)
    ad = F.abs(d)
    a = an * 2 + ad
    b = ad * 2
    q = ((a - a % b) / b).cast(WIDE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1).cast(WIDE)
    out = (signed * unit).cast(f"decimal(38,{scale})")
    return F.when((d == 0) | d.isNull() | n.isNull(), F.lit(None)).otherwise(out)


def cents(amount_sum: Column) -> Column:
    """An exact sum of DECIMAL(*,2) amounts in whole cents."""
    return (amount_sum * 100).cast(WIDE)


def mean_to_cents(amount_sum: Column, amount_count: Column) -> Column:
    """Exact mean of amounts rounded half away from zero to cents, DECIMAL(16,2)."""
    return rounded_quotient(cents(amount_sum), amount_count.cast(WIDE) * 100, 2).cast("decimal(16,2)")


def percentage(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole rounded half away from zero; DOUBLE, null on a zero whole."""
    return rounded_quotient(part.cast(WIDE) * 100, whole.cast(WIDE), scale).cast("double")


def growth_pct(current: Column, previous: Column) -> Column:
    """100 * (current - previous) / previous for DECIMAL(*,2) totals, to 2 places, DOUBLE.

    The base keeps its sign; null when either side is null or the base is zero.
    """
    return rounded_quotient(cents(current - previous) * 100, cents(previous), 2).cast("double")


# DuckDB spellings of the same exact arithmetic, used by the reference SQL of the tests.

def duckdb_rounded_quotient(num: str, den: str, scale: int) -> str:
    """DuckDB expression: round(num / den, scale) half away from zero; num, den integer-valued."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * {q} END)"


def duckdb_mean_to_cents(total: str, count: str) -> str:
    q = duckdb_rounded_quotient(f"({total}) * 100", f"({count}) * 100", 2)
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(16,2))"


def duckdb_percentage(part: str, whole: str) -> str:
    q = duckdb_rounded_quotient(f"({part}) * 100", whole, 2)
    return f"CAST({q} AS DOUBLE) / 100"


def duckdb_growth_pct(current: str, previous: str) -> str:
    q = duckdb_rounded_quotient(f"(({current}) - ({previous})) * 10000", f"({previous}) * 100", 2)
    return f"CAST({q} AS DOUBLE) / 100"
