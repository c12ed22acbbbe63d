"""Exact money arithmetic on Spark columns.

Money is ``DECIMAL(18,2)``.  Ratios are doubles, but every amount that must be
rounded to cents is computed on exact decimals or integer cents first and
rounded half to even once, so results do not depend on binary floats.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import MONEY

EXACT = "decimal(38,0)"


def money(col: Column) -> Column:
    """Cast to the money type."""
    return col.cast(MONEY)


def round_money(col: Column) -> Column:
    """Round half to even to cents and cast to money."""
    return F.bround(col, 2).cast(MONEY)


def sum0(col: Column | str) -> Column:
    """A money sum that is 0 instead of null when no value is non-null."""
    return money(F.coalesce(F.sum(col), F.lit(0)))


def cents(col: Column) -> Column:
    """Money as exact integer cents."""
    return (col * 100).cast(EXACT)


def from_cents(col: Column) -> Column:
    """Integer cents back to money."""
    return money(col.cast(EXACT) * F.lit(Decimal("0.01")))


def div_half_even(num: Column, den: Column) -> Column:
    """Integer quotient num / den rounded half to even; den must be positive."""
    n = num.cast(EXACT)
    d = den.cast(EXACT)
    r = F.pmod(n, d)
    q = ((n - r) / d).cast(EXACT)
    bump = (F.when(r * 2 > d, F.lit(1))
            .when((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1), F.lit(1))
            .otherwise(F.lit(0)))
    return (q + bump).cast(EXACT)


def ceil_div(num: Column, den: Column) -> Column:
    """Integer ceiling of num / den; den must be positive."""
    n = num.cast(EXACT)
    d = den.cast(EXACT)
    r = F.pmod(n, d)
    q = ((n - r) / d).cast(EXACT)
    return (q + F.when(r > 0, F.lit(1)).otherwise(F.lit(0))).cast(EXACT)


def euros(col: Column) -> Column:
    """Money as text with two decimals and no thousands separator."""
    return money(col).cast("string")
