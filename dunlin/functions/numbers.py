"""Deterministic sums and ratios whose results do not depend on partitioning.

Amounts and counts are given as column names or SQL expressions.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# Wide enough for the product of any two 64-bit counts.
WIDE_INTEGER = "decimal(38,0)"


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def sum_micros(amount: str) -> Column:
    """Sum an amount in whole micro-units (millionths), treating nulls as 0.

    Doubles add integers exactly, in any order, up to 2^53. This gives the deterministic totals of decimal
    arithmetic at floating-point speed, and larger totals lose precision instead of overflowing.
    """
    return F.expr(f"sum(rint(coalesce({amount}, 0) * {MICROS}))")


def exact_sum(amount: str) -> Column:
    """Sum an amount deterministically, treating nulls as 0."""
    return sum_micros(amount) / MICROS


def money_sum(amount: str) -> Column:
    """Sum an amount and round the total to cents, treating nulls as 0."""
    return F.round(exact_sum(amount), 2)


def exact_mean(amount: str) -> Column:
    """Average the non-null amounts, returning null if there are none."""
    return F.try_divide(
        sum_micros(amount), F.expr(f"double(count({amount})) * {MICROS}")
    )


def rounded_ratio_sql(numerator: str, denominator: str, digits: int = 2) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero. Division by zero yields null."""
    scale = 10**digits
    half_units = f"({2 * scale}L * ({numerator}) div nullifzero({denominator}))"
    return f"({half_units} + if({half_units} < 0, -1, 1)) div 2 / {scale}"


def percent_sql(numerator: str, denominator: str, digits: int = 2) -> str:
    """Return SQL for one count as a percentage of another, rounded half away from zero."""
    return rounded_ratio_sql(f"100L * ({numerator})", denominator, digits)


def rounded_ratio(numerator: str, denominator: str, digits: int = 2) -> Column:
    return F.expr(rounded_ratio_sql(numerator, denominator, digits))


def percent(numerator: str, denominator: str, digits: int = 2) -> Column:
    return F.expr(percent_sql(numerator, denominator, digits))


def meets_pct_threshold(count: str, total: str, threshold_pct: float) -> Column:
    """Check whether `count` is at least `threshold_pct` percent of `total`, without rounding."""
    threshold = _pct_to_fraction(threshold_pct)
    return (
        F.expr(count).cast(WIDE_INTEGER) * threshold.denominator
        >= F.expr(total).cast(WIDE_INTEGER) * threshold.numerator
    )


def exceeds_tolerance(
    ratio: tuple[Column, Column], baseline: tuple[Column, Column], tolerance_pct: float
) -> Column:
    """Check whether a ratio's relative deviation from its baseline exceeds `tolerance_pct`. False without a baseline.

    Both are given as (numerator, denominator) counts and cross-multiplied, so the comparison is exact at the
    boundary.
    """
    actual = ratio[0].cast(WIDE_INTEGER) * baseline[1]
    expected = baseline[0].cast(WIDE_INTEGER) * ratio[1]
    tolerance = _pct_to_fraction(tolerance_pct)
    return F.coalesce(
        F.abs(actual - expected) * tolerance.denominator
        > expected * tolerance.numerator,
        F.lit(False),
    )


def _pct_to_fraction(pct: float) -> Fraction:
    """Convert a percentage with up to six decimal places to an exact fraction, e.g. 25 to 1/4."""
    return Fraction(round(pct * MICROS), 100 * MICROS)
