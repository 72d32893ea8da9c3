"""Helpers for building predicates and CASE WHEN expressions from classification rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Label = str | int | float


def first_match(
    rules: Mapping[Label, Column | str], otherwise: Label | Column | None = None
) -> Column:
    """Return the first label whose condition (a Column or SQL expression) is true."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(as_condition(condition), label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(as_condition(condition), label)
    return case_expr.otherwise(otherwise)


def bucketize(
    value: Column,
    upper_bounds: Mapping[Label, int | Column],
    otherwise: Label | None = None,
) -> Column:
    """Return the first label whose upper bound is greater than or equal to the value."""
    return first_match(
        {label: value <= bound for label, bound in upper_bounds.items()}, otherwise
    )


def is_true(condition: Column) -> Column:
    """Convert a condition to a boolean flag, treating null as false."""
    return condition.eqNullSafe(True)


def as_condition(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
