"""Strict parsers for identifiers and amounts stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept tabs, line breaks, exponents and literals such as NaN.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
AMOUNT_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def is_integer(column: str) -> Column:
    """Check whether the string is a 64-bit integer, allowing a sign and surrounding spaces."""
    return F.expr(
        f"{column} RLIKE r'{INTEGER_PATTERN}' AND try_cast({column} AS bigint) IS NOT NULL"
    )


def parse_canonical_integer_sql(column: str) -> str:
    """Return SQL that parses an integer in canonical decimal form. Other strings, such as '007' or '+7', yield null."""
    cast_expr = f"try_cast({column} AS bigint)"
    return f"if(string({cast_expr}) = {column}, {cast_expr}, NULL)"


def parse_canonical_integer(column: str) -> Column:
    return F.expr(parse_canonical_integer_sql(column))


def parse_amount(column: str) -> Column:
    """Parse a string such as ' -12.50' as a double, returning null if it is invalid."""
    return F.expr(
        f"if({column} <> '' AND {column} RLIKE r'{AMOUNT_PATTERN}', try_cast({column} AS double), NULL)"
    )


def contains_ignore_case(column: str, substring: str) -> Column:
    """Check whether the column contains a substring, ignoring case."""
    return F.rlike(column, F.lit(rf"(?iu)\Q{substring}\E"))


def concat_distinct(column: Column | str) -> Column:
    """Aggregate distinct values to a sorted, comma-separated string, or null if none. Meant for a day's file names."""
    values = F.sort_array(F.collect_set(column))
    return F.when(F.size(values) > 0, F.array_join(values, ", "))
