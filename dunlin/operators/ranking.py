"""Top-N rows per group and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Ordering = Sequence[Column | str]


def top_rows(
    df: DataFrame, keys: Sequence[str], order: Ordering, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit within every input partition before it shuffles, like a partial aggregate, so a group
    of any size sends at most `limit` rows per task.
    """
    return _rank_and_limit(df, keys, order, limit, rank_col).withColumn(
        rank_col, F.expr(f"bigint({rank_col})")
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Reduces before the shuffle, like `top_rows`."""
    return _rank_and_limit(df, keys, order, 1, "_position").drop("_position")


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order: Ordering, limit: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit:d}")
