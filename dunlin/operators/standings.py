"""Point-in-time ranking of rows with validity intervals, without exploding each group into daily snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.operators.groups import GroupedRows
from dunlin.operators.ranking import Ordering


def rank_as_of_start(
    df: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    validity: tuple[Column, Column],
    days: range,
    rank_col: str,
) -> DataFrame:
    """Add each row's 1-based rank among the rows in its group that are valid on its start day.

    Each group is sorted once across all days. One running count per day tracks the rows valid on that day, and a
    row's rank is the running count for its own start day. A skewed group is range partitioned, and each range is
    offset by the counts of the preceding ranges.

    Args:
        df: The rows to rank. Must be cheap to read several times.
        order: Sort order, best first. It must have no ties within a group.
        validity: The first and last day numbers on which a row is valid, inclusive.
        days: The possible start day numbers. Keep this range small, such as one month.
    """
    valid_flags = {
        f"_holding_{day}": F.lit(day).between(*validity).cast("int") for day in days
    }
    with_counts = (
        GroupedRows.of(df, keys, sized_by=df).with_running_sums(valid_flags, order).rows
    )
    return with_counts.select(
        *df.columns,
        F.get(F.array(*valid_flags), validity[0] - days.start).alias(rank_col),
    )
