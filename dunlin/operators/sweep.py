"""Sort-based as-of joins: union rows and versions into one timeline, then forward-fill the latest version.

Rows and versions are never compared pairwise, so the cost is that of the sort, however many versions a key has. Both
functions take `versions` with the keys, the effective time `since` and value columns that `rows` lacks, with at most
one version per key and time. They add those columns to every row, as nulls if its key is null or has no version at or
before the row's `time`.

`GroupedRows.as_of_join` chooses between the two for each key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.labels import all_not_null
from dunlin.sources.scratch import materialize


def sweep(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, since: str
) -> DataFrame:
    """Run an as-of join for keys whose rows can be sorted in one task. Co-partitioned inputs aren't shuffled."""
    return _forward_fill_versions(
        _build_timeline(rows, versions, keys, since), rows.columns, keys, time, since
    )


def sweep_in_ranges(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, since: str
) -> DataFrame:
    """Run an as-of join for skewed keys with any number of rows, even if they share the same time.

    The timeline is split into balanced range partitions. Each is seeded with the latest version from the preceding
    ranges, then forward-filled independently.
    """
    timeline = _build_timeline(rows, versions, keys, since).withColumn(
        "_origin", F.spark_partition_id()
    )
    partitioned = timeline.repartitionByRange(
        *keys, *_timeline_order(time, since), "_origin"
    ).drop("_origin")
    # Range bounds are resampled on every action, so both readers below must use the same materialized result.
    materialized = materialize(partitioned.withColumn("_range", F.spark_partition_id()))

    value_cols = [name for name in versions.columns if name not in keys]
    range_keys = [*keys, "_range"]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_latest = materialized.groupBy(*range_keys).agg(
        *(F.max_by(name, since).alias(name) for name in value_cols)
    )
    seeds = range_latest.select(
        *range_keys,
        *(F.max_by(name, since).over(preceding).alias(name) for name in value_cols),
    )
    seeded = materialized.unionByName(
        seeds.filter(all_not_null(since)), allowMissingColumns=True
    )
    return _forward_fill_versions(
        seeded, [*rows.columns, "_range"], range_keys, time, since
    ).drop("_range")


def _build_timeline(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], since: str
) -> DataFrame:
    """Union rows and versions under one schema. Only versions have a non-null `since`."""
    if conflicting_cols := sorted(
        set(rows.columns) & set(versions.columns) - set(keys)
    ):
        raise ValueError(
            f"both sides of an as-of join have {', '.join(conflicting_cols)}"
        )
    return rows.unionByName(
        versions.filter(all_not_null(*keys, since)), allowMissingColumns=True
    )


def _timeline_order(time: str, since: str) -> list[Column]:
    """Return the timeline's sort order. A version sorts before rows with the same time."""
    return [F.coalesce(since, time), F.isnull(since)]


def _forward_fill_versions(
    timeline: DataFrame,
    row_cols: Sequence[str],
    keys: Sequence[str],
    time: str,
    since: str,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*_timeline_order(time, since))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Take the latest version's value even if it is null. Fill columns separately so that unused ones can be pruned.
    latest = (
        F.max_by(name, since).over(window).alias(name)
        for name in timeline.columns
        if name not in row_cols
    )
    return (
        timeline.select(*row_cols, *latest, F.isnull(since).alias("_is_row"))
        .filter("_is_row")
        .drop("_is_row")
    )
