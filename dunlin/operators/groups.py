"""Skew-aware window functions for groups of any size.

A window sends a whole group to one task. That is cheapest for normal-sized groups, but not for the corporate
client with a third of all accounts or the portfolio in which millions of clients are ranked. `GroupedRows` detects
such skewed groups and computes the same results for them using range partitioning and partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dunlin.operators.joins import join_on, lookup_join, prefilter_by_keys
from dunlin.operators.lots import SHARD, Sharding
from dunlin.operators.ranking import Ordering
from dunlin.operators.sizing import (
    skewed_group_rows,
    shuffle_partitions,
    repartition_if_large,
)
from dunlin.operators.sweep import sweep, sweep_in_ranges
from dunlin.sources.scratch import materialize

# Expected number of rows sampled from the smallest group that can count as skewed.
SAMPLES_PER_SKEWED_GROUP = 100

GROUP_ROWS = "_group_rows"


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by non-null keys, split into non-skewed (`ordinary`) and skewed (`crowded`) groups.

    All operations on the non-skewed groups share a single shuffle.
    """

    keys: list[str]
    ordinary: DataFrame
    crowded: DataFrame | None = None
    lots: Sharding | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        sized_by: DataFrame | None = None,
        lots: Sharding | None = None,
    ) -> GroupedRows:
        """Group rows by key and split off the skewed groups.

        Args:
            sized_by: A cheaper DataFrame with the same keys and similar group sizes, used to detect skew. Its
                `GROUP_ROWS` column, if present, is the number of rows that each row represents. Passing `df` itself
                marks it as already materialized, so it is re-read rather than copied.
            lots: Sharding for the non-skewed groups. The keys must determine the shard, and any DataFrame joined to
                the result must be sharded the same way.
        """
        keys = list(keys)
        skewed_hashes = _find_skewed_key_hashes(
            df if sized_by is None else sized_by, keys
        )
        group_keys, repartition = (
            ([*keys, SHARD], lots.deal)
            if lots
            else (keys, lambda part: part.repartition(*keys))
        )
        if not skewed_hashes:
            return cls(group_keys, repartition(df), lots=lots)
        flagged = df.withColumn("_crowded", F.xxhash64(*keys).isin(skewed_hashes))
        if sized_by is not df:
            # Split in one pass: the skewed rows are read several times, and a hash filter can't be pushed down.
            flagged = materialize(flagged, partition_by=["_crowded"])
        non_skewed, skewed = (
            flagged.filter(condition).drop("_crowded")
            for condition in ("NOT _crowded", "_crowded")
        )
        return cls(
            group_keys,
            repartition(non_skewed),
            skewed.withColumn(SHARD, lots.number) if lots else skewed,
            lots,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> GroupedRows:
        """Apply a transform that preserves the keys and is safe on skewed data, such as a projection or aggregate."""
        skewed = None if self.crowded is None else transform(self.crowded)
        return replace(self, ordinary=transform(self.ordinary), crowded=skewed)

    def spread(self) -> GroupedRows:
        """Scale the number of shuffle partitions to the input file size. Call this directly after grouping."""
        return replace(self, ordinary=repartition_if_large(self.ordinary, *self.keys))

    def numbered(
        self, name: str, order: Ordering, within: Sequence[str] = ()
    ) -> GroupedRows:
        """Add a 1-based row number, partitioned by the group keys and the `within` columns."""
        keys = [*self.keys, *within]
        row_number = (
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
        )
        skewed = (
            None
            if self.crowded is None
            else _number_by_ranges(self.crowded, keys, order, name)
        )
        return replace(
            self, ordinary=self.ordinary.withColumn(name, row_number), crowded=skewed
        )

    def with_running_sums(
        self, values: Mapping[str, Column | str], order: Ordering
    ) -> GroupedRows:
        """Add a running sum of each value, including the current row. The ordering must have no ties."""
        sums = {
            name: F.sum(value).over(_cumulative_window(self.keys, order))
            for name, value in values.items()
        }
        skewed = (
            None
            if self.crowded is None
            else _running_sum_by_ranges(self.crowded, self.keys, order, values)
        )
        return replace(self, ordinary=self.ordinary.withColumns(sums), crowded=skewed)

    def with_aggregates(self, aggregates: Mapping[str, Column]) -> GroupedRows:
        """Add group-level aggregates to every row."""
        window = Window.partitionBy(*self.keys)
        non_skewed = self.ordinary.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )
        if self.crowded is None:
            return replace(self, ordinary=non_skewed)
        # Safe to broadcast: one row per skewed group, and there are no more of those than shuffle partitions.
        totals = self.crowded.groupBy(*self.keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        return replace(
            self,
            ordinary=non_skewed,
            crowded=join_on(self.crowded, F.broadcast(totals), self.keys),
        )

    def join(
        self, lookup: DataFrame, how: str = "inner", where: Column | None = None
    ) -> GroupedRows:
        """Join on the group keys without reshuffling the non-skewed groups."""
        skewed = (
            None
            if self.crowded is None
            else lookup_join(self.crowded, lookup, self.keys, how, where)
        )
        return replace(
            self,
            ordinary=join_on(self.ordinary, lookup, self.keys, how, where),
            crowded=skewed,
        )

    def as_of_join(self, versions: DataFrame, time: str, since: str) -> GroupedRows:
        """Join each row to the latest version of its key at or before its `time`, or to nulls if there is none.

        `versions` must have at most one row per key and `since`, and too few rows per key to cause skew.
        """
        keys, skewed = self.keys, None
        if self.crowded is not None:
            versions = materialize(versions)
            skewed = sweep_in_ranges(
                self.crowded,
                prefilter_by_keys(versions, self.crowded.select(*keys)),
                keys,
                time,
                since,
            )
        return GroupedRows(
            keys,
            sweep(self.ordinary, versions.repartition(*keys), keys, time, since),
            skewed,
        )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add `row_number()` per non-null key as a bigint column, for groups of any size.

    Without `sized_by`, the input is materialized first, since skew detection reads it an extra time.
    """
    if sized_by is None:
        df = sized_by = materialize(df)
    return GroupedRows.of(df, keys, sized_by).numbered(name, order).rows


def _find_skewed_key_hashes(df: DataFrame, keys: list[str]) -> list[int]:
    """Return the key hashes of groups larger than an average shuffle partition, so at most one per partition.

    Sizes are estimated from a sample. A wrong estimate only affects performance, since both code paths are exact.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    min_skewed_rows = skewed_group_rows(spark)
    df = _sample_group_sizes(
        df, keys, min(1.0, SAMPLES_PER_SKEWED_GROUP / min_skewed_rows)
    )
    groups = (
        df.withColumn("key_hash", F.xxhash64(*keys))
        .rollup("key_hash")
        .agg(F.sum(GROUP_ROWS).alias("size"))
    )
    sizes = dict(groups.orderBy(F.desc("size")).take(num_partitions + 1))
    threshold = max(min_skewed_rows, sizes.pop(None, 0) / num_partitions)
    return [key_hash for key_hash, size in sizes.items() if size > threshold]


def _sample_group_sizes(df: DataFrame, keys: list[str], fraction: float) -> DataFrame:
    """Return a weighted sample whose `GROUP_ROWS` sum to roughly the size of each large group.

    Input rows with a higher `GROUP_ROWS` are more likely to be sampled.
    """
    if GROUP_ROWS not in df.columns:
        return (
            df.select(*keys)
            .sample(fraction, seed=0)
            .withColumn(GROUP_ROWS, F.lit(1 / fraction))
        )
    sampled = df.select(*keys, GROUP_ROWS).filter(
        F.rand(seed=0) < F.col(GROUP_ROWS) * fraction
    )
    return sampled.withColumn(GROUP_ROWS, F.greatest(GROUP_ROWS, F.lit(1 / fraction)))


def _number_by_ranges(
    df: DataFrame, keys: list[str], order: Ordering, name: str
) -> DataFrame:
    """Number rows within balanced range partitions, then offset them by the row count of the preceding ranges."""
    # The input partition ID is the last range key, so that even many identical rows are spread across partitions.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *keys, *order, "_origin"
    )
    indexed = partitioned.sortWithinPartitions(*keys, *order).select(
        *df.columns,
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_serial"),
    )
    # Range bounds are resampled on every action, so both readers below must use the same materialized result.
    indexed = materialize(indexed)
    range_stats = indexed.groupBy(*keys, "_range").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    # Safe to broadcast: at most one row per range plus one per group.
    offsets = range_stats.select(
        *keys, "_range", (running_count - F.col("_last")).alias("_shift")
    )
    joined = join_on(indexed, F.broadcast(offsets), [*keys, "_range"])
    return joined.select(*df.columns, (F.col("_serial") + F.col("_shift")).alias(name))


def _running_sum_by_ranges(
    df: DataFrame, keys: list[str], order: Ordering, values: Mapping[str, Column | str]
) -> DataFrame:
    """Compute running sums within range partitions, then offset them by the totals of the preceding ranges."""
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    across_ranges = _cumulative_window(keys, ["_range"])
    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = (
        (F.sum(name).over(across_ranges) - F.col(name)).alias(f"_before_{name}")
        for name in values
    )
    joined = join_on(
        partitioned.repartition(*range_keys),
        F.broadcast(totals.select(*range_keys, *offsets)),
        range_keys,
    )
    within_range = _cumulative_window(range_keys, order)
    sums = (
        (F.col(f"_before_{name}") + F.sum(value).over(within_range)).alias(name)
        for name, value in values.items()
    )
    return joined.select(*df.columns, *sums)


def _cumulative_window(keys: Sequence[str], order: Ordering) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
