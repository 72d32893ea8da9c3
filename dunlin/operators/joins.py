"""Joins from a large, possibly skewed table to a table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.operators.key_filter import KeyFilter
from dunlin.operators.sizing import should_broadcast


def join_on(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join on identically named keys plus an optional condition, keeping the left side's key columns."""
    if where is None:
        return df.join(lookup, list(on), how)
    key_aliases = {key: f"_lookup_{key}" for key in on}
    keys_match = F.expr(
        " AND ".join(f"{left} = {right}" for left, right in key_aliases.items())
    )
    return df.join(
        lookup.withColumnsRenamed(key_aliases), keys_match & where, how
    ).drop(*key_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join like `join_on`, handling a left side with skewed join keys.

    A lookup known to be small is broadcast. Otherwise it is shuffled, and adaptive query execution (AQE) splits the
    skewed partitions. AQE can only do that for a join fed directly by two shuffles, which is not the case when one
    side is already partitioned by the key. Adding the key's hash to the join keys forces both shuffles, and gives the
    sort a cheap integer to compare first.
    """
    if should_broadcast(lookup, df):
        return join_on(df, F.broadcast(lookup), on, how, where)
    df, lookup = (
        side.withColumn("_key_hash", F.xxhash64(*on)) for side in (df, lookup)
    )
    return join_on(df, lookup, ["_key_hash", *on], how, where).drop("_key_hash")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop nearly all rows whose key isn't in `keys_df`, without shuffling `df` and for any number of keys.

    This lets a batch skip most of a long history. It uses a Bloom filter, so false positives may remain.
    """
    cast_keys = keys_df.select(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    return KeyFilter.of(cast_keys).passing(df, *keys_df.columns)
