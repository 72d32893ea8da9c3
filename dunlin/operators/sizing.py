"""Size thresholds for broadcasting, bucketing and partitioning. They affect a job's performance, never its result."""

import math

from pyspark.sql import DataFrame, SparkSession

from dunlin.sources.files import broadcast_limit, input_bytes

SKEWED_GROUP_ROWS = "spark.dunlin.crowdedGroupRows"
KEY_FILTER_WORDS = "spark.dunlin.keyFilterWords"
BUCKET_BYTES = "spark.dunlin.bucketBytes"
MIN_BUCKETS = "spark.dunlin.minBuckets"
SHARD_ROWS = "spark.dunlin.lotRows"
TASK_BYTES = "spark.dunlin.taskBytes"

# The largest power of two that Spark accepts as a number of buckets.
MAX_BUCKETS = 2**16
# A size estimate that needs more tasks than this is Spark's placeholder for an unknown size.
MAX_TASKS = 2**24


def skewed_group_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is never worth splitting across tasks."""
    return int(spark.conf.get(SKEWED_GROUP_ROWS, "100000"))


def key_filter_words(spark: SparkSession) -> int:
    """Return the maximum number of 64-bit words in a broadcast Bloom filter."""
    return int(spark.conf.get(KEY_FILTER_WORDS, str(2**21)))


def buckets_for(spark: SparkSession, size_bytes: int, enough: int = MAX_BUCKETS) -> int:
    """Return the bucket count for a daily partition's on-disk size, capped at `enough`, rounded up to a power of 2."""
    required_buckets = math.ceil(
        size_bytes / int(spark.conf.get(BUCKET_BYTES, str(128 << 20)))
    )
    num_buckets = max(
        min(required_buckets, enough), int(spark.conf.get(MIN_BUCKETS, "1")), 1
    )
    return min(1 << (num_buckets - 1).bit_length(), MAX_BUCKETS)


def rows_per_shard(spark: SparkSession, total_rows: int) -> int:
    """Return a shard size in rows that is small enough to sort in memory and to keep all cores busy."""
    rows_per_core = math.ceil(total_rows / spark.sparkContext.defaultParallelism)
    return max(min(int(spark.conf.get(SHARD_ROWS, "300000")), rows_per_core), 1)


def tasks_for(spark: SparkSession, size_bytes: int) -> int:
    """Return the task count needed to sort or group `size_bytes` of on-disk data, which expands about 30x in memory."""
    return math.ceil(size_bytes / int(spark.conf.get(TASK_BYTES, str(8 << 20))))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` ahead of a join or aggregation, scaling the partition count to the input file size.

    Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes, so it gives one task millions of narrow
    rows to sort and hash. Inputs that need at most one task per core are left to AQE.
    """
    spark = df.sparkSession
    num_tasks = tasks_for(spark, input_bytes(df))
    default_partitions = shuffle_partitions(spark)
    if not spark.sparkContext.defaultParallelism < num_tasks < MAX_TASKS:
        return df
    # Round up to a multiple so successive steps on the same keys usually get the same count and share one shuffle.
    return df.repartition(
        default_partitions * math.ceil(num_tasks / default_partitions), *keys
    )


def should_broadcast(lookup: DataFrame, df: DataFrame) -> bool:
    """Return whether the lookup's total input file size is within the broadcast threshold and no larger than `df`'s.

    Spark's own estimate multiplies sizes across a join, so it would shuffle the large side before finding out that
    a lookup derived from two small tables is small too.
    """
    lookup_bytes = input_bytes(lookup)
    return lookup_bytes <= broadcast_limit(
        df.sparkSession
    ) and lookup_bytes <= input_bytes(df)


def broadcast_if_small(lookup: DataFrame, df: DataFrame) -> DataFrame:
    return lookup.hint("broadcast") if should_broadcast(lookup, df) else lookup
