"""Distribute numbered groups of rows, such as blocks, shards and buckets, across shuffle partitions."""

from pyspark.sql import DataFrame

# Groups are a few megabytes each, so a large corpus has millions, more than Spark can track as shuffle partitions.
# Using a prime also avoids skew when the group IDs are all multiples of a power of two.
MAX_TASKS = 2**17 - 1


def deal(df: DataFrame, number: str, num_partitions: int) -> DataFrame:
    """Assign groups to partitions round-robin by the group ID column `number`, avoiding skew from hash collisions.

    The partition count is capped at `MAX_TASKS`, beyond which each partition holds more groups. Groups are buffered
    in Spark's sorter, which can spill to disk, and processed sequentially, so neither the result nor the memory
    required depends on the number of partitions.
    """
    return df.repartitionById(min(num_partitions, MAX_TASKS), number)
