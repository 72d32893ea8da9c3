"""Sharding that uses a single shuffle both to group rows by day and key and to write them partitioned by day.

Hash partitioning by day and key gives every task part of every day, so the output rows, by then at their widest,
would need another shuffle before the write. Instead, rows are ordered by day and then by key hash, and split into
equal-sized shards. Each task gets one shard: part of a large day, or a few small days.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.operators.sizing import rows_per_shard

SHARD = "_lot"


@dataclass(frozen=True)
class Sharding:
    """An assignment of rows to shards.

    DataFrames with the same sharding are co-partitioned, so windows and joins with `SHARD` among their keys need no
    further shuffle. It should be the last key: a sort resolves most comparisons on its first key, and all rows in a
    task have the same shard.
    """

    number: Column
    count: int

    @classmethod
    def of(
        cls, totals: DataFrame, day_col: str, key_col: str, count_col: str
    ) -> Sharding:
        """Build a sharding from the row counts in `count_col` of `totals`. Collects one count per day to the driver."""
        spans, total_rows = [], 0
        for epoch_day, row_count in sorted(
            totals.groupBy(F.unix_date(day_col)).agg(F.sum(count_col)).collect()
        ):
            spans.append(f"{epoch_day}, array({total_rows}L, {row_count}L)")
            total_rows += row_count
        # Rows from days missing from `totals` are distributed across all shards.
        fallback = f"array(0L, {max(total_rows, 1)}L)"
        span = (
            f"coalesce(try_element_at(map({', '.join(spans)}), unix_date({day_col})), {fallback})"
            if spans
            else fallback
        )
        shard_size = rows_per_shard(totals.sparkSession, total_rows)
        shard_id = F.expr(
            f"coalesce(int(({span}[0] + pmod(xxhash64({key_col}), {span}[1])) div {shard_size}), 0)"
        )
        return cls(shard_id, max(math.ceil(total_rows / shard_size), 1))

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the `SHARD` column and repartition into one partition per shard."""
        return df.withColumn(SHARD, self.number).repartitionById(
            self.count, F.col(SHARD)
        )
