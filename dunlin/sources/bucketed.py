"""Large keyed tables, bucketed so that merges avoid shuffling stored data and lookups avoid full scans."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import Period
from dunlin.operators.sizing import buckets_for, tasks_for
from dunlin.sources.files import folder_bytes, input_bytes, list_names, qualify_path
from dunlin.sources.table import COMPRESSION, Table

# Each merge task processes one bucket across all affected partitions. Above this limit, it is worth shuffling to get
# more, shorter tasks.
MAX_DAYS_IN_PLACE = 31
# Number of recent partitions whose maximum size is used to estimate the size of a partition being written.
RECENT_DAYS = 7

# Spark encodes the bucket ID in the file name.
_BUCKET_IN_NAME = re.compile(r"_(\d+)\.c\d+\.")


class BucketedTable(Table):
    """A `Table` with bucketed date partitions, where each bucket is sorted by the spec's `clustered_by` columns.

    Rows are bucketed by all key columns except the partition date, which avoids skew even when one client has a third
    of the rows. A merge shuffles only the incoming batch: each task joins its rows with one stored bucket and rewrites
    that bucket. Filters on a clustering column skip row groups using min/max statistics or Bloom filters.

    The bucket count depends on each partition's size, which avoids small files on a large cluster and oversized files
    as data volume grows. A partition with too few buckets is rebucketed by the next merge that touches it.

    Spark stores bucket metadata in its catalog, so writers register the directory as one external table per bucket
    count. The catalog need not be persistent: the files are plain Parquet, and the layout is inferred from their names.
    """

    def buckets(self, day: date) -> int:
        """Return the bucket count of a stored partition, or 0 if it is not bucketed.

        The count is always a power of two, so if the upper half of the buckets is empty, half the count is also valid.
        """
        files = [
            name
            for name in list_names(self.spark, self.folder(day))
            if not name.startswith(("_", "."))
        ]
        matches = [_BUCKET_IN_NAME.search(name) for name in files]
        return (
            1 << max(int(match[1]) for match in matches).bit_length()
            if matches and all(matches)
            else 0
        )

    def in_catalog(self, days: Iterable[date] = (), buckets: int = 0) -> str:
        """Register the table and the given date partitions in the catalog, and return its qualified name.

        Readers use the entry without `buckets`, which supports any bucket layout and is updated on every write.
        """
        spark = self.spark
        name = self._catalog_name(buckets)
        if not spark.catalog.tableExists(name):
            root = qualify_path(spark, self.root)
            database = name.partition(".")[0]
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(f'{root}/_catalog')}"
            )
            spark.sql(
                f"CREATE TABLE {name} {self._definition(buckets)} LOCATION {_quote_sql_string(f'{root}/{self.spec.name}')}"
            )
        if partitions := " ".join(map(self._partition_clause, days)):
            # This also invalidates the session's cached file listing for the table.
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        return name

    def _catalog_name(self, buckets: int) -> str:
        root = qualify_path(self.spark, self.root)
        return f"dunlin_{sha256(root.encode()).hexdigest()[:12]}.{self.spec.name}_{buckets}"

    def _definition(self, buckets: int) -> str:
        options = {
            "compression": COMPRESSION,
            "partitionOverwriteMode": "dynamic",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        for name in self.spec.clustered_by:
            # Each candidate is half the size of the previous one, so small files can use a 1 KiB Bloom filter.
            options[f"parquet.bloom.filter.candidates.number#{name}"] = "11"
            options[f"parquet.bloom.filter.enabled#{name}"] = "true"
        options_sql = ", ".join(
            f"'{option}' = '{value}'" for option, value in options.items()
        )
        layout_sql = f"PARTITIONED BY ({self.spec.partition})"
        if buckets:
            layout_sql += f" CLUSTERED BY ({', '.join(self.spec.bucket_keys)})"
            layout_sql += f" SORTED BY ({', '.join(self.spec.clustered_by)}) INTO {buckets} BUCKETS"
        return (
            f"({self.spec.schema}) USING parquet OPTIONS ({options_sql}) {layout_sql}"
        )

    def _partition_clause(self, day: date) -> str:
        return f"PARTITION ({self.spec.partition} = '{day.isoformat()}')"

    def _largest(self, days: Iterable[date]) -> int:
        return max(
            (folder_bytes(self.spark, self.folder(day)) for day in days), default=0
        )

    def _outgrow(self, buckets: int, days: list[date], batch_df: DataFrame) -> bool:
        """Check whether the largest partition or the average batch size per day needs over twice the bucket count."""
        return (
            buckets_for(
                self.spark, max(self._largest(days), input_bytes(batch_df) // len(days))
            )
            > 2 * buckets
        )

    def _pile_up(self, buckets: int, days: list[date], batch_df: DataFrame) -> bool:
        """Check whether multiple partitions plus the batch are too large to process with one task per bucket."""
        total_bytes = sum(
            folder_bytes(self.spark, self.folder(day)) for day in days
        ) + input_bytes(batch_df)
        return len(days) > 1 and tasks_for(self.spark, total_bytes) > buckets

    def _may_stay_in_place(self, days: list[date]) -> bool:
        return 0 < len(days) <= MAX_DAYS_IN_PLACE

    def _for_merge(
        self, days: list[date], batch_df: DataFrame
    ) -> tuple[DataFrame, int]:
        bucket_counts = (
            {day: self.buckets(day) for day in days}
            if self._may_stay_in_place(days)
            else {}
        )
        buckets = max(bucket_counts.values(), default=0)
        if (
            not buckets
            or self._outgrow(buckets, days, batch_df)
            or self._pile_up(buckets, days, batch_df)
        ):
            return super()._for_merge(days, batch_df)
        aligned_days = [day for day in days if bucket_counts[day] == buckets]
        df = self.spark.table(self.in_catalog(aligned_days, buckets)).filter(
            F.col(self.spec.partition).isin(aligned_days)
        )
        # Spark only recognizes that union inputs are co-partitioned after their table qualifiers are removed.
        df = df.select(*(F.col(name).alias(f"_{name}") for name in self.schema.names))
        if days_to_rebucket := [day for day in days if day not in aligned_days]:
            df = df.union(
                self.read_days(days_to_rebucket).repartition(
                    buckets, *self.spec.bucket_keys
                )
            )
        return df.toDF(*self.schema.names), buckets

    def _dealt(
        self, df: DataFrame, days: Collection[date], period: Period
    ) -> tuple[DataFrame, int]:
        """Estimate a bucket count and rebalance. Underestimates are safe, as large buckets are split across tasks."""
        stored_days = self.days()
        if expected_bytes := self._largest(
            {*stored_days[-RECENT_DAYS:], *set(days).intersection(stored_days)}
        ):
            buckets = buckets_for(self.spark, expected_bytes)
        else:
            # On the initial write only the input size is known, and it may be far larger than the output.
            buckets = buckets_for(
                self.spark,
                input_bytes(df),
                enough=self.spark.sparkContext.defaultParallelism,
            )
        bucket_id = F.pmod(F.hash(*self.spec.bucket_keys), F.lit(buckets))
        return (
            df.withColumn("_bucket", bucket_id).hint(
                "rebalance", self.spec.partition, "_bucket"
            ),
            buckets,
        )

    def _write(self, df: DataFrame, buckets: int) -> None:
        partition_col = self.spec.partition
        reordered_df = df.select(
            *(name for name in df.columns if name != partition_col), partition_col
        )
        reordered_df.write.insertInto(self.in_catalog(buckets=buckets), overwrite=True)

    def _announce(self, days: Collection[date]) -> None:
        if self.spark.catalog.tableExists(self._catalog_name(buckets=0)):
            self.in_catalog(days)

    def _clear(self, day: date) -> None:
        statement = f"INSERT OVERWRITE {self.in_catalog()} {self._partition_clause(day)} TABLE {{nothing}}"
        self.spark.sql(statement, nothing=self.empty().drop(self.spec.partition))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
