"""Upserts and selective overwrites on date-partitioned Parquet tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from io import BytesIO
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period
from dunlin.operators.lots import SHARD, Sharding
from dunlin.operators.merge import (
    ACTION,
    INSERTED,
    MATCHED,
    UNTOUCHED,
    merge_rows,
    take,
)
from dunlin.operators.sizing import buckets_for
from dunlin.sources.files import list_names, write_file_atomically
from dunlin.sources.lease import sole_writer
from dunlin.sources.scratch import materialize, scratch_scope

COMPRESSION = "zstd"

_DELETED = "deleted"


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a table.

    Attributes:
        name: Name of the table's directory.
        schema: Table schema as a DDL string.
        partition: Date column that the table is partitioned by; never null.
        keys: Primary key columns; never null.
        dated_by: Key column that determines the partition value, if the partition column is not part of the key.
        insert_only: Columns that a merge doesn't update by default, such as the initial load timestamp.
        incidental: Auxiliary columns stored for other jobs that are not outputs of the stage that loads the table.
        clustered_by: Clustering columns used for lookups. If set, the table is a `BucketedTable`.
    """

    name: str
    schema: str
    partition: str
    keys: tuple[str, ...] = ()
    dated_by: str | None = None
    insert_only: tuple[str, ...] = ()
    incidental: tuple[str, ...] = ()
    clustered_by: tuple[str, ...] = ()

    @property
    def bucket_keys(self) -> list[str]:
        return [key for key in self.keys if key != self.partition]


@dataclass(frozen=True)
class WriteResult:
    """Row counts for a write. A matched row counts as updated even if no value changed.

    Attributes:
        summary: Business metrics that the job reports for the written data, a few rows per day.
    """

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    summary: Sequence[Mapping[str, object]] = field(default=(), compare=False)

    @property
    def processed(self) -> int:
        return self.inserted + self.updated


class Table:
    """A Parquet table partitioned by day. Writes are rejected while another writer holds the table's lease.

    Writes use Spark's dynamic partition overwrite: only the affected partitions are read and rewritten, and the new
    files replace the old ones after every task has succeeded. A failed job leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.root = root
        self.path = f"{root}/{spec.name}"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.spec.schema)

    def days(self, period: Period = UNBOUNDED_PERIOD) -> list[date]:
        """List the dates of the existing partitions in the period."""
        prefix = f"{self.spec.partition}="
        dir_names = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(prefix)
        ]
        return sorted(
            day
            for name in dir_names
            if (day := date.fromisoformat(name.removeprefix(prefix))) in period
        )

    def read(self, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
        """Read a period without listing the files of other partitions. A table that doesn't exist reads as empty."""
        return self.read_days(self.days(period))

    def files(self, period: Period = UNBOUNDED_PERIOD) -> dict[date, list[str]]:
        """Return the data file names by partition date, omitting partitions without files."""
        files_by_day = defaultdict(list)
        for path in self.read(period).inputFiles():
            *_, partition_dir, file_name = path.split("/")
            files_by_day[date.fromisoformat(partition_dir.partition("=")[2])].append(
                file_name
            )
        return dict(files_by_day)

    def writing(self) -> AbstractContextManager[None]:
        """Hold the table's writer lease across multiple writes or a read-modify-write cycle."""
        return sole_writer(self.spark, self.root, self.spec.name)

    def append_row(self, row: Mapping[str, object]) -> None:
        """Append one row as a new file. No Spark job runs, so this works without executors and with other writers."""
        arrow_table = pa.Table.from_pylist([row], to_arrow_schema(self.schema))
        buf = BytesIO()
        pq.write_table(arrow_table.drop_columns(self.spec.partition), buf)
        write_file_atomically(
            self.spark,
            self.folder(row[self.spec.partition]),
            f"{uuid4()}.parquet",
            buf.getvalue(),
        )

    def merge(
        self,
        batch: DataFrame,
        *,
        update: Mapping[str, str] | None = None,
        within: Period | None = None,
        restating: Column | bool | None = None,
        corrections: DataFrame | None = None,
        lots: Sharding | None = None,
    ) -> WriteResult:
        """Upsert a batch: insert rows with new keys and update rows with existing keys.

        Args:
            batch: Source rows with all of the table's columns, at most one per key.
            update: Update expressions for matched rows, as in `merge_rows`. Defaults to the batch's values for all
                columns except keys and insert-only columns.
            within: Period covering the batch and every row it matches. Avoids a scan to find the affected partitions.
            restating: Predicate for the target rows in that period that are deleted if missing from the batch.
                True selects all of them and avoids reading the values that the batch replaces.
            corrections: Keyed values applied after the merge in the same write. They don't count as updates.
            lots: The batch's existing sharding on a subset of the keys. If set, the batch is not reshuffled.
        """
        if update is None:
            update = take(
                *(
                    name
                    for name in self.schema.names
                    if name not in self.spec.keys + self.spec.insert_only
                )
            )
        shard_cols = [SHARD] if lots else []
        period = within or UNBOUNDED_PERIOD
        batch = self._conform(batch, *shard_cols)
        keys = [*self.spec.keys, *shard_cols]
        with self.writing(), scratch_scope():
            days = self.days(period)
            if days and not within:
                batch = materialize(batch)
                changes = (
                    batch
                    if corrections is None
                    else batch.unionByName(corrections, allowMissingColumns=True)
                )
                days = self._days_touched(changes, days)
            elif not lots and self._may_stay_in_place(days):
                # Materialize the batch to get its size, which determines whether the existing bucket count is enough.
                batch = materialize(batch)
            target, num_buckets = (
                (lots.deal(self.read_days(days)), 0)
                if lots
                else self._for_merge(days, batch)
            )
            bucket_keys = self.spec.bucket_keys if num_buckets else ()
            merged = merge_rows(
                target,
                batch,
                keys,
                update,
                corrections=corrections,
                bucketed_by=bucket_keys,
                complete=restating is True,
            )
            if restating is not None:
                should_delete = F.lit(restating) & (F.col(ACTION) == UNTOUCHED)
                merged = merged.withColumn(
                    ACTION, F.when(should_delete, _DELETED).otherwise(F.col(ACTION))
                )
            if lots:
                # Shards already split large partitions, and each shard would write one file per bucket.
                num_buckets = buckets_for(self.spark, 0)
            elif not num_buckets:
                merged, num_buckets = self._dealt(merged, days, period)
            return self._overwrite(merged, num_buckets, days)

    def rewrite(self, df: DataFrame, days: Collection[date]) -> WriteResult:
        """Overwrite the partitions for `days` with `df`."""
        with self.writing():
            return self._overwrite(
                *self._dealt(
                    df.withColumn(ACTION, F.lit(INSERTED)), days, UNBOUNDED_PERIOD
                ),
                days,
            )

    def replace(
        self,
        df: DataFrame,
        period: Period = UNBOUNDED_PERIOD,
        where: Column | None = None,
        *,
        by_day: bool = False,
    ) -> WriteResult:
        """Replace the rows in a period, or only those matching `where`, with the rows of `df` in that period.

        Set `by_day` to write without a shuffle when each task's rows span only a few days, such as when they are read
        from another table.
        """
        partition_col = self.spec.partition
        should_delete = F.lit(True) if where is None else where.eqNullSafe(True)
        output = (
            self._conform(df)
            .filter(period.holds(partition_col))
            .withColumn(ACTION, F.lit(INSERTED))
        )
        deleted_counts = {}
        with self.writing():
            if days := self.days(period):
                target = self.read_days(days)
                deleted_counts = dict(
                    target.filter(should_delete)
                    .groupBy(partition_col)
                    .count()
                    .collect()
                )
                output = output.unionByName(
                    target.filter(~should_delete), allowMissingColumns=True
                )
            write_args = (
                (output, buckets_for(self.spark, 0))
                if by_day
                else self._dealt(output, days, period)
            )
            write_result = self._overwrite(*write_args, deleted_counts)
        return WriteResult(
            inserted=write_result.inserted, deleted=sum(deleted_counts.values())
        )

    def delete(self, period: Period, where: Column | None = None) -> WriteResult:
        return self.replace(self.empty(), period, where)

    def empty(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{self.spec.schema}>>)) LIMIT 0"
        )

    def folder(self, day: date) -> str:
        return f"{self.path}/{self.spec.partition}={day.isoformat()}"

    def read_days(self, days: Iterable[date]) -> DataFrame:
        paths = [self.folder(day) for day in days]
        if not paths:
            return self.empty()
        return (
            self.spark.read.schema(self.spec.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(self.schema)
        )

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        if missing_cols := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"rows for {self.spec.name} lack {', '.join(sorted(missing_cols))}"
            )
        return df.to(
            StructType([*self.schema, *(df.schema[name] for name in extra_cols)])
        )

    def _days_touched(self, batch: DataFrame, days: list[date]) -> list[date]:
        """Return the dates of the existing partitions that the batch inserts into or matches keys in."""
        partition_col = self.spec.partition
        dated_by = self.spec.dated_by
        affected = batch.select(partition_col)
        if dated_by:
            target = self.read_days(days).select(dated_by, partition_col).distinct()
            affected = affected.union(
                target.join(batch.select(dated_by).distinct(), dated_by).select(
                    partition_col
                )
            )
        return sorted(
            {day for (day,) in affected.distinct().collect()}.intersection(days)
        )

    def _may_stay_in_place(self, days: list[date]) -> bool:
        """Return whether a merge into these partitions might avoid shuffling their existing rows."""
        return False

    def _for_merge(self, days: list[date], batch: DataFrame) -> tuple[DataFrame, int]:
        """Return the target rows for `days` and their bucket count, or 0 if they aren't bucketed."""
        return self.read_days(days), 0

    def _dealt(
        self, df: DataFrame, days: Collection[date], period: Period
    ) -> tuple[DataFrame, int]:
        """Repartition the rows that will overwrite `days`, and return them with the bucket count per day.

        This prevents each task from writing a small file for every day, while still splitting large days across tasks.
        """
        return df if period.is_one_day else df.hint("rebalance", self.spec.partition), 0

    def _overwrite(
        self, df: DataFrame, num_buckets: int, stale_days: Iterable[date]
    ) -> WriteResult:
        """Overwrite the partitions present in `df` and clear any other `stale_days`. `df` needs an `ACTION` column."""
        partition_col = self.spec.partition
        action = F.col(ACTION)
        # Collect metrics in the write stage, where retried tasks are counted only once.
        observation = Observation()
        is_retained = ~action.eqNullSafe(_DELETED)
        df = df.observe(
            observation,
            F.count_if(action == INSERTED).alias("inserted"),
            F.count_if(action == MATCHED).alias("updated"),
            F.count_if(~is_retained).alias("deleted"),
            F.collect_set(F.when(is_retained, F.col(partition_col)))
            .cast("array<string>")
            .alias("days"),
        ).filter(is_retained)
        # Re-enter the lease to check that it hasn't expired while the write was being prepared.
        with self.writing():
            self._write(self._conform(df), num_buckets)
            metrics = observation.get
            self._announce(
                written_days := set(map(date.fromisoformat, metrics["days"]))
            )
            # Dynamic partition overwrite skips partitions with no output rows, so clear them explicitly.
            for day in set(stale_days) - written_days:
                self._clear(day)
        return WriteResult(metrics["inserted"], metrics["updated"], metrics["deleted"])

    def _write(self, df: DataFrame, num_buckets: int) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.spec.partition).parquet(
            self.path, compression=COMPRESSION
        )

    def _announce(self, days: Collection[date]) -> None:
        """Hook to publish newly written partitions to readers that don't list the table's directory."""

    def _clear(self, day: date) -> None:
        self.empty().drop(self.spec.partition).write.mode("overwrite").parquet(
            self.folder(day)
        )
