"""Keyed streaming sink tables that upsert each micro-batch exactly once."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period
from dunlin.sources.files import list_names, write_file_atomically
from dunlin.sources.scratch import materialized
from dunlin.sources.table import TableSpec
from dunlin.sources.warehouse import Warehouse

# Column holding the ID of the last batch that updated the row.
LAST_BATCH = "ultimo_lote"

_DRAFTED, _STORED = "_drafted-", "_stored-"


@dataclass(frozen=True)
class LiveSpec:
    """Schema, partitioning and merge rules of a live table.

    Attributes:
        name: Name of the table directory.
        columns: DDL schema, excluding `LAST_BATCH`.
        partition: Date column to partition by. Must be one of the keys.
        keys: Non-null columns that uniquely identify a row.
        combine: SQL aggregate for each non-key column, used to merge rows with the same key. Aggregating
            incrementally must give the same result as aggregating all rows at once.
    """

    name: str
    columns: str
    partition: str
    keys: tuple[str, ...]
    combine: Mapping[str, str]

    def combined(self, df: DataFrame) -> DataFrame:
        aggregates = {**self.combine, LAST_BATCH: f"max({LAST_BATCH})"}
        return df.groupBy(*self.keys).agg(
            *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        )


class LiveTable:
    """A plain Parquet table, partitioned by day, that has one row per key after every batch.

    Each batch is merged with existing rows from the affected partitions only. The result is written to a staging
    directory, then committed using dynamic partition overwrite. A replay that finds fully staged output repeats
    only the commit, so a failure at any point, even between partitions, causes no data loss or duplication.
    Batches alternate between two staging directories, so staging data does not accumulate.
    """

    def __init__(self, warehouse: Warehouse, spec: LiveSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self._table = warehouse.table(
            TableSpec(spec.name, f"{spec.columns}, {LAST_BATCH} bigint", spec.partition)
        )
        self.path = self._table.path

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        if any(
            name.startswith(f"{LAST_BATCH}=")
            for name in list_names(self.spark, self.path)
        ):
            raise RuntimeError(
                f"{self.path} isn't partitioned by day, so it must be built anew"
            )
        filenames = [
            name
            for slot in range(2)
            for name in list_names(self.spark, self._draft_folder(slot))
        ]
        return max(
            (
                int(name.removeprefix(_STORED))
                for name in filenames
                if name.startswith(_STORED)
            ),
            default=-1,
        )

    def read(self, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
        return self._table.read(period)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which may contain duplicate keys. Batches that are already committed are skipped."""
        staging_dir = self._draft_folder(batch_id)
        with self._table.writing():
            if batch_id <= self.last_batch():
                return
            if f"{_DRAFTED}{batch_id}" not in list_names(self.spark, staging_dir):
                self._write_draft(
                    batch_df.withColumn(LAST_BATCH, F.lit(batch_id)), staging_dir
                )
                write_file_atomically(
                    self.spark, staging_dir, f"{_DRAFTED}{batch_id}", b""
                )
            self._table.rewrite(
                self.spark.read.schema(self._table.schema).parquet(staging_dir), days=()
            )
            write_file_atomically(self.spark, staging_dir, f"{_STORED}{batch_id}", b"")

    def _write_draft(self, batch_df: DataFrame, staging_dir: str) -> None:
        table = self._table
        with materialized(self.spec.combined(batch_df).to(table.schema)) as merged_df:
            affected_days = {
                day
                for (day,) in merged_df.select(self.spec.partition).distinct().collect()
            }
            if existing_days := sorted(affected_days.intersection(table.days())):
                merged_df = self.spec.combined(
                    table.read_days(existing_days).union(merged_df)
                ).to(table.schema)
            merged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(staging_dir)

    def _draft_folder(self, batch_id: int) -> str:
        return f"{self.path}/_drafts/{batch_id % 2}"
