"""Test that a live table has one row per key after every batch and recovers from a failure at any step of a write."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from dunlin.functions.dates import Period
from dunlin.streaming.live import LAST_BATCH, LiveSpec, LiveTable
from tests.feeds import feb
from tests.support import get_file_mtimes

TOTALS = LiveSpec(
    "totals",
    "key bigint, day date, amount bigint",
    "day",
    ("key", "day"),
    {"amount": "sum(amount)"},
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), TOTALS.columns).coalesce(
        1
    )


@pytest.fixture
def table(warehouse, rows):
    table = LiveTable(warehouse, TOTALS)
    table.add(rows(*((key, feb(1), 1) for key in range(100)), (0, feb(2), 1)), 0)
    return table


def amounts(table):
    return {(row.key, row.day): row.amount for row in table.read().collect()}


def read_parquet_amounts(table):
    """Read amounts directly from the table's Parquet files, asserting that keys are unique."""
    stored_rows = table.spark.read.parquet(table.path).collect()
    assert len({(row.key, row.day) for row in stored_rows}) == len(stored_rows)
    return {(row.key, row.day): row.amount for row in stored_rows}


def test_each_batch_keeps_keys_unique_and_other_partitions_unchanged(table, rows):
    other_partition_mtimes = get_file_mtimes(f"{table.path}/day={feb(2)}")
    dirs_per_batch = []
    for batch_id in range(1, 4):
        table.add(rows((7, feb(1), 4), (7, feb(1), 6)), batch_id)
        assert read_parquet_amounts(table)[7, feb(1)] == 1 + 10 * batch_id
        dirs_per_batch.append({file.parent for file in get_file_mtimes(table.path)})
    assert get_file_mtimes(f"{table.path}/day={feb(2)}") == other_partition_mtimes
    assert dirs_per_batch[0] == dirs_per_batch[-1]
    assert dict(
        table.read(Period.day(feb(1))).groupBy(LAST_BATCH).count().collect()
    ) == {0: 99, 3: 1}


@pytest.mark.parametrize(
    "step",
    ["before the draft", "after the draft", "a day half replaced", "before the mark"],
)
def test_retry_after_write_failure_applies_batch_exactly_once(
    warehouse, table, rows, monkeypatch, tmp_path, step
):
    original_write = DataFrameWriter.parquet

    def write_with_failure(writer, path, **options):
        is_staging = "_drafts" in path
        is_target = path == table.path
        if not (is_staging and step == "before the draft"):
            original_write(writer, path, **options)
        if is_target and step == "a day half replaced":
            Path(table.path, f"day={feb(1)}").rename(tmp_path / "not yet moved in")
        if is_target or (is_staging and "draft" in step):
            raise OSError("made-up fault")

    initial_amounts = amounts(table)
    batch_df = rows((0, feb(1), 10), (0, feb(2), 10), (0, feb(3), 10))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up fault"):
        patch.setattr(DataFrameWriter, "parquet", write_with_failure)
        table.add(batch_df, 1)
    restarted = LiveTable(warehouse, TOTALS)
    assert restarted.last_batch() == 0 and (
        "draft" not in step or amounts(restarted) == initial_amounts
    )
    for _ in range(2):
        restarted.add(batch_df, 1)
    assert read_parquet_amounts(restarted) == initial_amounts | {
        (0, feb(1)): 11,
        (0, feb(2)): 11,
        (0, feb(3)): 10,
    }


def test_rejects_incompatible_table_layout(warehouse, rows):
    table = LiveTable(warehouse, TOTALS)
    rows((0, feb(1), 1)).write.partitionBy("day").parquet(
        f"{table.path}/{LAST_BATCH}=0"
    )
    with pytest.raises(RuntimeError, match="built anew"):
        table.add(rows(), 1)


def test_empty_batch_is_committed_without_adding_rows(warehouse, rows):
    table = LiveTable(warehouse, TOTALS)
    assert (table.last_batch(), amounts(table)) == (-1, {})
    table.add(rows(), 0)
    assert (table.last_batch(), amounts(table)) == (0, {})
    table.add(rows((0, feb(1), 1)), 1)
    assert amounts(table) == read_parquet_amounts(table) == {(0, feb(1)): 1}
