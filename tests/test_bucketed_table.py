"""Test the shuffle and I/O savings from bucketing and clustering.

Result equivalence is covered by the tests for unbucketed tables.
"""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dunlin.functions.dates import Period
from dunlin.operators.sizing import (
    BUCKET_BYTES,
    MAX_BUCKETS,
    MIN_BUCKETS,
    TASK_BYTES,
    buckets_for,
)
from dunlin.sources import bucketed
from dunlin.sources.bucketed import BucketedTable
from dunlin.sources.files import folder_bytes
from dunlin.sources.table import WriteResult, TableSpec
from tests.feeds import feb
from tests.support import explain_plan, count_scanned_rows

SCHEMA = "client bigint, item bigint, day date, alias string, amount bigint"
SPEC = TableSpec(
    "things",
    SCHEMA,
    "day",
    keys=("client", "item", "day"),
    clustered_by=("client", "alias"),
)


@pytest.fixture
def rows(spark):
    """Generate the same 30,000 keys on two days, skewed so that client 0 has a third of them."""
    keys_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS client", "id AS item", "md5(string(id)) AS alias"
    )
    return keys_df.withColumns(
        {"day": F.explode(F.lit([feb(1), feb(2)])), "amount": F.lit(1)}
    )


@pytest.fixture
def batch(spark):
    return spark.createDataFrame(
        [(1, 1, feb(1), "x", 5), (2, 2, feb(2), "y", 6), (1, 2, feb(2), "z", 7)], SCHEMA
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plan of each bucketed table write."""
    captured_plans = []
    original_write = BucketedTable._write

    def capture_plan_and_write(table, rows, buckets):
        captured_plans.append(explain_plan(rows))
        original_write(table, rows, buckets)

    monkeypatch.setattr(BucketedTable, "_write", capture_plan_and_write)
    return captured_plans


def avoids_target_shuffle(plan):
    above_scan, *scan_parts = re.split(r"(FileScan parquet spark_catalog.*)", plan)
    return (
        "SortMergeJoin" in above_scan
        and "Exchange" not in above_scan
        and "Bucketed: true" in scan_parts[0]
    )


def get_bucket_layout(table):
    return [table.buckets(day) for day in table.days()]


def assert_merges(table, batch, **options):
    assert table.merge(batch, **options) == WriteResult(inserted=1, updated=2)
    assert sorted(table.read().filter("amount > 1").collect()) == sorted(
        batch.collect()
    )
    assert table.read().count() == 60_001


def test_merge_shuffles_only_incoming_batch(spark, warehouse, rows, batch, plans):
    table = warehouse.table(SPEC)
    table.merge(rows)
    corrections_df = spark.createDataFrame(
        [(4, 4, feb(1), None, -1), (9, 9, feb(1), None, -1)], SCHEMA
    )
    assert_merges(table, batch, corrections=corrections_df)
    assert table.read().filter("amount < 0").select("client", "day").collect() == [
        (4, feb(1))
    ]
    assert avoids_target_shuffle(plans[-1])


def test_buckets_stay_balanced_and_sorted_despite_client_skew(warehouse, rows, batch):
    table = warehouse.table(SPEC)
    table.merge(rows)
    table.merge(batch)
    clients_per_file = [
        pq.read_table(file, partitioning=None)["client"].to_pylist()
        for file in table.read().inputFiles()
    ]
    assert len(clients_per_file) == sum(get_bucket_layout(table)) == 4
    assert all(
        clients == sorted(clients) and len(clients) == pytest.approx(15_000, rel=0.05)
        for clients in clients_per_file
    )


def test_lookups_skip_row_groups_using_min_max_stats_or_bloom_filters(
    warehouse, rows, batch, configure
):
    configure({"parquet.block.size": 32_000, "parquet.page.row.count.limit": 200})
    table = warehouse.table(SPEC)
    table.merge(rows)
    table.merge(batch)
    stored_df = table.read()
    assert count_scanned_rows(stored_df.filter("amount = 1")) > 50_000
    assert 2 <= count_scanned_rows(stored_df.filter("client = 20000")) < 2000
    assert 2 <= count_scanned_rows(stored_df.filter("alias = md5('20000')")) < 6000


def test_bucket_layout_persists_after_catalog_drop_and_config_change(
    spark, warehouse, rows, batch, configure, plans
):
    configure({MIN_BUCKETS: 4})
    table = warehouse.table(SPEC)
    table.merge(rows)
    spark.sql(f"DROP TABLE {table.in_catalog(buckets=4)}")
    configure({MIN_BUCKETS: 1})
    assert_merges(warehouse.table(SPEC), batch)
    assert get_bucket_layout(table) == [4, 4] and avoids_target_shuffle(plans[-1])


def test_unbucketed_partitions_are_bucketed_on_next_merge(warehouse, rows, batch):
    warehouse.table(replace(SPEC, clustered_by=())).merge(rows)
    table = warehouse.table(SPEC)
    assert get_bucket_layout(table) == [0, 0]
    assert_merges(table, batch)
    assert get_bucket_layout(table) == [2, 2]


def test_bucket_count_doubles_with_data_size(spark, configure):
    configure({BUCKET_BYTES: 100, MIN_BUCKETS: 1})
    assert [buckets_for(spark, size) for size in (0, 100, 101, 400, 401, 2**63)] == [
        1,
        1,
        2,
        4,
        8,
        MAX_BUCKETS,
    ]
    assert buckets_for(spark, 2**63, enough=6) == 8


def test_new_partition_bucket_count_is_based_on_earlier_partitions(
    spark, warehouse, rows, configure
):
    table = warehouse.table(SPEC)
    table.merge(rows.filter(rows.day == feb(1)))
    configure({BUCKET_BYTES: folder_bytes(spark, table.folder(feb(1))) // 7})
    table.merge(rows.filter(rows.day == feb(2)))
    assert get_bucket_layout(table) == [2, 8]


def test_oversized_partitions_are_rebucketed_only_once(
    spark, warehouse, rows, batch, configure, plans
):
    table = warehouse.table(SPEC)
    table.merge(rows)
    configure({BUCKET_BYTES: folder_bytes(spark, table.folder(feb(1))) // 7})
    assert_merges(table, batch)
    assert get_bucket_layout(table) == [8, 8] and not avoids_target_shuffle(plans[-1])
    assert table.merge(batch) == WriteResult(updated=3)
    assert get_bucket_layout(table) == [8, 8] and avoids_target_shuffle(plans[-1])


def test_large_batch_does_not_reuse_small_partition_buckets(
    warehouse, rows, configure, plans
):
    table = warehouse.table(SPEC)
    table.merge(rows.filter("item < 20"))
    configure({BUCKET_BYTES: 50_000})
    assert table.merge(rows, within=Period(feb(1), feb(2))) == WriteResult(
        inserted=59_960, updated=40
    )
    assert not avoids_target_shuffle(plans[-1])


def test_merge_rebalances_when_partition_count_exceeds_limit(
    warehouse, rows, batch, plans, monkeypatch
):
    monkeypatch.setattr(bucketed, "MAX_DAYS_IN_PLACE", 1)
    table = warehouse.table(SPEC)
    table.merge(rows)
    assert_merges(table, batch, within=Period(feb(1), feb(2)))
    assert "REBALANCE" in plans[-1]


def test_merge_rebalances_when_combined_partitions_exceed_task_size(
    spark, warehouse, rows, batch, configure, plans
):
    table = warehouse.table(SPEC)
    table.merge(rows)
    configure({TASK_BYTES: folder_bytes(spark, table.folder(feb(1))) * 2 // 3})
    assert_merges(table, batch)
    assert "REBALANCE" in plans[-1] and get_bucket_layout(table) == [2, 2]


def test_reads_and_merges_partitions_with_different_bucket_counts(
    spark, warehouse, rows, batch, configure, plans
):
    table = warehouse.table(SPEC)
    table_name = table.in_catalog()
    for day, num_buckets in ((feb(1), 2), (feb(2), 8)):
        configure({MIN_BUCKETS: num_buckets})
        table.merge(rows.filter(rows.day == day))
    assert get_bucket_layout(table) == [2, 8]
    assert spark.table(table_name).select("client", "item").distinct().count() == 30_000

    assert_merges(table, batch)
    assert (
        get_bucket_layout(table) == [8, 8]
        and avoids_target_shuffle(plans[-1])
        and len(table.read().inputFiles()) == 16
    )
    assert spark.table(table_name).count() == 60_001
    assert table.merge(rows) == WriteResult(updated=60_000)


@pytest.mark.parametrize("bucket", [0, 1, 3])
def test_infers_smaller_bucket_count_when_trailing_buckets_are_empty(
    warehouse, rows, configure, plans, bucket
):
    configure({MIN_BUCKETS: 16})
    table = warehouse.table(SPEC)
    single_bucket_df = rows.filter(f"pmod(hash(client, item), 16) = {bucket}")
    existing_count = table.merge(single_bucket_df).inserted
    configure({MIN_BUCKETS: 1})
    assert get_bucket_layout(table) == [bucket + 1] * 2
    assert table.merge(rows) == WriteResult(
        inserted=60_000 - existing_count, updated=existing_count
    ) and avoids_target_shuffle(plans[-1])


def test_merge_sees_writes_from_another_session(spark, warehouse, rows, batch):
    table = warehouse.table(SPEC)
    other_session = spark.newSession()
    table.merge(rows)
    assert spark.table(table.in_catalog(table.days(), buckets=2)).count() == 60_000
    BucketedTable(other_session, warehouse.root, SPEC).merge(
        other_session.createDataFrame([(5, 5, feb(1), "x", 1)], SCHEMA)
    )
    assert_merges(table, batch)


def test_small_files_have_small_bloom_filters(spark, warehouse, batch):
    table = warehouse.table(SPEC)
    table.merge(batch)
    assert folder_bytes(spark, table.folder(feb(1))) < 10_000
