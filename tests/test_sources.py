from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from dunlin.functions.dates import Period
from dunlin.sources import scratch
from dunlin.sources.raw import SchemaMismatch
from dunlin.sources.scratch import (
    materialize,
    materialize_in_buckets,
    materialized,
    scratch_root,
    scratch_scope,
)
from dunlin.sources.table import WriteResult, TableSpec
from tests.feeds import feb
from tests.support import get_executed_plan

SCHEMA = "key string, day date, amount bigint, origin string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture(params=[(), ("key",)], ids=["plain", "bucketed"])
def spec(request):
    return TableSpec(
        "things", SCHEMA, "day", keys=("key", "day"), clustered_by=request.param
    )


@pytest.fixture
def table(warehouse, spec, rows):
    table = warehouse.table(replace(spec, insert_only=("origin",)))
    initial_df = rows(
        ("a", feb(1), 1, "first"),
        ("a", feb(2), 2, "first"),
        ("b", feb(2), None, "first"),
    )
    assert table.merge(initial_df) == WriteResult(inserted=3)
    return table


def stored(table):
    return table.read().orderBy("day", "key").collect()


def test_merge_rewrites_only_affected_partitions(table, rows):
    files_before = table.read(Period.day(feb(1))).inputFiles()
    batch_df = rows(("a", feb(2), 5, "second"), ("c", feb(3), 6, "second"))
    assert table.merge(batch_df) == WriteResult(inserted=1, updated=1)
    assert table.merge(batch_df) == WriteResult(updated=2)
    assert table.merge(rows()) == WriteResult()
    assert stored(table) == [
        ("a", feb(1), 1, "first"),
        ("a", feb(2), 5, "first"),
        ("b", feb(2), None, "first"),
        ("c", feb(3), 6, "second"),
    ]
    assert table.read(Period.day(feb(1))).inputFiles() == files_before


def test_merge_does_not_duplicate_key_when_partition_date_changes(
    warehouse, spec, rows
):
    table = warehouse.table(replace(spec, keys=("key",), dated_by="key"))
    table.merge(rows(("a", feb(1), 1, "first")))
    assert table.merge(rows(("a", feb(2), 2, "second"))) == WriteResult(updated=1)
    assert stored(table) == [("a", feb(2), 2, "second")]


def test_replace_preserves_rows_outside_period_or_predicate(table, rows):
    write_result = table.replace(
        rows(("z", feb(2), 9, "second")), Period.day(feb(2)), F.col("amount") > 0
    )
    assert write_result == WriteResult(inserted=1, deleted=1)
    assert stored(table) == [
        ("a", feb(1), 1, "first"),
        ("b", feb(2), None, "first"),
        ("z", feb(2), 9, "second"),
    ]


def test_partition_can_be_deleted_and_reloaded(table, rows):
    assert table.delete(Period.day(feb(2))) == WriteResult(deleted=2)
    assert stored(table) == [("a", feb(1), 1, "first")]
    assert table.merge(rows(("a", feb(2), 3, "second"))) == WriteResult(inserted=1)


def test_failed_write_leaves_table_unchanged(table, rows):
    rows_before = stored(table)
    batch_df = rows(("a", feb(1), 1, "second"), ("a", feb(2), 0, "second"))
    failing_df = batch_df.withColumn(
        "amount",
        F.when(F.col("amount") == 0, F.raise_error("made-up fault")).otherwise(7),
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.merge(failing_df, within=Period(feb(1), feb(2)))
    assert stored(table) == rows_before


def test_merge_rejects_missing_columns(table, rows):
    with pytest.raises(ValueError, match="lack amount"):
        table.merge(rows().drop("amount"))


def test_feed_with_mismatched_schema_is_rejected(spark, feeds):
    raw = feeds()
    raw.check_schema("pagos_raw")
    mismatched_raw = raw.replacing(
        pagos_raw=spark.createDataFrame(
            [], "nro_documento bigint, fecha_pago timestamp"
        )
    )
    with pytest.raises(
        SchemaMismatch,
        match="nro_documento .* is bigint; monto_cancelado .* is missing",
    ):
        mismatched_raw.check_schema("pagos_raw")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(0, 3, numPartitions=1)) as df:
        scratch_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert df.count() == 3
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_dir = Path(
            materialize(outer_df).inputFiles()[0].removeprefix("file://")
        ).parent
    assert not scratch_dir.exists() and outer_df.count() == 3


def test_open_scratch_scopes_are_not_serialized_to_executors(spark):
    with scratch_scope():
        materialize(spark.range(3))
        assert (
            scratch._scopes.open
            and not cloudpickle.loads(cloudpickle.dumps(scratch._scopes)).open
        )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    assert (
        Path(scratch_root(SimpleNamespace(conf={}, sparkContext=context))).parent
        == tmp_path
    )


def test_bucketed_materialization_groups_without_shuffle_and_cleans_up(spark):
    tables_before = spark.catalog.listTables()
    with scratch_scope():
        bucketed_df = materialize_in_buckets(
            spark.range(100).selectExpr("id % 10 AS key"), "key", 4
        )
        assert dict(bucketed_df.groupBy("key").count().collect()) == dict.fromkeys(
            range(10), 10
        )
        assert "Exchange" not in get_executed_plan(bucketed_df.groupBy("key").count())
        assert spark.catalog.listTables() == tables_before
        files = [
            Path(file.removeprefix("file://")) for file in bucketed_df.inputFiles()
        ]
        assert 1 < len(files) <= 4 and files[0].exists()
    assert not files[0].parent.exists()
