"""Test the shuffle volume and per-task data size of the loads. All IDs are synthetic."""

import re
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dunlin.operators.groups import GROUP_ROWS, GroupedRows, with_row_number
from dunlin.operators.lots import Sharding
from dunlin.operators.sizing import SKEWED_GROUP_ROWS, SHARD_ROWS, TASK_BYTES
from dunlin.operators.standings import rank_as_of_start
from dunlin.plans import loads
from dunlin.quality.checks import exactly_one, measure, no_rows_where
from dunlin.reports.kpi import dashboard_sql
from dunlin.sources import scratch
from dunlin.sources.table import WriteResult, Table, TableSpec
from dunlin.stages.calls import sequence_calls
from dunlin.stages.contacts import stage_contacts
from tests.feeds import make_call, debt, make_assignment, feb, make_portfolio
from tests.support import explain_plan, rows_shuffled


@pytest.fixture
def shuffled(monkeypatch):
    """Record the input columns of each shuffle, grouped by table write."""
    shuffles_per_write = []
    original_overwrite = Table._overwrite

    def overwrite_spy(table, df, buckets, outdated_days):
        exchange_inputs = re.findall(
            r"\) Exchange\nInput.*", explain_plan(df, "formatted")
        )
        shuffles_per_write.append(
            [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
        )
        return original_overwrite(table, df, buckets, outdated_days)

    monkeypatch.setattr(Table, "_overwrite", overwrite_spy)
    return shuffles_per_write


@pytest.fixture
def rows_copied(monkeypatch, tmp_path):
    """Return a function that counts the rows materialized to scratch storage so far."""
    monkeypatch.setattr(scratch, "scratch_root", lambda spark: str(tmp_path))
    return lambda: sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame where key 0 has 1,000 of the 3,000 rows."""
    configure({SKEWED_GROUP_ROWS: 100})
    return spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")


def make_daily_calls(*days):
    return [
        make_call(str(client_id), feb(day))
        for client_id in range(1, 21)
        for day in days
    ]


def get_shuffled_columns(df):
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", explain_plan(df, "formatted"))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_shards_are_balanced_and_span_few_days(spark, configure):
    configure({SHARD_ROWS: 500})
    day_expr = "date_add(DATE '2026-02-01', int(if(id < 20000, 0, id % 20 + 1))) AS day"
    df = spark.range(40_000).selectExpr("id", day_expr, "1 AS size")
    sharded_df = Sharding.of(df, "day", "id", "size").deal(df)
    partition_stats = (
        sharded_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_distinct("day"))
        .collect()
    )
    assert (
        len(partition_stats) >= 80
        and sum(row_count for _, row_count, _ in partition_stats) == 40_000
    )
    assert all(
        row_count < 600 and day_count <= 2
        for _, row_count, day_count in partition_stats
    )


def test_load_and_full_reload_do_not_shuffle_enriched_contacts(
    loader_of, configure, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert loader_of(contactos_bot=make_daily_calls(1, 2, 3)).contacts() == WriteResult(
        inserted=60
    )
    assert loader_of(contactos_bot=make_daily_calls(2, 3, 4)).contacts() == WriteResult(
        inserted=20, updated=40, deleted=20
    )
    shuffles = [columns for write in shuffled for columns in write]
    assert sum("timestamp_gestion" in columns for columns in shuffles) == 2
    assert not [columns for columns in shuffles if "nivel_2" in columns]


def test_numbering_stored_rows_materializes_only_skewed_groups(skewed, rows_copied):
    numbered_df = with_row_number(skewed, ["key"], ["id"], "place", sized_by=skewed)
    assert (
        numbered_df.filter("place = if(key = 0, id div 3, 0) + 1").count()
        == numbered_df.count()
        == 3000
    )
    assert rows_copied() == 1000


def test_rank_as_of_start_materializes_only_skewed_groups(skewed, rows_copied):
    ranked_df = rank_as_of_start(
        skewed, ["key"], ["id"], (F.lit(1), F.lit(1)), range(1, 2), "place"
    )
    assert (
        ranked_df.filter("place = if(key = 0, id div 3, 0) + 1").count()
        == ranked_df.count()
        == 3000
    )
    assert rows_copied() == 1000


@pytest.mark.parametrize("clustered_by", [(), ("id",)], ids=["plain", "bucketed"])
def test_tables_use_zstd_compression(spark, warehouse, clustered_by):
    table = warehouse.table(
        TableSpec(
            "ids",
            "id bigint, day date",
            "day",
            ("id", "day"),
            clustered_by=clustered_by,
        )
    )
    table.merge(spark.range(100).withColumn("day", F.lit(feb(1))))
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in table.read().inputFiles()
    } == {"ZSTD"}


def test_contact_load_summary_shuffles_clients_once(loader_of, monkeypatch):
    shuffles, original_report = [], loads._report

    def report_spy(outcome, summary):
        shuffles.extend(get_shuffled_columns(summary))
        original_report(outcome, summary)

    monkeypatch.setattr(loads, "_report", report_spy)
    loader = loader_of(
        calendario=[make_portfolio(name, feb(1)) for name in "AB"],
        asignacion_raw=[make_assignment("1", "a", name) for name in "AB"],
        contactos_bot=make_daily_calls(1),
    )
    (totals,) = replace(loader, from_raw=True).contacts().summary
    assert (
        totals["total_gestiones"],
        totals["clientes_unicos"],
        totals["mejores_gestiones"],
    ) == (21, 20, 21)
    (client_shuffle,) = [columns for columns in shuffles if "cod_luna" in columns]
    assert "archivo_cartera" not in client_shuffle


def test_dashboard_view_shuffles_clients_once_without_aggregates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    contacts_df = spark.range(12, numPartitions=2).selectExpr(
        "id % 4 AS cod_luna",
        "if(id < 8, 'A', 'B') AS archivo_cartera",
        "date_add(DATE '2026-02-01', int(id div 8)) AS fecha_gestion",
        "'BOT' AS canal_origen",
        "if(id < 8, 'TEMPRANA', 'OTRAS') AS tipo_cartera",
        "DATE '2026-02-04' AS fecha_vencimiento_cliente",
        "true AS es_contacto_efectivo",
        "id < 4 AS es_compromiso",
        "id AS weight_original",
        "'TERCERO' AS nivel_1",
    )
    payments_df = spark.range(2).selectExpr(
        "'1' AS cod_luna",
        "'A' AS id_archivo_asignacion",
        "DATE '2026-02-01' AS fecha_compromiso",
    )
    tables = {
        "contacts": scratch.materialize(contacts_df),
        "payments": scratch.materialize(payments_df),
    }
    view_df = spark.sql(
        dashboard_sql("{contacts}", "{payments}", "DATE '2026-02-28'"), **tables
    )
    (client_shuffle,) = [
        columns
        for columns in get_shuffled_columns(view_df)
        if {"cod_luna", "tipo_cartera"} <= columns
    ]
    assert not client_shuffle & {"count", "sum", "total_gestiones"}
    totals_df = view_df.select(
        "dia_calendario", "total_gestiones", "total_pagos_efectivos"
    )
    assert sorted(totals_df.collect()) == [(feb(1), 8, 2), (feb(2), 4, 0)]


def test_load_and_full_reload_do_not_shuffle_enriched_debts(
    loader_of, configure, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def load_debts(*days):
        raw_debts = [
            debt("a", str(bill_id), feb(day)) for bill_id in range(20) for day in days
        ]
        return replace(loader_of(tran_deuda_raw=raw_debts), closes=False).debts()

    assert load_debts(1, 2, 3) == WriteResult(inserted=60)
    assert load_debts(2, 3, 4) == WriteResult(inserted=20, updated=40, deleted=20)
    assert not [
        columns
        for write in shuffled
        for columns in write
        if "tipo_activacion" in columns
    ]


@pytest.mark.parametrize("crowded_rows", [10**9, 100], ids=["even", "crowded"])
def test_nested_checks_on_stored_rows_share_one_shuffle(
    skewed, configure, crowded_rows
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            SKEWED_GROUP_ROWS: crowded_rows,
            TASK_BYTES: 500,
        }
    )
    df = skewed.selectExpr("key", "if(id = 3, 0, id) AS id")
    checks = [
        exactly_one("repeated", ["key", "id"]),
        exactly_one("leaderless", ["key"], where="id = key AND id <> 1"),
        no_rows_where("late", "id >= 2990"),
    ]
    violations_df = measure(df, checks, stored=True)
    assert rows_shuffled(violations_df) < 3300
    assert violations_df.collect() == [(1, 2, 10)]


def test_skew_detection_does_not_shuffle_every_small_group_size(spark, monkeypatch):
    sizes_df = spark.range(50_000).selectExpr(
        "id AS key", f"if(id = 7, 200000, 2) AS {GROUP_ROWS}"
    )
    input_counts, rollup = [], type(sizes_df).rollup
    monkeypatch.setattr(
        type(sizes_df),
        "rollup",
        lambda df, key: input_counts.append(df.count()) or rollup(df, key),
    )
    assert GroupedRows.of(
        sizes_df.select("key"), ["key"], sized_by=sizes_df
    ).crowded.collect() == [(7,)]
    assert 0 < sum(input_counts) < 500


def test_sequence_calls_preserves_raw_document_strings_and_sort_order(loader_of):
    documents = [" 7", "+7", "007", "7", "7 "]
    calls = loader_of(
        contactos_bot=[make_call(document, feb(1)) for document in reversed(documents)]
    ).facts.calls
    numbered_df = sequence_calls(calls).rows.select("secuencia_gestion", "document")
    assert sorted(numbered_df.collect()) == list(enumerate(documents, 1))


def test_monthly_ranking_stores_cumulative_weights_only_for_days_with_calls(
    loader_of, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "scratch_root", lambda spark: str(tmp_path))
    weights = {
        date(2026, 1, 1): 5,
        date(2026, 1, 2): None,
        date(2026, 1, 17): -7,
        date(2026, 1, 31): 30,
    }
    facts = loader_of(
        contactos_bot=[
            make_call("1", day, weight=weight) for day, weight in weights.items()
        ]
    ).facts
    contacts_df = stage_contacts(facts.calls, facts.cases, facts.debt_sightings())
    cumulative_weights = dict(
        contacts_df.select("fecha_gestion", "weight_acumulado_mes_canal").collect()
    )
    assert cumulative_weights == dict(zip(weights, [5, 5, -2, 28]))
    scratch_rows = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]
    assert [row["_running"] for row in scratch_rows if "_running" in row] == [
        [5, 5, -2, 28]
    ]
