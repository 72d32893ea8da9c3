"""Verify that streaming results match batch results despite out-of-order rows and a replayed micro-batch."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from dunlin.plans.facts import Facts
from dunlin.settings import DEFAULTS
from dunlin.sources.raw import RawInputs
from dunlin.stages.calls import sequence_calls
from dunlin.stages.debts import DEBT_KEY
from dunlin.streaming import jobs
from dunlin.streaming.feeds import read_feed
from dunlin.streaming.live import LAST_BATCH, LiveTable
from tests.feeds import generate_edge_case_feeds, write_feed
from tests.support import assert_same_rows

CALL_FEEDS = ["contactos_bot", "contactos_humano"]


@pytest.fixture
def facts(spark, messy_dir):
    return Facts(RawInputs(spark, messy_dir), DEFAULTS.today)


@pytest.fixture
def stream(spark, warehouse, tmp_path, monkeypatch):
    """Return a function that runs a job over randomly ordered edge-case feeds in two micro-batches.

    The second micro-batch fails right after its merge and is replayed when the job restarts.
    """
    original_add, merge_results = LiveTable.add, []

    def merge_then_fail(table, *args, **kwargs):
        merge_results.append(original_add(table, *args, **kwargs))
        if len(merge_results) == 2:
            raise OSError("made-up fault")

    def write_input_files(name: str) -> Path:
        rows = generate_edge_case_feeds(seed=1)[name]
        random.Random(0).shuffle(rows)
        for part in range(2):
            write_feed(tmp_path / name / f"{part}.parquet", name, rows[part::2])
        return tmp_path / name

    def run_job(job, feed_names, spec, **options):
        monkeypatch.setattr(LiveTable, "add", merge_then_fail)
        feeds = [
            read_feed(spark, name, str(write_input_files(name)), files_per_batch=1)
            for name in feed_names
        ]
        with pytest.raises(StreamingQueryException, match="made-up fault"):
            job(*feeds, warehouse=warehouse, **options).awaitTermination()
        job(*feeds, warehouse=warehouse, **options).awaitTermination()
        assert len(merge_results) == 3
        return LiveTable(warehouse, spec).read().drop(LAST_BATCH)

    return run_job


def test_hourly_counts_match_batch(stream, facts):
    hour_start = F.window("timestamp_gestion", "1 hour").start.alias("hora_inicio")
    expected_df = facts.calls.groupBy(hour_start, "canal_origen").agg(
        F.expr("count(*) AS total_gestiones"),
        F.expr("count(nullif(management, '')) AS contactos_efectivos"),
        F.expr("count_if(es_compromiso) AS compromisos"),
        F.expr("max(weight_original) AS weight_maximo"),
    )
    assert_same_rows(
        stream(jobs.count_calls, CALL_FEEDS, jobs.HOURLY_CALLS).drop("mes"), expected_df
    )


def test_best_calls_match_batch(stream, facts):
    actual_df = stream(jobs.track_best_calls, CALL_FEEDS, jobs.BEST_CALLS)
    calls = sequence_calls(facts.calls).rows
    calls_with_counts = calls.withColumn(
        "gestiones", F.count("*").over(Window.partitionBy(*jobs.BEST_CALLS.keys))
    )
    best_calls = calls_with_counts.filter(
        "es_mejor_gestion_bot_dia OR es_mejor_gestion_humano_dia"
    )
    assert_same_rows(actual_df, best_calls.select(*actual_df.columns))


def test_debt_versions_match_batch(stream, facts):
    actual_df = stream(jobs.merge_debts, ["tran_deuda_raw"], jobs.LIVE_DEBTS)
    first_loads = facts.listings.groupBy(*DEBT_KEY).agg(
        F.min("creado_el").alias("primera_carga")
    )
    assert_same_rows(
        actual_df, facts.debts.join(first_loads, DEBT_KEY).select(*actual_df.columns)
    )


def test_payment_attribution_matches_batch(stream, facts):
    context = jobs.AttributionContext.condense(facts)
    stored_df = stream(
        jobs.attribute_receipts, ["pagos_raw"], jobs.LIVE_PAYMENTS, context=context
    )
    actual_df = stored_df.drop("micros_pagados")
    assert_same_rows(actual_df, facts.payments.select(*actual_df.columns))


def test_existing_table_without_checkpoint_is_rejected(
    spark, warehouse, facts, tmp_path
):
    debts = facts.listings.withColumn("primera_carga", F.col("creado_el"))
    LiveTable(warehouse, jobs.LIVE_DEBTS).add(debts.limit(1), 7)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        jobs.merge_debts(
            read_feed(spark, "tran_deuda_raw", str(tmp_path / "*.parquet")), warehouse
        )
