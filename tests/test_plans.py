"""Tests for physical plan properties that cannot be verified from query results."""

import re

import pyarrow.parquet as pq
import pytest

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period
from dunlin.operators.lots import SHARD
from dunlin.plans.facts import open_facts
from dunlin.quality.suites import check_all
from dunlin.reports.calls import channel_daily, operator_ranking
from dunlin.reports.debts import daily_dashboard, load_summary
from dunlin.reports.kpi import dashboard_days
from dunlin.reports.queries import collection_funnel
from dunlin.settings import DEFAULTS
from dunlin.sources import scratch
from dunlin.stages.contacts import stage_contacts_sharded, stage_contacts
from dunlin.stages.debts import stage_debts
from tests.feeds import EDGE_CASE_DATES, feb
from tests.support import explain_plan


@pytest.fixture
def facts(spark, messy_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return open_facts(spark, messy_dir, DEFAULTS)


def count_shuffles_with_column(column, df):
    return sum(
        f"{column}#" in inputs
        for inputs in re.findall(r"\) Exchange\nInput.*", explain_plan(df, "formatted"))
    )


def get_sort_keys(df):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"\bSort \[(.*)\]", explain_plan(df))
    ]


def test_debts_are_deduplicated_numbered_and_assigned_in_one_shuffle(facts):
    debts = stage_debts(facts.raw["tran_deuda_raw"], facts.assignments, facts.calendar)
    assert count_shuffles_with_column("nro_documento", debts) == 1


def test_debt_dashboard_adds_no_expand_or_account_shuffle(facts):
    dashboard = daily_dashboard(facts.debts)
    assert "Expand" not in explain_plan(dashboard)
    assert count_shuffles_with_column(
        "cod_cuenta", dashboard
    ) == count_shuffles_with_column("cod_cuenta", facts.debts)


def test_quality_checks_do_not_rescan_debt_feed_after_staging(facts):
    assert not [
        file for file in check_all(facts).inputFiles() if "tran_deuda_raw" in file
    ]


@pytest.mark.parametrize("hindsight", [True, False])
def test_calls_are_shuffled_once(facts, hindsight):
    contacts = stage_contacts(
        facts.calls, facts.cases, facts.debt_sightings(), hindsight=hindsight
    )
    assert count_shuffles_with_column("timestamp_gestion", contacts) == 1


def test_funnel_does_not_rescan_debt_feed_after_aggregating_bills(spark, messy_dir):
    assert not [
        file
        for file in collection_funnel(spark, messy_dir).inputFiles()
        if "tran_deuda_raw" in file
    ]


def test_debt_dates_are_packed_by_month_before_shuffle(facts):
    assert count_shuffles_with_column("fecha_deuda", facts.debt_sightings()) == 0


def test_as_of_joins_have_no_range_conditions(facts):
    for stage_df in (
        facts.debts,
        facts.debt_sightings(),
        facts.traced_payments,
        facts.payments,
    ):
        assert not re.search(
            "Join condition: .* [<>]=? ", explain_plan(stage_df, "formatted")
        )


def test_month_to_date_ranks_do_not_explode_clients_across_days(facts):
    contacts = stage_contacts(
        facts.calls, facts.cases, facts.debts.limit(0), hindsight=False
    )
    assert "explode(sequence" not in explain_plan(contacts, "formatted")


def test_daily_quality_checks_do_not_materialize_history(facts, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "scratch_root", lambda spark: str(tmp_path))
    check_all(facts, Period.day(EDGE_CASE_DATES[0]))
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert 0 < rows_written < facts.calls.count() / 3


def test_daily_calls_push_down_date_filter_and_prune_notes(facts):
    plan = explain_plan(channel_daily(facts.calls_in(Period.day(feb(17)))), "formatted")
    assert plan.count("LessThanOrEqual(fecha_hora") == 2
    assert "n3:string" not in plan


def test_dashboard_pushes_down_month_filter(facts):
    assert (
        explain_plan(dashboard_days(facts, [feb(17)]), "formatted").count(
            "LessThanOrEqual(fecha_hora"
        )
        == 2
    )


def test_operator_ranking_does_not_scan_bot_feed(facts):
    assert "contactos_bot" not in explain_plan(
        operator_ranking(facts.calls), "formatted"
    )


def test_skewed_calls_are_not_rescanned_after_aggregation_and_split(facts, as_if_large):
    contacts = stage_contacts(facts.calls, facts.cases, facts.debt_sightings())
    assert "_crowded" in explain_plan(contacts)
    assert not [file for file in contacts.inputFiles() if "contactos_" in file]


def test_debts_and_payments_push_down_period_filter(facts):
    week = Period(feb(21), feb(28))
    assert "GreaterThanOrEqual(creado_el" in explain_plan(
        facts.debts_loaded_in(week), "formatted"
    )
    assert "GreaterThanOrEqual(fecha_pago" in explain_plan(
        facts.received_payments_in(week), "formatted"
    )


def test_sharded_calls_are_sorted_by_client_first(facts):
    contacts = stage_contacts_sharded(
        facts.calls, facts.cases, facts.debt_sightings()
    ).rows
    assert {keys[0] for keys in get_sort_keys(contacts) if SHARD in keys} == {
        "cod_luna"
    }


def test_shared_facts_trace_and_attribute_payments_once(facts):
    shared_facts = facts.shared()
    assert shared_facts.traced_payments.count() == facts.traced_payments.count() > 0
    assert "Exchange" not in explain_plan(shared_facts.payments) + explain_plan(
        shared_facts.traced_payments
    )


def test_debt_sorts_share_account_and_date_prefix(facts):
    sort_keys = get_sort_keys(
        load_summary(
            facts.debts_per_load(UNBOUNDED_PERIOD), facts.calendar, UNBOUNDED_PERIOD
        )
    )
    assert {keys[0] for keys in sort_keys if "cod_cuenta" in keys} == {"cod_cuenta"}
    assert {keys[1] for keys in sort_keys if "nro_documento" in keys} == {"fecha_deuda"}
