"""Validate approximate results against exact values, and models against holdout data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunlin.functions.dates import Period
from dunlin.models import forecast, propensity
from dunlin.models import queries as models
from dunlin.models.segments import BEHAVIOUR_FEATURES, SegmentModel
from dunlin.plans.facts import Facts, open_facts
from dunlin.reports import debts, reach
from dunlin.reports.queries import approx_client_reach
from dunlin.settings import DEFAULTS, Settings
from tests.feeds import make_assignment, feb, make_portfolio
from tests.support import assert_same_rows


@pytest.fixture
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


def test_reach_is_within_five_percent(spark):
    calls_df = spark.range(60000).selectExpr(
        "pmod(xxhash64(id), 40000) AS cod_luna",
        "date_add(DATE '2026-01-29', int(log2(id + 1) / 3)) AS fecha_gestion",
        "if(id % 5 = 0, 'HUMANO', 'BOT') AS canal_origen",
    )
    clients_by_group = defaultdict(list)
    for client, day, channel in calls_df.collect():
        for period in (str(day), f"{day:%Y-%m}", "TOTAL"):
            clients_by_group[channel, period].append(client)
            clients_by_group["AMBOS", period].append(client)
    estimates = reach.estimate_reach(reach.daily_sketches(calls_df)).collect()
    assert len(estimates) == len(clients_by_group)
    for channel, period, call_count, approx_client_count in estimates:
        assert call_count == len(clients_by_group[channel, period])
        assert approx_client_count == pytest.approx(
            len(set(clients_by_group[channel, period])), rel=0.05, abs=2
        )


def test_reach_combines_sketches_stored_by_separate_runs(spark, messy_dir, warehouse):
    settings = Settings(warehouse_dir=warehouse.root)
    approx_client_reach(spark, messy_dir, settings, period=Period(last=feb(17)))
    incremental_df = approx_client_reach(
        spark, messy_dir, settings, period=Period(first=feb(17))
    )
    assert_same_rows(incremental_df, approx_client_reach(spark, messy_dir))


def test_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    staged_df = open_facts(spark, sample_dir, DEFAULTS).debts
    amounts_by_group = defaultdict(list)
    for day, portfolio_type, amount in staged_df.select(
        "fecha_deuda", "tipo_cartera", "monto_exigible"
    ).collect():
        if amount is not None:
            amounts_by_group[
                day.replace(day=1), portfolio_type or "SIN_CARTERA"
            ].append(amount)
    quantiles = debts.amount_quantiles(staged_df).collect()
    assert len(quantiles) == 5 * len(amounts_by_group)
    for month, portfolio_type, percentile, count, amount in quantiles:
        sorted_amounts = sorted(amounts_by_group[month, portfolio_type])
        tolerance = 0.01 * count + 1
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    clients = models.client_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(clients[BEHAVIOUR_FEATURES])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(clients.segmento).transform(
        "mean"
    )
    assert set(clients.segmento) == {1, 2, 3, 4, 5}
    assert clients.groupby(BEHAVIOUR_FEATURES).segmento.nunique().max() == 1
    assert (residuals**2).to_numpy().sum() <= 0.35 * (
        scaled_features**2
    ).to_numpy().sum()


@pytest.mark.parametrize("profiles", [0, 1, 3, 5])
def test_assigns_one_segment_per_profile_when_profiles_are_few(
    spark, tmp_path, profiles
):
    rows = [
        (calls, 0, 0, 0)
        for calls in range(1, profiles + 1)
        for _ in range(200 if calls == 1 else 1)
    ]
    behaviour_df = spark.createDataFrame(
        rows, ", ".join(f"{name} long" for name in BEHAVIOUR_FEATURES)
    )
    SegmentModel.fit(behaviour_df).save(spark, str(tmp_path / "model"))
    assigned = (
        SegmentModel.load(spark, str(tmp_path / "model"))
        .assign(behaviour_df)
        .distinct()
        .collect()
    )
    assert sorted(row.segmento for row in assigned) == list(range(1, profiles + 1))


def test_propensity_generalises_to_later_portfolios(spark, sample_dir):
    scores = models.payment_propensity(spark, sample_dir).toPandas()
    assert scores.probabilidad.between(0, 1).all()
    assert not scores.duplicated(["cod_luna", "archivo"]).any()
    assert len(scores) == open_facts(spark, sample_dir, DEFAULTS).cases.count()
    assert (scores.pago_21d.isna() == (scores.conjunto == "ABIERTO")).all()
    test_set = scores[scores.conjunto == "PRUEBA"]
    paid = test_set.pago_21d.astype(bool)
    auc = (test_set.probabilidad.rank()[paid].mean() - (paid.sum() + 1) / 2) / (
        ~paid
    ).sum()
    assert len(test_set) >= 200 and auc >= 0.58
    assert test_set.probabilidad.mean() == pytest.approx(paid.mean(), abs=0.12)


def test_propensity_features_do_not_leak_future_data(spark, messy_dir):
    facts = open_facts(spark, messy_dir, DEFAULTS)
    opening_date = feb(17)
    history_period = Period(last=opening_date - timedelta(1))
    as_of_filters = {
        "tran_deuda_raw": Period(last=opening_date).holds_instant("creado_el"),
        "contactos_bot": history_period.holds_instant("fecha_hora"),
        "contactos_humano": history_period.holds_instant("fecha_hora"),
        "pagos_raw": history_period.holds_instant("fecha_pago"),
        "calendario": F.col("fecha_asignacion") == opening_date,
    }
    raw_snapshot = facts.raw.replacing(
        **{
            name: facts.raw[name].filter(condition)
            for name, condition in as_of_filters.items()
        }
    )
    features_df = propensity.build_case_features(facts).filter(
        as_of_filters["calendario"]
    )
    assert_same_rows(
        features_df, propensity.build_case_features(Facts(raw_snapshot, facts.today))
    )


def test_propensity_defaults_to_fifty_percent_without_history(spark, feeds):
    raw = feeds(
        calendario=[make_portfolio("P", feb(20))],
        asignacion_raw=[make_assignment("1", "A", "P")],
    )
    (score,) = models.payment_propensity(spark, raw.source_dir).collect()
    assert tuple(score) == ("1", "P", "ABIERTO", None, pytest.approx(0.5))


def test_forecast_mae_is_within_tolerance_of_mean_baseline(spark, sample_dir):
    forecasts = models.collections_forecast(spark, sample_dir).toPandas()
    assert (
        len(forecasts) == 14 * forecasts.cartera.nunique()
        and (forecasts.monto_previsto >= 0).all()
    )
    mae, baseline_mae = (
        (forecasts[name] - forecasts.monto_real).abs().mean()
        for name in ("monto_previsto", "monto_base")
    )
    assert mae <= 1.25 * baseline_mae


def test_forecast_learns_weekly_seasonality_without_leaking_future_data(spark):
    def run_forecast(rows):
        payments_df = spark.createDataFrame(
            rows, "cartera string, fecha_pago date, monto_pagado double"
        )
        return (
            forecast.forecast_collections(payments_df, cut_off=feb(14))
            .orderBy("cartera", "fecha")
            .toPandas()
        )

    days = [feb(28) - timedelta(offset) for offset in range(90)]
    rows = [("A", day, 100.0) for day in days if day.weekday() < 5]
    rows += [
        ("dormant", date(2025, 1, 1), 5.0),
        ("refunds", feb(10), -28.0),
        ("new", feb(15), 5.0),
    ]
    result = run_forecast(rows)
    history_only_result = run_forecast([row for row in rows if row[1] <= feb(14)])
    assert list(result.monto_previsto) == pytest.approx(
        list(history_only_result.monto_previsto)
    )
    assert dict(zip(result.cartera, result.monto_base)) == pytest.approx(
        {"A": 500 / 7, "dormant": 0, "refunds": -1}
    )
    assert (result.monto_previsto >= 0).all()
    error, baseline_error = (
        (result[name] - result.monto_real).abs().sum()
        for name in ("monto_previsto", "monto_base")
    )
    assert error < baseline_error / 2
