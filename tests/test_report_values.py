"""Test reports on one small campaign against hand-computed values."""

import pytest

from dunlin.reports import queries
from tests.feeds import (
    make_call,
    debt,
    make_assignment,
    feb,
    make_portfolio,
    make_payment,
    write_feeds,
)


def make_promise_call(client: str, call_day: int, due_day: int, amount: float) -> dict:
    promise_fields = {"monto_compromiso": amount, "fecha_compromiso": feb(due_day)}
    return make_call(
        client, feb(call_day), nombre_agente="ana", management="PAGA", **promise_fields
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a report on the test campaign and collects the given columns as sorted tuples.

    Client 1 pays on the first and last day of a promise window and on the day after it. Client 2 never pays,
    and client 3 is never called.
    """
    source_dir = write_feeds(
        tmp_path_factory.mktemp("campaign"),
        calendario=[make_portfolio("P", feb(2))],
        asignacion_raw=[make_assignment(client, f"A{client}", "P") for client in "123"],
        tran_deuda_raw=[
            debt("A1", "B1", feb(2), 200.0),
            debt("A2", "B2", feb(3), 150.0),
            debt("A1", "B1", feb(5)),
        ],
        contactos_humano=[
            make_promise_call("1", 3, 5, 30.0),
            make_promise_call("1", 20, 1, 5.0),
            make_promise_call("2", 3, 21, 15.0),
            make_promise_call("2", 4, 22, 15.0),
            make_call("2", feb(3), 9, nombre_agente="luis"),
        ],
        pagos_raw=[
            make_payment("B1", feb(3), 10.0),
            make_payment("B1", feb(12), 20.0),
            make_payment("B1", feb(13), 40.0),
        ],
    )
    return lambda query, *columns: sorted(
        map(tuple, query(spark, source_dir).select(*columns).collect())
    )


def test_promise_matches_payments_from_call_date_through_grace_period(report):
    columns = (
        "cod_luna",
        "fecha_gestion",
        "pagos",
        "monto_pagado",
        "primer_pago",
        "estado",
    )
    assert report(queries.promise_fulfilment, *columns) == [
        (1, feb(3), 2, 30, feb(3), "CUMPLIDA"),
        (1, feb(20), 0, 0, None, "INCUMPLIDA"),
        (2, feb(3), 0, 0, None, "INCUMPLIDA"),
        (2, feb(4), 0, 0, None, "PENDIENTE"),
    ]


def test_funnel_stage_counts(report):
    stages = (
        "asignados",
        "con_deuda",
        "medibles",
        "gestionados",
        "con_compromiso",
        "con_pago",
        "compromiso_y_pago",
    )
    assert report(queries.collection_funnel, *stages) == [(3, 2, 1, 2, 2, 1, 1)]


def test_recovery_deduplicates_bills_and_target_is_inclusive(report):
    columns = (
        "cuentas",
        "monto_gestionable",
        "monto_recuperado",
        "tasa_recupero",
        "cumple_objetivo",
    )
    assert report(queries.recovery_vs_target, *columns) == [(3, 350, 70, 0.2, True)]


def test_cohorts_count_distinct_payers(report):
    columns = (
        "semana",
        "monto_semana",
        "monto_acumulado",
        "pagadores_acumulados",
        "pct_pagadores",
    )
    assert report(queries.recovery_cohorts, *columns) == [
        (0, 10, 10, 1, 33.33),
        (1, 60, 70, 1, 33.33),
    ]


def test_payments_are_bucketed_by_days_since_call(report):
    columns = (
        "orden",
        "rango_dias",
        "cantidad_pagos",
        "monto_total",
        "score_promedio",
        "porcentaje_del_total",
    )
    assert report(queries.payment_lag_distribution, *columns) == [
        (2, "MISMO_DIA", 1, 10, 0.8, 33.33),
        (5, "8_A_15_DIAS", 2, 60, 0.4, 66.67),
    ]


def test_agents_are_ranked_within_each_day(report):
    columns = (
        "fecha_gestion",
        "posicion",
        "operador_final",
        "efectividad",
        "monto_compromisos",
    )
    assert report(queries.operator_ranking, *columns) == [
        (feb(3), 1, "ana", 100, 45),
        (feb(3), 2, "luis", 0, 0),
        (feb(4), 1, "ana", 100, 15),
        (feb(20), 1, "ana", 100, 5),
    ]


def test_payments_by_type_and_effectiveness_category(report):
    types = (
        "pagos_puntuales",
        "pagos_tardios_pdp",
        "pagos_post_gestion",
        "pagos_espontaneos",
    )
    categories = (
        "efectividad_alta",
        "efectividad_media",
        "efectividad_baja",
        "sin_atribucion",
    )
    assert report(
        queries.payment_attribution_summary, *types, *categories, "dias_promedio"
    ) == [(0, 2, 1, 0, 1, 1, 1, 0, pytest.approx(19 / 3))]


def test_payments_are_attributed_to_agent_of_latest_call(report):
    columns = (
        "operador_atribuido",
        "total_pagos",
        "clientes",
        "pagos_con_pdp",
        "monto_total",
        "posicion",
    )
    assert report(queries.operator_collections, *columns) == [("ana", 3, 1, 3, 70, 1)]


def test_calls_by_day_and_by_hour(report):
    columns = (
        "fecha_gestion",
        "total_gestiones",
        "clientes_unicos",
        "monto_promedio_compromiso",
        "pct_efectividad",
    )
    assert report(queries.contact_channel_daily, *columns) == [
        (feb(3), 3, 2, 22.5, 66.67),
        (feb(4), 1, 1, 15, 100),
        (feb(20), 1, 1, 5, 100),
    ]
    columns = "hora", "total_gestiones", "compromisos", "monto_promedio"
    assert report(queries.promises_by_hour, *columns) == [
        (9, 1, 0, None),
        (12, 4, 4, 16.25),
    ]


def test_joining_client_debts_and_calls_does_not_fan_out(report):
    columns = (
        "es_medible",
        "clientes_asignados",
        "clientes_con_deuda",
        "gestiones_medibles",
        "monto_medible",
    )
    assert report(queries.manageability_report, *columns) == [
        (False, 2, 1, 3, 0),
        (True, 1, 1, 2, 200),
    ]


def test_repeat_calls_do_not_increase_coverage(report):
    columns = (
        "dia_campana",
        "gestiones",
        "clientes_dia",
        "clientes_acumulados",
        "pct_cobertura",
    )
    daily_coverage = report(queries.portfolio_daily_coverage, *columns)
    assert daily_coverage[:3] == [
        (1, 0, 0, 0, 0),
        (2, 3, 2, 2, 66.67),
        (3, 1, 1, 2, 66.67),
    ]
    assert daily_coverage[-1] == (27, 0, 0, 2, 66.67)


def test_debt_interval_ends_when_account_is_missing_from_file(report):
    assert report(
        queries.debt_spells,
        "cod_cuenta",
        "secuencia",
        "desde",
        "es_reactivacion",
        "estado_deuda",
    ) == [
        ("A1", 1, feb(2), False, "INACTIVA"),
        ("A1", 2, feb(5), True, "ACTIVA"),
        ("A2", 1, feb(3), False, "CERRADA"),
    ]
