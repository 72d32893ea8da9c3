"""Test summaries, rankings and log reports on a small one-month dataset against hand-calculated values."""

import json
from datetime import date, timedelta

import pytest

from dunlin.catalog import get_named_queries
from dunlin.functions.dates import Period
from dunlin.plans.facts import open_facts
from dunlin.reports.publishing import publish
from dunlin.settings import DEFAULTS, Settings
from tests.feeds import (
    at,
    make_call,
    debt,
    make_assignment,
    feb,
    make_portfolio,
    make_payment,
    write_feeds,
)

SETTINGS = Settings(today=feb(5), process_date=feb(2), history_start=feb(1))


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory) -> str:
    """Write feeds with clients 1 and 2 in an early-stage portfolio that closes on February 4.

    Only client 1 has debt on the portfolio's measurement date.
    """
    promise_to_pay = {
        "management": "SI",
        "monto_compromiso": 60.0,
        "fecha_compromiso": feb(4),
    }
    debt_run = {"proceso": "p", "etapa": "stage_deudas", "fecha_inicio": at(feb(3), 1)}
    payment_run = {"stage_name": "PAGOS", "fecha_proceso": feb(2)}
    return write_feeds(
        tmp_path_factory.mktemp("month"),
        calendario=[
            make_portfolio(
                "Temprana",
                feb(2),
                fecha_cierre=feb(4),
                cant_cod_luna_unique=2,
                cantcuenta=3,
            ),
            make_portfolio("Later", feb(5), fecha_trandeuda=feb(4), cantcuenta=0),
        ],
        asignacion_raw=[
            make_assignment("1", "A", "Temprana"),
            make_assignment("2", "Z", "Temprana"),
        ],
        tran_deuda_raw=[
            debt("A", "B", feb(2)),
            debt("A", "B", feb(2), 90.0, creado_el=at(feb(3))),
            debt("Z", "Y", feb(3), 30.0),
            debt("A", "B", feb(3), 80.0),
            debt("A", "C", feb(3), -5.0),
            debt("stray", "X", feb(5), None),
        ],
        contactos_bot=[
            make_call("1", feb(2), 9, weight=2),
            make_call("2", feb(2), 10, weight=5, management="SI"),
            make_call("1", feb(3), 9, weight=1),
            make_call("1", feb(4), 9, weight=4, management="SI"),
        ],
        contactos_humano=[make_call("1", feb(4), 15, weight=1, **promise_to_pay)],
        pagos_raw=[
            make_payment("B", feb(4), 60.0),
            make_payment("Y", feb(5), 10.0),
            make_payment("unknown", feb(5)),
        ],
        tarifa_canal=[
            {"canal_origen": "BOT", "vigente_desde": feb(3), "tarifa": 0.5},
            {"canal_origen": "BOT", "vigente_desde": feb(4), "tarifa": 1.5},
            {"canal_origen": "HUMANO", "vigente_desde": feb(1), "tarifa": 4.0},
        ],
        run_log_a=[
            {
                **debt_run,
                "estado": "INICIADO",
                "parametros": json.dumps({"fecha_proceso": "2026-02-02"}),
            },
            {
                **debt_run,
                "estado": "ERROR",
                "fecha_fin": at(feb(3), 1) + timedelta(seconds=90.9),
                "mensaje_error": "x",
            },
        ],
        run_log_b=[
            {
                **payment_run,
                "status": "COMPLETADO",
                "registrado_el": at(feb(3), 2),
                "records_processed": 7,
            },
            {
                **payment_run,
                "status": "INICIADO",
                "registrado_el": at(feb(3), 3),
                "execution_parameters": '{"cut',
            },
        ],
    )


@pytest.fixture
def rows(spark, source_dir):
    """Return a function that runs a named query, optionally selects SQL expressions, and returns the sorted rows."""

    def run_query(name: str, *columns: str, **options) -> list[tuple]:
        result_df = get_named_queries()[name](spark, source_dir, SETTINGS, **options)
        return sorted(map(tuple, result_df.selectExpr(*columns or "*").collect()))

    return run_query


def test_debt_load_summary(rows):
    assert rows("debt_load_summary", period=Period(feb(2), feb(5))) == [
        (feb(2), True, "2026-02-02", 1, 100, 1, 100, 1, 100, 1, 1),
        (feb(3), False, None, 4, 195, 4, 195, 1, 90, 2, 1),
        (feb(4), False, None, 0, None, 0, None, 0, None, 0, 0),
        (feb(5), True, "2026-02-04", 1, None, 0, 0, 0, 0, 1, 0),
    ]


def test_contact_load_summary(rows):
    assert rows("contact_load_summary") == [
        (feb(2), "BOT", 2, 2, 2, 3.5, 0, 1, 0),
        (feb(3), "BOT", 1, 1, 1, 1, 0, 0, 0),
        (feb(4), "BOT", 1, 1, 1, 4, 0, 1, 0),
        (feb(4), "HUMANO", 1, 1, 1, 1, 1, 1, 60),
    ]


def test_payment_load_summary(rows):
    assert rows("payment_load_summary", period=Period(feb(3), feb(5))) == [
        (feb(3), feb(3), 0, None, 0, 0, 0, 0, 0, 0, 0, 0, None, None, None),
        (feb(3), feb(5), 2, 70, 1, 0, 1, 0, 1, 1, 0, 0, 0.7, 1.5, 100),
        (feb(4), feb(4), 1, 60, 1, 0, 0, 0, 1, 0, 0, 0, 1, 0, 100),
        (feb(5), feb(5), 1, 10, 0, 0, 1, 0, 0, 1, 0, 0, 0.4, 3, 100),
    ]


def test_month_to_date_ranking_counts_clients_on_days_without_calls(rows):
    columns = (
        "fecha_gestion",
        "cod_luna",
        "weight_acumulado_mes_canal",
        "ranking_cliente_canal_mes",
    )
    assert rows(
        "contacts_month_to_date", "canal_origen", *columns, "tasa_efectividad_canal_mes"
    ) == [
        ("BOT", feb(2), 1, 2, 2, 0),
        ("BOT", feb(2), 2, 5, 1, 100),
        ("BOT", feb(3), 1, 3, 2, 0),
        ("BOT", feb(4), 1, 7, 1, 33.33),
        ("HUMANO", feb(4), 1, 1, 1, 200),
    ]


def test_top_clients(rows):
    assert rows(
        "top_clients_by_month",
        "canal_origen",
        "posicion",
        "cod_luna",
        "weight_mes",
        "dias_gestionado",
    ) == [
        ("BOT", 1, 1, 7, 3),
        ("BOT", 2, 2, 5, 1),
        ("HUMANO", 1, 1, 1, 1),
    ]


def test_only_measurable_cases_are_scored(rows):
    columns = (
        "canal_origen",
        "momento",
        "casos_medibles",
        "total_gestiones",
        "pct_contactabilidad",
        "pct_compromiso",
    )
    assert rows("measurable_effectiveness", *columns) == [
        ("BOT", "APERTURA", 1, 1, 0, 0),
        ("BOT", "SUBSIGUIENTE", 1, 2, 50, 0),
        ("HUMANO", "SUBSIGUIENTE", 1, 1, 100, 100),
    ]


def test_best_contact_across_channels_uses_normalized_weight(rows):
    columns = (
        "cod_luna",
        "fecha_gestion",
        "canal_origen",
        "weight_normalizado",
        "candidatos",
    )
    assert rows("best_contact_across_channels", *columns) == [
        (1, feb(2), "BOT", 0.5, 1),
        (1, feb(3), "BOT", 0.25, 1),
        (1, feb(4), "HUMANO", 1, 2),
        (2, feb(2), "BOT", 1, 1),
    ]


def test_call_cost_uses_rate_effective_on_call_date(rows):
    assert rows(
        "channel_cost_return",
        "canal_origen",
        "gestiones_sin_tarifa",
        "costo_total",
        "retorno",
    ) == [
        ("BOT", 2, 2, 1),
        ("HUMANO", 0, 4, 14),
    ]


def test_coverage_warnings(rows):
    assert rows("dq_coverage") == [
        ("TEST_COBERTURA_CONTEXTO_CARTERA", 3, 2, 66.67, 90, "WARN"),
        ("TEST_COBERTURA_TRANDEUDA", 5, 1, 20, 50, "WARN"),
    ]


def test_spot_check_joins_first_calls_to_portfolios_opening_that_day(rows):
    columns = "posicion", "archivo_cartera", "cod_luna", "nivel_1", "weight_original"
    opening_day_rows = [
        (1, "Temprana", 1, "SIN_MANAGEMENT", 2),
        (2, "Temprana", 2, "SI", 5),
    ]
    assert rows("contact_spot_check", *columns) == opening_day_rows
    assert rows("contact_spot_check", *columns, day=feb(4), size=1) == [
        (1, "SIN_CARTERA", 1, "SI", 4)
    ]


def test_calendar_by_date(rows):
    assert rows(
        "calendar_by_date",
        "fecha",
        "archivo",
        "es_apertura",
        "es_medicion",
        "en_ventana",
    ) == [
        (feb(2), "Temprana", True, True, True),
        (feb(3), "Temprana", False, False, True),
        (feb(4), "Later", False, True, False),
        (feb(4), "Temprana", False, False, True),
        (feb(5), "Later", True, False, False),
    ]


def test_calendar_status(rows):
    columns = (
        "archivo",
        "dias_para_cierre",
        "estado_visual",
        "estado_programa",
        "densidad_clientes_pct",
    )
    assert rows("calendar_status_view", *columns) == [
        ("Later", -1, "PENDIENTE_FECHA_CIERRE", "ACTIVA", None),
        ("Temprana", 0, "VENCIDA/CERRADA", "CERRADA", "66.7%"),
    ]


def test_both_log_schemas_are_unified(rows):
    columns = (
        "origen",
        "status",
        "stage_name",
        "fecha_proceso",
        "duration_seconds",
        "message",
    )
    assert rows("run_log_unified", *columns) == [
        ("A", "ERROR", "DEUDAS", feb(2), 90, "x"),
        ("A", "INICIADO", "DEUDAS", feb(2), None, None),
        ("B", "COMPLETADO", "PAGOS", feb(2), None, None),
        ("B", "INICIADO", "PAGOS", feb(2), None, None),
    ]


def test_latest_log_entries_rank_first_per_stage(rows):
    expected = [
        ("DEUDAS", 1, "ERROR"),
        ("DEUDAS", 2, "INICIADO"),
        ("PAGOS", 1, "INICIADO"),
        ("PAGOS", 2, "COMPLETADO"),
    ]
    assert rows("run_log_latest", "stage_name", "posicion", "status") == expected
    assert (
        rows("run_log_latest", "stage_name", "posicion", "status", per_stage=1)
        == expected[::2]
    )


def test_date_is_flagged_for_rerun_despite_earlier_success(rows):
    columns = (
        "stage_name",
        "fecha_proceso",
        "motivo",
        "intentos",
        "unix_seconds(ultimo_exito)",
    )
    assert rows("run_log_dates_to_rerun", *columns) == [
        ("DEUDAS", feb(2), "ERROR", 1, None),
        ("PAGOS", feb(2), "SIN_TERMINAR", 1, at(feb(3), 2).timestamp()),
    ]


def test_republishing_period_preserves_other_periods(spark, source_dir, warehouse):
    def publish_from(start_date: date) -> dict[str, tuple]:
        totals = publish(
            open_facts(spark, source_dir, DEFAULTS),
            warehouse,
            Period(start_date, feb(4)),
        ).collect()
        return {row.reporte: (row.filas, row.total_control) for row in totals}

    totals = publish_from(feb(2))
    assert (totals["debt_daily_dashboard"], totals["operator_collections"]) == (
        (1, 4),
        (1, 1),
    )
    assert publish_from(feb(4))["contact_channel_daily"] == (2, 2)
    assert publish_from(feb(2)) == totals
    stored_df = spark.read.parquet(f"{warehouse.root}/reportes/contact_channel_daily")
    assert dict(stored_df.groupBy("fecha_inicio").sum("total_gestiones").collect()) == {
        feb(2): 5,
        feb(4): 2,
    }
