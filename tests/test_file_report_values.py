"""Test reports on late, duplicate, misnamed and missing portfolio and debt files against hand-calculated values."""

import pytest

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period
from dunlin.plans.facts import open_facts
from dunlin.quality.suites import check_debts
from dunlin.reports import queries
from dunlin.settings import DEFAULTS
from tests.feeds import (
    at,
    debt,
    make_assignment,
    feb,
    make_portfolio,
    make_payment,
    write_feeds,
)


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    """Write feeds where Q has no debt file, R is undelivered, X is not in the calendar and B1 is corrected a day late."""
    return write_feeds(
        tmp_path_factory.mktemp("files"),
        calendario=[
            make_portfolio("P", feb(2), fecha_cierre=feb(4)),
            make_portfolio("Q", feb(3), fecha_trandeuda=feb(6)),
            make_portfolio("R", feb(3)),
        ],
        asignacion_raw=[
            *[make_assignment("1", "A1", "P")] * 2,
            make_assignment(
                "2", "A2", "P", fraccionamiento="SI", tramo_gestion="AL VCTO"
            ),
            make_assignment("1", "A3", "Q"),
            make_assignment("4", "A4", "X"),
        ],
        tran_deuda_raw=[
            debt("A1", "B1", feb(2), 200.0),
            debt("A4", "B4", feb(2), -10.0),
            debt("A1", "B1", feb(2), 180.0, creado_el=at(feb(3))),
            debt("A1", "B1", feb(3), 180.0),
            debt("A2", "B2", feb(3), 50.0),
            debt("A3", "B3", feb(4), 70.0, archivo="manual.txt"),
            *[debt("A2", "B2", feb(4), archivo="TRAN_DEUDA_3002.txt")] * 2,
        ],
        pagos_raw=[
            make_payment("B1", feb(3)),
            make_payment("b1", feb(3)),
            make_payment("B3", feb(2)),
            make_payment("B4", feb(3)),
        ],
    )


@pytest.fixture(scope="module")
def report(spark, source_dir):
    return lambda query, *columns: sorted(
        map(tuple, query(spark, source_dir).select(*columns).collect())
    )


def test_daily_dashboard_counts_distinct_accounts_across_files(report):
    count_columns = (
        "total_deudas",
        "deudas_gestionables",
        "cuentas_unicas",
        "fechas_archivo",
    )
    metric_columns = (
        "monto_total",
        "monto_medible",
        "precision_medibilidad",
        "cobertura_buena",
    )
    assert report(
        queries.debt_daily_dashboard, "fecha_proceso", *count_columns, *metric_columns
    ) == [
        (feb(2), 1, 0, 1, 1, -10, 0, None, True),
        (feb(3), 3, 3, 2, 2, 410, 180, 33.33, True),
        (feb(4), 1, 1, 1, 1, 70, 0, 0, False),
    ]


def test_matches_debt_file_dates_to_measurement_dates(report):
    columns = "fecha_deuda", "estado_coincidencia", "total_deudas", "monto_total"
    assert report(queries.debt_calendar_matches, *columns) == [
        (feb(2), "COINCIDE", 1, 180),
        (feb(2), "SIN_CALENDARIO", 1, -10),
        (feb(3), "NO_COINCIDE", 2, 230),
        (feb(4), "NO_COINCIDE", 1, 70),
    ]
    assert report(queries.debt_dates_without_calendar, "*") == [
        (feb(4), 1, 70, "manual.txt", "TRAN_DEUDA_0402")
    ]


def test_legacy_opening_day_rule_marks_more_debts_measurable(report):
    columns = (
        "fecha_proceso",
        "medibles_anterior",
        "medibles_actual",
        "medibles_ambas",
        "diferencia_monto",
    )
    assert report(queries.debt_rule_comparison, *columns) == [
        (feb(2), 0, 0, 0, 0),
        (feb(3), 3, 1, 1, 230),
        (feb(4), 0, 0, 0, 0),
    ]


def test_merge_applies_corrections_and_discards_invalid_dates(report):
    columns = (
        "fecha_proceso",
        "filas_leidas",
        "filas_descartadas",
        "registros_nuevos",
        "registros_actualizados",
    )
    assert report(queries.debt_merge_statistics, *columns) == [
        (feb(2), 2, 0, 2, 0),
        (feb(3), 3, 0, 2, 1),
        (feb(4), 3, 2, 1, 0),
    ]
    assert report(
        queries.debt_bad_file_names, "archivo", "problema", "registros_afectados"
    ) == [
        ("TRAN_DEUDA_3002.txt", "FECHA_IMPOSIBLE", 2),
        ("manual.txt", "SIN_PATRON", 1),
    ]


@pytest.mark.parametrize(
    ("period", "repeated_keys"), [(UNBOUNDED_PERIOD, 1), (Period(feb(3), feb(4)), 0)]
)
def test_debt_checks_count_duplicate_keys_and_undated_rows_within_period(
    spark, source_dir, period, repeated_keys
):
    results_df = check_debts(open_facts(spark, source_dir, DEFAULTS).shared(), period)
    violations = dict(results_df.select("test_name", "violaciones").collect())
    assert (
        violations["TEST_UNIQUE_KEYS_DEUDAS"],
        violations["TEST_FECHA_CONSTRUCCION"],
    ) == (repeated_keys, 2)


def test_distinguishes_missing_account_from_missing_file(report):
    assert report(
        queries.debt_not_measurable_accounts,
        "cod_cuenta",
        "archivo_cartera",
        "monto_maximo",
        "motivo",
    ) == [
        ("A2", "P", 50, "CUENTA_AUSENTE"),
        ("A3", "Q", 70, "SIN_ARCHIVO"),
    ]
    assert report(
        queries.calendar_missing_debt_files, "archivo", "archivo_esperado"
    ) == [("Q", "TRAN_DEUDA_0602")]


def test_duplicate_rows_count_as_received_but_are_assigned_once(report):
    assert report(
        queries.portfolio_file_status,
        "archivo",
        "estado",
        "filas_recibidas",
        "clientes_recibidos",
    ) == [
        ("P.txt", "PROCESADO", 3, 2),
        ("Q.txt", "PROCESADO", 1, 1),
        ("R.txt", "PENDIENTE", 0, 0),
        ("X.txt", "SIN_CALENDARIO", 1, 1),
    ]
    columns = (
        "fecha_asignacion",
        "total_registros",
        "archivos",
        "fraccionados",
        "objetivo_promedio",
    )
    assert report(queries.assignment_daily_summary, *columns) == [
        (feb(2), 2, "P", 1, 0.175),
        (feb(3), 1, "Q", 0, 0.2),
    ]


def test_portfolio_overlap_spans_latest_open_to_earliest_close(report):
    assert report(queries.portfolio_overlap, "*") == [
        ("P", "Q", feb(3), feb(4), 1, 2, 1)
    ]


def test_reports_reason_for_each_unmatched_payment(report):
    assert report(queries.unmatched_payments, "nro_documento", "motivo") == [
        ("B3", "ANTES_DE_ASIGNACION"),
        ("B4", "SIN_ASIGNACION"),
        ("b1", "SIN_DEUDA"),
    ]
