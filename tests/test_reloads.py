"""Test table reloads and their downstream reports against hand-computed values."""

from dataclasses import replace
from datetime import date
from pathlib import Path

from dunlin.functions.dates import Period
from dunlin.plans import history
from dunlin.quality.queries import dq_contacts
from dunlin.reports import queries as reports
from dunlin.settings import Settings
from dunlin.sources import scratch
from dunlin.sources.table import WriteResult
from dunlin.stages import contacts
from tests.feeds import (
    at,
    make_call,
    debt,
    make_assignment,
    feb,
    make_portfolio,
    make_payment,
)
from tests.support import count_scanned_rows, rows_shuffled


def stored(table, *columns):
    return sorted(map(tuple, table.read().select(*columns).collect()))


def test_late_arriving_debt_renumbers_subsequent_debts(loader_of, warehouse):
    late_debt = debt("A", "B", feb(3), creado_el=at(feb(9)))
    loader = loader_of(
        tran_deuda_raw=[
            *(debt("A", "B", feb(day)) for day in (2, 4, 5)),
            debt("Z", "Y", feb(5)),
            late_debt,
        ]
    )
    loader.debts(Period(feb(2), feb(5)))
    files_before = warehouse.debts.read(Period.day(feb(2))).inputFiles()
    assert loader.debts(Period.day(feb(9))) == WriteResult(inserted=1)
    sequence_numbers = stored(
        warehouse.debts, "cod_cuenta", "fecha_deuda", "secuencia_activacion"
    )
    assert sequence_numbers == [
        ("A", feb(2), 1),
        ("A", feb(3), 2),
        ("A", feb(4), 3),
        ("A", feb(5), 4),
        ("Z", feb(5), 1),
    ]
    assert warehouse.debts.read(Period.day(feb(2))).inputFiles() == files_before


def test_reloading_one_day_of_fallback_table_preserves_totals(loader_of, warehouse):
    loader = loader_of(contactos_bot=[make_call("1", feb(day)) for day in (2, 3, 4)])
    loader.contacts_lite()
    loader.contacts_lite(Period.day(feb(3)))
    assert stored(warehouse.contacts_lite, "gestiones_canal") == [(3,)] * 3


def test_daily_metrics_after_reloading_one_channel(spark, loader_of, warehouse):
    calls = {
        "contactos_bot": [make_call("1", feb(2))],
        "contactos_humano": [make_call("1", feb(2))],
    }
    loader = loader_of(
        calendario=[make_portfolio("P", feb(2))],
        asignacion_raw=[make_assignment("1", "A", "P")],
        **calls,
    )
    loader.contacts(day := Period.day(feb(2)))
    loader.assignments(day)
    loader.replace_contacts(day, channel="BOT")
    metrics = reports.contact_daily_metrics(
        spark, loader.raw.source_dir, Settings(warehouse_dir=warehouse.root)
    )
    assert metrics.collect() == [(feb(2), 2, 2, 1, 1, 1, 1, 1, 1, 1, 2, 2)]


def test_late_arriving_calls_update_stored_metrics_ranks_and_attribution(
    loader_of, warehouse
):
    feed_rows = {
        "calendario": [make_portfolio("P", feb(2))],
        "asignacion_raw": [
            make_assignment("1", "A", "P"),
            make_assignment("2", "Z", "P"),
        ],
        "tran_deuda_raw": [debt("A", "B", feb(2))],
        "pagos_raw": [make_payment("B", feb(2))],
    }
    morning_calls = [
        make_call("1", feb(2), 9, weight=1),
        make_call("2", feb(2), 9, weight=5),
    ]
    day = Period.day(feb(2))
    promise_call = make_call(
        "1",
        feb(2),
        17,
        weight=9,
        management="SI",
        compromiso="50",
        fecha_compromiso=at(feb(2)),
    )
    for calls in (morning_calls, [*morning_calls, promise_call]):
        loader = replace(loader_of(contactos_bot=calls, **feed_rows), from_raw=True)
        write_results = loader.contacts(day), loader.payments(day)
    assert write_results == (WriteResult(inserted=1, updated=2), WriteResult(updated=1))
    metric_columns = [
        "gestiones_mes_canal",
        "tasa_efectividad_canal_mes",
        "weight_acumulado_mes_canal",
    ]
    assert stored(
        warehouse.contacts,
        contacts.RANK,
        "cod_luna",
        "es_mejor_gestion_bot_dia",
        *metric_columns,
    ) == [
        (1, 1, False, 2, 100, 9),
        (1, 1, True, 2, 100, 9),
        (2, 2, True, 1, 0, 5),
    ]
    assert stored(warehouse.payments, "tipo_pago", "efectividad_atribucion") == [
        ("PUNTUAL", 1)
    ]


def test_quality_checks_detect_duplicates_in_contact_stage(spark, feeds, monkeypatch):
    original_final_figures = contacts._final_figures
    monkeypatch.setattr(
        contacts,
        "_final_figures",
        lambda daily_df: (df := original_final_figures(daily_df)).union(df),
    )
    failures = dq_contacts(
        spark, feeds(contactos_bot=[make_call("1", feb(2))]).source_dir
    ).filter("resultado = 'FAIL'")
    assert {row.test_name for row in failures.collect()} == {
        "TEST_UNIQUE_KEYS_GESTIONES",
        "TEST_PRIMERA_GESTION_DIA",
    }


def test_dashboard_kpis(spark, feeds):
    outcomes = [
        {
            "management": "CONTACTO_DIRECTO",
            "compromiso": "SI",
            "fecha_compromiso": at(feb(2)),
            "weight": 10,
        },
        {"management": "HABLA TITULAR", "weight": 1},
        {"management": "TERCERO", "weight": 0},
        {},
    ]
    raw = feeds(
        calendario=[make_portfolio("Temprana", feb(2))],
        asignacion_raw=[make_assignment("1", "A", "Temprana", min_vto=feb(8))],
        tran_deuda_raw=[debt("A", "B", feb(2))],
        contactos_bot=[
            make_call("1", feb(2), 20 - offset, **outcome)
            for offset, outcome in enumerate(outcomes)
        ],
        pagos_raw=[make_payment("B", feb(3))],
    )
    (row,) = reports.kpi_due_buckets(spark, raw.source_dir).collect()
    assert (row.vencimiento, row.contactabilidad, row.conversion, row.tasa_cierre) == (
        "VCTO_09",
        75,
        33.33,
        400,
    )
    assert (row.efectividad, row.intensidad, row.cd_porcentaje, row.ci_porcentaje) == (
        75,
        3.67,
        66.67,
        33.33,
    )


def test_daily_payment_shuffle_size_is_unchanged_when_history_triples(
    loader_of, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    start_dates = [date(2025, month, 3) for month in (12, 11, 10)]
    day = Period.day(feb(17))

    def count_shuffled_rows(n_months: int) -> int:
        clients = [(str(i + 1), start_dates[i // 500]) for i in range(500 * n_months)]
        loader = loader_of(
            calendario=[
                make_portfolio(f"{start_date}", start_date)
                for start_date in start_dates
            ],
            asignacion_raw=[
                make_assignment(client, client, f"{start_date}")
                for client, start_date in clients
            ],
            tran_deuda_raw=[
                debt(client, client, start_date) for client, start_date in clients
            ],
            contactos_bot=[
                make_call(client, start_date) for client, start_date in clients
            ],
            pagos_raw=[make_payment(client, day.first) for client, _ in clients[:10]],
        )
        loader = replace(loader, closes=False)
        materialized_dfs = []
        for load in (loader.assignments, loader.debts, loader.contacts):
            load()
        history.BILLS.renew(loader.warehouse.debts)
        history.LAST_CALLS.renew(loader.warehouse.contacts)
        with monkeypatch.context() as patch:
            copy_to = scratch._copy_to
            patch.setattr(
                scratch,
                "_copy_to",
                lambda path, df, *_: materialized_dfs.append(df) or copy_to(path, df),
            )
            payments = loader.facts.derive_payments(day)
        assert payments.count() == 10
        return sum(map(rows_shuffled, [*materialized_dfs, payments]))

    assert 0 < count_shuffled_rows(1) == count_shuffled_rows(3) < 500


def test_daily_calls_scan_only_active_portfolios(loader_of, configure):
    closed = [
        make_portfolio(f"closed {n}", date(2025, 11, n), fecha_cierre=date(2026, 1, 31))
        for n in (3, 4, 5)
    ]
    portfolios = [
        *closed,
        make_portfolio("open", date(2025, 10, 1)),
        make_portfolio("future", feb(20)),
    ]
    loader = loader_of(
        calendario=portfolios,
        asignacion_raw=[
            make_assignment(str(n), str(n), portfolio["archivo"])
            for portfolio in portfolios
            for n in range(1, 101)
        ],
    )
    loader.assignments()
    configure({"spark.sql.adaptive.enabled": False})
    cases = loader.facts.cases_during(Period(feb(1), feb(17)))
    assert cases.groupBy("archivo").count().collect() == [("open", 100)]
    assert count_scanned_rows(cases) <= 100 + len(portfolios)
