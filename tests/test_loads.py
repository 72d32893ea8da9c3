import json
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest

from dunlin.functions.dates import Period
from dunlin.plans.calendar_upkeep import (
    PortfolioFile,
    close_files,
    refresh_calendar,
    register_file,
)
from dunlin.plans.loads import with_merge_action
from dunlin.plans.maintenance import (
    import_legacy_logs,
    legacy_log,
    run_weekly_maintenance,
)
from dunlin.sources.table import WriteResult
from dunlin.sources.warehouse import AUDIT_TIMES
from tests.feeds import at, make_call, debt, make_assignment, feb, make_portfolio
from tests.support import assert_same_rows

TODAY = feb(28)


def test_file_reload_inserts_new_accounts_and_preserves_existing_attributes(
    loader_of, warehouse
):
    calendar = [make_portfolio("P", feb(2)), make_portfolio("Q", feb(2))]
    initial_rows = [
        make_assignment("1", "B", "P", zona="north"),
        make_assignment("2", "C", "Q", zona="north"),
    ]
    loader_of(calendario=calendar, asignacion_raw=initial_rows).assignments(
        Period.day(feb(2))
    )
    reload_started_at = datetime.now(UTC)
    resent_rows = [
        {**row, "zona": "south"}
        for row in [*initial_rows, make_assignment("1", "A", "P")]
    ]
    loader = loader_of(calendario=calendar, asignacion_raw=resent_rows)
    assert loader.assignments(file_filter="P") == WriteResult(inserted=1, updated=1)
    merged_df = with_merge_action(warehouse.assignments.read(), reload_started_at)
    assert sorted(
        merged_df.select(
            "cod_cuenta", "zona_geografica", "fecha_proceso", "accion"
        ).collect()
    ) == [
        ("A", "south", TODAY, "NUEVO"),
        ("B", "north", TODAY, "ACTUALIZADO"),
        ("C", "north", feb(2), "INTACTO"),
    ]
    assert loader.facts.cases.count() == 2


def test_reloading_earlier_day_preserves_later_correction(loader_of, warehouse):
    loader = loader_of(
        tran_deuda_raw=[
            debt("A", "B", feb(2)),
            debt("A", "B", feb(2), None, creado_el=at(feb(3))),
        ]
    )
    write_results = [loader.debts(Period.day(feb(day))) for day in (2, 3, 2)]
    assert write_results == [
        WriteResult(inserted=1),
        WriteResult(updated=1),
        WriteResult(updated=1),
    ]
    assert warehouse.debts.read().select(
        "monto_exigible", "fecha_proceso"
    ).collect() == [(None, feb(3))]


def test_replace_contacts_deletes_stale_keys(loader_of, warehouse):
    calls = {
        "contactos_bot": [make_call("1", feb(2))],
        "contactos_humano": [make_call("1", feb(2))],
    }
    period = Period.day(feb(2))
    loader = loader_of(
        calendario=[make_portfolio("P", feb(2))],
        asignacion_raw=[make_assignment("1", "A", "P")],
        **calls,
    )
    loader.contacts(period)
    loader.assignments(period)
    assert loader.replace_contacts(period, channel="BOT") == WriteResult(
        inserted=1, deleted=1
    )
    stored_rows = (
        warehouse.contacts.read().select("canal_origen", "archivo_cartera").collect()
    )
    assert sorted(stored_rows) == [("BOT", "P"), ("HUMANO", "SIN_CARTERA")]
    assert loader_of().replace_contacts(period, channel="") == WriteResult(deleted=2)
    assert warehouse.contacts.read().isEmpty()


def test_payment_load_for_period_matches_filtered_full_history(messy_loader):
    loader = replace(messy_loader, from_raw=True)
    period = Period(feb(16), feb(17))
    assert loader.payments(period).inserted > 0
    stored_df = loader.warehouse.payments.read().drop("fecha_proceso", *AUDIT_TIMES)
    assert_same_rows(
        stored_df, loader.facts.payments.filter(period.holds("fecha_pago"))
    )


def test_calls_after_close_date_are_not_attributed_to_portfolio(loader_of, warehouse):
    loader = loader_of(
        calendario=[make_portfolio("P", feb(2))],
        asignacion_raw=[make_assignment("1", "A", "P")],
        contactos_bot=[make_call("1", feb(9))],
    )
    refresh_calendar(warehouse.calendar, loader.raw["calendario"], TODAY)
    loader.assignments(Period.day(feb(2)))
    assert [close_files(warehouse.calendar, "_", feb(8), TODAY) for _ in range(2)] == [
        1,
        0,
    ]
    loader.contacts(Period.day(feb(9)))
    assert warehouse.calendar.read().first().estado_cartera == "CERRADA"
    assert warehouse.contacts.read().first().archivo_cartera == "SIN_CARTERA"


def test_calendar_refresh_applies_filters_and_registration_skips_existing_files(
    feeds, warehouse
):
    recent_portfolio = make_portfolio("new", feb(3), fecha_creacion=datetime.now(UTC))
    raw_df = feeds(
        calendario=[
            make_portfolio("old", feb(2)),
            make_portfolio("other", feb(2)),
            recent_portfolio,
        ]
    )["calendario"]
    table = warehouse.calendar
    assert (
        refresh_calendar(table, raw_df, TODAY, created_within=timedelta(hours=1)) == 1
    )
    assert refresh_calendar(table, raw_df, TODAY, file_name="old") == 1
    assert not register_file(
        table, PortfolioFile("old", 9, 9, feb(20), feb(20), 1), TODAY
    )
    assert register_file(table, PortfolioFile("extra", 9, 9, feb(2), feb(2), 1), TODAY)
    stored_rows = (
        table.read().select("archivo", "cantcuenta", "fecha_asignacion").collect()
    )
    assert sorted(stored_rows) == [
        ("extra", 9, feb(2)),
        ("new", 1, feb(3)),
        ("old", 1, feb(2)),
    ]
    with pytest.raises(ValueError, match="needs archivo, fecha_trandeuda"):
        PortfolioFile("", 0, 0, feb(2), None, 0)


def test_weekly_maintenance_applies_log_retention(loader_of, warehouse):
    log_timestamps = [at(date(2025, 12, 5)), at(feb(17), 23), at(feb(18), 0)]
    loader = loader_of(
        calendario=[make_portfolio(f"P{day}", feb(day)) for day in (20, 21, 27, 28)],
        asignacion_raw=[
            make_assignment("1", "A", f"P{day}") for day in (20, 21, 27, 28)
        ],
        run_log_b=[{"registrado_el": timestamp} for timestamp in log_timestamps],
    )
    import_legacy_logs(loader.raw, warehouse)
    assert run_weekly_maintenance(loader, days_to_keep=10).collect() == [
        (feb(21), feb(27), 2, 1, 2, 1, 2, 0.2)
    ]
    assert legacy_log(warehouse, "run_log_b").read().count() == 1
