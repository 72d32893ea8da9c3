"""Tests for exclusive writer leases, read-only reports, and incremental data quality checks."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from dunlin.functions.dates import Period
from dunlin.plans.history import BILLS
from dunlin.quality.queries import dq_summary
from dunlin.quality.suites import check_contacts, check_debts
from dunlin.reports.queries import debt_daily_dashboard
from dunlin.settings import Settings
from dunlin.sources import lease
from dunlin.sources.lease import LEASE_SECONDS, WriterConflict
from tests.feeds import (
    make_call,
    debt,
    make_assignment,
    feb,
    make_portfolio,
    make_payment,
)
from tests.support import get_file_mtimes

DAYS = Period(feb(2), feb(3))


@pytest.fixture
def loader(loader_of):
    return loader_of(
        calendario=[make_portfolio("P", feb(2))],
        asignacion_raw=[make_assignment("1", "A", "P")],
        tran_deuda_raw=[debt("A", "B", day) for day in DAYS],
        contactos_bot=[make_call("1", day) for day in DAYS],
        pagos_raw=[make_payment("B", feb(3))],
    )


def run_as_other_writer(job, *args):
    """Run a job in a separate thread to simulate a concurrent writer."""
    with ThreadPoolExecutor(1) as pool:
        return pool.submit(job, *args).result()


def take_and_release(table):
    with table.writing():
        pass


def test_lease_is_renewed_while_held_and_expires_when_abandoned(warehouse, configure):
    configure({LEASE_SECONDS: 2})
    with warehouse.debts.writing():
        time.sleep(3)
        with pytest.raises(WriterConflict):
            run_as_other_writer(take_and_release, warehouse.debts)

    abandoned_lease = Path(warehouse.root, "_writers", "deudas", "dead-application")
    abandoned_lease.touch()
    with pytest.raises(WriterConflict, match="dead-application"):
        take_and_release(warehouse.debts)
    os.utime(abandoned_lease, (0, time.time() - 3))
    take_and_release(warehouse.debts)
    assert abandoned_lease.exists()


def test_write_fails_after_lease_expires(warehouse, monkeypatch):
    with warehouse.debts.writing():
        one_hour_later = time.time() + 3600
        monkeypatch.setattr(lease.time, "time", lambda: one_hour_later)
        with pytest.raises(WriterConflict, match="expired"):
            warehouse.debts.delete(DAYS)


def test_reports_are_read_only_even_without_stored_summaries(spark, loader, warehouse):
    no_summary_loader = replace(loader, closes=False, from_raw=True)
    no_summary_loader.debts(DAYS)
    no_summary_loader.contacts(DAYS)
    mtimes_before = get_file_mtimes(warehouse.root)
    settings = Settings(warehouse_dir=warehouse.root)
    dashboard_df = debt_daily_dashboard(
        spark, loader.raw.source_dir, settings, period=Period.day(feb(3))
    )
    assert dashboard_df.select("fecha_proceso", "total_deudas").collect() == [
        (feb(3), 1)
    ]
    assert (
        dq_summary(spark, loader.raw.source_dir, settings)
        .filter("stage_name = 'DEUDAS'")
        .first()
        .tests_passed
        == 9
    )
    assert BILLS.of(warehouse.debts).select("nro_documento", "deudas").collect() == [
        ("B", 2)
    ]
    assert get_file_mtimes(warehouse.root) == mtimes_before
