"""A backfill and its retries must produce the same tables as successful daily runs, regardless of failures."""

from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import permutations

import pytest

from dunlin.functions.dates import Period, group_consecutive_days
from dunlin.plans.loads import Loader
from dunlin.sources.warehouse import AUDIT_TIMES, Warehouse
from tests.feeds import at, debt, make_assignment, feb, make_portfolio
from tests.support import assert_same_rows

STAGED_TABLES = ("assignments", "debts", "contacts", "payments")


@dataclass(frozen=True)
class FaultyLoader(Loader):
    """Loader that injects a failure when a stage's period includes its date in `bad_dates`."""

    bad_dates: dict[str, date] = field(default_factory=dict)

    @contextmanager
    def step(self, stage_name, period, *outputs, **parameters):
        with super().step(stage_name, period, *outputs, **parameters) as result:
            if stage_name in self.bad_dates and self.bad_dates[stage_name] in period:
                raise OSError("made-up fault")
            yield result


@dataclass(frozen=True)
class LoggingLoader(FaultyLoader):
    """Stub loader that logs each load and records the successful ones without loading any data."""

    done: list[tuple] = field(default_factory=list)

    def _note(self, stage_name, period, restate=False, **parameters):
        with self.step(stage_name, period, **parameters):
            self.done.append(
                (
                    stage_name,
                    period.first,
                    period.last,
                    *(["repair"] if restate else []),
                )
            )

    def assignments(self, period, **options):
        self._note("ASIGNACION", period, **options)

    def debts(self, period, **options):
        self._note("DEUDAS", period, **options)

    def contacts(self, period, **options):
        self._note("GESTIONES", period, **options)

    def payments(self, period, **options):
        self._note("PAGOS", period, **options)


def assert_same_tables(
    actual: Warehouse, expected: Warehouse, names=STAGED_TABLES
) -> None:
    for name in names:
        expected_df = getattr(expected, name).read().drop(*AUDIT_TIMES)
        assert not expected_df.isEmpty()
        assert_same_rows(getattr(actual, name).read().drop(*AUDIT_TIMES), expected_df)


def test_groups_consecutive_days_into_fewest_periods():
    days = [feb(5), feb(1), feb(2), feb(2), date(2026, 1, 31)]
    assert (
        group_consecutive_days(days)
        == [Period(date(2026, 1, 31), feb(2)), Period.day(feb(5))]
        and group_consecutive_days([]) == []
    )


def test_debt_loads_are_order_independent(spark, feeds, tmp_path):
    # B is corrected a day later. Its original load time must be restored, or it would be sequenced after C.
    versions = [
        debt("A", "B", feb(2)),
        debt("A", "C", feb(2)),
        debt("A", "B", feb(2), 40.0, creado_el=at(feb(3))),
    ]
    raw = feeds(
        calendario=[make_portfolio("P", feb(2))],
        asignacion_raw=[make_assignment("1", "A", "P")],
        tran_deuda_raw=versions,
    )
    warehouses = []
    for days in permutations([feb(2), feb(3)]):
        warehouses.append(Warehouse(spark, str(tmp_path / str(days[0]))))
        for day in days:
            Loader(
                raw,
                warehouses[-1],
                feb(28),
                hindsight=False,
                from_raw=True,
                closes=False,
            ).debts(Period.day(day))
    assert_same_tables(*warehouses, names=["debts"])
    corrected = warehouses[1].debts.read().filter("nro_documento = 'B'").first()
    assert (
        corrected.tipo_activacion,
        corrected.secuencia_activacion,
        corrected.monto_medible,
    ) == ("APERTURA", 1, 40)
