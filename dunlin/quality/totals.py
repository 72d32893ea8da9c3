"""Daily check totals for the staged tables, persisted so the quality gate doesn't have to rescan those tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period
from dunlin.quality import rules
from dunlin.quality.checks import Check, measure
from dunlin.sources.summary import DailySummary
from dunlin.sources.table import Table


@dataclass(frozen=True)
class StagedChecks:
    """Checks for one staged table. No check compares rows across days, so daily totals are additive.

    Attributes:
        dated_by: Date column used to filter rows to a range of process dates.
    """

    checks: Callable[[], list[Check]]
    dated_by: str

    def measure(self, df: DataFrame, *group_by: str, stored: bool = False) -> DataFrame:
        return measure(
            df.withColumn("is_staged", F.lit(True)),
            self.checks(),
            group_by,
            stored=stored,
        )

    def store(self, table: Table) -> None:
        """Compute and persist totals for the daily partitions written since the last refresh."""
        self._summary().renew(table)

    def stored(self, table: Table, period: Period) -> DataFrame:
        """Return a period's totals, rescanning only partitions whose files or checks changed since the last refresh."""
        partition_range = (
            period if self.dated_by == table.spec.partition else UNBOUNDED_PERIOD
        )
        return (
            self._summary()
            .of(table, partition_range)
            .filter(period.holds(self.dated_by))
        )

    def _summary(self) -> DailySummary:
        checks = self.checks()
        schema = ", ".join(
            [f"{self.dated_by} date", *(f"{check.name} bigint" for check in checks)]
        )
        fingerprint = repr([(check.name, check.measure, check.per) for check in checks])
        return DailySummary(
            "calidad",
            schema,
            lambda df: self.measure(df, "dia", self.dated_by, stored=True),
            fingerprint,
        )


DEBT_CHECKS = StagedChecks(rules.debt_checks, "fecha_proceso")
CONTACT_CHECKS = StagedChecks(rules.contact_checks, "fecha_gestion")
PAYMENT_CHECKS = StagedChecks(rules.payment_checks, "fecha_pago")
