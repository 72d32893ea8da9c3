"""Incrementally refreshed summary tables that avoid scanning a table's full history.

Each stored day or month has a fingerprint of its source file names. Every write produces new file names, so a reader
can detect stale summaries and recompute only those. Results are therefore correct even if a summary is never
refreshed, and reads never write. Loads call `renew` to persist the results for later readers.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period, month_start
from dunlin.sources.files import list_names, write_file_atomically
from dunlin.sources.lease import WriterConflict
from dunlin.sources.table import Table, TableSpec


@dataclass(frozen=True)
class MonthlySummary:
    """A monthly aggregate of a table. `summarise` receives the rows with a month column `mes` and must group by it.

    The result may be large, so each month's fingerprint is stored as an empty marker file in its partition.
    """

    name: str
    columns: str
    summarise: Callable[[DataFrame], DataFrame]

    def of(self, source: Table, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
        """Return the summaries for the months that overlap the period."""
        fresh_months, stale_markers = self._months(source, period)
        stored_df = self._table(source).read_days(fresh_months)
        return (
            stored_df.union(self._afresh(source, stale_markers).to(stored_df.schema))
            if stale_markers
            else stored_df
        )

    def renew(self, source: Table, period: Period = UNBOUNDED_PERIOD) -> None:
        """Recompute and persist the period's stale months, unless another writer holds the lease."""
        summary_table, (_, stale_markers) = self._table(source), self._months(
            source, period
        )
        if stale_markers:
            with suppress(WriterConflict), summary_table.writing():
                summary_table.rewrite(
                    self._afresh(source, stale_markers), stale_markers
                )
                for month, marker in stale_markers.items():
                    write_file_atomically(
                        source.spark, summary_table.folder(month), marker, b""
                    )

    def _table(self, source: Table) -> Table:
        return _summary_table(source, self.name, self.columns)

    def _months(
        self, source: Table, period: Period
    ) -> tuple[list[date], dict[date, str]]:
        """Return the up-to-date months and a mapping from each stale month to its expected marker file name."""
        table = self._table(source)
        files_by_month = defaultdict(list)
        for day, file_names in source.files(period.whole_months()).items():
            files_by_month[day.replace(day=1)] += (
                f"{day}/{name}" for name in file_names
            )
        markers = {
            month: f"_from-{_digest(file_names)}"
            for month, file_names in files_by_month.items()
        }
        fresh = [
            month
            for month, marker in markers.items()
            if marker in list_names(source.spark, table.folder(month))
        ]
        return fresh, {
            month: marker for month, marker in markers.items() if month not in fresh
        }

    def _afresh(self, source: Table, months: Iterable[date]) -> DataFrame:
        source_df = source.read_days(
            day for day in source.days() if day.replace(day=1) in months
        )
        return self.summarise(
            source_df.withColumn("mes", month_start(source.spec.partition))
        )


@dataclass(frozen=True)
class DailySummary:
    """A small daily aggregate of a table. `summarise` receives the rows with a date column `dia` and must group by it.

    Each day's fingerprint is stored in its rows, so both are committed together. `recipe` is part of the fingerprint:
    changing it invalidates all days.
    """

    name: str
    columns: str
    summarise: Callable[[DataFrame], DataFrame]
    recipe: str = ""

    def of(self, source: Table, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
        """Return the summaries for the days in the period."""
        return self._up_to_date(source, period)[0].drop("marca", "mes")

    def renew(self, source: Table) -> None:
        """Recompute and persist the stale days, unless another writer holds the lease."""
        summary_table = self._table(source)
        with suppress(WriterConflict), summary_table.writing():
            summary_df, stale_days = self._up_to_date(source, UNBOUNDED_PERIOD)
            if stale_months := sorted({day.replace(day=1) for day in stale_days}):
                summary_table.rewrite(
                    summary_df.filter(F.col("mes").isin(stale_months)), stale_months
                )

    def _table(self, source: Table) -> Table:
        return _summary_table(
            source, self.name, f"dia date, marca string, {self.columns}"
        )

    def _up_to_date(
        self, source: Table, period: Period
    ) -> tuple[DataFrame, list[date]]:
        """Return the period's up-to-date summaries with their fingerprints, and the days that are stale in storage."""
        fingerprints = {
            day: f"{day} {_digest([self.recipe, *names])}"
            for day, names in source.files(period).items()
        }
        stored_df = self._table(source).read(period.whole_months())
        stored_fingerprints = {fp for (fp,) in stored_df.select("marca").collect()}
        valid_df = stored_df.filter(
            F.col("marca").isin(
                sorted(stored_fingerprints.intersection(fingerprints.values()))
            )
        )
        if not (
            stale_days := [
                day for day, fp in fingerprints.items() if fp not in stored_fingerprints
            ]
        ):
            return valid_df, []
        map_entries = ", ".join(
            f"DATE '{day}', '{fingerprints[day]}'" for day in stale_days
        )
        recomputed_df = self.summarise(
            source.read_days(stale_days).withColumn("dia", F.col(source.spec.partition))
        )
        tagged_df = recomputed_df.withColumns(
            {"marca": F.expr(f"map({map_entries})[dia]"), "mes": month_start("dia")}
        )
        return valid_df.unionByName(tagged_df), stale_days


def _summary_table(source: Table, name: str, columns_ddl: str) -> Table:
    return Table(
        source.spark,
        source.root,
        TableSpec(f"{source.spec.name}_{name}", f"{columns_ddl}, mes date", "mes"),
    )


def _digest(parts: Iterable[str]) -> str:
    return sha256(" ".join(sorted(parts)).encode()).hexdigest()
