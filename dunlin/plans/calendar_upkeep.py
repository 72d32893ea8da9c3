"""Campaign calendar table maintenance: refresh derived columns, and register and close portfolio files."""

from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.sources.table import Table
from dunlin.stages.calendar import derive_calendar


@dataclass(frozen=True)
class PortfolioFile:
    """Portfolio file metadata entered by a planner. Only the close dates are optional."""

    archivo: str
    cant_cod_luna_unique: int
    cantcuenta: int
    fecha_asignacion: date
    fecha_trandeuda: date
    vencimiento: int
    fecha_cierre: date | None = None
    fecha_cierre_planificada: date | None = None

    def __post_init__(self) -> None:
        empty_fields = {
            name for name, value in asdict(self).items() if value in (None, "")
        }
        if missing := empty_fields - {"fecha_cierre", "fecha_cierre_planificada"}:
            raise ValueError(f"a portfolio file needs {', '.join(sorted(missing))}")


def refresh_calendar(
    table: Table,
    entries: DataFrame,
    today: date,
    *,
    file_name: str | None = None,
    created_within: timedelta | None = None,
) -> int:
    """Compute derived columns as of `today`, upsert the entries, and return the number of rows written.

    Refreshes all entries by default. Use `file_name` to select one file, or `created_within` to select recently
    created entries, such as those from the last hour.
    """
    if file_name is not None:
        entries = entries.filter(F.col("archivo") == file_name)
    if created_within is not None:
        entries = entries.filter(
            F.col("fecha_creacion") >= datetime.now(UTC) - created_within
        )
    return table.merge(derive_calendar(entries, today)).processed


def register_file(table: Table, portfolio: PortfolioFile, today: date) -> bool:
    """Insert a file into the calendar table unless its name already exists, and return whether it was inserted."""
    now = datetime.now(UTC)
    values = {**asdict(portfolio), "fecha_creacion": now, "fecha_actualizacion": now}
    columns = [
        F.lit(value).cast(table.schema[name].dataType).alias(name)
        for name, value in values.items()
    ]
    entry = table.spark.range(0, 1, numPartitions=1).select(*columns)
    return table.merge(derive_calendar(entry, today), update={}).inserted == 1


def close_files(table: Table, pattern: str, close_date: date, today: date) -> int:
    """Set the close date of files whose name matches the SQL LIKE pattern, and return how many changed.

    Derived columns are recomputed for all files, but only the changed ones get a new update timestamp.
    """
    stored = table.read()
    needs_update = F.col("archivo").like(pattern) & ~F.col("fecha_cierre").eqNullSafe(
        close_date
    )
    updated_count = stored.filter(needs_update).count()
    updates = {"fecha_cierre": close_date, "fecha_actualizacion": datetime.now(UTC)}
    updated = stored.withColumns(
        {
            name: F.when(needs_update, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    table.replace(derive_calendar(updated, today))
    return updated_count
