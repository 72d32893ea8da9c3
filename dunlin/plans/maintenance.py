"""Weekly maintenance: purge expired run log rows and load accounts added to last week's portfolio files."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import Period, month_start, utc_day
from dunlin.functions.numbers import exact_mean
from dunlin.plans.loads import Loader
from dunlin.sources.raw import RAW_SCHEMAS, RawInputs
from dunlin.sources.table import Table, TableSpec
from dunlin.sources.warehouse import Warehouse

DAYS_TO_KEEP_LOGS = 90

# Maps each legacy log to its timestamp column.
LEGACY_LOGS = {"run_log_a": "fecha_inicio", "run_log_b": "registrado_el"}


def legacy_log(warehouse: Warehouse, name: str) -> Table:
    """Return the warehouse table for a legacy log, partitioned by month."""
    return warehouse.table(
        TableSpec(
            name, f"{RAW_SCHEMAS[name]}, mes_registro date", partition="mes_registro"
        )
    )


def import_legacy_logs(raw: RawInputs, warehouse: Warehouse) -> None:
    """Copy the legacy logs into the warehouse, where weekly maintenance applies the retention policy."""
    for name, timestamp_col in LEGACY_LOGS.items():
        legacy_log(warehouse, name).replace(
            raw[name].withColumn("mes_registro", month_start(utc_day(timestamp_col)))
        )


def purge_logs(logs: Mapping[Table, str], cutoff_date: date) -> tuple[int, int]:
    """Delete rows before the cutoff from `logs` (table -> timestamp column); return (deleted, remaining) counts."""
    expired_period = Period(last=cutoff_date - timedelta(1))
    deleted_count = sum(
        log.delete(expired_period, expired_period.holds_instant(timestamp_col)).deleted
        for log, timestamp_col in logs.items()
    )
    return deleted_count, sum(log.read().count() for log in logs)


def run_weekly_maintenance(
    loader: Loader, days_to_keep: int = DAYS_TO_KEEP_LOGS
) -> DataFrame:
    """Purge expired log rows, reload assignments for the seven days before `loader.today`, and summarize both."""
    warehouse, today = loader.warehouse, loader.today
    logs = {
        legacy_log(warehouse, name): timestamp_col
        for name, timestamp_col in LEGACY_LOGS.items()
    }
    deleted_count, remaining_count = purge_logs(
        {**logs, warehouse.run_log: "registrado_el"}, today - timedelta(days_to_keep)
    )
    last_week = Period(today - timedelta(7), today - timedelta(1))
    loader.assignments(last_week)
    return warehouse.assignments.read(last_week).agg(
        F.lit(last_week.first).alias("fecha_inicio"),
        F.lit(last_week.last).alias("fecha_fin"),
        F.lit(deleted_count).cast("long").alias("logs_borrados"),
        F.lit(remaining_count).cast("long").alias("logs_conservados"),
        F.count("*").alias("total_registros"),
        F.count_distinct("cod_luna").alias("clientes_unicos"),
        F.count_distinct("archivo").alias("archivos_procesados"),
        exact_mean("objetivo_recupero").alias("objetivo_promedio"),
    )
