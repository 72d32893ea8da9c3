"""Named monitoring queries."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dunlin.functions.dates import utc_day
from dunlin.monitoring import alerts, logs
from dunlin.monitoring.monitor import (
    ALERTS,
    SHIPPED_PROFILES,
    Monitor,
    Profile,
    staged_volumes,
)
from dunlin.plans.facts import open_facts
from dunlin.plans.maintenance import legacy_log
from dunlin.settings import DEFAULTS, Settings
from dunlin.sources.raw import RawInputs
from dunlin.sources.warehouse import Warehouse


def _unified_log(spark: SparkSession, source_dir: str, settings: Settings) -> DataFrame:
    """Combine the legacy logs with the warehouse's run log, preferring their imported, purged copies to raw inputs."""
    raw = RawInputs(spark, source_dir)
    if settings.warehouse_dir is None:
        return logs.unify_logs(raw["run_log_a"], raw["run_log_b"])
    warehouse = Warehouse(spark, settings.warehouse_dir)
    tables = {name: legacy_log(warehouse, name) for name in ("run_log_a", "run_log_b")}
    log_a, log_b = (
        table.read().drop("mes_registro") if table.days() else raw[name]
        for name, table in tables.items()
    )
    return logs.unify_logs(
        log_a, log_b.union(warehouse.run_log.read().select(*log_b.columns))
    )


def run_log_unified(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write both run log formats to one table, parsing the execution mode and files from their JSON parameters."""
    table = Warehouse.open(spark, settings.warehouse_dir).table(logs.UNIFIED_LOG)
    table.replace(
        _unified_log(spark, source_dir, settings).withColumn(
            "fecha_registro", utc_day("registrado_el")
        )
    )
    return table.read().drop("fecha_registro")


def run_log_latest(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    per_stage: int = 5,
) -> DataFrame:
    """Return the latest log entries for each stage."""
    return logs.latest_entries(_unified_log(spark, source_dir, settings), per_stage)


def run_log_dates_to_rerun(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stages and process dates whose latest run failed or never finished."""
    return logs.dates_to_rerun(_unified_log(spark, source_dir, settings))


def alert_run_duration(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return run durations per stage and day, flagging runs longer than 30 minutes."""
    return alerts.check_run_duration(_unified_log(spark, source_dir, settings))


def alert_volume(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return row counts per stage and day, flagging deviations of more than 50% from the historical mean."""
    return staged_volumes(open_facts(spark, source_dir, settings))


def alert_debt_measurability(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag opening days without measurable debt, other days with measurable debt, and anomalous measurable ratios."""
    return alerts.debt_measurability(open_facts(spark, source_dir, settings).debts)


def alert_contact_effectiveness(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily effective contact rates per channel, flagging deviations of over 30% from the historical rate."""
    return alerts.contact_effectiveness(open_facts(spark, source_dir, settings).calls)


def alert_payment_attribution(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag days with a low mean attribution score or too few payments attributed to a portfolio."""
    facts = open_facts(spark, source_dir, settings)
    return alerts.payment_attribution(facts.received_payments, facts.payments)


def monitoring_run(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    profiles: Sequence[str | Path] = SHIPPED_PROFILES,
) -> DataFrame:
    """Evaluate all alert and quality rules against the thresholds in each profile file and store the alerts raised."""
    loaded_profiles = list(map(Profile.read, profiles))
    table = Warehouse.open(spark, settings.warehouse_dir).table(ALERTS)
    facts = open_facts(spark, source_dir, settings)
    log = _unified_log(spark, source_dir, settings)
    monitor = Monitor(facts, log, settings.history)
    for profile in loaded_profiles:
        monitor.run(profile, table)
    return table.read().drop("mes")
