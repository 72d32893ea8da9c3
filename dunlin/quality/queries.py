"""Named data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period
from dunlin.plans.facts import open_facts
from dunlin.quality import intake, suites
from dunlin.settings import DEFAULTS, Settings
from dunlin.sources.warehouse import Warehouse


def dq_assignments(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD
) -> DataFrame:
    """Check a batch of assignments before it is merged: keys, required values, domains and known files."""
    return suites.check_assignments(open_facts(spark, source_dir, settings), period)


def dq_debts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD
) -> DataFrame:
    """Check the debts: keys, file dates, amounts, measurability rules and calendar coverage."""
    return suites.check_debts(open_facts(spark, source_dir, settings), period)


def dq_contacts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD
) -> DataFrame:
    """Check the contacts: keys, domains, outcome mapping, promised amounts and daily flags."""
    return suites.check_contacts(open_facts(spark, source_dir, settings), period)


def dq_payments(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD
) -> DataFrame:
    """Check the payments: keys, scores, promise and attribution flags, amounts and portfolio coverage."""
    return suites.check_payments(open_facts(spark, source_dir, settings), period)


def dq_summary(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD
) -> DataFrame:
    """Run the quality gate: aggregate all check results per stage and flag pass rates below 95 percent."""
    return suites.check_all(open_facts(spark, source_dir, settings), period)


def dq_coverage(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD
) -> DataFrame:
    """Return the coverage check metrics: debts on a measurement date and payments matched to a portfolio."""
    return suites.coverage_figures(open_facts(spark, source_dir, settings), period)


def rejected_rows(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine invalid raw rows and return accepted and rejected row counts by feed and reason."""
    facts = open_facts(spark, source_dir, settings)
    quarantine_dir = Warehouse.open(spark, settings.warehouse_dir).new_version(
        "quarantine"
    )
    return intake.quarantine(facts.raw, facts.calendar, quarantine_dir)


def repeated_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate merge keys in the raw feeds, distinguishing exact duplicates from conflicting versions."""
    raw = open_facts(spark, source_dir, settings).raw
    return intake.repeated_keys(
        raw["asignacion_raw"], raw["tran_deuda_raw"], raw["pagos_raw"]
    )
