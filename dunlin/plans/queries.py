"""Named jobs. Each writes to the configured warehouse, or a scratch one if none is set, and returns the stored rows."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period
from dunlin.plans.calendar_upkeep import refresh_calendar
from dunlin.plans.facts import open_facts
from dunlin.plans.inputs import detect_inputs
from dunlin.plans.loads import Loader
from dunlin.settings import DEFAULTS, Settings
from dunlin.sources.raw import RawInputs
from dunlin.sources.warehouse import (
    ASSIGNMENTS,
    AUDIT_TIMES,
    TRANSLATED_CONTACTS,
    Warehouse,
)

logger = logging.getLogger(__name__)


def _loader(spark: SparkSession, source_dir: str, settings: Settings) -> Loader:
    warehouse = Warehouse.open(spark, settings.warehouse_dir)
    is_scratch = settings.warehouse_dir is None
    return Loader(
        RawInputs(spark, source_dir),
        warehouse,
        settings.today,
        from_raw=is_scratch,
        closes=not is_scratch,
    )


def calendar_derive(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    file_name: str | None = None,
    created_within: timedelta | None = None,
) -> DataFrame:
    """Store the campaign calendar with each portfolio's business-day counts, date fields, type and status."""
    source_calendar = open_facts(spark, source_dir, settings).calendar
    table = Warehouse.open(spark, settings.warehouse_dir).calendar
    written_count = refresh_calendar(
        table,
        source_calendar,
        settings.today,
        file_name=file_name,
        created_within=created_within,
    )
    logger.info("derived %d calendar rows", written_count)
    derived_cols = [
        name for name in table.schema.names if name not in source_calendar.columns
    ]
    return table.read().select("archivo", "fecha_asignacion", *derived_cols)


def stage_contacts_lite(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
    channel: str | None = None,
) -> DataFrame:
    """Load calls when assignments and debts are missing, joining them to portfolios on opening date only."""
    loader = _loader(spark, source_dir, settings)
    loader.contacts_lite(period, channel=channel)
    return loader.warehouse.contacts_lite.read().drop("fecha_proceso", *AUDIT_TIMES)


def detect_daily_inputs(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the available inputs for each day in the history period, with alerts for missing debt files and calls."""
    return detect_inputs(open_facts(spark, source_dir, settings), settings.history)


def contacts_month_to_date(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Run a point-in-time load of calls and return each client's month-to-date metrics and rank per day."""
    period = period or settings.history
    loader = replace(_loader(spark, source_dir, settings), hindsight=False)
    if loader.from_raw:
        # Daily runs include only the portfolios that opened since the start of the history period.
        opened_portfolios = loader.raw["calendario"].filter(
            settings.history.holds("fecha_asignacion")
        )
        loader = replace(loader, raw=loader.raw.replacing(calendario=opened_portfolios))
    loader.contacts(period)
    # A client's calls on a day share the same metrics, so deduplicate to the best call per portfolio and channel.
    best_calls = loader.warehouse.contacts.read(period).filter(
        "es_mejor_gestion_bot_dia OR es_mejor_gestion_humano_dia"
    )
    return best_calls.select(
        "cod_luna",
        "archivo_cartera",
        "canal_origen",
        "fecha_gestion",
        "gestiones_mes_canal",
        "compromisos_mes_canal",
        "contactos_efectivos_mes_canal",
        "dias_gestionado_canal_mes",
        "monto_compromisos_mes_canal",
        "weight_acumulado_mes_canal",
        "tasa_efectividad_canal_mes",
        "ranking_cliente_canal_mes",
    ).withColumn(
        "monto_compromisos_mes_canal", F.round("monto_compromisos_mes_canal", 2)
    )
