"""Daily alerts. Baselines use only preceding days, so later days never change an earlier result.

Window functions here run over daily aggregates, never over the underlying rows.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dunlin.functions.dates import utc_day
from dunlin.functions.labels import is_true
from dunlin.functions.numbers import (
    exceeds_tolerance,
    exact_mean,
    percent,
    meets_pct_threshold,
)
from dunlin.plans.run_log import STARTED
from dunlin.quality.rules import MIN_PAYMENT_COVERAGE_PCT
from dunlin.stages.calls import call_counts
from dunlin.stages.debts import OPENING

MAX_RUN_SECONDS = 30 * 60
MAX_VOLUME_CHANGE_PCT = 50
MAX_RATIO_CHANGE_PCT = 30
MIN_MEAN_SCORE = 0.3


def _preceding_days_window(partition_col: str, date_col: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def check_run_duration(log: DataFrame) -> DataFrame:
    """Aggregate run durations in the unified log by stage and day, and flag days with a slow run."""
    slow_runs = F.count_if(F.col("duration_seconds") > MAX_RUN_SECONDS)
    ended_runs = log.filter(
        (F.col("status") != STARTED) & F.isnotnull("duration_seconds")
    )
    daily_stats = ended_runs.groupBy(
        "stage_name", utc_day("registrado_el").alias("fecha")
    ).agg(
        F.count("*").alias("ejecuciones"),
        slow_runs.alias("ejecuciones_lentas"),
        F.max("duration_seconds").alias("duracion_maxima"),
        F.avg("duration_seconds").alias("duracion_promedio"),
    )
    return daily_stats.withColumn("alerta", too_slow(MAX_RUN_SECONDS))


def too_slow(seconds: float) -> Column:
    return F.col("duracion_maxima") > seconds


def check_row_volume(daily_counts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each stage's daily row counts, given as (day, count), with its mean over preceding days."""
    labelled = (
        counts.select(F.lit(stage), "*") for stage, counts in daily_counts.items()
    )
    volumes = reduce(DataFrame.union, labelled).toDF("stage_name", "fecha", "registros")
    mean = F.try_divide(*_historical_volume())
    return volumes.withColumns(
        {
            "promedio_historico": mean,
            "variacion_pct": (F.col("registros") - mean) * 100 / mean,
            "alerta": unusual_volume(MAX_VOLUME_CHANGE_PCT),
        }
    )


def unusual_volume(tolerance_pct: float) -> Column:
    return exceeds_tolerance(
        (F.col("registros"), F.lit(1)), _historical_volume(), tolerance_pct
    )


def _historical_volume() -> tuple[Column, Column]:
    window = _preceding_days_window("stage_name", "fecha")
    return F.sum("registros").over(window), F.count("registros").over(window)


def debt_measurability(debts: DataFrame) -> DataFrame:
    """Check the measurable debt ratio per load date: positive on opening days, zero on others, and stable for both."""
    is_opening = F.col("es_dia_apertura")
    total = F.col("total_deudas")
    measurable = F.col("medibles")
    daily_stats = debts.groupBy("fecha_proceso").agg(
        # A corrected debt keeps the activation type of its first load, so take the day's type from its latest row.
        F.max_by(F.col("tipo_activacion") == OPENING, "creado_el").alias(
            "es_dia_apertura"
        ),
        F.count("*").alias("total_deudas"),
        F.count_if("es_medible").alias("medibles"),
    )
    return daily_stats.withColumns(
        {
            "ratio": measurable / total,
            "ratio_historico": F.try_divide(*_historical_measurability()),
            "alerta_sin_medibles": is_opening & (measurable == 0),
            "alerta_medibles_subsiguiente": ~is_opening & (measurable > 0),
            "alerta_ratio": unusual_measurability(MAX_RATIO_CHANGE_PCT),
        }
    )


def unusual_measurability(tolerance_pct: float) -> Column:
    return exceeds_tolerance(
        (F.col("medibles"), F.col("total_deudas")),
        _historical_measurability(),
        tolerance_pct,
    )


def _historical_measurability() -> tuple[Column, Column]:
    window = _preceding_days_window("es_dia_apertura", "fecha_proceso")
    return F.sum("medibles").over(window), F.sum("total_deudas").over(window)


def daily_effectiveness(calls: DataFrame) -> DataFrame:
    """Return call counts and the effective contact rate per channel and day."""
    daily_stats = calls.groupBy("fecha_gestion", "canal_origen").agg(*call_counts())
    return daily_stats.withColumn(
        "efectividad", F.col("contactos_efectivos") / F.col("total_gestiones")
    )


def contact_effectiveness(calls: DataFrame) -> DataFrame:
    """Compare each channel's daily effective contact rate with its rate over all earlier calls."""
    return daily_effectiveness(calls).select(
        "fecha_gestion",
        "canal_origen",
        "total_gestiones",
        "efectividad",
        F.try_divide(*_historical_effectiveness()).alias("efectividad_historica"),
        unusual_effectiveness(MAX_RATIO_CHANGE_PCT).alias("alerta"),
    )


def unusual_effectiveness(tolerance_pct: float) -> Column:
    return exceeds_tolerance(
        (F.col("contactos_efectivos"), F.col("total_gestiones")),
        _historical_effectiveness(),
        tolerance_pct,
    )


def _historical_effectiveness() -> tuple[Column, Column]:
    window = _preceding_days_window("canal_origen", "fecha_gestion")
    return F.sum("contactos_efectivos").over(window), F.sum("total_gestiones").over(
        window
    )


def payment_attribution(
    received_payments: DataFrame, attributed_payments: DataFrame
) -> DataFrame:
    """Check the daily share of received payments attributed to a portfolio, and their mean attribution score."""
    daily_received = received_payments.groupBy("fecha_pago").agg(
        F.count("*").alias("pagos_recibidos")
    )
    daily_attributed = attributed_payments.groupBy("fecha_pago").agg(
        F.count("*").alias("pagos_con_contexto"),
        exact_mean("efectividad_atribucion").alias("score_promedio"),
    )
    daily_stats = daily_received.join(daily_attributed, "fecha_pago", "left").fillna(
        {"pagos_con_contexto": 0}
    )
    return daily_stats.select(
        *daily_received.columns,
        "pagos_con_contexto",
        percent("pagos_con_contexto", "pagos_recibidos").alias("pct_cobertura"),
        "score_promedio",
        too_few_traced(MIN_PAYMENT_COVERAGE_PCT).alias("alerta_cobertura"),
        scores_low(MIN_MEAN_SCORE).alias("alerta_score"),
    )


def too_few_traced(least_pct: float) -> Column:
    return ~meets_pct_threshold("pagos_con_contexto", "pagos_recibidos", least_pct)


def scores_low(least_score: float) -> Column:
    return is_true(F.col("score_promedio") < least_score)
