"""Detect which inputs are available to load on each day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import Period, utc_day
from dunlin.functions.text import concat_distinct
from dunlin.plans.facts import Facts
from dunlin.stages.calendar import is_active_on
from dunlin.stages.calls import AGENT, BOT
from dunlin.stages.debts import file_name_for


def detect_inputs(facts: Facts, period: Period) -> DataFrame:
    """Summarize portfolios, debt files, calls and payments for each day in the period, flagging missing inputs."""
    days = period.to_frame(facts.raw.spark, "fecha")
    daily_summaries = [
        _portfolios(facts.calendar, period),
        _debt_files(facts.raw["tran_deuda_raw"], period),
        _calls(facts.calls_in(period)),
        _payments(facts.raw["pagos_raw"], period),
    ]
    for summary in daily_summaries:
        days = days.join(summary, "fecha", "left")
    return days.fillna(0).selectExpr(
        "fecha",
        "carteras_vigentes",
        "carteras_abriendo IS NOT NULL AS es_dia_apertura",
        "carteras_abriendo",
        "fechas_trandeuda",
        "archivos_deuda",
        "gestiones_bot",
        "gestiones_humano",
        "pagos_detectados",
        "archivos_deuda IS NULL AS alerta_sin_archivos",
        "gestiones_bot + gestiones_humano = 0 AS alerta_sin_gestiones",
    )


def _portfolios(calendar: DataFrame, period: Period) -> DataFrame:
    # A portfolio that closes before it opens is never active, but is still reported on its opening date.
    start_date = F.greatest("fecha_asignacion", F.lit(period.first))
    end_date = F.least(
        F.greatest(F.coalesce("fecha_cierre", F.lit(period.last)), "fecha_asignacion"),
        F.lit(period.last),
    )
    portfolio_days = calendar.filter(start_date <= end_date).withColumn(
        "fecha", F.explode(F.sequence(start_date, end_date))
    )
    is_opening_day = F.col("fecha") == F.col("fecha_asignacion")
    return portfolio_days.groupBy("fecha").agg(
        F.count_if(is_active_on("fecha")).alias("carteras_vigentes"),
        concat_distinct(F.when(is_opening_day, F.col("archivo"))).alias(
            "carteras_abriendo"
        ),
        concat_distinct(
            F.when(is_opening_day, F.col("fecha_trandeuda").cast("string"))
        ).alias("fechas_trandeuda"),
    )


def _debt_files(raw_debts: DataFrame, period: Period) -> DataFrame:
    period_debts = raw_debts.filter(period.holds_instant("creado_el"))
    files = period_debts.select(
        utc_day("creado_el").alias("fecha"), "archivo"
    ).distinct()
    same_day_file = F.when(
        F.col("archivo").contains(file_name_for("fecha")), F.col("archivo")
    )
    return files.groupBy("fecha").agg(
        concat_distinct(same_day_file).alias("archivos_deuda")
    )


def _calls(calls: DataFrame) -> DataFrame:
    channel = F.col("canal_origen")
    return calls.groupBy(F.col("fecha_gestion").alias("fecha")).agg(
        F.count_if(channel == BOT).alias("gestiones_bot"),
        F.count_if(channel == AGENT).alias("gestiones_humano"),
    )


def _payments(raw_payments: DataFrame, period: Period) -> DataFrame:
    period_payments = raw_payments.filter(period.holds_instant("fecha_pago"))
    return period_payments.groupBy(utc_day("fecha_pago").alias("fecha")).agg(
        F.count("*").alias("pagos_detectados")
    )
