"""Reports for campaign planners."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import Period
from dunlin.functions.labels import bucketize, first_match
from dunlin.functions.numbers import percent
from dunlin.stages.assignments import delivered_file_name
from dunlin.stages.calendar import CLOSING_SOON_DAYS, NO_CLOSE_DATE, is_active_on
from dunlin.stages.debts import file_name_for

# Maps each status label to its upper bound on business days until the close date.
STATUS_LABELS = {
    "PENDIENTE_FECHA_CIERRE": NO_CLOSE_DATE,
    "VENCIDA/CERRADA": 0,
    "PROXIMA_A_CERRAR": CLOSING_SOON_DAYS,
}


def status_view(derived_calendar: DataFrame, today: date) -> DataFrame:
    """Return each portfolio's closing status, schedule status and client-to-account ratio as a percentage string."""
    close_date = F.col("fecha_cierre")
    schedule_conditions = {
        "ACTIVA": close_date.isNull(),
        "PROGRAMADA": close_date > today,
        "CERRANDO_HOY": close_date == today,
    }
    density = (
        percent("cant_cod_luna_unique", "cantcuenta", digits=1)
        .cast("decimal(24,1)")
        .cast("string")
    )
    return derived_calendar.select(
        "archivo",
        "fecha_asignacion",
        "dias_para_cierre",
        "estado_cartera",
        bucketize(F.col("dias_para_cierre"), STATUS_LABELS, "ACTIVA").alias(
            "estado_visual"
        ),
        first_match(schedule_conditions, "CERRADA").alias("estado_programa"),
        F.concat(density, F.lit("%")).alias("densidad_clientes_pct"),
    )


def summary(derived_calendar: DataFrame) -> DataFrame:
    """Summarize file counts, declared clients and mean durations by portfolio type, due range, status and overall."""
    dimensions = """
        stack(4, 'TIPO', tipo_cartera, 'RANGO', rango_vencimiento, 'ESTADO', estado_cartera, 'TOTAL', 'TOTAL')
        AS (dimension, valor)"""
    return (
        derived_calendar.selectExpr("*", dimensions)
        .groupBy("dimension", "valor")
        .agg(
            F.count("*").alias("archivos"),
            percent("count(*)", "sum(count(*)) OVER (PARTITION BY dimension)").alias(
                "porcentaje"
            ),
            F.sum("cant_cod_luna_unique").alias("total_clientes"),
            F.sum("cantcuenta").alias("total_cuentas"),
            F.count_if("es_cartera_abierta").alias("carteras_abiertas"),
            F.avg("densidad_clientes").alias("densidad_promedio"),
            *(
                F.avg(name).alias(f"{name}_promedio")
                for name in ["dias_gestion", "dias_para_cierre", "vencimiento"]
            ),
            F.min("fecha_asignacion").alias("primera_asignacion"),
            F.max("fecha_asignacion").alias("ultima_asignacion"),
            F.count_distinct("periodo_asignacion").alias("meses_cubiertos"),
        )
    )


def by_date(calendar: DataFrame, period: Period) -> DataFrame:
    """For each date in a period, list the files that open, are measured or are between their open and close dates."""
    start_date = F.greatest("fecha_asignacion", F.lit(period.first))
    end_date = F.least("fecha_cierre", F.lit(period.last))
    date_range = F.when(
        F.isnotnull("fecha_cierre") & (start_date <= end_date),
        F.sequence(start_date, end_date),
    ).otherwise(F.array())
    dates = F.explode(
        F.array_union(F.array("fecha_asignacion", "fecha_trandeuda"), date_range)
    ).alias("fecha")
    exploded = calendar.select(
        dates, "archivo", "fecha_asignacion", "fecha_trandeuda", "fecha_cierre"
    )
    return exploded.filter(period.holds("fecha")).selectExpr(
        "*",
        "fecha = fecha_asignacion AS es_apertura",
        "fecha = fecha_trandeuda AS es_medicion",
        "(fecha BETWEEN fecha_asignacion AND fecha_cierre) IS TRUE AS en_ventana",
    )


def portfolios_on(calendar: DataFrame, day: date) -> DataFrame:
    """Return the calendar rows a daily load depends on: portfolios that open, are measured or are active that day."""
    is_relevant = F.expr("day IN (fecha_asignacion, fecha_trandeuda)") | is_active_on(
        "day"
    )
    return calendar.withColumn("day", F.lit(day)).filter(is_relevant).drop("day")


def file_delivery_status(calendar: DataFrame, raw_assignments: DataFrame) -> DataFrame:
    """Reconcile expected and delivered portfolio files, returning each one's status and declared and received counts."""
    expected = calendar.select(
        delivered_file_name().alias("archivo"),
        "fecha_asignacion",
        F.col("cant_cod_luna_unique").alias("clientes_declarados"),
        F.col("cantcuenta").alias("cuentas_declaradas"),
    )
    received = (
        raw_assignments.filter("archivo IS NOT NULL")
        .groupBy("archivo")
        .agg(
            F.count("*").alias("filas_recibidas"),
            F.expr(
                "count(DISTINCT cod_luna) FILTER (WHERE cuenta IS NOT NULL) AS clientes_recibidos"
            ),
            F.expr(
                "count(DISTINCT cuenta) FILTER (WHERE cod_luna IS NOT NULL) AS cuentas_recibidas"
            ),
        )
    )
    count_cols = received.columns[1:]
    status_conditions = {
        "SIN_CALENDARIO": F.isnull("fecha_asignacion"),
        "PROCESADO": F.col("clientes_recibidos") > 0,
    }
    files = expected.join(received, "archivo", "full").fillna(0, count_cols)
    return files.select(
        "archivo",
        first_match(status_conditions, "PENDIENTE").alias("estado"),
        *expected.columns[1:],
        *count_cols,
    )


def missing_debt_files(
    calendar: DataFrame, debt_listings: DataFrame, today: date
) -> DataFrame:
    """Return opened portfolios that have no debt file for their measurement date, with the expected file name."""
    file_dates = debt_listings.select(
        F.col("fecha_deuda").alias("fecha_trandeuda")
    ).distinct()
    unmatched = calendar.filter(F.col("fecha_asignacion") <= today).join(
        file_dates, "fecha_trandeuda", "left_anti"
    )
    expected_file_name = file_name_for("fecha_trandeuda").alias("archivo_esperado")
    return unmatched.select(
        "archivo", "fecha_asignacion", "fecha_trandeuda", expected_file_name
    )
