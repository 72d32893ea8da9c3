"""Reports on portfolio assignments and collection progress."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import exact_mean, exact_sum, percent, sum_columns
from dunlin.functions.text import concat_distinct
from dunlin.operators.joins import lookup_join
from dunlin.operators.sizing import repartition_if_large

# Composite key of a case: one client in one portfolio.
CASE = ["cod_luna", "archivo"]


def daily_summary(assignments: DataFrame) -> DataFrame:
    """Summarize the files, accounts and clients assigned on each opening day, with their mean recovery target."""
    return assignments.groupBy("fecha_asignacion").agg(
        F.count("*").alias("total_registros"),
        F.count_distinct("cod_luna").alias("clientes_unicos"),
        F.count_distinct("cod_cuenta").alias("cuentas_unicas"),
        F.size(F.collect_set("archivo")).cast("long").alias("archivos_procesados"),
        F.size(F.collect_set("tipo_cartera")).cast("long").alias("tipos_cartera"),
        concat_distinct("archivo").alias("archivos"),
        F.count_if(F.col("tipo_fraccionamiento") == "FRACCIONADO").alias(
            "fraccionados"
        ),
        exact_mean("objetivo_recupero").alias("objetivo_promedio"),
    )


def overlap(cases: DataFrame, calendar: DataFrame, today: date) -> DataFrame:
    """Return pairs of concurrently active portfolios that share clients, with their overlap dates and client counts.

    Clients are first counted per file combination, whose cardinality is bounded by the calendar. Only those
    combinations are exploded, and only into pairs with overlapping date ranges.
    """
    date_ranges = calendar.select(
        "archivo",
        F.col("fecha_asignacion").alias("desde"),
        F.least("fecha_cierre", F.lit(today)).alias("hasta"),
    )
    dated_cases = lookup_join(
        cases.select(*CASE), date_ranges.filter("desde <= hasta"), ["archivo"], "inner"
    )
    files = F.sort_array(F.collect_set(F.struct("archivo", "desde", "hasta"))).alias(
        "files"
    )
    combinations = dated_cases.groupBy("cod_luna").agg(files).groupBy("files").count()
    overlaps_sql = "explode(filter(files, b -> b.archivo >= a.archivo AND b.desde <= a.hasta AND a.desde <= b.hasta)) AS b"
    pairs = (
        combinations.selectExpr("*", "explode(files) AS a")
        .selectExpr("count", "a", overlaps_sql)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("clients"))
    )
    # A file's self-pair includes all of its clients, so the maximum over its pairs is its total client count.
    return pairs.selectExpr(
        "a.archivo AS archivo_a",
        "b.archivo AS archivo_b",
        "greatest(a.desde, b.desde) AS desde",
        "least(a.hasta, b.hasta) AS hasta",
        "clients AS clientes_comunes",
        "max(clients) OVER (PARTITION BY a) AS clientes_a",
        "max(clients) OVER (PARTITION BY b) AS clientes_b",
    ).filter("archivo_a < archivo_b")


def _union_case_rows(*dfs: DataFrame) -> DataFrame:
    """Union case rows from several tables so they can be aggregated in one shuffle without join fan-out."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _select_with_case_key(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(
        "string(cod_luna) AS cod_luna", "archivo_cartera AS archivo", *columns
    )


def manageability(
    cases: DataFrame, debts: DataFrame, contact_days: DataFrame
) -> DataFrame:
    """Total cases, cases with debt, measurable calls and amounts by portfolio type, due category and measurability."""
    events = _union_case_rows(
        _select_with_case_key(
            debts.filter("es_gestionable"), "es_medible", "monto_medible"
        ),
        _select_with_case_key(
            contact_days.filter("tiene_asignacion"), "total_gestiones"
        ),
    )
    case_totals = events.groupBy(*CASE).agg(
        F.bool_or("es_medible").alias("any_measurable"),
        exact_sum("monto_medible").alias("amount"),
        *sum_columns("total_gestiones"),
    )
    return (
        cases.join(case_totals, CASE, "left")
        .groupBy(
            "tipo_cartera",
            "categoria_vencimiento",
            F.expr("any_measurable IS TRUE AS es_medible"),
        )
        .agg(
            F.count("*").alias("clientes_asignados"),
            F.count("any_measurable").alias("clientes_con_deuda"),
            # Every call within a portfolio is measurable.
            F.sum(F.zeroifnull("total_gestiones")).alias("gestiones_medibles"),
            exact_sum("amount").alias("monto_medible"),
        )
    )


def funnel(
    cases: DataFrame, debts: DataFrame, contact_days: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count the clients in each portfolio who had debt, were called, were reached, promised to pay and paid."""
    events = _union_case_rows(
        _select_with_case_key(
            debts.filter("es_gestionable"),
            "true AS con_deuda",
            "es_medible AS medibles",
        ),
        _select_with_case_key(
            contact_days.filter("tiene_asignacion"),
            "true AS gestionados",
            "contactos_efectivos > 0 AS contactados",
            "compromisos > 0 AS con_compromiso",
        ),
        payments.selectExpr(
            "cod_luna",
            "id_archivo_asignacion AS archivo",
            "monto_pagado > 0 AS con_pago",
        ),
    )
    flag_cols = [name for name in events.columns if name not in CASE]
    case_flags = events.groupBy(*CASE).agg(
        *(F.bool_or(flag).alias(flag) for flag in flag_cols)
    )
    return (
        cases.join(case_flags, CASE, "left")
        .groupBy("archivo", "tipo_cartera", "fecha_asignacion")
        .agg(
            F.count("*").alias("asignados"),
            *(F.count_if(flag).alias(flag) for flag in flag_cols),
            F.expr("count_if(con_compromiso AND con_pago) AS compromiso_y_pago"),
        )
    )


def daily_coverage(cases: DataFrame, contact_days: DataFrame, today: date) -> DataFrame:
    """Return daily and cumulative counts of distinct clients called, for every day of each campaign."""
    campaigns = cases.groupBy("archivo", "fecha_asignacion").agg(
        F.count("*").alias("clientes_asignados"),
        F.least(F.max("fecha_cierre"), F.lit(today)).alias("last_day"),
    )
    campaign_days = campaigns.filter("fecha_asignacion <= last_day").selectExpr(
        "archivo",
        "clientes_asignados",
        "posexplode(sequence(fecha_asignacion, last_day)) AS (offset, fecha)",
    )
    client_days = (
        repartition_if_large(
            contact_days.filter("tiene_asignacion").repartition("cod_luna"), "cod_luna"
        )
        .groupBy(
            "cod_luna",
            F.col("archivo_cartera").alias("archivo"),
            F.col("fecha_gestion").alias("fecha"),
        )
        .agg(F.sum("total_gestiones").alias("gestiones"))
        .withColumn(
            "is_first", F.col("fecha") == F.min("fecha").over(Window.partitionBy(*CASE))
        )
    )
    daily_activity = client_days.groupBy("archivo", "fecha").agg(
        *sum_columns("gestiones"),
        F.count("*").alias("clientes_dia"),
        F.count_if("is_first").alias("new_clients"),
    )
    cumulative_clients = F.sum("new_clients").over(
        Window.partitionBy("archivo").orderBy("fecha")
    )
    return (
        campaign_days.join(daily_activity, ["archivo", "fecha"], "left")
        .fillna(0)
        .select(
            "archivo",
            "fecha",
            F.expr("offset + 1L AS dia_campana"),
            "clientes_asignados",
            "gestiones",
            "clientes_dia",
            cumulative_clients.alias("clientes_acumulados"),
        )
        .withColumn(
            "pct_cobertura", percent("clientes_acumulados", "clientes_asignados")
        )
    )
