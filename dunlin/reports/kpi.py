"""Executive dashboard: seven KPIs bucketed by days until the client's bill is due."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.dates import Period, month_start
from dunlin.functions.numbers import exact_mean, percent_sql, rounded_ratio_sql
from dunlin.functions.text import parse_canonical_integer_sql
from dunlin.plans.facts import Facts

HORIZON_DAYS = 90

# Due buckets in display order, mapped to the maximum number of days from the call to the due date.
DUE_BUCKETS = {
    "VCTO_05": 5,
    "VCTO_09": 9,
    "VCTO_13": 13,
    "VCTO_17": 17,
    "VCTO_21": 21,
    "VCTO_25": 25,
}
NEAREST_BUCKETS = tuple(DUE_BUCKETS)[:4]

_DAYS_TO_DUE = "date_diff(fecha_vencimiento_cliente, fecha_gestion)"
_IN_A_BUCKET = f"{_DAYS_TO_DUE} BETWEEN 1 AND {max(DUE_BUCKETS.values())}"

# Outcome patterns for direct (client) and indirect (third-party) contact. Any character may separate the words.
DIRECT_OUTCOMES = "(?s)CONTACTO.DIRECTO|HABLA.TITULAR"
INDIRECT_OUTCOMES = "(?s)CONTACTO.INDIRECTO|TERCERO"

# Contactability chart series, by portfolio type.
CHART_LINES = {
    "TEMPRANA": "temprana_contactabilidad",
    "CUOTA_FRACCIONAMIENTO": "fraccionamiento_contactabilidad",
    "ALTAS_NUEVAS": "altas_nuevas_contactabilidad",
}


def dashboard_days(facts: Facts, months: Sequence[date] = ()) -> DataFrame:
    """Return daily contact aggregates for the last 90 days, with the extra outcome counts that the KPIs need.

    If `months` is given, calls before the earliest month and after the latest are not read.
    """
    period = Period(first=facts.today - timedelta(HORIZON_DAYS))
    if months:
        requested_period = Period(min(months), max(months)).whole_months()
        period = Period(
            max(period.first, requested_period.first),
            max(period.first, requested_period.last),
        )
    return facts.contact_days(*map(F.expr, _outcome_counts()), period=period)


def due_bucket_indicators(
    contact_days: DataFrame, payments: DataFrame | None = None
) -> DataFrame:
    """Compute KPIs per portfolio type, due bucket, day and channel from the output of `dashboard_days`.

    Only the closing rate and its count need the attributed payments; both are null if `payments` is omitted.
    """
    spark = contact_days.sparkSession
    if payments is None:
        return spark.sql(_indicators_sql("{days}", "bigint(NULL)"), days=contact_days)
    source_sql = f"{{days}} LEFT JOIN {_paid_promises_sql('{payments}')}"
    paid_calls_sql = "if(is_paid, total_gestiones, 0)"
    return spark.sql(
        _indicators_sql(source_sql, paid_calls_sql),
        days=contact_days,
        payments=payments,
    )


def dashboard_sql(contacts_table: str, payments_table: str, today_sql: str) -> str:
    """Build the SQL equivalent of `due_bucket_indicators` over the staged tables. `today_sql` is a SQL expression.

    Only the paid call count needs client IDs, so all other totals are aggregated directly after the scan.
    """
    group_keys = "fecha_gestion, canal_origen, tipo_cartera, fecha_vencimiento_cliente"
    predicate = (
        f"fecha_gestion >= date_sub({today_sql}, {HORIZON_DAYS}) AND {_IN_A_BUCKET}"
    )
    source_sql = f"""(
        SELECT {group_keys},
            count(*) AS total_gestiones, count_if(es_contacto_efectivo) AS contactos_efectivos,
            count_if(es_compromiso) AS compromisos, sum(weight_original) AS suma_weight,
            count(weight_original) AS con_weight, {", ".join(_outcome_counts())}
        FROM {contacts_table}
        WHERE {predicate}
        GROUP BY ALL)
    LEFT JOIN (
        SELECT {group_keys}, count(*) AS paid_calls
        FROM {contacts_table} LEFT SEMI JOIN {_paid_promises_sql(payments_table)}
        WHERE {predicate}
        GROUP BY ALL) USING ({group_keys})"""
    return _indicators_sql(source_sql, "coalesce(paid_calls, 0)")


def _paid_promises_sql(payments_table: str) -> str:
    """Build the right side of a join: the distinct client, portfolio and promised date of each paid promise."""
    return f"""(
        SELECT DISTINCT {parse_canonical_integer_sql("cod_luna")} AS cod_luna, id_archivo_asignacion AS archivo_cartera,
            fecha_compromiso AS fecha_gestion, true AS is_paid
        FROM {payments_table}) USING (cod_luna, archivo_cartera, fecha_gestion)"""


def _outcome_counts() -> list[str]:
    is_direct, is_indirect = (
        f"nivel_1 RLIKE '{pattern}'" for pattern in (DIRECT_OUTCOMES, INDIRECT_OUTCOMES)
    )
    return [
        "count_if(es_contacto_efectivo OR es_compromiso) AS useful",
        f"count_if(es_contacto_efectivo AND {is_direct}) AS direct",
        f"count_if(es_contacto_efectivo AND {is_indirect} AND NOT {is_direct}) AS indirect",
    ]


def _indicators_sql(source_sql: str, paid_calls_sql: str) -> str:
    """Build the shared KPI query. It is SQL because a persistent view cannot be created from a DataFrame.

    `paid_calls_sql` gives the number of calls in each `source_sql` row that were made on the date of a paid promise.
    """
    when_clauses = " ".join(
        f"WHEN {_DAYS_TO_DUE} <= {max_days} THEN '{name}'"
        for name, max_days in DUE_BUCKETS.items()
    )
    metric_cols = "total_gestiones contactos_efectivos compromisos useful direct indirect suma_weight con_weight".split()
    return f"""
        SELECT cartera, vencimiento, dia_calendario, canal_origen,
            bigint(year(dia_calendario)) AS anio,
            bigint(month(dia_calendario)) AS mes,
            array_position(array{tuple(DUE_BUCKETS)}, vencimiento) AS orden_vencimiento,
            {percent_sql("contactos_efectivos", "total_gestiones")} AS contactabilidad,
            {percent_sql("compromisos", "contactos_efectivos")} AS conversion,
            {percent_sql("paid", "compromisos")} AS tasa_cierre,
            {percent_sql("useful", "total_gestiones")} AS efectividad,
            {rounded_ratio_sql("suma_weight", "con_weight")} AS intensidad,
            {percent_sql("direct", "contactos_efectivos")} AS cd_porcentaje,
            {percent_sql("indirect", "contactos_efectivos")} AS ci_porcentaje,
            total_gestiones,
            contactos_efectivos AS total_contactos,
            compromisos AS total_compromisos,
            paid AS total_pagos_efectivos
        FROM (
            SELECT tipo_cartera AS cartera, CASE {when_clauses} END AS vencimiento, fecha_gestion AS dia_calendario,
                canal_origen, {", ".join(f"sum({name}) AS {name}" for name in metric_cols)},
                sum({paid_calls_sql}) AS paid
            FROM {source_sql}
            WHERE {_IN_A_BUCKET}
            GROUP BY ALL)"""


def _filter_by_months(indicators: DataFrame, months: Sequence[date]) -> DataFrame:
    return indicators.filter(
        month_start("dia_calendario").isin([month.replace(day=1) for month in months])
    )


def dashboard_page(
    indicators: DataFrame, months: Sequence[date], buckets: Sequence[str]
) -> DataFrame:
    """Return the KPIs for the given months (any date within each) and buckets, numbered in display order."""
    filtered = _filter_by_months(indicators, months).filter(
        F.col("vencimiento").isin(list(buckets))
    )
    # An unpartitioned window is safe here: a day has at most 4 types x 6 buckets x 2 channels.
    display_order = Window.orderBy(
        "cartera", "orden_vencimiento", F.desc("dia_calendario"), "canal_origen"
    )
    return filtered.select(
        F.row_number().over(display_order).cast("long").alias("posicion"),
        "cartera",
        "vencimiento",
        "dia_calendario",
        "canal_origen",
        "contactabilidad",
        "conversion",
        "tasa_cierre",
        "efectividad",
        "intensidad",
        F.col("cd_porcentaje").alias("contacto_directo"),
        F.col("ci_porcentaje").alias("contacto_indirecto"),
        "total_gestiones",
        "total_contactos",
        "total_compromisos",
    )


def contactability_chart(indicators: DataFrame, month: date) -> DataFrame:
    """Return a month's maximum contactability per due bucket, pivoted by portfolio type."""
    pivot_cols = (
        F.max(
            F.when(F.col("cartera") == portfolio_type, F.col("contactabilidad"))
        ).alias(series_name)
        for portfolio_type, series_name in CHART_LINES.items()
    )
    return (
        _filter_by_months(indicators, [month])
        .groupBy("vencimiento", F.col("orden_vencimiento").alias("orden"))
        .agg(*pivot_cols)
    )


def monthly_summary(indicators: DataFrame) -> DataFrame:
    """Compute unweighted KPI means and control totals per portfolio type and month."""
    kpi_cols = ["contactabilidad", "conversion", "efectividad", "intensidad"]
    return indicators.groupBy("cartera", "anio", "mes").agg(
        *(exact_mean(name).alias(f"{name}_promedio") for name in kpi_cols),
        F.sum("total_gestiones").alias("total_gestiones"),
        F.sum("total_compromisos").alias("total_compromisos"),
        F.count_distinct("vencimiento").alias("vencimientos_disponibles"),
        F.count_distinct("dia_calendario").alias("dias_cubiertos"),
        F.max("dia_calendario").alias("ultima_fecha"),
    )
