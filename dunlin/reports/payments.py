"""Reports on payments and their attribution to calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.dates import Period, month_start
from dunlin.functions.labels import bucketize, first_match
from dunlin.functions.numbers import (
    exact_mean,
    money_sum,
    percent,
    rounded_ratio,
    sum_columns,
)
from dunlin.operators.joins import lookup_join
from dunlin.operators.sweep import sweep
from dunlin.stages.calls import call_counts
from dunlin.stages.payments import (
    EFFECTIVENESS_CLASSES,
    PAYMENT_TYPES,
    map_bills_to_accounts,
)

# Call-to-payment lag buckets, mapped to their inclusive upper bound in days.
LAG_LIMITS = {
    "MISMO_DIA": 0,
    "1_A_3_DIAS": 3,
    "4_A_7_DIAS": 7,
    "8_A_15_DIAS": 15,
    "16_A_30_DIAS": 30,
}
NO_LAG, LONG_LAG = "SIN_GESTION", "MAS_30_DIAS"


def _totals(count_alias: str = "total_pagos") -> list[Column]:
    return [
        F.count("*").alias(count_alias),
        money_sum("monto_pagado").alias("monto_total"),
    ]


def _mean_score() -> Column:
    return exact_mean("efectividad_atribucion").alias("score_promedio")


def _count_by_value(column: str, values: list[str], aliases: list[str]) -> list[Column]:
    return [
        F.count_if(F.col(column) == value).alias(alias)
        for value, alias in zip(values, aliases, strict=True)
    ]


def _classification_counts() -> list[Column]:
    type_aliases = [
        "pagos_puntuales",
        "pagos_tardios_pdp",
        "pagos_post_gestion",
        "pagos_espontaneos",
    ]
    class_aliases = [
        "efectividad_alta",
        "efectividad_media",
        "efectividad_baja",
        "sin_atribucion",
    ]
    class_counts = _count_by_value(
        "categoria_efectividad", EFFECTIVENESS_CLASSES, class_aliases
    )
    return [*_count_by_value("tipo_pago", PAYMENT_TYPES, type_aliases), *class_counts]


def load_summary(payments: DataFrame, period: Period) -> DataFrame:
    """Summarize payment attribution per day, including days without payments, and for the whole period."""

    def explode_date_ranges(df: DataFrame) -> DataFrame:
        day_range = F.struct(
            F.col("fecha_pago").alias("fecha_inicio"),
            F.col("fecha_pago").alias("fecha_fin"),
        )
        period_range = F.struct(
            F.lit(period.first).alias("fecha_inicio"),
            F.lit(period.last).alias("fecha_fin"),
        )
        return df.select(
            "*",
            F.inline(
                F.array(day_range)
                if period.is_one_day
                else F.array(day_range, period_range)
            ),
        )

    # Add a null placeholder row per day so that every date appears without affecting the aggregates.
    date_spine = period.to_frame(payments.sparkSession, "fecha_pago")
    padded_payments = payments.filter(period.holds("fecha_pago")).unionByName(
        date_spine, allowMissingColumns=True
    )
    count_sql = "count(nro_documento)"
    lag_col = "dias_entre_gestion_y_pago"
    score_tenths = "bigint(rint(10 * efectividad_atribucion))"
    return (
        explode_date_ranges(padded_payments)
        .groupBy("fecha_inicio", "fecha_fin")
        .agg(
            F.expr(count_sql).alias("total_pagos"),
            F.when(F.expr(count_sql) > 0, money_sum("monto_pagado")).alias(
                "monto_total_pagado"
            ),
            *_classification_counts(),
            rounded_ratio(f"sum({score_tenths})", f"10 * {count_sql}", 3).alias(
                "score_efectividad_promedio"
            ),
            rounded_ratio(f"sum({lag_col})", f"count({lag_col})", 1).alias(
                "dias_promedio_gestion_pago"
            ),
            percent("count_if(tiene_gestion_previa)", count_sql).alias(
                "pct_con_gestion_previa"
            ),
        )
    )


def attribution_summary(payments: DataFrame) -> DataFrame:
    """Summarize monthly payments by type and effectiveness class, with the share preceded by a call."""
    return payments.groupBy(month_start("fecha_pago").alias("mes")).agg(
        *_totals(),
        *_classification_counts(),
        _mean_score(),
        F.avg("dias_entre_gestion_y_pago").alias("dias_promedio"),
        percent("count_if(tiene_gestion_previa)", "count(*)").alias(
            "pct_con_gestion_previa"
        ),
        percent("count_if(es_pago_con_pdp)", "count(*)").alias("pct_con_pdp"),
    )


def portfolio_effectiveness(payments: DataFrame) -> DataFrame:
    """Summarize collected amounts and attribution scores per portfolio type and due category."""
    return payments.groupBy("cartera", "categoria_vencimiento").agg(
        *_totals(),
        _mean_score(),
        F.count_if(F.col("categoria_efectividad") == "ALTA").alias("alta_efectividad"),
        percent("count_if(tiene_gestion_previa)", "count(*)").alias("pct_con_gestion"),
    )


def lag_distribution(payments: DataFrame) -> DataFrame:
    """Bucket payments by days since the attributed call, with each bucket's share of all payments."""
    lag = F.col("dias_entre_gestion_y_pago")
    label = first_match({NO_LAG: lag.isNull()}, bucketize(lag, LAG_LIMITS, LONG_LAG))
    by_bucket = payments.withColumn("rango_dias", label).groupBy("rango_dias")
    bucket_order = F.array_position(
        F.lit([NO_LAG, *LAG_LIMITS, LONG_LAG]), F.col("rango_dias")
    )
    totals = by_bucket.agg(
        bucket_order.alias("orden"), *_totals("cantidad_pagos"), _mean_score()
    )
    return totals.withColumn(
        "porcentaje_del_total", percent("cantidad_pagos", "sum(cantidad_pagos) OVER ()")
    )


def find_unmatched_payments(
    daily_payments: DataFrame, bills: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the daily payments that match no portfolio, with the reason in `motivo`."""
    accounts = assignments.groupBy("cod_cuenta").agg(
        F.min("fecha_asignacion").alias("opened")
    )
    known_bills = (
        lookup_join(map_bills_to_accounts(bills), accounts, ["cod_cuenta"])
        .groupBy("nro_documento")
        .agg(F.min("opened").alias("opened"), F.lit(True).alias("is_listed"))
    )
    reasons = {
        "SIN_DEUDA": F.isnull("is_listed"),
        "SIN_ASIGNACION": F.isnull("opened"),
        "ANTES_DE_ASIGNACION": F.col("fecha_pago") < F.col("opened"),
    }
    joined = daily_payments.join(known_bills, "nro_documento", "left")
    return joined.select(
        *daily_payments.columns, first_match(reasons).alias("motivo")
    ).filter("motivo IS NOT NULL")


def operator_collections(payments: DataFrame) -> DataFrame:
    """Rank operators per month and channel by the payment amount attributed to their calls."""
    payment_count, total_amount = _totals()
    operator_totals = (
        payments.filter("tiene_gestion_previa")
        .groupBy(
            month_start("fecha_pago").alias("mes"),
            "canal_atribuido",
            "operador_atribuido",
        )
        .agg(
            payment_count,
            F.count_distinct("cod_luna").alias("clientes"),
            F.count_if("es_pago_con_pdp").alias("pagos_con_pdp"),
            F.count_if("pago_es_puntual").alias("pagos_puntuales"),
            total_amount,
            _mean_score(),
        )
    )
    rank_window = Window.partitionBy("mes", "canal_atribuido").orderBy(
        F.desc("monto_total"), "operador_atribuido"
    )
    return operator_totals.withColumn(
        "posicion", F.row_number().over(rank_window).cast("long")
    )


def channel_roi(calls: DataFrame, payments: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Compute call costs, attributed revenue and ROI per month and channel.

    `monto_atribuido` sums the payments whose last call came from the channel. `monto_ponderado` weights them by
    attribution score, so a kept promise counts in full and a payment weeks after a call counts little. `retorno` is
    (weighted amount - cost) / cost.

    Each call is priced at its channel's latest tariff as of the call date; if two share an effective date, the higher
    applies. Calls before the first tariff cost nothing and are counted in `gestiones_sin_tarifa`.
    """
    deduped_tariffs = (
        tariffs.dropna()
        .groupBy("canal_origen", "vigente_desde")
        .agg(F.max("tarifa").alias("tarifa"))
    )
    daily_calls = calls.groupBy("fecha_gestion", "canal_origen").agg(*call_counts())
    priced_calls = sweep(
        daily_calls,
        deduped_tariffs,
        ["canal_origen"],
        "fecha_gestion",
        since="vigente_desde",
    )
    monthly_costs = priced_calls.groupBy(
        month_start("fecha_gestion").alias("mes"), "canal_origen"
    ).agg(
        *sum_columns("total_gestiones", "contactos_efectivos", "compromisos"),
        F.expr("sum(if(tarifa IS NULL, total_gestiones, 0)) AS gestiones_sin_tarifa"),
        money_sum("tarifa * total_gestiones").alias("costo_total"),
    )
    monthly_revenue = (
        payments.filter("tiene_gestion_previa")
        .groupBy(
            month_start("fecha_pago").alias("mes"),
            F.col("canal_atribuido").alias("canal_origen"),
        )
        .agg(
            F.count("*").alias("pagos_atribuidos"),
            money_sum("monto_pagado").alias("monto_atribuido"),
            money_sum("monto_pagado * efectividad_atribucion").alias("monto_ponderado"),
        )
    )
    cost = F.col("costo_total")
    monthly_totals = monthly_costs.join(
        monthly_revenue, ["mes", "canal_origen"], "full"
    ).fillna(0)
    return monthly_totals.withColumns(
        {
            "costo_por_gestion": F.try_divide(
                cost, F.col("total_gestiones") - F.col("gestiones_sin_tarifa")
            ),
            "costo_por_contacto": F.try_divide(cost, "contactos_efectivos"),
            "costo_por_compromiso": F.try_divide(cost, "compromisos"),
            "monto_por_gestion": F.try_divide("monto_ponderado", "total_gestiones"),
            "retorno": F.try_divide(F.col("monto_ponderado") - cost, cost),
        }
    )
