"""Reports on the staged contacts, where a call counts once per portfolio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.numbers import MICROS, percent, sum_columns
from dunlin.operators.ranking import top_rows
from dunlin.sources.scratch import materialize
from dunlin.stages.calls import AGENT, BOT, CLIENT_DAY
from dunlin.stages.contacts import (
    RANKING_KEYS,
    partition_by_client_month,
    ranking_order,
    month_totals,
)
from dunlin.stages.debts import LATER_DAY, OPENING


def daily_metrics(contact_days: DataFrame) -> DataFrame:
    """Return daily counts of rows, calls, clients per channel, measurable calls and calls without a portfolio.

    After a repair, a client's portfolios may contain different calls. Each contains a prefix of a channel's call
    sequence, so the maximum count across portfolios is the deduplicated call count.
    """
    client_days = contact_days.groupBy(*CLIENT_DAY).agg(
        *sum_columns("total_gestiones", "medibles", "primeras", "mejores"),
        F.expr(f"max(if(canal_origen = '{BOT}', total_gestiones, 0)) AS bot"),
        F.expr(f"max(if(canal_origen = '{AGENT}', total_gestiones, 0)) AS agent"),
        F.expr("sum(if(tiene_asignacion, 0, total_gestiones)) AS unassigned"),
        F.collect_set("archivo_cartera").alias("portfolios"),
    )
    return client_days.groupBy("fecha_gestion").agg(
        F.expr("sum(total_gestiones) AS total_gestiones"),
        F.expr("sum(bot + agent) AS llamadas"),
        F.expr("count(*) AS clientes_gestionados"),
        F.expr("count_if(bot > 0) AS clientes_bot"),
        F.expr("count_if(agent > 0) AS clientes_humano"),
        F.expr("count_if(bot > 0 AND agent > 0) AS clientes_ambos"),
        F.expr("sum(medibles) AS gestiones_medibles"),
        F.expr("sum(unassigned) AS gestiones_sin_cartera"),
        F.expr("sum(primeras) AS primeras_gestiones"),
        F.expr("sum(mejores) AS mejores_gestiones"),
        # Portfolio combinations have low cardinality, so the collected set stays small.
        F.expr(
            "bigint(size(array_distinct(flatten(collect_set(sort_array(portfolios)))))) AS carteras_distintas"
        ),
    )


def load_summary(contact_days: DataFrame, *, per_client: bool = False) -> DataFrame:
    """Summarize staged calls, clients, best calls and promised amounts per day and channel.

    Set `per_client` if the input has one row per client, day and channel, to skip the distinct count.
    """
    return contact_days.groupBy("fecha_gestion", "canal_origen").agg(
        *sum_columns("total_gestiones"),
        (F.count if per_client else F.count_distinct)("cod_luna").alias(
            "clientes_unicos"
        ),
        F.sum("mejores").alias("mejores_gestiones"),
        F.try_divide(F.sum("suma_weight"), F.sum("con_weight")).alias(
            "weight_promedio"
        ),
        F.sum("compromisos").alias("total_compromisos"),
        F.sum("contactos_efectivos").alias("total_contactos_efectivos"),
        F.round(F.sum("micros_compromiso") / MICROS, 2).alias(
            "monto_total_compromisos"
        ),
    )


def measurable_effectiveness(
    cases: DataFrame, debts: DataFrame, contact_days: DataFrame
) -> DataFrame:
    """Summarize call outcomes for cases with measurable debt, split by portfolio opening day versus later days."""
    case_keys = ["cod_luna", "archivo_cartera"]
    segment_keys = ["tipo_cartera", "segmento_gestion"]
    count_cols = ["total_gestiones", "contactos_efectivos", "compromisos"]
    cases = cases.withColumnRenamed("archivo", "archivo_cartera").select(
        *case_keys, *segment_keys, "fecha_asignacion"
    )
    measurable = materialize(
        cases.join(debts.filter("es_medible").select(*case_keys).distinct(), case_keys)
    )
    daily_counts = contact_days.select(
        *case_keys, "fecha_gestion", "canal_origen", *count_cols
    )
    case_calls = measurable.join(
        daily_counts.withColumn("cod_luna", F.col("cod_luna").cast("string")), case_keys
    )
    day_type = (
        F.when(F.col("fecha_gestion") == F.col("fecha_asignacion"), OPENING)
        .otherwise(LATER_DAY)
        .alias("momento")
    )
    case_count = F.count_distinct(*case_keys).alias("casos_gestionados")
    totals = case_calls.groupBy(*segment_keys, "canal_origen", day_type).agg(
        case_count, *sum_columns(*count_cols)
    )
    return totals.join(
        measurable.groupBy(*segment_keys).agg(F.count("*").alias("casos_medibles")),
        segment_keys,
    ).select(
        *segment_keys,
        "canal_origen",
        "momento",
        "casos_medibles",
        "casos_gestionados",
        *count_cols,
        percent("contactos_efectivos", "total_gestiones").alias("pct_contactabilidad"),
        percent("compromisos", "total_gestiones").alias("pct_compromiso"),
    )


def portfolio_activity(contact_days: DataFrame) -> DataFrame:
    """Summarize calls, clients, promises and call dates per portfolio and channel, including unassigned calls."""
    totals = contact_days.groupBy(
        "archivo_cartera", "tipo_cartera", "canal_origen"
    ).agg(
        *sum_columns("total_gestiones", "contactos_efectivos", "compromisos"),
        F.count_distinct("cod_luna").alias("clientes"),
        F.round(F.sum("micros_compromiso") / MICROS, 2).alias("monto_compromisos"),
        F.try_divide(F.sum("suma_weight"), F.sum("con_weight")).alias(
            "weight_promedio"
        ),
        F.min("fecha_gestion").alias("primera_fecha"),
        F.max("fecha_gestion").alias("ultima_fecha"),
    )
    return totals.withColumn(
        "pct_efectividad", percent("contactos_efectivos", "total_gestiones")
    )


def slice_counts(contacts: DataFrame) -> DataFrame:
    """Count rows, clients and promises per day, channel and portfolio, to verify a load or a repair."""
    return contacts.groupBy("fecha_gestion", "canal_origen", "archivo_cartera").agg(
        F.count("*").alias("gestiones"),
        F.count_distinct("cod_luna").alias("clientes"),
        F.count_if("es_compromiso").alias("compromisos"),
    )


def top_clients(contact_days: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` clients per portfolio, channel and month."""
    client_months = (
        partition_by_client_month(contact_days)
        .groupBy("cod_luna", *RANKING_KEYS)
        .agg(*(agg_expr.alias(name) for name, agg_expr in month_totals().items()))
    )
    return top_rows(
        client_months, RANKING_KEYS, ranking_order(), limit, "posicion"
    ).selectExpr(
        *RANKING_KEYS,
        "posicion",
        "cod_luna",
        "weight_mes",
        "dias_gestionado_canal_mes AS dias_gestionado",
        "gestiones_mes_canal AS gestiones",
        "compromisos_mes_canal AS compromisos",
    )
