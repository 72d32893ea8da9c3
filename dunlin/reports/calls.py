"""Call-level reports. Each call is counted once, regardless of how many portfolios its client belongs to."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.dates import (
    Period,
    collect_distinct_dates,
    utc_day,
    utc_hour,
    weekday_name,
)
from dunlin.functions.labels import first_match
from dunlin.functions.numbers import (
    WIDE_INTEGER,
    exact_mean,
    exact_sum,
    money_sum,
    percent,
    meets_pct_threshold,
    sum_columns,
)
from dunlin.functions.text import is_integer
from dunlin.operators.groups import GroupedRows
from dunlin.operators.joins import lookup_join
from dunlin.sources.scratch import materialize
from dunlin.stages.calls import (
    AGENT,
    BOT,
    CHANNELS,
    CLIENT_DAY,
    TIEBREAK_ORDER,
    call_counts,
)
from dunlin.stages.contacts import with_opening_files
from dunlin.stages.homologation import OUTCOME_KEY

# Minimum percentages of mapped outcomes for mapping coverage to be rated good or partial.
GOOD_MAPPING_PCT = 80
PARTIAL_MAPPING_PCT = 50


def _rates() -> dict[str, Column]:
    return {
        "pct_efectividad": percent("contactos_efectivos", "total_gestiones"),
        "pct_conversion": percent("compromisos", "contactos_efectivos"),
    }


def _mean_promise() -> Column:
    return exact_mean("if(es_compromiso, monto_compromiso, NULL)")


def channel_daily(calls: DataFrame) -> DataFrame:
    """Aggregate call volume, distinct clients, effectiveness and promises by day and channel."""
    total_count, *outcome_counts = call_counts()
    daily_totals = calls.groupBy("fecha_gestion", "canal_origen").agg(
        total_count,
        F.count_distinct("cod_luna").alias("clientes_unicos"),
        *outcome_counts,
        F.avg("weight_original").alias("weight_promedio"),
        _mean_promise().alias("monto_promedio_compromiso"),
    )
    return daily_totals.withColumns(_rates())


def operator_ranking(calls: DataFrame) -> DataFrame:
    """Rank agents within each day by their effective contact rate."""
    agent_totals = (
        calls.filter(F.col("canal_origen") == AGENT)
        .groupBy("fecha_gestion", "operador_final")
        .agg(*call_counts(), money_sum("monto_compromiso").alias("monto_compromisos"))
        .withColumn("efectividad", percent("contactos_efectivos", "total_gestiones"))
    )
    sort_order = [F.desc("efectividad"), F.desc("total_gestiones"), "operador_final"]
    rank = F.row_number().over(Window.partitionBy("fecha_gestion").orderBy(*sort_order))
    return agent_totals.withColumn("posicion", rank.cast("long"))


def promises_by_hour(calls: DataFrame) -> DataFrame:
    """Aggregate calls, promises and the mean promised amount by channel and UTC hour of day."""
    by_hour = calls.groupBy("canal_origen", utc_hour("timestamp_gestion").alias("hora"))
    return by_hour.agg(*call_counts(), _mean_promise().alias("monto_promedio")).drop(
        "contactos_efectivos"
    )


def effectiveness_breakdown(calls: DataFrame) -> DataFrame:
    """Aggregate each channel's results by operator, by response group, by weekday and overall."""
    # Pre-aggregate so the dimensions are unpivoted from a small DataFrame rather than from every call.
    pre_aggregated = calls.groupBy(
        "canal_origen", "operador_final", "grupo_respuesta", "fecha_gestion"
    ).agg(*call_counts(), exact_sum("monto_compromiso").alias("amount"))
    dimensions = """
        stack(4, 'OPERADOR', operador_final, 'RESPUESTA', grupo_respuesta, 'DIA_SEMANA', weekday, 'TOTAL', 'TOTAL')
        AS (dimension, valor)"""
    return (
        pre_aggregated.withColumn("weekday", weekday_name("fecha_gestion"))
        .selectExpr("*", dimensions)
        .groupBy("canal_origen", "dimension", "valor")
        .agg(
            *sum_columns("total_gestiones", "contactos_efectivos", "compromisos"),
            money_sum("amount").alias("monto_compromisos"),
        )
        .withColumns(_rates())
    )


def homologation_rates(mapped_calls: DataFrame) -> DataFrame:
    """Return the percentage of outcomes covered by the mapping tables, with a rating, per day and channel."""
    outcome_counts = mapped_calls.groupBy(
        "fecha_gestion", "canal_origen", "management_original", "grupo_respuesta"
    ).count()
    daily_totals = outcome_counts.groupBy("fecha_gestion", "canal_origen").agg(
        F.sum("count").alias("total_gestiones"),
        F.expr(
            "sum(if(grupo_respuesta <> management_original, count, 0)) AS homologadas"
        ),
        F.count_distinct("management_original").alias("management_distintos"),
        F.count_distinct("grupo_respuesta").alias("grupos_distintos"),
    )
    is_good, is_partial = (
        meets_pct_threshold("homologadas", "total_gestiones", pct)
        for pct in (GOOD_MAPPING_PCT, PARTIAL_MAPPING_PCT)
    )
    return daily_totals.withColumns(
        {
            "pct_homologacion": percent("homologadas", "total_gestiones"),
            "evaluacion": first_match(
                {"BUENA": is_good, "PARCIAL": is_partial}, "REVISAR"
            ),
            "alerta": poorly_mapped(GOOD_MAPPING_PCT),
        }
    )


def poorly_mapped(least_pct: float) -> Column:
    return ~meets_pct_threshold("homologadas", "total_gestiones", least_pct)


def unmapped_values(mapped_calls: DataFrame) -> DataFrame:
    """Return outcomes and agent names missing from the mapping tables, with counts and first and last seen dates."""
    outcome_table = first_match(
        {"homologa_bot": F.col("canal_origen") == BOT}, "homologa_humano"
    )
    unpivoted_lookups = F.stack(
        F.lit(2),
        *(F.col("es_homologada"), outcome_table, *OUTCOME_KEY[1:]),
        *(
            F.col("operador_conocido"),
            F.lit("homologa_usuario"),
            "operador_final",
            F.lit(""),
            F.lit(""),
        ),
    )
    key_cols = ["tabla", "valor_1", "valor_2", "valor_3"]
    return (
        mapped_calls.filter("NOT (es_homologada AND operador_conocido)")
        .select(*CLIENT_DAY, unpivoted_lookups.alias("is_mapped", *key_cols))
        .filter("NOT is_mapped")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("gestiones"),
            F.count_distinct("cod_luna").alias("clientes"),
            F.min("fecha_gestion").alias("primera_fecha"),
            F.max("fecha_gestion").alias("ultima_fecha"),
        )
    )


def _with_client_and_date(feeds: DataFrame) -> DataFrame:
    client_id = F.when(is_integer("document"), F.col("document").try_cast("long"))
    return feeds.withColumns(
        {"cod_luna": client_id, "fecha": utc_day("timestamp_gestion")}
    )


def _id_counts() -> list[Column]:
    return [
        F.count("*").alias("total_registros"),
        F.count("cod_luna").alias("con_document_valido"),
        F.count_distinct("cod_luna").alias("clientes_unicos"),
    ]


def source_profile(feeds: DataFrame, calendar: DataFrame) -> DataFrame:
    """Profile row counts, valid IDs, clients and dates for each schema-aligned feed, including empty feeds."""
    on_opening_day = F.array_contains(
        collect_distinct_dates(calendar, "fecha_asignacion"), F.col("fecha")
    )
    df = _with_client_and_date(feeds).withColumn("on_opening_day", on_opening_day)
    profiles = df.groupBy("canal_origen").agg(
        *_id_counts(),
        F.count_if(F.isnull("fecha")).alias("sin_fecha"),
        F.min("timestamp_gestion").alias("primera_gestion"),
        F.max("timestamp_gestion").alias("ultima_gestion"),
        F.count_distinct("fecha").alias("dias_unicos"),
        F.expr("count_if(on_opening_day AND cod_luna IS NOT NULL) AS en_dia_apertura"),
    )
    channels = feeds.sparkSession.tvf.explode(F.lit(CHANNELS)).toDF("canal_origen")
    return channels.join(profiles, "canal_origen", "left").fillna(0)


def feed_days(feeds: DataFrame) -> DataFrame:
    """Return daily volumes for each schema-aligned feed, to help find incomplete or missing days."""
    return (
        _with_client_and_date(feeds.filter("timestamp_gestion IS NOT NULL"))
        .groupBy("canal_origen", "fecha")
        .agg(
            *_id_counts(),
            F.min("timestamp_gestion").alias("primera_gestion"),
            F.max("timestamp_gestion").alias("ultima_gestion"),
        )
    )


def sample_day_calls(
    calls: DataFrame, calendar: DataFrame, day: date, sample_size: int
) -> DataFrame:
    """Return the first `sample_size` calls of a day, joined to the portfolio files that open that day."""
    sort_order = [
        "timestamp_gestion",
        "canal_origen",
        "cod_luna",
        *map(F.asc_nulls_last, TIEBREAK_ORDER),
    ]
    sample = (
        calls.filter(Period.day(day).holds_instant("timestamp_gestion"))
        .orderBy(*sort_order)
        .limit(sample_size)
    )
    numbered = sample.withColumn(
        "posicion", F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    )
    return with_opening_files(numbered, calendar).select(
        "posicion",
        "archivo_cartera",
        "cod_luna",
        "canal_origen",
        "timestamp_gestion",
        "nivel_1",
        "weight_original",
    )


def weight_percentiles(calls: DataFrame) -> DataFrame:
    """Compute the cumulative distribution of call weights within each channel.

    `merit` is the cumulative fraction multiplied by both channels' totals. It is an integer, so comparisons are exact.
    """
    weighted_calls = calls.filter("weight_original IS NOT NULL")
    histogram = materialize(
        weighted_calls.groupBy("canal_origen", "weight_original").count()
    )
    by_channel = (
        GroupedRows.of(histogram, ["canal_origen"])
        .with_running_sums({"at_most": "count"}, ["weight_original"])
        .with_aggregates({"total": F.sum("count")})
    )
    cumulative_count = F.col("at_most")
    total = F.col("total")
    other_channel_total = F.greatest(
        histogram.agg(F.sum("count")).scalar() - total, F.lit(1)
    )
    return by_channel.rows.select(
        "canal_origen",
        "weight_original",
        (cumulative_count / total).alias("weight_normalizado"),
        (cumulative_count.cast(WIDE_INTEGER) * other_channel_total).alias("merit"),
    )


def best_across_channels(calls: DataFrame) -> DataFrame:
    """Return the best call per client and day after normalizing bot and agent weights to percentiles."""
    normalized = lookup_join(
        calls, weight_percentiles(calls), ["canal_origen", "weight_original"], "inner"
    )
    call_cols = [
        "canal_origen",
        "timestamp_gestion",
        "weight_original",
        "weight_normalizado",
    ]
    best_call = F.max_by(
        F.struct(*call_cols),
        F.struct("merit", -F.unix_micros("timestamp_gestion"), "canal_origen"),
    )
    daily_best = normalized.groupBy(*CLIENT_DAY).agg(
        best_call.alias("best"), F.count("*").alias("candidatos")
    )
    return daily_best.select(*CLIENT_DAY, "best.*", "candidatos")
