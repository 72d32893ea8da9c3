"""Contacts: one row per call and portfolio active for the client that day, with the client's monthly metrics.

Portfolio attributes and monthly metrics are computed at the client, day and channel grain. Those rows come from a
partial aggregate, and their count per client is bounded by the number of calendar days, so even the busiest client
causes no skew downstream. The individual calls are joined to the result only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.dates import (
    UNBOUNDED_PERIOD,
    Period,
    is_weekend,
    month_start,
    week_of_month,
    weekday_name,
)
from dunlin.functions.labels import first_match, is_true
from dunlin.functions.numbers import MICROS, percent, sum_micros
from dunlin.functions.text import parse_canonical_integer
from dunlin.operators.groups import GroupedRows, with_row_number
from dunlin.operators.joins import join_on, lookup_join
from dunlin.operators.lots import SHARD, Sharding
from dunlin.operators.sizing import broadcast_if_small
from dunlin.operators.standings import rank_as_of_start
from dunlin.sources.scratch import materialize
from dunlin.stages.assignments import NO_DUE_DATE
from dunlin.stages.calendar import is_active_on
from dunlin.stages.calls import BOT, CLIENT_DAY, call_counts, sequence_calls

NO_PORTFOLIO = "SIN_CARTERA"

# Portfolio columns added to each call, with their defaults for calls that match no portfolio.
PORTFOLIO_DEFAULTS = {
    "archivo_cartera": NO_PORTFOLIO,
    "tipo_cartera": "OTRAS",
    "fecha_vencimiento_cliente": None,
    "categoria_vencimiento": NO_DUE_DATE,
    "segmento_gestion": "SIN_SEGMENTO",
    "zona_geografica": "SIN_ZONA",
    "ciclica_vencimiento": "SIN_CICLICA",
    "tiene_asignacion": False,
}

# Clients are ranked within each portfolio, channel and month.
RANKING_KEYS = ["archivo_cartera", "canal_origen", "mes"]
RANK = "ranking_cliente_canal_mes"


def filter_open_cases(cases: DataFrame, period: Period) -> DataFrame:
    """Keep the cases that overlap the period, which are a small fraction of a long history."""
    opened = Period(last=period.last).holds("fecha_asignacion")
    not_closed = Period(period.first).holds("fecha_cierre")
    return cases.filter(opened & (not_closed | F.isnull("fecha_cierre")))


def with_portfolios(client_days: DataFrame, cases: DataFrame) -> DataFrame:
    """Left join each client-day to the client's portfolios active on that day, filling defaults if none match."""
    portfolios = cases.withColumn(
        "cod_luna", parse_canonical_integer("cod_luna")
    ).selectExpr(
        "cod_luna",
        "fecha_asignacion",
        "fecha_cierre",
        "archivo AS archivo_cartera",
        "tipo_cartera",
        "fecha_vencimiento AS fecha_vencimiento_cliente",
        "categoria_vencimiento",
        "segmento_gestion",
        "zona_geografica",
        "'CICLICA_' || lpad(string(day(fecha_vencimiento)), 2, '0') AS ciclica_vencimiento",
        "true AS tiene_asignacion",
    )
    portfolios = broadcast_if_small(portfolios, client_days)
    joined = join_on(
        client_days, portfolios, ["cod_luna"], where=is_active_on("fecha_gestion")
    )
    defaults = {
        name: value for name, value in PORTFOLIO_DEFAULTS.items() if value is not None
    }
    return joined.drop("fecha_asignacion").fillna(defaults)


def with_measurability(
    df: DataFrame, debts: DataFrame, lots: Sharding | None = None
) -> DataFrame:
    """Flag whether each `with_portfolios` row's client had debt that day and whether its calls are measurable."""
    debt_days = debts.select(parse_canonical_integer("cod_luna"), "fecha_deuda").toDF(
        *CLIENT_DAY
    )
    join_keys = CLIENT_DAY
    if lots:
        df = lots.deal(df)
        debt_days = lots.deal(debt_days)
        join_keys = [*join_keys, SHARD]
    is_assigned = F.col("tiene_asignacion")
    has_debt = F.isnotnull("_indebted")
    type_rules = {
        "ASIGNACION_Y_DEUDA": is_assigned & has_debt,
        "SOLO_ASIGNACION": is_assigned,
        "SOLO_DEUDA": has_debt,
    }
    flags = {
        "tiene_deuda": has_debt,
        "es_gestion_medible": is_assigned | has_debt,
        "tipo_medibilidad": first_match(type_rules, "NO_MEDIBLE"),
    }
    joined = df.join(
        debt_days.distinct().withColumn("_indebted", F.lit(True)), join_keys, "left"
    )
    return joined.withColumns(flags).drop("_indebted")


def portfolio_context(
    calls: DataFrame, cases: DataFrame, debts: DataFrame
) -> DataFrame:
    """Return one row per client, call date and active portfolio."""
    client_days = with_portfolios(calls.select(*CLIENT_DAY).distinct(), cases)
    return with_measurability(client_days.drop("fecha_cierre"), debts)


def call_days(calls: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate calls by client, day and channel."""
    return calls.groupBy(*CLIENT_DAY, "canal_origen").agg(
        *day_totals(), *extra_aggregates
    )


def partition_by_client_month(client_days: DataFrame) -> DataFrame:
    """Add the month column and repartition by client for downstream joins and aggregations."""
    return client_days.repartition("cod_luna").withColumn(
        "mes", month_start("fecha_gestion")
    )


def day_totals() -> list[Column]:
    """Return the daily call aggregates that monthly metrics and reports are built from."""
    return [
        *call_counts(),
        sum_micros("monto_compromiso").alias("micros_compromiso"),
        F.max("weight_original").alias("mejor_weight"),
        F.sum("weight_original").alias("suma_weight"),
        F.count("weight_original").alias("con_weight"),
    ]


def month_totals() -> dict[str, Column]:
    """Return the monthly aggregate expressions over a client's `call_days` rows."""
    return {
        "gestiones_mes_canal": F.sum("total_gestiones"),
        "compromisos_mes_canal": F.sum("compromisos"),
        "contactos_efectivos_mes_canal": F.sum("contactos_efectivos"),
        "micros_mes": F.sum("micros_compromiso"),
        "dias_gestionado_canal_mes": F.count("*"),
        "weight_mes": F.sum(F.zeroifnull("mejor_weight")),
    }


def ranking_order() -> list[Column]:
    """Return the sort order that ranks clients by their `month_totals`, best first."""
    return [
        F.desc("weight_mes"),
        F.desc("dias_gestionado_canal_mes"),
        F.asc("cod_luna"),
    ]


def stage_contacts(
    calls: DataFrame,
    cases: DataFrame,
    debts: DataFrame,
    period: Period = UNBOUNDED_PERIOD,
    *,
    hindsight: bool = True,
) -> DataFrame:
    """Build the staged contact rows for a period.

    Args:
        calls: Unified calls. All calls in the months that the period overlaps contribute to the monthly metrics.
        cases: One assignment per client and portfolio.
        debts: Debts assessed for measurability; duplicates are allowed.
        period: The date range to return.
        hindsight: If false, each day gets its end-of-day metrics and rank instead of the month's final values.
    """
    return _build_contacts(calls, cases, debts, period, hindsight, in_lots=False).rows


def stage_contacts_sharded(
    calls: DataFrame,
    cases: DataFrame,
    debts: DataFrame,
    period: Period = UNBOUNDED_PERIOD,
    *,
    hindsight: bool = True,
) -> GroupedRows:
    """Like `stage_contacts`, but sharded so that each task holds few dates and can write without another shuffle."""
    return _build_contacts(calls, cases, debts, period, hindsight, in_lots=True)


def _build_contacts(
    calls: DataFrame,
    cases: DataFrame,
    debts: DataFrame,
    period: Period,
    hindsight: bool,
    in_lots: bool,
) -> GroupedRows:
    full_months = period.whole_months()
    totals = materialize(
        call_days(calls.filter(full_months.holds_instant("timestamp_gestion")))
    )
    client_days = with_portfolios(
        partition_by_client_month(totals), filter_open_cases(cases, full_months)
    )
    metrics = (
        _final_figures(client_days)
        if hindsight
        else _month_to_date_metrics(client_days, period)
    )
    in_period = period.holds("fecha_gestion")
    sharding = (
        Sharding.of(
            totals.filter(in_period), "fecha_gestion", "cod_luna", "total_gestiones"
        )
        if in_lots
        else None
    )
    metrics = with_measurability(metrics.filter(in_period), debts, sharding)
    success_count = "contactos_efectivos_mes_canal + compromisos_mes_canal"
    metrics = metrics.withColumns(
        {
            "monto_compromisos_mes_canal": F.col("micros_mes") / MICROS,
            "tasa_efectividad_canal_mes": percent(success_count, "gestiones_mes_canal"),
            "weight_acumulado_mes_canal": F.col("weight_hasta_hoy").cast("double"),
        }
    )
    source_columns = {
        "management_original": F.col("management"),
        "sub_management_original": F.col("sub_management"),
        "compromiso_original": F.col("detalle"),
        "nombre_agente_original": F.expr(
            f"if(canal_origen = '{BOT}', operador_final, nombre_agente)"
        ),
    }
    joined = _join_calls(calls, totals, metrics, period, sharding)
    return joined.map(lambda df: df.withColumns(weekday_fields() | source_columns))


def weekday_fields() -> dict[str, Column]:
    return {
        "dia_semana": weekday_name("fecha_gestion"),
        "semana_mes": week_of_month("fecha_gestion"),
        "es_fin_semana": is_weekend("fecha_gestion"),
    }


def with_opening_files(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join each row to every portfolio that opens on its date, regardless of client."""
    openings = calendar.selectExpr(
        "fecha_asignacion AS fecha_gestion", "archivo AS archivo_cartera"
    )
    return lookup_join(df, openings, ["fecha_gestion"]).fillna(
        {"archivo_cartera": NO_PORTFOLIO}
    )


def stage_contacts_lite(
    calls: DataFrame, calendar: DataFrame, period: Period = UNBOUNDED_PERIOD
) -> DataFrame:
    """Stage a period's calls without assignments or debts. Portfolios match on opening date; totals span all input."""
    client_window = Window.partitionBy("cod_luna", "archivo_cartera", "canal_origen")
    totals = materialize(call_days(calls))
    metrics = with_opening_files(totals, calendar).withColumns(
        {
            "gestiones_canal": F.sum("total_gestiones").over(client_window),
            "compromisos_canal": F.sum("compromisos").over(client_window),
            "contactos_efectivos_canal": F.sum("contactos_efectivos").over(
                client_window
            ),
            "weight_canal": F.sum(F.zeroifnull("suma_weight")).over(client_window),
            "monto_compromisos_canal": F.sum("micros_compromiso").over(client_window)
            / MICROS,
        }
    )
    is_best = is_true(F.col("weight_original") == F.col("mejor_weight"))
    return _join_calls(calls, totals, metrics, period).rows.withColumn(
        "es_mejor_gestion_dia", is_best
    )


def _join_calls(
    calls: DataFrame,
    totals: DataFrame,
    metrics: DataFrame,
    period: Period,
    lots: Sharding | None = None,
) -> GroupedRows:
    totals, metrics = (
        df.filter(period.holds("fecha_gestion")) for df in (totals, metrics)
    )
    sequenced = sequence_calls(
        calls.filter(period.holds_instant("timestamp_gestion")), totals, lots
    )
    # An equality predicate would make the channel a join key, and Spark would shuffle the calls a second time.
    same_channel = F.expr("canal_origen BETWEEN _channel AND _channel")
    return sequenced.join(
        metrics.withColumnRenamed("canal_origen", "_channel"), where=same_channel
    )


def _final_figures(days: DataFrame) -> DataFrame:
    """Add the full-month totals and rank to each daily row.

    For ranking, the daily rows are packed into their monthly row as a bitmask and an array of cumulative weights.
    Unlike a window and `collect_list`, these come from the same hash aggregate as the totals and need no sort.
    The array only holds days with calls, so it is short for most clients.
    """
    day_bitmask = "bit_or(shiftleft(1, _day - 1))"
    cumulative_weights = ", ".join(
        f"if(bit_get({day_bitmask}, {day - 1}) = 1, array(sum(if(_day <= {day}, _weight, 0))), array())"
        for day in range(1, 32)
    )
    monthly_totals = (
        days.selectExpr(
            "*", "day(fecha_gestion) AS _day", "zeroifnull(mejor_weight) AS _weight"
        )
        .groupBy("cod_luna", "canal_origen", "mes", *PORTFOLIO_DEFAULTS)
        .agg(
            *(aggregate.alias(name) for name, aggregate in month_totals().items()),
            F.expr(f"{day_bitmask} AS _called"),
            F.expr(f"concat({cumulative_weights}) AS _running"),
        )
    )
    return (
        with_row_number(monthly_totals, RANKING_KEYS, ranking_order(), RANK)
        .withColumn("_offset", F.explode(F.lit(list(range(31)))))
        .filter("bit_get(_called, _offset) = 1")
        .withColumn(
            "weight_hasta_hoy",
            F.expr("_running[bit_count(_called & (shiftleft(1, _offset) - 1))]"),
        )
        .selectExpr(
            "* EXCEPT (_called, _running, _offset)",
            "date_add(mes, _offset) AS fecha_gestion",
        )
    )


def _month_to_date_metrics(days: DataFrame, period: Period) -> DataFrame:
    """Add month-to-date totals to each daily row, with the client's rank among those called so far that month."""
    month_window = Window.partitionBy("cod_luna", *RANKING_KEYS).orderBy(
        "fecha_gestion"
    )
    cumulative_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A client's totals count in every day's ranking until its next call, but a rank is only kept for the call date.
    day_before_next_call = F.date_sub(F.lead("fecha_gestion").over(month_window), 1)
    running_totals = days.withColumns(
        {
            **{
                name: aggregate.over(cumulative_window)
                for name, aggregate in month_totals().items()
            },
            "_from": F.greatest("fecha_gestion", F.lit(period.first)),
            "_until": F.least(
                day_before_next_call,
                F.last_day("mes"),
                "fecha_cierre",
                F.lit(period.last),
            ),
        }
    )
    columns = [
        *CLIENT_DAY,
        "canal_origen",
        "mes",
        *PORTFOLIO_DEFAULTS,
        *month_totals(),
        "_from",
        "_until",
    ]
    snapshots = materialize(running_totals.filter("_from <= _until").select(*columns))
    validity_range = F.dayofmonth("_from"), F.dayofmonth("_until")
    ranked = rank_as_of_start(
        snapshots,
        RANKING_KEYS,
        ranking_order(),
        validity_range,
        period.days_of_month(),
        RANK,
    )
    return ranked.filter("_from = fecha_gestion").selectExpr(
        "* EXCEPT (_from, _until)", "weight_mes weight_hasta_hoy"
    )
