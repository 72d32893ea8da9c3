"""Calls: unify the voice bot and agent feeds into one validated schema."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import Period, utc_day
from dunlin.functions.text import is_integer, parse_amount
from dunlin.operators.groups import GROUP_ROWS, GroupedRows
from dunlin.operators.lots import Sharding

BOT, AGENT = "BOT", "HUMANO"
CHANNELS = [BOT, AGENT]
NO_OUTCOME = "SIN_MANAGEMENT"

# Earlier timestamps come from uninitialized clocks.
VALID_DATE_RANGE = Period(first=date(2025, 1, 1))

CLIENT_DAY = ["cod_luna", "fecha_gestion"]

# Source columns that break ties between a client's calls with the same timestamp and channel.
TIEBREAK_ORDER = [
    "document",
    "nombre_agente",
    "management",
    "sub_management",
    "detalle",
    "monto_compromiso",
    "plazo_original",
    "weight_original",
]


def selected_channels(channel: str | None) -> list[str]:
    """Resolve an optional channel argument to a list of channels; None and '' select both."""
    if channel and channel not in CHANNELS:
        raise ValueError(
            f"channel must be one of {', '.join(CHANNELS)}, not {channel!r}"
        )
    return [channel] if channel else CHANNELS


def align_feeds(bot_feed: DataFrame, agent_feed: DataFrame) -> DataFrame:
    """Union both feeds under a common schema, without filtering.

    `detalle` is the bot's promise-to-pay response or the agent's note. `plazo_original` is the promised time as an
    epoch value in the feed's own precision, and is only used for sorting.
    """
    common_columns = [
        "document",
        "fecha_hora AS timestamp_gestion",
        "management",
        "sub_management",
        "weight AS weight_original",
    ]
    bot_calls = bot_feed.selectExpr(
        f"'{BOT}' AS canal_origen",
        *common_columns,
        "compromiso AS detalle",
        "fecha_compromiso",
        "unix_micros(fecha_compromiso) AS plazo_original",
        "(compromiso <> '') IS TRUE AS es_compromiso",
    ).withColumns(
        {
            "monto_compromiso": parse_amount("detalle"),
            "fecha_compromiso": utc_day("fecha_compromiso"),
        }
    )
    agent_calls = agent_feed.selectExpr(
        f"'{AGENT}' AS canal_origen",
        *common_columns,
        "n3 AS detalle",
        "fecha_compromiso",
        "unix_date(fecha_compromiso) AS plazo_original",
        "(monto_compromiso > 0) IS TRUE AS es_compromiso",
        "monto_compromiso",
        "nombre_agente",
    )
    return bot_calls.unionByName(agent_calls, allowMissingColumns=True)


def unify_calls(bot_feed: DataFrame, agent_feed: DataFrame) -> DataFrame:
    """Return calls with a valid client ID and date, adding outcome labels. Stateless, so it also works on streams."""
    valid_calls = align_feeds(bot_feed, agent_feed).filter(
        VALID_DATE_RANGE.holds_instant("timestamp_gestion") & is_integer("document")
    )
    key_columns = {
        "cod_luna": F.expr("try_cast(document AS bigint)"),
        "fecha_gestion": utc_day("timestamp_gestion"),
    }
    return valid_calls.withColumns({**key_columns, **_outcome_labels()})


def _outcome_labels() -> dict[str, Column]:
    label_exprs = {
        "operador_final": f"if(canal_origen = '{BOT}', 'VOICEBOT', coalesce(nombre_agente, 'AGENTE_HUMANO'))",
        "grupo_respuesta": "if(es_compromiso, 'COMPROMISO', if(management <> '', 'CONTACTO', 'GESTION'))",
        "nivel_1": f"coalesce(management, '{NO_OUTCOME}')",
        "nivel_2": "coalesce(sub_management, 'SIN_SUB_MANAGEMENT')",
        "es_contacto_efectivo": "(management <> '') IS TRUE",
    }
    return {name: F.expr(expr) for name, expr in label_exprs.items()}


def sequence_calls(
    calls: DataFrame,
    daily_totals: DataFrame | None = None,
    sharding: Sharding | None = None,
) -> GroupedRows:
    """Number unified calls per client, day and channel, and flag the day's first call and each channel's best.

    The best call has the highest weight, then the highest promised amount, then the lowest sequence number. The result
    stays grouped by client and day, so downstream joins don't shuffle the calls again.

    Pass `daily_totals`, with `total_gestiones` for the same calls, to detect skewed groups without an extra scan.
    """
    group_sizes = (
        None
        if daily_totals is None
        else daily_totals.withColumnRenamed("total_gestiones", GROUP_ROWS)
    )
    labels = _outcome_labels()
    sort_order = ["timestamp_gestion", *map(F.asc_nulls_last, TIEBREAK_ORDER)]
    first_call_key = "struct(timestamp_gestion, canal_origen)"
    best_call_key = "struct(weight_original, monto_compromiso, -secuencia_gestion)"
    aggregates = {
        "_first_channel": F.expr(
            f"min_by(canal_origen, if(secuencia_gestion = 1, {first_call_key}, NULL))"
        ),
        "_best_bot": F.expr(
            f"max_by(secuencia_gestion, if(canal_origen = '{BOT}', {best_call_key}, NULL))"
        ),
        "_best_agent": F.expr(
            f"max_by(secuencia_gestion, if(canal_origen = '{AGENT}', {best_call_key}, NULL))"
        ),
    }
    flags = {
        "es_primera_gestion_dia": F.expr(
            "canal_origen = _first_channel AND secuencia_gestion = 1"
        ),
        "es_mejor_gestion_bot_dia": F.expr(
            f"canal_origen = '{BOT}' AND secuencia_gestion = _best_bot"
        ),
        "es_mejor_gestion_humano_dia": F.expr(
            f"canal_origen = '{AGENT}' AND secuencia_gestion = _best_agent"
        ),
    }
    # Recomputing the labels is cheaper than shuffling them. The same goes for `document` when it equals the client ID.
    pruned_calls = calls.drop(*labels).withColumn(
        "document", F.expr("nullif(document, string(cod_luna))")
    )
    return (
        GroupedRows.of(pruned_calls, CLIENT_DAY, sized_by=group_sizes, lots=sharding)
        .map(
            lambda df: df.withColumn(
                "document", F.expr("coalesce(document, string(cod_luna))")
            )
        )
        .numbered("secuencia_gestion", sort_order, within=["canal_origen"])
        .with_aggregates(aggregates)
        .map(lambda df: df.withColumns(labels | flags).drop(*aggregates))
    )


def call_counts() -> list[Column]:
    """Return aggregate expressions that count all calls, effective contacts and promises to pay."""
    return [
        F.count("*").alias("total_gestiones"),
        F.count_if("es_contacto_efectivo").alias("contactos_efectivos"),
        F.count_if("es_compromiso").alias("compromisos"),
    ]
