"""Homologation: map each feed's outcomes and agent names to standardized values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.labels import first_match, is_true
from dunlin.operators.joins import lookup_join
from dunlin.stages.calls import AGENT, BOT

BOT_OPERATOR = "SISTEMA_BOT"
EFFECTIVE_WORD = "EFECTIVO"

# Join key for the outcome mapping. Agent outcomes have only a first level, so their other two levels are ''.
OUTCOME_KEY = [
    "canal_origen",
    "management_original",
    "sub_management_original",
    "compromiso_original",
]


def build_outcome_mapping(bot_map: DataFrame, agent_map: DataFrame) -> DataFrame:
    """Combine both channels' mapping tables into one row per outcome, resolving duplicate and conflicting entries."""
    bot_outcomes = bot_map.selectExpr(
        f"'{BOT}'",
        "bot_management",
        "bot_sub_management",
        "bot_compromiso",
        "contactabilidad_homologada",
        "es_pdp_homologado = 1",
    )
    agent_outcomes = agent_map.selectExpr(
        f"'{AGENT}'", "management", "''", "''", "contactabilidad", "upper(pdp) = 'SI'"
    )
    mappings = bot_outcomes.union(agent_outcomes).toDF(
        *OUTCOME_KEY, "_group", "_promise"
    )
    return mappings.groupBy(*OUTCOME_KEY).agg(
        F.min("_group").alias("_group"), F.bool_or("_promise").alias("_promise")
    )


def homologate(
    calls: DataFrame, bot_map: DataFrame, agent_map: DataFrame, users: DataFrame
) -> DataFrame:
    """Standardize the labels of unified calls using the mapping tables. Unmapped outcomes keep their original value."""
    is_bot = F.col("canal_origen") == BOT
    outcome = F.col("nivel_1")
    keyed_calls = calls.withColumns(
        {
            "management_original": outcome,
            "sub_management_original": F.coalesce(
                F.when(is_bot, F.col("sub_management")), F.lit("")
            ),
            "compromiso_original": F.coalesce(
                F.when(is_bot, F.col("detalle")), F.lit("")
            ),
        }
    )
    known_agents = users.selectExpr(
        "usuario AS nombre_agente", "true AS _known"
    ).distinct()
    mapped = lookup_join(
        keyed_calls, build_outcome_mapping(bot_map, agent_map), OUTCOME_KEY
    )
    mapped = lookup_join(mapped, known_agents, ["nombre_agente"])
    return mapped.withColumns(
        {
            "grupo_respuesta": F.coalesce("_group", outcome),
            "es_homologada": F.isnotnull("_group"),
            "es_compromiso": is_true(F.col("_promise")),
            "es_contacto_efectivo": F.upper(outcome).contains(EFFECTIVE_WORD),
            "operador_final": first_match(
                {BOT_OPERATOR: is_bot}, F.coalesce("nombre_agente", F.lit("SIN_AGENTE"))
            ),
            "operador_conocido": is_bot | F.isnotnull("_known"),
        }
    ).drop("_group", "_promise", "_known")
