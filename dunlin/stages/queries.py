"""Named queries that expose the intermediate results of the stages."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.plans.facts import open_facts
from dunlin.settings import DEFAULTS, Settings
from dunlin.stages.calls import CLIENT_DAY, sequence_calls
from dunlin.stages.contacts import portfolio_context
from dunlin.stages.payments import build_bill_assignments, join_payments_to_assignments

_CALL_KEY = [*CLIENT_DAY, "canal_origen", "secuencia_gestion"]


def contacts_unified(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return bot and agent calls in one validated schema, numbered per client, day and channel."""
    return sequence_calls(open_facts(spark, source_dir, settings).calls).rows.select(
        *_CALL_KEY,
        "timestamp_gestion",
        "operador_final",
        "grupo_respuesta",
        "nivel_1",
        "nivel_2",
        "es_contacto_efectivo",
        "es_compromiso",
        "monto_compromiso",
        "fecha_compromiso",
        "weight_original",
        "es_primera_gestion_dia",
    )


def contacts_homologated(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each call's outcome and operator, standardized using the mapping tables."""
    facts = open_facts(spark, source_dir, settings)
    return facts.homologate(sequence_calls(facts.calls).rows).select(
        *_CALL_KEY,
        "management_original",
        "grupo_respuesta",
        "es_homologada",
        "es_compromiso",
        "es_contacto_efectivo",
        "operador_final",
        "operador_conocido",
        "monto_compromiso",
    )


def contact_portfolio_context(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the active portfolios for each client and call date, and whether the calls are measurable."""
    facts = open_facts(spark, source_dir, settings)
    return portfolio_context(facts.calls, facts.cases, facts.debt_sightings())


def payment_context(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return payments summed per bill and day, matched to their account, client and latest portfolio."""
    facts = open_facts(spark, source_dir, settings)
    return join_payments_to_assignments(
        facts.received_payments, build_bill_assignments(facts.bills, facts.assignments)
    )
