"""Data quality rules for each stage's output and raw inputs."""

from pyspark.sql import functions as F

from dunlin.functions.dates import WEEKDAY_NAMES
from dunlin.quality.checks import (
    Check,
    min_coverage,
    exactly_one,
    no_rows_where,
    one_of,
)
from dunlin.sources.warehouse import CONTACTS
from dunlin.stages.assignments import DUE_CATEGORIES
from dunlin.stages.calls import AGENT, BOT, CHANNELS, NO_OUTCOME
from dunlin.stages.debts import ACTIVATION_TYPES
from dunlin.stages.homologation import BOT_OPERATOR
from dunlin.stages.payments import (
    EFFECTIVENESS_CLASSES,
    NO_PRIOR_CONTACT,
    PAYMENT_KEY,
    PAYMENT_TYPES,
    classify_effectiveness,
)

MIN_CALENDAR_COVERAGE_PCT = 50
MIN_PAYMENT_COVERAGE_PCT = 90
TOLERATED_UNMAPPED_CALLS = 9


def delivery_checks() -> list[Check]:
    return [
        exactly_one(
            "TEST_UNIQUE_KEYS", ["cod_luna", "cod_cuenta", "archivo_entregado"]
        ),
        no_rows_where("TEST_NOT_NULL_COD_LUNA", "cod_luna IS NULL"),
        no_rows_where("TEST_NOT_NULL_SERVICIO", "servicio IS NULL"),
        no_rows_where("TEST_NOT_NULL_SEGMENTO", "segmento_gestion IS NULL"),
        no_rows_where("TEST_OBJETIVO_RANGO", "objetivo_recupero NOT BETWEEN 0 AND 1"),
        one_of("TEST_CATEGORIA_VENCIMIENTO", "categoria_vencimiento", DUE_CATEGORIES),
        no_rows_where("TEST_JOIN_CALENDARIO", "archivo IS NULL"),
    ]


def listing_checks() -> list[Check]:
    return [
        # Rows with a null date have an incomplete key, so they don't count as duplicates.
        no_rows_where(
            "TEST_UNIQUE_KEYS_DEUDAS", "fecha_deuda IS NOT NULL AND entregas > 1"
        ),
        Check(
            "TEST_FECHA_CONSTRUCCION", F.expr("if(fecha_deuda IS NULL, entregas, 0)")
        ),
    ]


def debt_checks() -> list[Check]:
    amount_flag_mismatch = """
        monto_gestionable <> if(es_gestionable, monto_exigible, 0) OR monto_medible <> if(es_medible, monto_exigible, 0)
    """
    return [
        no_rows_where(
            "TEST_MEDIBILIDAD_TRANDEUDA",
            "es_medible AND fecha_trandeuda IS DISTINCT FROM fecha_deuda",
        ),
        no_rows_where("TEST_CALCULO_MONTOS", amount_flag_mismatch),
        no_rows_where(
            "TEST_LOGICA_MEDIBLE_TRANDEUDA",
            "es_medible AND NOT (es_gestionable AND con_calendario)",
        ),
        one_of("TEST_TIPOS_ACTIVACION", "tipo_activacion", ACTIVATION_TYPES),
        no_rows_where(
            "TEST_CONSISTENCIA_ASIGNACION",
            "es_gestionable <> (archivo_cartera IS NOT NULL)",
        ),
        no_rows_where(
            "TEST_RANGOS_MONTOS",
            "least(monto_exigible, monto_gestionable, monto_medible) < 0",
        ),
        min_coverage(
            "TEST_COBERTURA_TRANDEUDA", "con_calendario", MIN_CALENDAR_COVERAGE_PCT
        ),
    ]


def contact_checks() -> list[Check]:
    case_day_key = ["cod_luna", "archivo_cartera", "fecha_gestion"]
    return [
        exactly_one("TEST_UNIQUE_KEYS_GESTIONES", CONTACTS.keys),
        one_of("TEST_CANALES_VALIDOS", "canal_origen", CHANNELS),
        no_rows_where("TEST_SECUENCIA_GESTIONES", "secuencia_gestion < 1"),
        exactly_one(
            "TEST_PRIMERA_GESTION_DIA", case_day_key, where="es_primera_gestion_dia"
        ),
        no_rows_where(
            "TEST_MEDIBILIDAD_GESTIONES",
            "es_gestion_medible AND NOT (tiene_asignacion OR tiene_deuda)",
        ),
        one_of("TEST_DIAS_SEMANA", "dia_semana", WEEKDAY_NAMES),
    ]


def homologation_checks() -> list[Check]:
    is_bot = F.col("canal_origen") == BOT
    is_agent = F.col("canal_origen") == AGENT
    outcome = F.col("management_original")
    amount = F.col("monto_compromiso")
    is_promise = F.col("es_compromiso")
    is_unmapped = (F.col("grupo_respuesta") == outcome) & (outcome != NO_OUTCOME)
    is_invalid_amount = (
        (amount < 0)
        | ((amount == 0) & is_promise)
        | ((amount > 0) & is_agent & ~is_promise)
    )
    return [
        no_rows_where(
            "TEST_OPERADORES_BOT", is_bot & (F.col("operador_final") != BOT_OPERATOR)
        ),
        no_rows_where(
            "TEST_HOMOLOGACION_BOT", is_bot & is_unmapped, TOLERATED_UNMAPPED_CALLS
        ),
        no_rows_where(
            "TEST_HOMOLOGACION_HUMANO", is_agent & is_unmapped, TOLERATED_UNMAPPED_CALLS
        ),
        no_rows_where("TEST_MONTOS_COMPROMISO", is_invalid_amount),
    ]


def payment_checks() -> list[Check]:
    has_contact = F.col("tiene_gestion_previa")
    lag_days = F.col("dias_entre_gestion_y_pago")
    has_date = F.isnotnull("fecha_gestion_atribuida")
    has_channel = F.col("canal_atribuido") != NO_PRIOR_CONTACT
    category_mismatch = F.col("categoria_efectividad") != classify_effectiveness(
        "efectividad_atribucion"
    )
    promise_mismatch = "if(es_pago_con_pdp, fecha_compromiso IS NULL, pdp_estaba_vigente OR pago_es_puntual)"
    return [
        exactly_one("TEST_UNIQUE_KEYS_PAGOS", PAYMENT_KEY, where="is_staged"),
        no_rows_where(
            "TEST_SCORE_EFECTIVIDAD_RANGO", "efectividad_atribucion NOT BETWEEN 0 AND 1"
        ),
        one_of("TEST_TIPOS_PAGO_VALIDOS", "tipo_pago", PAYMENT_TYPES),
        one_of(
            "TEST_CATEGORIAS_EFECTIVIDAD",
            "categoria_efectividad",
            EFFECTIVENESS_CLASSES,
        ),
        no_rows_where(
            "TEST_CONSISTENCIA_GESTION",
            (has_contact != has_date) | (has_contact != has_channel),
        ),
        no_rows_where(
            "TEST_CALCULO_DIAS_GESTION_PAGO",
            (lag_days < 0) | (has_contact != lag_days.isNotNull()),
        ),
        no_rows_where("TEST_COHERENCIA_SCORE_CATEGORIA", category_mismatch),
        no_rows_where("TEST_CONSISTENCIA_PDP", promise_mismatch),
        no_rows_where(
            "TEST_MONTOS_POSITIVOS", "least(monto_pagado, monto_compromiso) <= 0"
        ),
        payment_coverage(),
    ]


def payment_coverage() -> Check:
    """Build a check on the ratio of staged to received payments. Received payments have a null `is_staged`."""
    return min_coverage(
        "TEST_COBERTURA_CONTEXTO_CARTERA",
        "is_staged",
        MIN_PAYMENT_COVERAGE_PCT,
        among="is_staged IS NULL",
    )
