"""Payments: match each payment to a client and portfolio by its bill, and attribute it to the preceding call."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.dates import utc_day
from dunlin.functions.labels import all_not_null, first_match
from dunlin.functions.numbers import money_sum
from dunlin.functions.text import parse_canonical_integer
from dunlin.operators.groups import GroupedRows
from dunlin.operators.joins import lookup_join, prefilter_by_keys
from dunlin.operators.ranking import keep_first
from dunlin.operators.sweep import sweep
from dunlin.sources.scratch import materialize
from dunlin.stages.calls import CLIENT_DAY
from dunlin.stages.debts import deduplicate_assignments

PAYMENT_KEY = ["nro_documento", "fecha_pago"]
RAW_PAYMENT_COLUMNS = [*PAYMENT_KEY, "monto_cancelado"]
NO_PRIOR_CONTACT = "SIN_GESTION_PREVIA"

# Days after the promised date within which a payment counts as slightly late, and within which the promise is valid.
SLIGHT_DELAY_DAYS = 3
PROMISE_GRACE_DAYS = 7
# Days within which a call without a promise to pay is assumed to have prompted a payment.
RECENT_CONTACT_DAYS = 7

PAYMENT_TYPES = ["PUNTUAL", "TARDIO_PDP", "POST_GESTION", "ESPONTANEO"]
EFFECTIVENESS_CLASSES = ["ALTA", "MEDIA", "BAJA", "SIN_ATRIBUCION"]


def clean_raw_payments(raw_payments: DataFrame) -> DataFrame:
    """Drop raw payments with missing required fields and convert `fecha_pago` to a date."""
    return raw_payments.filter(all_not_null(*RAW_PAYMENT_COLUMNS)).withColumn(
        "fecha_pago", utc_day("fecha_pago")
    )


def aggregate_daily_payments(raw_payments: DataFrame) -> DataFrame:
    """Sum raw payments per bill and day, including duplicates and reversals."""
    return (
        clean_raw_payments(raw_payments)
        .groupBy(*PAYMENT_KEY)
        .agg(money_sum("monto_cancelado").alias("monto_pagado"))
    )


def map_bills_to_accounts(debts: DataFrame) -> DataFrame:
    """Return each distinct bill and account pair with its first load date."""
    return debts.groupBy("nro_documento", "cod_cuenta").agg(
        utc_day("min(creado_el)").alias("primera_carga")
    )


def build_bill_assignments(
    debts: DataFrame, assignments: DataFrame, *, hindsight: bool = True
) -> DataFrame:
    """Return the assignments that payments are matched to, one per bill and effective date `vigente_desde`.

    An assignment takes effect when its portfolio opens, and the most recently opened one takes precedence. If
    `hindsight` is false, it also can't take effect before the bill's first load date.
    """
    account_assignments = deduplicate_assignments(assignments).selectExpr(
        "cod_luna",
        "cod_cuenta",
        "archivo AS id_archivo_asignacion",
        "tipo_cartera AS cartera",
        "servicio",
        "fecha_vencimiento AS vencimiento",
        "categoria_vencimiento",
        "fecha_asignacion AS fecha_ultima_asignacion",
    )
    valid_from = (
        F.col("fecha_ultima_asignacion")
        if hindsight
        else F.greatest("fecha_ultima_asignacion", "primera_carga")
    )
    candidates = lookup_join(
        map_bills_to_accounts(debts), account_assignments, ["cod_cuenta"], "inner"
    )
    candidates = candidates.select(
        "nro_documento", valid_from.alias("vigente_desde"), *account_assignments.columns
    )
    precedence = F.expr(
        "struct(-unix_date(fecha_ultima_asignacion), id_archivo_asignacion, cod_luna, cod_cuenta)"
    )
    candidates = keep_first(
        candidates, ["nro_documento", "vigente_desde"], [precedence]
    )
    if hindsight:
        return candidates
    # A late-arriving bill can delay an assignment until after one with higher precedence, so that it never applies.
    top_precedence = F.min(precedence).over(
        Window.partitionBy("nro_documento").orderBy("vigente_desde")
    )
    return (
        candidates.withColumn("_counts", precedence == top_precedence)
        .filter("_counts")
        .drop("_counts")
    )


def join_payments_to_assignments(
    payments: DataFrame, bill_assignments: DataFrame
) -> DataFrame:
    """As-of join each daily payment to its bill's latest effective assignment, dropping unmatched payments.

    Both sides have at most one row per bill and day, so no bill can skew the join.
    """
    joined = sweep(
        payments,
        bill_assignments,
        ["nro_documento"],
        "fecha_pago",
        since="vigente_desde",
    )
    return joined.filter("vigente_desde IS NOT NULL").drop("vigente_desde")


def get_payer_ids(payments: DataFrame) -> DataFrame:
    """Return the client IDs of matched payments, in the integer form that calls use."""
    return payments.select(parse_canonical_integer("cod_luna").alias("cod_luna"))


@dataclass(frozen=True)
class CallHistory:
    """Unified or staged calls, with the tiebreak columns for a client's calls that share a timestamp and channel."""

    calls: DataFrame
    simultaneous_order: list[str]

    def of_payers(self, payments: DataFrame) -> CallHistory:
        """Prefilter the calls to the clients in these matched payments. A few false positives may remain."""
        return replace(
            self, calls=prefilter_by_keys(self.calls, get_payer_ids(payments))
        )

    def last_per(self, keys: list[str]) -> DataFrame:
        """Return the latest call in each group. On a tie, agent calls take precedence over bot calls."""
        order = [
            F.desc_nulls_first(name)
            for name in ["timestamp_gestion", "canal_origen", *self.simultaneous_order]
        ]
        return keep_first(self.calls, keys, order)

    def last_per_day(self) -> DataFrame:
        """Return the latest call per client and day, the only one eligible for payment attribution."""
        return self.last_per(CLIENT_DAY).select(
            *CLIENT_DAY,
            "canal_origen",
            "operador_final",
            "es_compromiso",
            "fecha_compromiso",
            "monto_compromiso",
        )


def attribute_payments(payments: DataFrame, last_calls: DataFrame) -> DataFrame:
    """Attribute each matched payment to its client's latest `last_per_day` call as of the payment date, and score it.

    The payments are scanned twice; the first scan detects skewed client keys.
    """
    call_history = last_calls.withColumnsRenamed(
        {
            "cod_luna": "_client",
            "fecha_gestion": "fecha_gestion_atribuida",
            "canal_origen": "canal_atribuido",
            "operador_final": "operador_atribuido",
            "es_compromiso": "es_pago_con_pdp",
        }
    )
    by_client = GroupedRows.of(
        payments.withColumn("_client", parse_canonical_integer("cod_luna")), ["_client"]
    )
    attributed = by_client.as_of_join(
        call_history, "fecha_pago", since="fecha_gestion_atribuida"
    ).rows
    defaults = {
        "canal_atribuido": NO_PRIOR_CONTACT,
        "operador_atribuido": NO_PRIOR_CONTACT,
        "es_pago_con_pdp": False,
    }
    return score_payments(attributed.drop("_client").fillna(defaults))


def stage_payments(
    daily_payments: DataFrame, bill_assignments: DataFrame, call_history: CallHistory
) -> DataFrame:
    """Build the staged payments by matching, attributing and scoring daily payments. Only payers' calls are shuffled."""
    matched_payments = materialize(
        join_payments_to_assignments(daily_payments, bill_assignments)
    )
    return attribute_payments(
        matched_payments, call_history.of_payers(matched_payments).last_per_day()
    )


def score_payments(payments: DataFrame) -> DataFrame:
    """Score how much the attributed call contributed to each payment.

    A payment before the promised date scores the same as a slightly late one, although the promise isn't active yet.
    """
    with_delays = payments.selectExpr(
        "*",
        "if(es_pago_con_pdp, date_diff(fecha_pago, fecha_compromiso), NULL) AS delay",
        "bigint(date_diff(fecha_pago, fecha_gestion_atribuida)) AS dias_entre_gestion_y_pago",
        "fecha_gestion_atribuida IS NOT NULL AS tiene_gestion_previa",
    )
    is_on_time = "delay <=> 0"
    within_grace_period = f"delay <= {PROMISE_GRACE_DAYS}"
    score_rules = {
        1.0: is_on_time,
        0.8: f"delay <= {SLIGHT_DELAY_DAYS}",
        0.6: within_grace_period,
        0.4: f"dias_entre_gestion_y_pago <= {RECENT_CONTACT_DAYS}",
        0.2: "tiene_gestion_previa",
    }
    type_rules = {
        "PUNTUAL": is_on_time,
        "TARDIO_PDP": within_grace_period,
        "POST_GESTION": "tiene_gestion_previa",
    }
    scored = with_delays.withColumns(
        {
            "pdp_estaba_vigente": F.expr(
                f"(delay >= 0 AND {within_grace_period}) IS TRUE"
            ),
            "pago_es_puntual": F.expr(is_on_time),
            "efectividad_atribucion": first_match(score_rules, 0.0),
            "tipo_pago": first_match(type_rules, "ESPONTANEO"),
        }
    )
    return scored.withColumn(
        "categoria_efectividad", classify_effectiveness("efectividad_atribucion")
    ).drop("delay")


def classify_effectiveness(score_col: str) -> Column:
    class_rules = {
        "ALTA": f"{score_col} >= 0.8",
        "MEDIA": f"{score_col} >= 0.4",
        "BAJA": f"{score_col} > 0",
    }
    return first_match(class_rules, "SIN_ATRIBUCION")
