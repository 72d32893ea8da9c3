"""Streaming jobs whose output tables are independent of arrival order and micro-batch boundaries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dunlin.functions.dates import hour_start, month_start
from dunlin.functions.numbers import MICROS, money_sum, sum_micros
from dunlin.operators.joins import prefilter_by_keys
from dunlin.plans.facts import Facts
from dunlin.sources.scratch import materialize
from dunlin.sources.warehouse import Warehouse
from dunlin.stages.calls import CLIENT_DAY, unify_calls
from dunlin.stages.debts import DEBT_KEY, filter_valid_listings
from dunlin.stages.payments import (
    PAYMENT_KEY,
    attribute_payments,
    build_bill_assignments,
    clean_raw_payments,
    get_payer_ids,
    join_payments_to_assignments,
)
from dunlin.streaming.feeds import start_upsert_stream
from dunlin.streaming.live import LAST_BATCH, LiveSpec, LiveTable


def _build_sum_exprs(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}


def _build_max_by_exprs(order_expr: str, *columns: str) -> dict[str, str]:
    return {name: f"max_by({name}, {order_expr})" for name in columns}


_CALL_FIELDS = ("weight_original", "monto_compromiso", "timestamp_gestion")
_CALL_RANK_EXPR = (
    "struct(weight_original, monto_compromiso, -unix_micros(timestamp_gestion))"
)
_ATTRIBUTION_FIELDS = (
    "fecha_gestion_atribuida",
    "canal_atribuido",
    "efectividad_atribucion",
    "tipo_pago",
)

HOURLY_CALLS = LiveSpec(
    "gestiones_por_hora",
    """hora_inicio timestamp, canal_origen string, total_gestiones bigint, contactos_efectivos bigint,
    compromisos bigint, weight_maximo bigint, mes date""",
    partition="mes",
    keys=("mes", "hora_inicio", "canal_origen"),
    combine={
        **_build_sum_exprs("total_gestiones", "contactos_efectivos", "compromisos"),
        "weight_maximo": "max(weight_maximo)",
    },
)

BEST_CALLS = LiveSpec(
    "mejor_gestion",
    """cod_luna bigint, fecha_gestion date, canal_origen string, gestiones bigint, weight_original bigint,
    monto_compromiso double, timestamp_gestion timestamp""",
    partition="fecha_gestion",
    keys=(*CLIENT_DAY, "canal_origen"),
    combine={
        **_build_sum_exprs("gestiones"),
        **_build_max_by_exprs(_CALL_RANK_EXPR, *_CALL_FIELDS),
    },
)

LIVE_DEBTS = LiveSpec(
    "deudas_en_linea",
    """cod_cuenta string, nro_documento string, archivo string, fecha_deuda date, monto_exigible double,
    creado_el timestamp, primera_carga timestamp""",
    partition="fecha_deuda",
    keys=tuple(DEBT_KEY),
    combine={
        **_build_max_by_exprs("struct(creado_el, monto_exigible)", "monto_exigible"),
        "creado_el": "max(creado_el)",
        "primera_carga": "min(primera_carga)",
    },
)

LIVE_PAYMENTS = LiveSpec(
    "pagos_en_linea",
    """nro_documento string, fecha_pago date, monto_pagado double, cod_luna string, id_archivo_asignacion string,
    fecha_gestion_atribuida date, canal_atribuido string, efectividad_atribucion double, tipo_pago string,
    micros_pagados double""",
    partition="fecha_pago",
    keys=tuple(PAYMENT_KEY),
    combine={
        **_build_max_by_exprs(
            LAST_BATCH, "cod_luna", "id_archivo_asignacion", *_ATTRIBUTION_FIELDS
        ),
        # Store the unrounded total so that rounding is applied only once, regardless of batching.
        **_build_sum_exprs("micros_pagados"),
        "monto_pagado": f"round(sum(micros_pagados) / {MICROS}, 2)",
    },
)


def count_calls(
    bot: DataFrame, agents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert call, effective contact and promise counts and max weight per channel and UTC hour into `HOURLY_CALLS`."""
    stream = unify_calls(bot, agents).select(
        month_start("fecha_gestion").alias("mes"),
        hour_start("timestamp_gestion").alias("hora_inicio"),
        "canal_origen",
        F.lit(1).alias("total_gestiones"),
        F.expr("if(es_contacto_efectivo, 1, 0) AS contactos_efectivos"),
        F.expr("if(es_compromiso, 1, 0) AS compromisos"),
        F.col("weight_original").alias("weight_maximo"),
    )
    return start_upsert_stream(LiveTable(warehouse, HOURLY_CALLS), stream, every)


def track_best_calls(
    bot: DataFrame, agents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the call count and highest-ranked call per client, day and channel into `BEST_CALLS`."""
    stream = unify_calls(bot, agents).select(
        *BEST_CALLS.keys, *_CALL_FIELDS, F.lit(1).alias("gestiones")
    )
    return start_upsert_stream(LiveTable(warehouse, BEST_CALLS), stream, every)


def merge_debts(
    listings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert debts into `LIVE_DEBTS`, keeping the latest version of each even if records arrive out of order."""
    stream = filter_valid_listings(listings).withColumn(
        "primera_carga", F.col("creado_el")
    )
    return start_upsert_stream(LiveTable(warehouse, LIVE_DEBTS), stream, every)


@dataclass(frozen=True)
class AttributionContext:
    """Lookup tables for payment attribution. The full assignments, debts and calls are too large to read per batch.

    Attributes:
        claims: The assignments associated with each bill.
        last_calls: Each client's last call per day, partitioned by `superseded`, the month of that client's next call.
    """

    claims: DataFrame
    last_calls: DataFrame

    @classmethod
    def condense(cls, facts: Facts) -> AttributionContext:
        """Materialize a snapshot of the lookup tables. Rebuild it after a daily run and restart the stream with it."""
        next_call_month = F.lead(month_start("fecha_gestion")).over(
            Window.partitionBy("cod_luna").orderBy("fecha_gestion")
        )
        last_calls = (
            facts.call_history()
            .last_per_day()
            .withColumn("superseded", next_call_month)
        )
        return cls(
            materialize(build_bill_assignments(facts.bills, facts.assignments)),
            materialize(last_calls, ["superseded"]),
        )

    def calls_in_force(self, since: date) -> DataFrame:
        """Return the candidate calls, of any age, for attributing payments made on or after `since`."""
        superseded = F.col("superseded")
        return self.last_calls.filter(
            superseded.isNull() | (superseded >= since.replace(day=1))
        ).drop("superseded")


def attribute_receipts(
    receipts: DataFrame,
    context: AttributionContext,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert payment totals per bill and day into `LIVE_PAYMENTS`, joined to assignments and attributed to calls.

    If a total grows after a restart with a newer context, the whole amount is attributed using the newer context.
    """

    def attribute_batch(batch_df: DataFrame) -> DataFrame:
        payments = batch_df.groupBy(*PAYMENT_KEY).agg(
            money_sum("monto_cancelado").alias("monto_pagado"),
            sum_micros("monto_cancelado").alias("micros_pagados"),
        )
        bill_assignments = prefilter_by_keys(
            context.claims, payments.select("nro_documento")
        )
        enriched_payments = materialize(
            join_payments_to_assignments(payments, bill_assignments)
        )
        calls = context.calls_in_force(
            since=enriched_payments.agg(F.min("fecha_pago")).first()[0] or date.max
        )
        return attribute_payments(
            enriched_payments,
            prefilter_by_keys(calls, get_payer_ids(enriched_payments)),
        )

    return start_upsert_stream(
        LiveTable(warehouse, LIVE_PAYMENTS),
        clean_raw_payments(receipts),
        every,
        attribute_batch,
    )
