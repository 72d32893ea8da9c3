"""Monthly summaries of historical data for daily loads, with about one row per bill or client per month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import Period
from dunlin.operators.groups import with_row_number
from dunlin.operators.joins import lookup_join, prefilter_by_keys
from dunlin.sources.scratch import materialize
from dunlin.sources.summary import MonthlySummary
from dunlin.sources.table import Table
from dunlin.stages.debts import DEBT_KEY, DEBT_ORDER
from dunlin.stages.payments import CallHistory

STAGED_CALL_ORDER = ["secuencia_gestion"]

BILLS = MonthlySummary(
    "documentos",
    "cod_cuenta string, nro_documento string, creado_el timestamp, deudas bigint, ultima_fecha date",
    lambda debts: debts.groupBy("mes", "cod_cuenta", "nro_documento").agg(
        F.min("creado_el").alias("creado_el"),
        F.count("*").alias("deudas"),
        F.max("fecha_deuda").alias("ultima_fecha"),
    ),
)

LOAD_DAYS = MonthlySummary(
    "cargas",
    "fecha_proceso date, fecha_deuda date",
    lambda debts: debts.select("mes", "fecha_proceso", "fecha_deuda").distinct(),
)

LAST_CALLS = MonthlySummary(
    "ultimas",
    """cod_luna bigint, fecha_gestion date, timestamp_gestion timestamp, canal_origen string, secuencia_gestion bigint,
    operador_final string, es_compromiso boolean, fecha_compromiso date, monto_compromiso double""",
    lambda contacts: CallHistory(contacts, STAGED_CALL_ORDER).last_per(
        ["cod_luna", "mes"]
    ),
)


def debts_loaded_in(table: Table, period: Period) -> DataFrame:
    """Return the debts last loaded in the period, reading only the date partitions that contain them."""
    if period.is_everything:
        return table.read()
    in_period = period.holds("fecha_proceso")
    debt_dates = (
        LOAD_DAYS.of(table).filter(in_period).select("fecha_deuda").distinct().collect()
    )
    return table.read_days(day for (day,) in debt_dates).filter(in_period)


def compute_debt_sequence(
    table: Table, batch: DataFrame, is_first_delivery: str
) -> DataFrame:
    """Compute `secuencia_activacion` for the batch's new debts and for any stored debts that it renumbers.

    Each account's sequence continues from the counts in its monthly summaries. Stored debts are read only for the
    batch's dates and, for a backdated debt, from its date through the account's latest debt date.

    Args:
        is_first_delivery: SQL predicate on `stored.*` and `incoming.*`, true if the incoming load time should be used.
    """
    batch_dates = {day for (day,) in batch.select("fecha_deuda").distinct().collect()}
    existing_debts = table.read_days(sorted(batch_dates.intersection(table.days())))
    needs_sequence = f"stored.creado_el IS NULL OR (({is_first_delivery}) AND incoming.creado_el <> stored.creado_el)"
    joined = batch.alias("incoming").join(
        existing_debts.alias("stored"), DEBT_KEY, "left"
    )
    pending_debts = materialize(
        joined.filter(needs_sequence).select(*DEBT_KEY, "incoming.creado_el")
    )
    bills_by_account = prefilter_by_keys(
        BILLS.of(table), pending_debts.select("cod_cuenta")
    ).groupBy("cod_cuenta")
    account_totals = bills_by_account.agg(
        F.sum("deudas").alias("total"), F.max("ultima_fecha").alias("until")
    )
    accounts = pending_debts.groupBy("cod_cuenta").agg(
        F.min("fecha_deuda").alias("since")
    )
    accounts = materialize(accounts.join(account_totals, "cod_cuenta", "left"))

    affected_periods = [
        Period(*bounds)
        for bounds in accounts.filter("since <= until")
        .groupBy("since")
        .agg(F.max("until"))
        .collect()
    ]
    later_debts = table.read_days(
        day for day in table.days() if any(day in period for period in affected_periods)
    )
    candidates = pending_debts.unionByName(
        later_debts.select(*pending_debts.columns, "secuencia_activacion"),
        allowMissingColumns=True,
    )
    candidates = lookup_join(
        candidates, accounts, ["cod_cuenta"], "inner", F.expr("fecha_deuda >= since")
    )
    # A stored debt whose load time changes appears twice: once with its sequence number, once with the new load time.
    load_time = F.expr("max_by(creado_el, secuencia_activacion IS NULL) AS creado_el")
    candidates = materialize(
        candidates.groupBy(*DEBT_KEY, "total").agg(
            load_time, F.max("secuencia_activacion").alias("number")
        )
    )
    offsets = candidates.groupBy("cod_cuenta").agg(
        F.expr("zeroifnull(max(total)) - count(number) AS earlier")
    )
    numbered = lookup_join(
        with_row_number(
            candidates, ["cod_cuenta"], DEBT_ORDER, "place", sized_by=candidates
        ),
        offsets,
        ["cod_cuenta"],
    )
    changed = numbered.filter("number IS DISTINCT FROM earlier + place")
    return materialize(
        changed.selectExpr(*DEBT_KEY, "earlier + place AS secuencia_activacion")
    )
