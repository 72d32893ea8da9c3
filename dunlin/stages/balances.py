"""Assigned account balances from the latest daily debt snapshot up to the as-of date, or portfolio close if earlier."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.numbers import money_sum
from dunlin.operators.joins import lookup_join
from dunlin.stages.debts import FILE_PREFIX


def with_balances(
    assignments: DataFrame, debts: DataFrame, calendar: DataFrame, as_of_date: date
) -> DataFrame:
    """Set `estado_cartera`, the applicable snapshot date `fecha_saldo`, and its `documentos` and `saldo_dia`.

    The balance is 0 for accounts missing from the snapshot, and null if no snapshot applies. Bills that appear more
    than once on that date are deduplicated, keeping the latest record.
    """
    snapshots = debts.filter(F.col("archivo").rlike(f"{FILE_PREFIX}[0-9]{{4}}"))
    snapshot_dates = [
        day for (day,) in snapshots.select("fecha_deuda").distinct().collect()
    ]
    cutoff = F.least("fecha_cierre", F.lit(as_of_date))
    valid_days = F.filter(
        F.lit(snapshot_dates).cast("array<date>"), lambda day: day <= cutoff
    )
    status = F.when(F.col("fecha_cierre") <= as_of_date, "CERRADO").otherwise("ACTIVO")
    portfolios = calendar.select(
        "archivo",
        status.alias("estado_cartera"),
        F.array_max(valid_days).alias("fecha_saldo"),
    )

    # Collect the few applicable dates as literals so that the filter is pushed down to the scan.
    selected = snapshots.filter(
        F.col("fecha_deuda").isin([row.fecha_saldo for row in portfolios.collect()])
    )
    last_amount = F.max_by("monto_exigible", F.struct("creado_el", "archivo")).alias(
        "owed"
    )
    bills = selected.groupBy(
        "cod_cuenta", F.col("fecha_deuda").alias("fecha_saldo"), "nro_documento"
    ).agg(last_amount)
    join_keys = ["cod_cuenta", "fecha_saldo"]
    balances = bills.groupBy(*join_keys).agg(
        F.count("*").alias("documentos"), money_sum("owed").alias("saldo_dia")
    )

    enriched = lookup_join(
        assignments.drop("estado_cartera", *balances.columns[1:]),
        portfolios,
        ["archivo"],
        "inner",
    )
    balance = F.when(F.isnotnull("fecha_saldo"), F.zeroifnull("saldo_dia"))
    return (
        lookup_join(enriched, balances, join_keys)
        .fillna({"documentos": 0})
        .withColumn("saldo_dia", balance)
    )
