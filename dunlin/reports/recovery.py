"""Debt recovery reports: promise fulfilment, recovery against targets and cohort curves."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.dates import month_start
from dunlin.functions.labels import first_match
from dunlin.functions.numbers import MICROS, exact_sum, money_sum, percent, sum_micros
from dunlin.functions.text import parse_canonical_integer
from dunlin.stages.payments import PROMISE_GRACE_DAYS

_ACCOUNT = ["cod_cuenta", "cod_luna", "archivo"]


def promise_fulfilment(
    calls_df: DataFrame, payments_df: DataFrame, today: date
) -> DataFrame:
    """Return each dated promise with its status and the client's payments from the call date through the grace period.

    Both inputs are pre-aggregated by day, so rows per client are bounded by the number of dates, not by activity.
    To avoid a range join, each promise subtracts the client's running totals at its start from those at its end.
    """
    promise_keys = ["cod_luna", "canal_origen", "fecha_gestion", "fecha_compromiso"]
    deadline = F.date_add("fecha_compromiso", PROMISE_GRACE_DAYS)
    start = F.struct(F.col("fecha_gestion").alias("day"), F.lit(-1).alias("sign"))
    end = F.struct(
        F.greatest("fecha_gestion", F.date_add(deadline, 1)).alias("day"),
        F.lit(1).alias("sign"),
    )
    boundaries_df = (
        calls_df.filter("es_compromiso AND fecha_compromiso IS NOT NULL")
        .groupBy(*promise_keys)
        .agg(F.max("monto_compromiso").alias("monto_prometido"))
        .select("*", F.inline(F.array(start, end)))
    )
    daily_payments_df = (
        payments_df.filter("monto_pagado > 0")
        .groupBy(
            parse_canonical_integer("cod_luna").alias("cod_luna"),
            F.col("fecha_pago").alias("day"),
        )
        .agg(
            F.count("*").alias("payments"),
            sum_micros("monto_pagado").try_cast("decimal(28)").alias("micros"),
        )
    )
    # Boundary rows mark the start of a day, so they sort before that day's payments.
    client_window = Window.partitionBy("cod_luna").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = client_window.orderBy("day", F.asc_nulls_first("payments"))
    desc_window = client_window.orderBy(F.desc("day"), F.desc_nulls_last("payments"))
    timeline_df = boundaries_df.unionByName(
        daily_payments_df, allowMissingColumns=True
    ).withColumns(
        {
            "payments_before": F.sum(F.zeroifnull("payments")).over(asc_window),
            "micros_before": F.sum(F.zeroifnull("micros")).over(asc_window),
            "next_pay_day": F.min(F.when(F.isnotnull("payments"), F.col("day"))).over(
                desc_window
            ),
        }
    )
    payment_count = F.sum(F.col("sign") * F.col("payments_before"))
    paid_micros = F.sum(F.expr("if(sign > 0, micros_before, -micros_before)")).cast(
        "double"
    )
    totals_df = (
        timeline_df.filter("sign IS NOT NULL")
        .groupBy(*promise_keys, "monto_prometido")
        .agg(
            payment_count.alias("pagos"),
            F.round(paid_micros / MICROS, 2).alias("monto_pagado"),
            F.when(payment_count > 0, F.min("next_pay_day")).alias("primer_pago"),
        )
    )
    status_rules = {"CUMPLIDA": F.col("pagos") > 0, "PENDIENTE": deadline > today}
    return totals_df.withColumn("estado", first_match(status_rules, "INCUMPLIDA"))


def against_target(
    assignments_df: DataFrame, debts_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Compute the recovery rate per portfolio and arrears segment, and flag whether it meets the target.

    Each bill is counted once, using its earliest recorded amount under the assignment.
    """
    first_amount = F.min_by(
        "monto_exigible", F.struct("fecha_deuda", "creado_el", "archivo")
    )
    bills_df = (
        debts_df.filter("es_gestionable")
        .groupBy("cod_cuenta", "nro_documento", "cod_luna", "archivo_cartera")
        .agg(first_amount.alias("owed"))
        .selectExpr("cod_cuenta", "cod_luna", "archivo_cartera AS archivo", "owed")
    )
    paid_df = payments_df.selectExpr(
        "cod_cuenta",
        "cod_luna",
        "id_archivo_asignacion AS archivo",
        "monto_pagado AS paid",
    )
    balances_df = (
        bills_df.unionByName(paid_df, allowMissingColumns=True)
        .groupBy(*_ACCOUNT)
        .agg(exact_sum("owed").alias("owed"), exact_sum("paid").alias("paid"))
    )
    segments_df = (
        assignments_df.join(balances_df, _ACCOUNT, "left")
        .groupBy("archivo", "segmento_gestion")
        .agg(
            F.count("*").alias("cuentas"),
            F.max("objetivo_recupero").alias("objetivo_recupero"),
            money_sum("owed").alias("monto_gestionable"),
            money_sum("paid").alias("monto_recuperado"),
        )
    )
    owed = F.col("monto_gestionable")
    recovered = F.col("monto_recuperado")
    # Compare as decimals so floating-point error can't fail a recovery that exactly equals the target.
    target_amount = owed.cast("decimal(24,2)") * F.col("objetivo_recupero").cast(
        "decimal(5,4)"
    )
    return segments_df.withColumns(
        {
            "tasa_recupero": F.when(owed > 0, recovered / owed),
            "cumple_objetivo": F.when(
                owed > 0, recovered.cast("decimal(24,2)") >= target_amount
            ),
        }
    )


def cohorts(cases_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Compute recovered amounts and paying cases by week since assignment, per assignment month and portfolio type."""
    cohort_keys = ["cohorte", "tipo_cartera"]
    case_keys = ["cod_luna", "id_archivo_asignacion"]
    cohort_cases_df = cases_df.withColumn("cohorte", month_start("fecha_asignacion"))
    cohort_sizes_df = cohort_cases_df.groupBy(*cohort_keys).agg(
        F.count("*").alias("casos")
    )
    case_weeks_df = payments_df.groupBy(
        *case_keys,
        month_start("fecha_ultima_asignacion").alias("cohorte"),
        F.col("cartera").alias("tipo_cartera"),
        F.expr("date_diff(fecha_pago, fecha_ultima_asignacion) div 7 AS semana"),
    ).agg(
        exact_sum("monto_pagado").alias("amount"),
        F.expr("max(monto_pagado) > 0 AS has_paid"),
    )
    first_paid_week = F.min(F.when(F.col("has_paid"), F.col("semana"))).over(
        Window.partitionBy(*case_keys)
    )
    weekly_totals_df = (
        case_weeks_df.withColumn("is_new_payer", F.col("semana") == first_paid_week)
        .groupBy(*cohort_keys, "semana")
        .agg(
            exact_sum("amount").alias("amount"),
            F.count_if("is_new_payer").alias("new_payers"),
        )
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("semana")
    curves_df = weekly_totals_df.join(cohort_sizes_df, cohort_keys).select(
        *cohort_keys,
        "semana",
        "casos",
        F.round("amount", 2).alias("monto_semana"),
        F.round(F.sum("amount").over(cumulative_window), 2).alias("monto_acumulado"),
        F.sum("new_payers").over(cumulative_window).alias("pagadores_acumulados"),
    )
    return curves_df.withColumn(
        "pct_pagadores", percent("pagadores_acumulados", "casos")
    )
