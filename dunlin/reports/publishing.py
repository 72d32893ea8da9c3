"""Publish the debt, call and payment reports for a date or date range."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import Period
from dunlin.plans.facts import Facts
from dunlin.reports import calls, debts, payments
from dunlin.sources.scratch import materialized
from dunlin.sources.table import TableSpec
from dunlin.sources.warehouse import Warehouse


def publish(facts: Facts, warehouse: Warehouse, period: Period) -> DataFrame:
    """Overwrite the period's rows in each `reportes/<name>` table, then read them back and return control totals."""
    if period.first is None or period.last is None:
        raise ValueError("the period needs a first and a last day")
    calls_df = facts.calls_in(period)
    period_cols = {"fecha_inicio": F.lit(period.first), "fecha_fin": F.lit(period.last)}

    def write_report(name: str, report: DataFrame, control_col: str) -> DataFrame:
        report = report.withColumns(period_cols)
        last_day = Period.day(period.last)
        matches_start = F.col("fecha_inicio") == period.first
        schema_ddl = ", ".join(f"{column} {dtype}" for column, dtype in report.dtypes)
        table = warehouse.table(
            TableSpec(f"reportes/{name}", schema_ddl, partition="fecha_fin")
        )
        table.replace(report, last_day, matches_start)
        totals = (
            table.read(last_day)
            .filter(matches_start)
            .agg(F.lit(name), F.count("*"), F.zeroifnull(F.sum(control_col)))
        )
        return totals.toDF("reporte", "filas", "total_control")

    with materialized(facts.debts_loaded_in(period)) as debts_df, materialized(
        facts.payments_in(period)
    ) as payments_df:
        totals = [
            write_report(
                "debt_daily_dashboard", debts.daily_dashboard(debts_df), "total_deudas"
            ),
            write_report(
                "debt_calendar_matches",
                debts.calendar_matches(debts_df),
                "total_deudas",
            ),
            write_report(
                "contact_channel_daily",
                calls.channel_daily(calls_df),
                "total_gestiones",
            ),
            write_report(
                "operator_ranking", calls.operator_ranking(calls_df), "total_gestiones"
            ),
            write_report(
                "contact_effectiveness_breakdown",
                calls.effectiveness_breakdown(calls_df),
                "total_gestiones",
            ),
            write_report(
                "payment_portfolio_effectiveness",
                payments.portfolio_effectiveness(payments_df),
                "total_pagos",
            ),
            write_report(
                "payment_lag_distribution",
                payments.lag_distribution(payments_df),
                "cantidad_pagos",
            ),
            write_report(
                "operator_collections",
                payments.operator_collections(payments_df),
                "total_pagos",
            ),
        ]
    return (
        reduce(DataFrame.union, totals)
        .withColumns(period_cols)
        .select("reporte", *period_cols, "filas", "total_control")
    )
