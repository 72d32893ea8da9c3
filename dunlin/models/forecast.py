"""Short-term forecast of collections per portfolio type.

The forecast is a level multiplied by seasonal effects. The level is the recent daily mean after capping outliers,
since a one-off corporate payment is not predictive. Weekday and payday effects are pooled across portfolio types and
shrunk towards 1 (no effect). The model runs on daily totals, a few dozen rows per type.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import money_sum

HORIZON_DAYS = 14
LEVEL_DAYS = 28
EFFECT_DAYS = 56
OUTLIER_QUANTILE = 0.9

# Days of the month on which wages have just been paid.
PAYDAYS = [1, 15, 16, 30, 31]

# Weight of the no-effect prior on each seasonal effect, as a fraction of the total fitted amount.
EFFECT_SHRINKAGE = 0.05


def daily_collections(
    payments: DataFrame, cut_off: date, horizon_days: int
) -> DataFrame:
    """Return zero-filled daily totals around the cut-off for portfolio types with a payment on or before it."""
    start_date = cut_off - timedelta(EFFECT_DAYS - 1)
    end_date = cut_off + timedelta(horizon_days)
    totals = payments.groupBy("cartera", "fecha_pago").agg(
        money_sum("monto_pagado").alias("amount")
    )
    entry = F.when(
        F.col("fecha_pago").between(start_date, end_date),
        F.struct("fecha_pago", "amount"),
    )
    series = totals.groupBy("cartera").agg(
        F.min("fecha_pago").alias("since"),
        F.map_from_entries(F.collect_list(entry)).alias("amounts"),
    )
    date_spine = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    daily_series = series.filter(F.col("since") <= cut_off).withColumn(
        "fecha", date_spine
    )
    return daily_series.selectExpr(
        "cartera", "fecha", "zeroifnull(amounts[fecha]) AS monto_real"
    )


def forecast_collections(
    payments: DataFrame, cut_off: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the forecast, a 28-day mean baseline and the actual amount for each day after the cut-off."""
    day = F.col("fecha")
    amount = F.col("monto_real")
    portfolio_window = Window.partitionBy("cartera")
    is_historical = day <= cut_off
    is_recent = day.between(cut_off - timedelta(LEVEL_DAYS - 1), cut_off)
    cap = F.percentile(
        F.when(is_historical & (amount > 0), amount), OUTLIER_QUANTILE
    ).over(portfolio_window)
    series = (
        daily_collections(payments, cut_off, horizon_days)
        .withColumn(
            "monto_base", F.avg(F.when(is_recent, amount)).over(portfolio_window)
        )
        .withColumn(
            "observed",
            F.when(is_historical, F.greatest(F.least(amount, cap), F.lit(0.0))),
        )
        .withColumn("usual", F.avg("observed").over(portfolio_window))
        .withColumn("effect", F.lit(1.0))
    )
    for season_key in (F.dayofweek(day), F.dayofmonth(day).isin(PAYDAYS)):
        series = series.withColumn(
            "effect",
            F.col("effect") * _estimate_seasonal_effect(season_key, is_historical),
        )
    level = F.avg(F.when(is_recent, F.col("observed"))).over(portfolio_window)
    forecast = series.withColumn("monto_previsto", level * F.col("effect"))
    return forecast.filter(~is_historical).drop("observed", "usual", "effect")


def _estimate_seasonal_effect(season_key: Column, is_historical: Column) -> Column:
    """Return the smoothed ratio of observed to currently fitted amounts over historical days, per `season_key`."""
    fitted = F.sum(F.when(is_historical, F.expr("usual * effect")))
    season_window = Window.partitionBy(season_key)
    prior = fitted.over(Window.partitionBy()) * EFFECT_SHRINKAGE
    ratio = F.try_divide(
        F.sum("observed").over(season_window) + prior,
        fitted.over(season_window) + prior,
    )
    return F.coalesce(ratio, F.lit(1.0))
