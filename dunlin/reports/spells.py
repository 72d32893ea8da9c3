"""Debt episodes: consecutive file dates on which an account appears (a gaps-and-islands problem).

Dates are mapped to positions in the list of all file dates, so a day with no file does not create a gap. Each bill is
first reduced to its own intervals, and identical intervals within an account are aggregated into one row. The size of
an account's window partition is therefore bounded by the number of dates, regardless of how many bills it has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.dates import collect_distinct_dates
from dunlin.functions.labels import first_match, is_true


def account_debt_episodes(listings_df: DataFrame, today: date) -> DataFrame:
    """Return each account's debt episodes through `today`, using valid listings with a date in their file name."""
    dated_df = listings_df.filter(F.col("con_patron") & (F.col("fecha_deuda") <= today))
    file_dates = collect_distinct_dates(dated_df, "fecha_deuda")
    episodes_df = _merge_intervals(_bill_intervals(dated_df, file_dates)).withColumn(
        "file_days", file_dates
    )
    window = Window.partitionBy("cod_cuenta").orderBy("start")
    episode_number = F.row_number().over(window).cast("long")
    status_rules = {
        "ACTIVA": F.col("end") == F.size("file_days"),
        "INACTIVA": F.lead("start").over(window).isNotNull(),
    }
    return episodes_df.select(
        "cod_cuenta",
        episode_number.alias("secuencia"),
        F.expr("element_at(file_days, start) AS desde"),
        F.expr("element_at(file_days, end) AS hasta"),
        F.expr("end - start + 1L AS dias_listada"),
        "documentos",
        (episode_number > 1).alias("es_reactivacion"),
        first_match(status_rules, "CERRADA").alias("estado_deuda"),
    )


def _bill_intervals(listings_df: DataFrame, file_dates: Column) -> DataFrame:
    """Count bills per account, interval (`first` to `last`) and end of the preceding interval (`previous_last`)."""
    indexed_df = listings_df.withColumn(
        "position", F.array_position(file_dates, F.col("fecha_deuda")).cast("int")
    )
    bills_df = indexed_df.groupBy("cod_cuenta", "nro_documento").agg(
        F.sort_array(F.collect_set("position")).alias("days")
    )
    boundaries_df = bills_df.selectExpr(
        "cod_cuenta",
        "filter(days, (day, i) -> get(days, i - 1) IS DISTINCT FROM day - 1) AS firsts",
        "filter(days, (day, i) -> get(days, i + 1) IS DISTINCT FROM day + 1) AS lasts",
    )
    intervals_df = boundaries_df.selectExpr(
        "cod_cuenta", "lasts", "posexplode(firsts) AS (run, first)"
    ).selectExpr(
        "cod_cuenta",
        "first",
        "lasts[run] AS last",
        "get(lasts, run - 1) AS previous_last",
    )
    return intervals_df.groupBy(*intervals_df.columns).count()


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each account's overlapping or adjacent intervals into episodes from `start` to `end`."""
    window = Window.partitionBy("cod_cuenta").orderBy("first", "last", "previous_last")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "continues", is_true(F.col("first") <= previous_max_end + 1)
    )
    keyed_df = flagged_df.withColumn(
        "start", F.max(F.when(~F.col("continues"), F.col("first"))).over(window)
    )
    # A bill that reappears within an episode is counted only for its first interval.
    new_bills = F.when(
        ~is_true(F.col("previous_last") >= F.col("start")), F.col("count")
    )
    return keyed_df.groupBy("cod_cuenta", "start").agg(
        F.max("last").alias("end"), F.sum(new_bills).alias("documentos")
    )
