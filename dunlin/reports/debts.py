"""Reports on debts and their source files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import Period, collect_distinct_dates, month_start, utc_day
from dunlin.functions.labels import all_not_null, first_match
from dunlin.functions.numbers import (
    exact_sum,
    money_sum,
    percent,
    meets_pct_threshold,
    sum_columns,
)
from dunlin.functions.text import concat_distinct
from dunlin.stages.contacts import NO_PORTFOLIO
from dunlin.stages.debts import DEBT_KEY, OPENING, with_listing_dates, file_name_for

GOOD_COVERAGE_PCT = 80
PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _account_days(debts: DataFrame) -> DataFrame:
    """Aggregate debts by load date, account and file date, flagging one `is_first` row per account and load date.

    The calendar bounds the number of file dates per account, so window partitions stay small.
    """
    account_totals = debts.groupBy("fecha_proceso", "cod_cuenta", "fecha_deuda").agg(
        F.count("*").alias("total_deudas"),
        F.count_if("es_gestionable").alias("deudas_gestionables"),
        F.count_if("es_medible").alias("deudas_medibles"),
        F.count_if("con_calendario").alias("deudas_con_calendario"),
        *(
            _aggregate_or_null(exact_sum, name).alias(name)
            for name in ("monto_exigible", "monto_gestionable", "monto_medible")
        ),
    )
    is_first = F.expr(
        "fecha_deuda = min(fecha_deuda) OVER (PARTITION BY cod_cuenta, fecha_proceso)"
    )
    return account_totals.withColumn("is_first", is_first)


def _aggregate_or_null(agg_func: Callable[[str], Column], column: str) -> Column:
    return F.when(F.count(column) > 0, agg_func(column))


def load_summary(
    debts_per_load: DataFrame, calendar: DataFrame, period: Period
) -> DataFrame:
    """Summarize the total, manageable and measurable debt merged by each daily load.

    If the period has both bounds, the result has a row for every day, including days without debts.
    """
    daily_totals = (
        _account_days(debts_per_load)
        .groupBy("fecha_proceso")
        .agg(
            *sum_columns("total_deudas"),
            _aggregate_or_null(money_sum, "monto_exigible").alias("monto_total"),
            *sum_columns("deudas_gestionables"),
            _aggregate_or_null(money_sum, "monto_gestionable").alias(
                "monto_gestionable_total"
            ),
            F.sum("deudas_medibles").alias("deudas_medibles_por_trandeuda"),
            _aggregate_or_null(money_sum, "monto_medible").alias(
                "monto_medible_por_trandeuda"
            ),
            F.count_if("is_first").alias("clientes_unicos"),
            F.expr(
                "bigint(size(collect_set(if(deudas_con_calendario > 0, fecha_deuda, NULL)))) AS fechas_con_calendario"
            ),
        )
    )
    if period.first and period.last:
        fill_values = {
            name: 0 for name, dtype in daily_totals.dtypes if dtype == "bigint"
        }
        daily_totals = (
            period.to_frame(daily_totals.sparkSession, "fecha_proceso")
            .join(daily_totals, "fecha_proceso", "left")
            .fillna(fill_values)
        )
    measurement_dates = concat_distinct(F.col("fecha_trandeuda").cast("string")).alias(
        "fechas_trandeuda_calendario"
    )
    openings = calendar.groupBy(F.col("fecha_asignacion").alias("fecha_proceso")).agg(
        measurement_dates
    )
    return daily_totals.join(openings, "fecha_proceso", "left").selectExpr(
        "fecha_proceso",
        "fechas_trandeuda_calendario IS NOT NULL AS es_dia_apertura",
        "fechas_trandeuda_calendario",
        *daily_totals.columns[1:],
    )


def daily_dashboard(debts: DataFrame) -> DataFrame:
    """Return debt totals per load date, with the shares that are manageable, measurable and on a measurement date."""
    daily_totals = (
        _account_days(debts)
        .groupBy("fecha_proceso")
        .agg(
            *sum_columns(
                "total_deudas",
                "deudas_gestionables",
                "deudas_medibles",
                "deudas_con_calendario",
            ),
            F.count_if("is_first").alias("cuentas_unicas"),
            F.size(F.collect_set("fecha_deuda")).cast("long").alias("fechas_archivo"),
            money_sum("monto_exigible").alias("monto_total"),
            money_sum("monto_gestionable").alias("monto_gestionable"),
            money_sum("monto_medible").alias("monto_medible"),
        )
    )
    return daily_totals.withColumns(
        {
            "pct_gestionable": percent("deudas_gestionables", "total_deudas"),
            "pct_medible": percent("deudas_medibles", "total_deudas"),
            "pct_cobertura": percent("deudas_con_calendario", "total_deudas"),
            "precision_medibilidad": percent("deudas_medibles", "deudas_gestionables"),
            "cobertura_buena": meets_pct_threshold(
                "deudas_con_calendario", "total_deudas", GOOD_COVERAGE_PCT
            ),
        }
    )


def _flag_totals() -> list[Column]:
    return [
        F.count("*").alias("total_deudas"),
        F.count_if("es_gestionable").alias("gestionables"),
        F.count_if("es_medible").alias("medibles"),
        money_sum("monto_exigible").alias("monto_total"),
        money_sum("monto_medible").alias("monto_medible"),
    ]


def calendar_matches(debts: DataFrame) -> DataFrame:
    """Compare file dates with portfolio measurement dates to show why debts are or are not measurable."""
    status_rules = {
        "SIN_CALENDARIO": "fecha_trandeuda IS NULL",
        "COINCIDE": "fecha_deuda = fecha_trandeuda",
    }
    return debts.groupBy("fecha_deuda", "fecha_trandeuda").agg(
        first_match(status_rules, "NO_COINCIDE").alias("estado_coincidencia"),
        *_flag_totals(),
    )


def file_coverage(debts: DataFrame) -> DataFrame:
    """Report whether each file date is a portfolio measurement date and how much of its debt is measurable."""
    totals = debts.groupBy("fecha_deuda", "con_calendario").agg(*_flag_totals())
    return totals.withColumn("pct_medible", percent("medibles", "total_deudas"))


def rule_comparison(debts: DataFrame) -> DataFrame:
    """Compare measurable debt per load date under the current and legacy rules.

    The legacy rule treated all manageable debt on an opening day as measurable.
    """
    legacy_rule = f"es_gestionable AND tipo_activacion = '{OPENING}'"
    current_rule = "es_medible"
    legacy_count, current_count = (
        F.expr(f"count_if({rule})") for rule in (legacy_rule, current_rule)
    )
    legacy_amount, current_amount = (
        exact_sum(f"if({rule}, monto_exigible, 0)")
        for rule in (legacy_rule, current_rule)
    )
    return debts.groupBy("fecha_proceso").agg(
        legacy_count.alias("medibles_anterior"),
        current_count.alias("medibles_actual"),
        F.expr(f"count_if({legacy_rule} AND {current_rule})").alias("medibles_ambas"),
        (legacy_count - current_count).alias("diferencia_cantidad"),
        F.round(legacy_amount, 2).alias("monto_anterior"),
        F.round(current_amount, 2).alias("monto_actual"),
        F.round(legacy_amount - current_amount, 2).alias("diferencia_monto"),
        first_match({"OK": current_count <= legacy_count}, "WARN").alias("validacion"),
    )


def dates_without_calendar(debts: DataFrame) -> DataFrame:
    """Return file dates that match no portfolio measurement date, with the affected files and amounts."""
    file_totals = (
        debts.filter("NOT con_calendario")
        .groupBy("fecha_deuda", "archivo")
        .agg(F.count("*").alias("debts"), exact_sum("monto_exigible").alias("amount"))
    )
    return file_totals.groupBy("fecha_deuda").agg(
        F.sum("debts").alias("deudas_afectadas"),
        money_sum("amount").alias("monto_perdido"),
        concat_distinct("archivo").alias("archivos"),
        file_name_for("fecha_deuda").alias("archivo_esperado"),
    )


def merge_statistics(raw_listings: DataFrame) -> DataFrame:
    """Count the rows read and discarded, and the keys inserted and updated by the merge, per load date."""
    listings = with_listing_dates(raw_listings.filter("creado_el IS NOT NULL"))
    has_valid_key = all_not_null(*DEBT_KEY)
    read_counts = listings.groupBy("fecha_proceso").agg(
        F.count("*").alias("filas_leidas"),
        F.count_if(~has_valid_key).alias("filas_descartadas"),
    )
    dates_by_key = (
        listings.filter(has_valid_key)
        .groupBy(*DEBT_KEY)
        .agg(F.sort_array(F.collect_set("fecha_proceso")).alias("days"))
    )
    merge_counts = (
        dates_by_key.selectExpr("posexplode(days) AS (earlier_loads, fecha_proceso)")
        .groupBy("fecha_proceso")
        .agg(
            F.count("*").alias("registros_procesados"),
            F.expr("count_if(earlier_loads = 0) AS registros_nuevos"),
            F.expr("count_if(earlier_loads > 0) AS registros_actualizados"),
        )
    )
    return read_counts.join(merge_counts, "fecha_proceso", "left").fillna(0)


def bad_file_names(raw_listings: DataFrame) -> DataFrame:
    """Return files whose name contains no date, an invalid date, or a date after the load date."""
    error_rules = {
        "SIN_PATRON": "NOT con_patron",
        "FECHA_IMPOSIBLE": "fecha_deuda IS NULL",
        "FECHA_FUTURA": "fecha_deuda > fecha_proceso",
    }
    # The result depends only on the file name and load date, so validate each pair once instead of every row.
    file_loads = (
        raw_listings.filter(all_not_null("archivo", "creado_el"))
        .groupBy("archivo", utc_day("creado_el"))
        .agg(
            F.count("*").alias("rows"),
            F.min("creado_el").alias("creado_el"),
            F.max("creado_el").alias("last"),
        )
    )
    return (
        with_listing_dates(file_loads)
        .groupBy("archivo", first_match(error_rules).alias("problema"))
        .agg(
            F.sum("rows").alias("registros_afectados"),
            F.min("creado_el").alias("primera_carga"),
            F.max("last").alias("ultima_carga"),
        )
        .filter("problema IS NOT NULL")
    )


def unmeasured_accounts(debts: DataFrame, listings: DataFrame) -> DataFrame:
    """Return assigned accounts that have debt but are missing from their portfolio's measurement-date file.

    `motivo` indicates whether the file omits the account or was never received.
    """
    accounts = (
        debts.filter("es_gestionable")
        .groupBy("cod_cuenta", "archivo_cartera", "cod_luna", "fecha_trandeuda")
        .agg(
            F.min("fecha_deuda").alias("primera_deuda"),
            F.max("fecha_deuda").alias("ultima_deuda"),
            F.count_distinct("nro_documento").alias("documentos"),
            F.max("monto_exigible").alias("monto_maximo"),
            F.bool_or("es_medible").alias("measured"),
        )
    )
    file_received = F.array_contains(
        collect_distinct_dates(listings, "fecha_deuda"), F.col("fecha_trandeuda")
    )
    reason = first_match({"CUENTA_AUSENTE": file_received}, "SIN_ARCHIVO")
    return accounts.filter("NOT measured").drop("measured").withColumn("motivo", reason)


def amount_quantiles(
    debts: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute approximate debt amount quantiles per month and portfolio type, using mergeable sketches."""
    amounts = F.percentile_approx(
        "monto_exigible",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    aggregated = (
        debts.filter("monto_exigible IS NOT NULL")
        .fillna({"tipo_cartera": NO_PORTFOLIO})
        .groupBy(month_start("fecha_deuda").alias("mes"), "tipo_cartera")
        .agg(F.count("*").alias("deudas"), amounts.alias("amounts"))
    )
    quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)).cast("array<long>"), "amounts")
    )
    exploded = aggregated.select("*", quantiles.alias("percentil", "monto"))
    return exploded.select("mes", "tipo_cartera", "percentil", "deudas", "monto")
