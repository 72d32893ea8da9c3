"""Debts: the open bills listed in the daily debt files, flagged as manageable and measurable.

A debt is manageable if its account has been assigned. It is measurable, meaning that it counts towards the portfolio's
results, only in the file for the portfolio's measurement date.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import collect_distinct_dates, month_start, utc_day
from dunlin.functions.labels import all_not_null, first_match
from dunlin.operators.groups import GroupedRows
from dunlin.operators.lots import Sharding
from dunlin.operators.ranking import keep_first
from dunlin.operators.sweep import sweep

# Debt file names consist of this prefix followed by the day and month (DDMM).
FILE_PREFIX = "TRAN_DEUDA_"

OPENING, LATER_DAY = "APERTURA", "SUBSIGUIENTE"
ACTIVATION_TYPES = [OPENING, LATER_DAY, "REACTIVACION"]

DEBT_KEY = ["cod_cuenta", "nro_documento", "archivo", "fecha_deuda"]
DEBT_ORDER = ["fecha_deuda", "creado_el", "nro_documento", "archivo"]
REQUIRED_FIELDS = ["cod_cuenta", "nro_documento", "archivo", "creado_el"]


def file_name_for(date_col: Column | str) -> Column:
    """Return the expected debt file name for a date, without the extension."""
    return F.concat(F.lit(FILE_PREFIX), F.date_format(date_col, "ddMM"))


def with_listing_dates(listings: DataFrame) -> DataFrame:
    """Add the load date `fecha_proceso`, the file date `fecha_deuda` and the file name pattern flag `con_patron`.

    The file date combines the day and month in the file name with the load year. It is null if that date is invalid,
    and falls back to the load date if the name doesn't match the pattern.
    """
    ddmm_expr = f"int(nullif(regexp_extract(archivo, '{FILE_PREFIX}([0-9]{{4}})'), ''))"
    # The generator blocks predicate pushdown, which would re-evaluate the regex for every filter on the date.
    parsed = listings.withColumns(
        {
            "fecha_proceso": utc_day("creado_el"),
            "ddmm": F.expr(f"explode(array({ddmm_expr}))"),
        }
    )
    # Adding days to the first of the month can't fail; an invalid day rolls over into another month.
    candidate_date = (
        "date_add(make_date(year(fecha_proceso), ddmm % 100, 1), int(ddmm div 100) - 1)"
    )
    file_date = f"""CASE
        WHEN ddmm IS NULL THEN fecha_proceso
        WHEN ddmm % 100 NOT BETWEEN 1 AND 12 THEN NULL
        WHEN month({candidate_date}) = ddmm % 100 THEN {candidate_date} END"""
    return parsed.selectExpr(
        "* EXCEPT (ddmm)",
        f"{file_date} AS fecha_deuda",
        "ddmm IS NOT NULL AS con_patron",
    )


def complete_listings(listings: DataFrame) -> DataFrame:
    """Keep the raw rows that have all required fields, and add their date columns."""
    return with_listing_dates(listings.filter(all_not_null(*REQUIRED_FIELDS)))


def filter_valid_listings(listings: DataFrame) -> DataFrame:
    """Keep the complete rows with a valid date. Duplicates and superseded versions are not removed."""
    return complete_listings(listings).filter("fecha_deuda IS NOT NULL")


def latest_version() -> Column:
    """Return an aggregate for the load time and amount of a debt's latest version, breaking ties by largest amount."""
    return F.max(F.struct("creado_el", "monto_exigible"))


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Keep one assignment per account and opening date, since an account can be assigned more than once a day."""
    return keep_first(
        assignments, ["cod_cuenta", "fecha_asignacion"], ["archivo", "cod_luna"]
    )


def listed_months(dated_listings: DataFrame, *per: str) -> DataFrame:
    """Aggregate by account, month `mes` and `per` to the earliest load time and a bitmask of listed days, `dias`.

    An open bill appears in every daily file, so the result is much smaller than the input.
    """
    by_month = dated_listings.groupBy(
        "cod_cuenta", *per, month_start("fecha_deuda").alias("mes")
    )
    return by_month.agg(
        F.min("creado_el").alias("creado_el"),
        F.expr("bit_or(1 << (day(fecha_deuda) - 1)) AS dias"),
    )


def daily_account_measurability(
    account_months: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Expand `listed_months` to one row per account and day, with the same assignment and measurability as the stage.

    The row count per account is bounded by the number of calendar days, so accounts with many bills cause no skew.
    """
    bitmasks = (
        account_months.groupBy("cod_cuenta", "mes")
        .agg(F.bit_or("dias").alias("dias"))
        .repartition("cod_cuenta")
    )
    exploded = bitmasks.withColumn(
        "_offset", F.expr("explode(sequence(0, 30))")
    ).filter("bit_get(dias, _offset) = 1")
    account_days = exploded.selectExpr(
        "cod_cuenta", "date_add(mes, _offset) AS fecha_deuda"
    )
    lookup = _assignment_lookup(assignments).repartition("cod_cuenta")
    return _with_measurability(
        sweep(
            account_days,
            lookup,
            ["cod_cuenta"],
            "fecha_deuda",
            since="fecha_asignacion",
        )
    )


def debt_sharding(listings: DataFrame) -> Sharding:
    """Build the sharding for the debts in these raw rows. The shard key includes the bill to avoid skew by account."""
    by_file = listings.groupBy("archivo", utc_day("creado_el").alias("_loaded"))
    sizes = with_listing_dates(
        by_file.agg(F.min("creado_el").alias("creado_el"), _delivery_count())
    )
    return Sharding.of(
        sizes.filter("fecha_deuda IS NOT NULL"),
        "fecha_deuda",
        "cod_cuenta, nro_documento",
        "entregas",
    )


def stage_debts(
    listings: DataFrame,
    assignments: DataFrame,
    calendar: DataFrame,
    *,
    hindsight: bool = True,
    numbered: bool = True,
    lots: Sharding | None = None,
) -> DataFrame:
    """Build the staged debts: one row per debt key, joined to the account's latest assignment as of the debt date.

    Args:
        listings: Raw rows from the debt files.
        hindsight: If false, the result matches an incremental merge of the listings, one load date at a time. A debt
            then keeps the load time from its first load date and can't match a portfolio that opened after that; later
            corrections update only its amounts and process date.
        numbered: Whether to add `secuencia_activacion`, the debt's sequence number per account within these listings.
        lots: The `debt_sharding` to partition the output by. It is applied before flags and derived amounts are added.
    """
    debts = _deduplicate_by_account(
        filter_valid_listings(listings), listings, hindsight
    )
    if numbered:
        debts = debts.numbered("secuencia_activacion", DEBT_ORDER)
    return _enrich_debts(debts, assignments, calendar, lots).drop("entregas")


def debts_per_load(
    listings: DataFrame, assignments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Stage each load date independently, without sequence numbers. A redelivered debt gets one row per load date."""
    debts = _deduplicate_by_account(
        filter_valid_listings(listings), listings, hindsight=True, per=["fecha_proceso"]
    )
    return _enrich_debts(debts, assignments, calendar)


def stage_debts_with_delivery_counts(
    listings: DataFrame, assignments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Run `count_deliveries` and the stage in one pass. Rows with a date are the staged rows, minus sequence numbers."""
    return _enrich_debts(
        _deduplicate_by_account(complete_listings(listings), listings, hindsight=True),
        assignments,
        calendar,
    )


def count_deliveries(listings: DataFrame) -> DataFrame:
    """Count the complete raw rows per debt key as `entregas`, including keys without a valid date."""
    return complete_listings(listings).groupBy(*DEBT_KEY).agg(_delivery_count())


def _delivery_count() -> Column:
    return F.count("*").alias("entregas")


def _deduplicate_by_account(
    dated_listings: DataFrame,
    listings: DataFrame,
    hindsight: bool,
    per: Sequence[str] = (),
) -> GroupedRows:
    by_account = GroupedRows.of(
        dated_listings,
        ["cod_cuenta"],
        sized_by=listings.filter("cod_cuenta IS NOT NULL"),
    )
    return by_account.map(partial(_deduplicate_versions, hindsight=hindsight, per=per))


def _enrich_debts(
    debts: GroupedRows,
    assignments: DataFrame,
    calendar: DataFrame,
    lots: Sharding | None = None,
) -> DataFrame:
    joined = debts.as_of_join(
        _assignment_lookup(assignments), "_as_of", since="fecha_asignacion"
    ).rows.drop("_as_of")
    return _with_flags(lots.deal(joined) if lots else joined, calendar)


def _deduplicate_versions(
    listings: DataFrame, hindsight: bool, per: Sequence[str]
) -> DataFrame:
    first_day_latest = F.expr(
        "max_by(creado_el, struct(-unix_date(fecha_proceso), creado_el)) AS first_day_latest"
    )
    # This key order leaves the rows nearly sorted for the row numbering and as-of join that follow.
    group_keys = dict.fromkeys(["cod_cuenta", "fecha_deuda", *DEBT_KEY, *per])
    versions = listings.groupBy(*group_keys).agg(
        latest_version().alias("latest"), first_day_latest, _delivery_count()
    )
    load_time_col = "latest.creado_el" if hindsight else "first_day_latest"
    return versions.select(
        *DEBT_KEY,
        "entregas",
        "latest.monto_exigible",
        F.expr(f"{load_time_col} AS creado_el"),
        utc_day("latest.creado_el").alias("fecha_proceso"),
        (
            F.col("fecha_deuda")
            if hindsight
            else F.least("fecha_deuda", utc_day(load_time_col))
        ).alias("_as_of"),
    )


def _assignment_lookup(assignments: DataFrame) -> DataFrame:
    return deduplicate_assignments(assignments).selectExpr(
        "cod_cuenta",
        "fecha_asignacion",
        "cod_luna",
        "archivo AS archivo_cartera",
        "tipo_cartera",
        "segmento_gestion",
        "fecha_trandeuda",
    )


def _with_measurability(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (fecha_asignacion)",
        "archivo_cartera IS NOT NULL AS es_gestionable",
        "fecha_trandeuda <=> fecha_deuda AS es_medible",
    )


def _with_flags(debts: DataFrame, calendar: DataFrame) -> DataFrame:
    on_opening_day = F.array_contains(
        collect_distinct_dates(calendar, "fecha_asignacion"), utc_day("creado_el")
    )
    return _with_measurability(debts).withColumns(
        {
            "monto_gestionable": F.expr("if(es_gestionable, monto_exigible, 0)"),
            "monto_medible": F.expr("if(es_medible, monto_exigible, 0)"),
            "con_calendario": F.array_contains(
                collect_distinct_dates(calendar, "fecha_trandeuda"),
                F.col("fecha_deuda"),
            ),
            "tipo_activacion": first_match({OPENING: on_opening_day}, LATER_DAY),
            "estado_deuda": F.lit("ACTIVA"),
        }
    )
