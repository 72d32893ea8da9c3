"""Assignment transformations: the client accounts assigned for collection in each portfolio file."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.labels import bucketize, first_match
from dunlin.functions.text import contains_ignore_case
from dunlin.operators.groups import with_row_number
from dunlin.operators.joins import lookup_join
from dunlin.stages.calendar import campaign_days

FILE_EXTENSION = ".txt"
UNKNOWN_DUE_DATE = date(1900, 1, 1)

# Maps each portfolio type to the file name substring that identifies it. The first match wins.
PORTFOLIO_TYPES = {
    "TEMPRANA": "TEMPRANA",
    "CUOTA_FRACCIONAMIENTO": "CF_ANN",
    "ALTAS_NUEVAS": "AN",
}

# Maps each due date category to its maximum number of days until the due date.
DUE_LIMITS = {
    "VENCIDO": 0,
    "POR_VENCER_30D": 30,
    "POR_VENCER_60D": 60,
    "POR_VENCER_90D": 90,
}
NO_DUE_DATE = "SIN_VENCIMIENTO"
DUE_LATER = "VIGENTE_MAS_90D"
DUE_CATEGORIES = [NO_DUE_DATE, *DUE_LIMITS, DUE_LATER]

# Target debt recovery rate by arrears segment.
RECOVERY_TARGETS = {"AL VCTO": 0.15, "ENTRE 4 Y 15D": 0.25}
DEFAULT_RECOVERY_TARGET = 0.2

_PORTFOLIO = [
    "archivo",
    "fecha_asignacion",
    "fecha_cierre",
    "fecha_trandeuda",
    "tipo_cartera",
]
_DELIVERED_VALUES = [
    "cliente",
    "telefono",
    "negocio",
    "tramo_gestion",
    "zona",
    "min_vto",
    "fraccionamiento",
]


def delivered_file_name() -> Column:
    """Return the delivered file name for a calendar entry: `archivo` plus the file extension."""
    return F.concat("archivo", F.lit(FILE_EXTENSION))


def match_calendar(
    deliveries: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to their portfolio. `archivo` is the calendar's file name and `archivo_entregado` the delivered one."""
    type_conditions = {
        label: contains_ignore_case("archivo", keyword)
        for label, keyword in PORTFOLIO_TYPES.items()
    }
    classified_calendar = calendar.withColumn(
        "tipo_cartera", first_match(type_conditions, "OTRAS")
    )
    portfolios = classified_calendar.select(
        delivered_file_name().alias("archivo_entregado"), *_PORTFOLIO
    )
    renamed_deliveries = deliveries.withColumnsRenamed(
        {"archivo": "archivo_entregado", "cuenta": "cod_cuenta"}
    )
    return lookup_join(renamed_deliveries, portfolios, ["archivo_entregado"], how)


def classify(deliveries: DataFrame, as_of_date: date) -> DataFrame:
    """Fill null attributes with defaults and add the due date category, recovery target and instalment type."""
    days_to_due = F.date_diff("min_vto", F.lit(as_of_date))
    target_conditions = {
        target: f"tramo_gestion = '{segment}'"
        for segment, target in RECOVERY_TARGETS.items()
    }
    return deliveries.withColumns(
        {
            "servicio": F.coalesce("negocio", F.lit("SIN_SERVICIO")),
            "segmento_gestion": F.coalesce("tramo_gestion", F.lit("SIN_SEGMENTO")),
            "zona_geografica": F.coalesce("zona", F.lit("SIN_ZONA")),
            "fecha_vencimiento": F.coalesce("min_vto", F.lit(UNKNOWN_DUE_DATE)),
            "categoria_vencimiento": first_match(
                {NO_DUE_DATE: F.isnull("min_vto")},
                bucketize(days_to_due, DUE_LIMITS, DUE_LATER),
            ),
            "objetivo_recupero": first_match(
                target_conditions, DEFAULT_RECOVERY_TARGET
            ),
            "tipo_fraccionamiento": first_match(
                {"FRACCIONADO": "fraccionamiento = 'SI'"}, "NORMAL"
            ),
            "estado_cartera": F.lit("ACTIVO"),
        }
    ).drop("negocio", "tramo_gestion", "zona", "min_vto", "fraccionamiento")


def assigned_accounts(
    deliveries: DataFrame, calendar: DataFrame, as_of_date: date
) -> DataFrame:
    """Deduplicate by client, account and portfolio, keeping the earliest delivery, and classify the result."""
    return _keep_first_delivery(
        deliveries, calendar, as_of_date, per=["cod_cuenta", "cod_luna"]
    )


def client_cases(
    deliveries: DataFrame, calendar: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the account that `stage_assignments` ranks first per client and portfolio, without ranking the rest."""
    return _keep_first_delivery(deliveries, calendar, as_of_date, per=["cod_luna"])


def stage_assignments(
    deliveries: DataFrame, calendar: DataFrame, as_of_date: date
) -> DataFrame:
    """Build the staging rows: `assigned_accounts` with a row number per client and portfolio, in delivery order."""
    ranked_accounts = with_row_number(
        assigned_accounts(deliveries, calendar, as_of_date),
        keys=["cod_luna", "archivo"],
        order=[F.asc_nulls_last("creado_el"), "cod_cuenta"],
        name="flag_cliente_unico",
        sized_by=_filter_valid_deliveries(deliveries, calendar),
    )
    campaign_durations = calendar.select(
        "archivo", campaign_days().alias("dias_gestion")
    )
    null_balance_exprs = [
        "double(NULL) AS saldo_dia",
        "date(NULL) AS fecha_saldo",
        "bigint(NULL) AS documentos",
    ]
    return lookup_join(ranked_accounts, campaign_durations, ["archivo"]).selectExpr(
        "*", *null_balance_exprs
    )


def _filter_valid_deliveries(deliveries: DataFrame, calendar: DataFrame) -> DataFrame:
    valid_deliveries = deliveries.filter("cod_luna IS NOT NULL AND cuenta IS NOT NULL")
    return match_calendar(valid_deliveries, calendar).drop("archivo_entregado")


def _keep_first_delivery(
    deliveries: DataFrame, calendar: DataFrame, as_of_date: date, per: list[str]
) -> DataFrame:
    # Break ties on the value columns, nulls last, so that deduplication is deterministic.
    value_cols = [
        name
        for name in ["creado_el", "cod_cuenta", *_DELIVERED_VALUES]
        if name not in per
    ]
    sort_key = ", ".join(f"{name} IS NULL, {name}" for name in value_cols)
    # If no value columns are used downstream, Spark prunes this aggregate to a plain distinct.
    earliest = (
        _filter_valid_deliveries(deliveries, calendar)
        .groupBy(*per, *_PORTFOLIO)
        .agg(F.expr(f"min(struct({sort_key})) AS first"))
    )
    return classify(
        earliest.select(*per, *_PORTFOLIO, *(f"first.{name}" for name in value_cols)),
        as_of_date,
    )
