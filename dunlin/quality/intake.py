"""Raw feed validation: quarantine invalid rows and detect duplicate keys."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dunlin.functions.dates import utc_day
from dunlin.functions.labels import all_not_null, first_match
from dunlin.functions.text import is_integer
from dunlin.operators.sizing import repartition_if_large
from dunlin.sources.raw import RawInputs
from dunlin.stages.assignments import delivered_file_name
from dunlin.stages.calls import VALID_DATE_RANGE
from dunlin.stages.debts import REQUIRED_FIELDS, with_listing_dates
from dunlin.stages.payments import RAW_PAYMENT_COLUMNS

ACCEPTED = "ACEPTADO"
VALIDATED_FEEDS = [
    "asignacion_raw",
    "tran_deuda_raw",
    "contactos_bot",
    "contactos_humano",
    "pagos_raw",
]


def validate_feed(feed_name: str, feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a `motivo` column to a raw feed, holding each row's first matching rejection reason or ACEPTADO."""
    df = feed
    match feed_name:
        case "asignacion_raw":
            reasons = {
                "CAMPO_NULO": ~all_not_null("cod_luna", "cuenta", "archivo"),
                ACCEPTED: F.col("archivo").isin(calendar.select(delivered_file_name())),
                "SIN_CALENDARIO": F.lit(True),
            }
        case "tran_deuda_raw":
            df = with_listing_dates(feed)
            reasons = {
                "CAMPO_NULO": ~all_not_null(*REQUIRED_FIELDS),
                "FECHA_INVALIDA": F.isnull("fecha_deuda"),
            }
        case "contactos_bot" | "contactos_humano":
            reasons = {
                "CAMPO_NULO": ~all_not_null("document", "fecha_hora"),
                "DOCUMENTO_INVALIDO": ~is_integer("document"),
                "FECHA_INVALIDA": ~VALID_DATE_RANGE.holds_instant("fecha_hora"),
            }
        case "pagos_raw":
            reasons = {"CAMPO_NULO": ~all_not_null(*RAW_PAYMENT_COLUMNS)}
        case _:
            raise ValueError(f"{feed_name} is not one of {', '.join(VALIDATED_FEEDS)}")
    return df.select(*feed.columns, first_match(reasons, ACCEPTED).alias("motivo"))


def quarantine(raw: RawInputs, calendar: DataFrame, output_dir: str) -> DataFrame:
    """Write each feed's rejected rows to `<output_dir>/<feed>` and return row counts by feed and reason."""
    for name in VALIDATED_FEEDS:
        raw.check_schema(name)
    feed_counts = [
        _quarantine_rejected(
            name, validate_feed(name, raw[name], calendar), f"{output_dir}/{name}"
        )
        for name in VALIDATED_FEEDS
    ]
    totals = (
        reduce(DataFrame.union, feed_counts)
        .groupBy("tabla", "motivo")
        .agg(F.sum("filas").alias("filas"))
    )
    return totals.filter("filas > 0")


def _quarantine_rejected(
    feed_name: str, validated_df: DataFrame, path: str
) -> DataFrame:
    """Write the rejected rows, counting accepted rows in the same pass, and return partial counts for both."""
    spark = validated_df.sparkSession
    is_accepted = F.col("motivo") == ACCEPTED
    observation = Observation()
    validated_df.observe(observation, F.count_if(is_accepted).alias("filas")).filter(
        ~is_accepted
    ).write.parquet(path)
    rejected_counts = (
        spark.read.schema("motivo string")
        .parquet(path)
        .selectExpr("motivo", "1L AS filas")
    )
    accepted_counts = spark.sql(
        "SELECT :motivo, :filas", {"motivo": ACCEPTED, **observation.get}
    )
    return rejected_counts.union(accepted_counts).withColumn("tabla", F.lit(feed_name))


def repeated_keys(
    raw_assignments: DataFrame, raw_debts: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Return duplicate merge keys in the raw feeds, with their counts of rows and of distinct versions."""
    keyed_payments = raw_payments.withColumns(
        {"fecha_pago": utc_day("fecha_pago").cast("string"), "blank": F.lit("")}
    )
    duplicates = [
        _find_duplicate_keys(
            "asignacion_raw",
            raw_assignments.drop("creado_el"),
            ["cod_luna", "cuenta", "archivo"],
        ),
        _find_duplicate_keys(
            "tran_deuda_raw",
            raw_debts.drop("creado_el"),
            ["cod_cuenta", "nro_documento", "archivo"],
        ),
        _find_duplicate_keys(
            "pagos_raw", keyed_payments, ["nro_documento", "fecha_pago", "blank"]
        ),
    ]
    return reduce(DataFrame.union, duplicates).toDF(
        "tabla", "clave_1", "clave_2", "clave_3", "filas", "versiones"
    )


def _find_duplicate_keys(feed_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    # Nearly all keys are unique, so partial aggregation before the shuffle would only waste memory.
    versions = (
        repartition_if_large(df.filter(all_not_null(*keys)), *keys)
        .groupBy(*df.columns)
        .count()
    )
    key_counts = versions.groupBy(*keys).agg(
        F.sum("count").alias("filas"), F.count("*").alias("versiones")
    )
    return key_counts.filter("filas > 1").select(F.lit(feed_name), "*")
