"""Unified view of the run logs from all source systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.labels import first_match, is_true
from dunlin.operators.joins import lookup_join
from dunlin.operators.ranking import top_rows
from dunlin.plans.run_log import ERROR, FINISHED_STATUSES, STARTED
from dunlin.sources.table import TableSpec

UNIFIED_LOG = TableSpec(
    "run_log_unificado",
    """origen string, registrado_el timestamp, stage_name string, fecha_proceso date, status string,
    records_processed bigint, duration_seconds double, message string, modo_ejecucion string,
    archivos_detectados string, fecha_registro date""",
    partition="fecha_registro",
)

_SCHEMA_B_COLUMNS = [
    "registrado_el",
    "stage_name",
    "fecha_proceso",
    "status",
    "records_processed",
    "duration_seconds",
    "message",
    "execution_parameters",
]


def _extract_json_field(json_column: str, field_name: str) -> Column:
    """Extract a top-level field as a string, or null if it is missing or the JSON is malformed."""
    return F.try_variant_get(F.try_parse_json(json_column), f"$.{field_name}", "string")


def unify_logs(log_a: DataFrame, log_b: DataFrame) -> DataFrame:
    """Union both logs with a common schema and normalized stage names. This library's own log uses schema B."""
    unified = (
        _to_schema_b(log_a)
        .withColumn("origen", F.lit("A"))
        .union(log_b.select(*_SCHEMA_B_COLUMNS, F.lit("B")))
    )
    unified = unified.withColumn(
        "stage_name", F.regexp_replace(F.upper("stage_name"), "^STAGE_", "")
    )
    field_names = ["modo_ejecucion", "archivos_detectados"]
    fields = (
        _extract_json_field("execution_parameters", name).alias(name)
        for name in field_names
    )
    return unified.select("origen", *_SCHEMA_B_COLUMNS[:-1], *fields)


def _to_schema_b(log_a: DataFrame) -> DataFrame:
    # Only a run's start row has the process date, so propagate it to the end row.
    run_keys = ["proceso", "etapa", "fecha_inicio"]
    date_str = F.regexp_substr(
        _extract_json_field("parametros", "fecha_proceso"),
        F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    )
    process_dates = log_a.groupBy(*run_keys).agg(
        F.min(date_str.try_cast("date")).alias("fecha_proceso")
    )
    return (
        lookup_join(log_a, process_dates, run_keys)
        .selectExpr(
            "coalesce(fecha_fin, fecha_inicio)",
            "etapa",
            "fecha_proceso",
            "estado",
            "registros_procesados",
            "double((unix_micros(fecha_fin) - unix_micros(fecha_inicio)) div 1000000)",
            "coalesce(mensaje_error, observaciones)",
            "parametros",
        )
        .toDF(*_SCHEMA_B_COLUMNS)
    )


def latest_entries(log: DataFrame, per_stage: int) -> DataFrame:
    """Return the latest `per_stage` entries for each stage in the unified log."""
    detail_cols = [
        "status",
        "fecha_proceso",
        "records_processed",
        "duration_seconds",
        "message",
        "archivos_detectados",
    ]
    order_by = [F.desc("registrado_el"), *map(F.asc_nulls_last, detail_cols)]
    latest = top_rows(log, ["stage_name"], order_by, per_stage, "posicion")
    return latest.select("stage_name", "posicion", "registrado_el", *detail_cols)


def dates_to_rerun(log: DataFrame) -> DataFrame:
    """Return the stages and process dates whose latest run failed or never finished."""
    status = F.col("status")
    logged_at = F.col("registrado_el")
    ended_in_error = F.max(F.when(status == ERROR, logged_at)) == F.max(logged_at)
    runs = (
        log.filter("fecha_proceso IS NOT NULL")
        .groupBy("stage_name", "fecha_proceso")
        .agg(
            first_match({ERROR: ended_in_error}, "SIN_TERMINAR").alias("motivo"),
            F.max(logged_at).alias("ultimo_registro"),
            F.count_distinct(F.when(status == STARTED, logged_at)).alias("intentos"),
            F.max(F.when(status.isin(FINISHED_STATUSES), logged_at)).alias(
                "ultimo_exito"
            ),
        )
    )
    return runs.filter(~is_true(F.col("ultimo_exito") == F.col("ultimo_registro")))
