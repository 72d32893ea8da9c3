"""Raw input feeds for the debt collection pipeline and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMAS = {
    "calendario": """
        archivo string, cant_cod_luna_unique bigint, cantcuenta bigint, fecha_asignacion date, fecha_trandeuda date,
        vencimiento bigint, fecha_cierre date, fecha_cierre_planificada date, fecha_creacion timestamp,
        fecha_actualizacion timestamp""",
    "asignacion_raw": """
        cod_luna string, cuenta string, archivo string, cliente string, telefono string, negocio string,
        tramo_gestion string, zona string, min_vto date, fraccionamiento string, creado_el timestamp""",
    "tran_deuda_raw": """
        cod_cuenta string, nro_documento string, monto_exigible double, archivo string, creado_el timestamp""",
    "contactos_bot": """
        document string, fecha_hora timestamp, management string, sub_management string, compromiso string,
        fecha_compromiso timestamp, weight bigint""",
    "contactos_humano": """
        document string, fecha_hora timestamp, nombre_agente string, management string, sub_management string,
        n3 string, monto_compromiso double, fecha_compromiso date, weight bigint""",
    "pagos_raw": "nro_documento string, fecha_pago timestamp, monto_cancelado double",
    "homologa_bot": """
        bot_management string, bot_sub_management string, bot_compromiso string, contactabilidad_homologada string,
        es_pdp_homologado bigint""",
    "homologa_humano": "management string, contactabilidad string, pdp string",
    "homologa_usuario": "usuario string",
    "tarifa_canal": "canal_origen string, vigente_desde date, tarifa double",
    "run_log_a": """
        log_id string, proceso string, etapa string, fecha_inicio timestamp, fecha_fin timestamp,
        registros_procesados bigint, registros_nuevos bigint, registros_actualizados bigint, parametros string,
        estado string, mensaje_error string, observaciones string""",
    "run_log_b": """
        registrado_el timestamp, stage_name string, fecha_proceso date, status string, records_processed bigint,
        duration_seconds double, message string, execution_parameters string""",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a feed or has a different type."""


class RawInputs:
    """Access raw feeds by name: `raw["pagos_raw"]` reads `<source_dir>/pagos_raw.parquet` with its declared schema.

    To use another source for a feed, such as a catalog table, pass a DataFrame with the feed name as the keyword.
    """

    def __init__(self, spark: SparkSession, source_dir: str, **overrides: DataFrame):
        if unknown_feeds := overrides.keys() - RAW_SCHEMAS.keys():
            raise ValueError(f"unknown feeds: {', '.join(sorted(unknown_feeds))}")
        self.spark = spark
        self.source_dir = source_dir
        self._supplied = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._supplied:
            return self._supplied[name]
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self._path(name))

    def replacing(self, **overrides: DataFrame) -> RawInputs:
        return RawInputs(self.spark, self.source_dir, **{**self._supplied, **overrides})

    def check_schema(self, name: str) -> None:
        """Raise `SchemaMismatch` on missing or mistyped columns. Spark would read a missing column as nulls."""
        feed_df = (
            self._supplied[name]
            if name in self._supplied
            else self.spark.read.parquet(self._path(name))
        )
        actual_types = dict(feed_df.dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(RAW_SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")

    def _path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"
