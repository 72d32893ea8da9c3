"""Warehouse tables, their schemas and their storage layouts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from dunlin.sources.bucketed import BucketedTable
from dunlin.sources.raw import RAW_SCHEMAS
from dunlin.sources.scratch import new_scratch_folder
from dunlin.sources.table import Table, TableSpec

# Audit columns: when a row was first loaded and when a load last matched it.
AUDIT_TIMES = ("fecha_carga", "fecha_actualizacion")

# Raw feed values for each call, preserved so that stored calls can be remapped.
SOURCE_VALUES = (
    "management_original",
    "sub_management_original",
    "compromiso_original",
    "nombre_agente_original",
)
_SOURCE_COLUMNS = ", ".join(f"{name} string" for name in SOURCE_VALUES)

# Assignment columns populated by the balance job. Loads don't compute them, so they never overwrite them.
BALANCE = ("saldo_dia", "fecha_saldo", "documentos")


def _staged_table_spec(
    name: str, columns_ddl: str, insert_only: tuple[str, ...] = (), **spec_kwargs
) -> TableSpec:
    schema = f"{columns_ddl}, fecha_carga timestamp, fecha_actualizacion timestamp"
    return TableSpec(
        name, schema, insert_only=("fecha_carga", *insert_only), **spec_kwargs
    )


CALENDAR = TableSpec(
    "calendario",
    f"""{RAW_SCHEMAS["calendario"]}, dias_gestion bigint, dias_para_cierre bigint,
    duracion_campana_dias_habiles bigint, es_cartera_abierta boolean, anno_asignacion bigint, mes_asignacion bigint,
    periodo_asignacion string, semana_asignacion bigint, dia_semana_asignacion bigint, es_dia_habil boolean,
    densidad_clientes double, rango_vencimiento string, tipo_cartera string, estado_cartera string""",
    partition="fecha_asignacion",
    keys=("archivo",),
    dated_by="archivo",
    insert_only=("fecha_creacion",),
)

ASSIGNMENTS = _staged_table_spec(
    "asignacion",
    """cod_luna string, cod_cuenta string, archivo string, cliente string, telefono string, servicio string,
    segmento_gestion string, zona_geografica string, fecha_vencimiento date, fecha_asignacion date, fecha_cierre date,
    fecha_trandeuda date, categoria_vencimiento string, tipo_cartera string, objetivo_recupero double,
    tipo_fraccionamiento string, estado_cartera string, flag_cliente_unico bigint, dias_gestion bigint,
    saldo_dia double, fecha_saldo date, documentos bigint, fecha_proceso date""",
    partition="fecha_asignacion",
    keys=("cod_luna", "cod_cuenta", "archivo"),
    dated_by="archivo",
    incidental=("dias_gestion", *BALANCE, "fecha_proceso"),
    clustered_by=("cod_luna", "cod_cuenta"),
    insert_only=BALANCE,
)

DEBTS = _staged_table_spec(
    "deudas",
    """cod_cuenta string, nro_documento string, archivo string, fecha_deuda date, monto_exigible double,
    creado_el timestamp, fecha_proceso date, cod_luna string, archivo_cartera string, tipo_cartera string,
    segmento_gestion string, fecha_trandeuda date, es_gestionable boolean, es_medible boolean,
    monto_gestionable double, monto_medible double, con_calendario boolean, tipo_activacion string,
    estado_deuda string, secuencia_activacion bigint""",
    partition="fecha_deuda",
    keys=("cod_cuenta", "nro_documento", "archivo", "fecha_deuda"),
    clustered_by=("cod_cuenta", "cod_luna"),
)

CONTACTS = _staged_table_spec(
    "gestiones",
    f"""cod_luna bigint, archivo_cartera string, fecha_gestion date, canal_origen string, secuencia_gestion bigint,
    timestamp_gestion timestamp, operador_final string, grupo_respuesta string, nivel_1 string, nivel_2 string,
    es_contacto_efectivo boolean, es_compromiso boolean, monto_compromiso double, fecha_compromiso date,
    weight_original bigint, es_primera_gestion_dia boolean, tipo_cartera string, fecha_vencimiento_cliente date,
    categoria_vencimiento string, ciclica_vencimiento string, segmento_gestion string, zona_geografica string,
    tiene_asignacion boolean, tiene_deuda boolean, es_gestion_medible boolean, tipo_medibilidad string,
    es_mejor_gestion_bot_dia boolean, es_mejor_gestion_humano_dia boolean, gestiones_mes_canal bigint,
    compromisos_mes_canal bigint, contactos_efectivos_mes_canal bigint, monto_compromisos_mes_canal double,
    dias_gestionado_canal_mes bigint, tasa_efectividad_canal_mes double, weight_acumulado_mes_canal double,
    ranking_cliente_canal_mes bigint, dia_semana string, semana_mes bigint, es_fin_semana boolean,
    {_SOURCE_COLUMNS}, fecha_proceso date""",
    partition="fecha_gestion",
    keys=(
        "cod_luna",
        "archivo_cartera",
        "fecha_gestion",
        "canal_origen",
        "secuencia_gestion",
    ),
    incidental=(*SOURCE_VALUES, "fecha_proceso"),
    clustered_by=("cod_luna",),
)

TRANSLATED_CONTACTS = TableSpec(
    "gestiones_homologadas",
    f"""cod_luna bigint, archivo_cartera string, fecha_gestion date, canal_origen string, secuencia_gestion bigint,
    {_SOURCE_COLUMNS}, grupo_homologado string, es_homologada boolean, es_compromiso_homologado boolean,
    operador_homologado string, operador_conocido boolean, cambia_compromiso boolean""",
    partition="fecha_gestion",
    keys=CONTACTS.keys,
)

CONTACTS_LITE = _staged_table_spec(
    "gestiones_lite",
    """cod_luna bigint, archivo_cartera string, fecha_gestion date, canal_origen string, secuencia_gestion bigint,
    grupo_respuesta string, weight_original bigint, es_mejor_gestion_dia boolean, gestiones_canal bigint,
    compromisos_canal bigint, contactos_efectivos_canal bigint, weight_canal bigint, monto_compromisos_canal double,
    fecha_proceso date""",
    partition="fecha_gestion",
    keys=CONTACTS.keys,
)

PAYMENTS = _staged_table_spec(
    "pagos",
    """nro_documento string, fecha_pago date, monto_pagado double, cod_luna string, cod_cuenta string,
    id_archivo_asignacion string, cartera string, servicio string, vencimiento date, categoria_vencimiento string,
    fecha_ultima_asignacion date, fecha_gestion_atribuida date, canal_atribuido string, operador_atribuido string,
    fecha_compromiso date, monto_compromiso double, es_pago_con_pdp boolean, pdp_estaba_vigente boolean,
    pago_es_puntual boolean, tiene_gestion_previa boolean, dias_entre_gestion_y_pago bigint,
    efectividad_atribucion double, tipo_pago string, categoria_efectividad string, fecha_proceso date""",
    partition="fecha_pago",
    keys=("nro_documento", "fecha_pago"),
    incidental=("fecha_proceso",),
    clustered_by=("cod_luna", "nro_documento"),
)

RUN_LOG = TableSpec(
    "run_log",
    f"""{RAW_SCHEMAS["run_log_b"]}, registros_nuevos bigint, registros_actualizados bigint, log_id string,
    usuario string, resumen string, fecha_registro date""",
    partition="fecha_registro",
    keys=("log_id",),
)


class Warehouse:
    """Access to the tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.calendar = self.table(CALENDAR)
        self.assignments = self.table(ASSIGNMENTS)
        self.debts = self.table(DEBTS)
        self.contacts = self.table(CONTACTS)
        self.contacts_lite = self.table(CONTACTS_LITE)
        self.payments = self.table(PAYMENTS)
        self.run_log = self.table(RUN_LOG)

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at `root`, or create an empty one in scratch storage if no root is given."""
        return cls(spark, root or new_scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        return (BucketedTable if spec.clustered_by else Table)(
            self.spark, self.root, spec
        )

    def new_version(self, name: str) -> str:
        """Return a timestamped directory path for a versioned output, such as a model."""
        return f"{self.root}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
