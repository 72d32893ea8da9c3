"""Raw feed builders for tests. All IDs, names, phone numbers and malformed values are synthetic."""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dunlin.sources.raw import RAW_SCHEMAS


def write_feed(path: Path, feed_name: str, rows: list[dict]) -> None:
    """Write feed rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[feed_name]))
        ),
        path,
    )


def write_feeds(output_dir: Path, **rows_by_feed: list[dict]) -> str:
    for feed_name in RAW_SCHEMAS:
        write_feed(
            output_dir / f"{feed_name}.parquet",
            feed_name,
            rows_by_feed.get(feed_name, []),
        )
    return str(output_dir)


def feb(day: int) -> date:
    return date(2026, 2, day)


def at(day: date, hour: int = 12) -> datetime:
    return datetime.combine(day, time(hour), UTC)


def make_portfolio(name: str, start_date: date, **fields) -> dict:
    timestamps = {
        "fecha_creacion": at(start_date),
        "fecha_actualizacion": at(start_date),
    }
    counts = {"cant_cod_luna_unique": 1, "cantcuenta": 1, "vencimiento": 5}
    return {
        "archivo": name,
        "fecha_asignacion": start_date,
        "fecha_trandeuda": start_date,
        **counts,
        **timestamps,
        **fields,
    }


def make_assignment(client: str, account: str, file_stem: str, **fields) -> dict:
    return {
        "cod_luna": client,
        "cuenta": account,
        "archivo": f"{file_stem}.txt",
        **fields,
    }


def debt(
    account: str, bill: str, day: date, amount: float | None = 100.0, **fields
) -> dict:
    file_metadata = {"archivo": f"TRAN_DEUDA_{day:%d%m}.txt", "creado_el": at(day, 7)}
    return {
        "cod_cuenta": account,
        "nro_documento": bill,
        "monto_exigible": amount,
        **file_metadata,
        **fields,
    }


def make_call(client: str, day: date, hour: int = 12, **fields) -> dict:
    return {"document": client, "fecha_hora": at(day, hour), **fields}


def make_payment(bill: str, day: date, amount: float = 50.0) -> dict:
    return {"nro_documento": bill, "fecha_pago": at(day, 0), "monto_cancelado": amount}


EDGE_CASE_DATES = [
    date(2025, 12, 31),
    date(2026, 1, 2),
    date(2026, 1, 31),
    feb(1),
    feb(16),
    feb(17),
    feb(18),
    feb(28),
]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality feeds with many ties, duplicates, nulls and boundary cases.

    The keys are skewed: one client, one account and one bill each cover about a third of the rows.
    """
    rng = random.Random(seed)

    def sample_rows(count: int, **pools: list) -> list[dict]:
        rows = [
            {
                name: None if rng.random() < 0.06 else rng.choice(pool)
                for name, pool in pools.items()
            }
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    boundary_times = [time.min, time(13, 59, 59), time(14), time.max]
    timestamps = [
        datetime.combine(day, time_of_day, UTC)
        for day in EDGE_CASE_DATES
        for time_of_day in boundary_times
    ]
    timestamps_with_outliers = [
        *timestamps * 2,
        datetime.combine(date(2024, 12, 31), time.max, UTC),
        at(date(2026, 3, 1), 0),
    ]
    offset_dates = [
        day + timedelta(offset)
        for day in EDGE_CASE_DATES
        for offset in (-8, -7, -3, 0, 0, 1, 5, 6, 25, 26)
    ]
    clients = [
        *["7"] * 6,
        "8",
        "9",
        "10",
        "11",
        "12",
        "-3",
        "007",
        "x1",
        "9007199254740993",
        "9007199254740992",
    ]
    documents = [
        *clients * 2,
        " 7 ",
        "+8",
        "13",
        "7.0",
        "7\n",
        "\t9",
        "１２",
        "",
        "9223372036854775808",
    ]
    accounts = [*["A1"] * 10, *(f"A{i}" for i in range(2, 20)), "a1", "A1 ", ""]
    bills = [*["B1"] * 15, *(f"B{i}" for i in range(2, 32))]
    amounts = [0.0, -20.5, 0.1, 0.2, 19.99, 100.0, 1234.56]
    outcomes = [
        "",
        "CONTACTO_DIRECTO",
        "HABLA TITULAR TERCERO",
        "A_TERCERO",
        "no_efectivo",
        "SIN_MANAGEMENT",
        "Ñ",
    ]
    details = ["", "X", "x"]
    answers = ["", "", "", " ", "SI", "12.50", " -3 ", "0", "1e3", "5.", "1,5"]
    agents = ["ana", "Ana", " ana", "luis", "SIN_AGENTE"]
    weights = [-960, -1, 0, 5, 5, 31]
    calendar = [
        make_portfolio(
            "L_Temprana_1", EDGE_CASE_DATES[0], fecha_cierre=feb(17), cantcuenta=0
        ),
        make_portfolio(
            "L_AN_1",
            EDGE_CASE_DATES[0],
            fecha_trandeuda=EDGE_CASE_DATES[1],
            fecha_cierre=feb(1),
            vencimiento=0,
        ),
        make_portfolio(
            "L_cf_ann_2", feb(1), fecha_cierre=date(2026, 1, 30), vencimiento=32
        ),
        make_portfolio(
            "L_Urbano",
            feb(1),
            fecha_trandeuda=feb(2),
            fecha_cierre_planificada=feb(20),
            cantcuenta=16,
        ),
        make_portfolio(
            "Lote_Temprana_20260217",
            feb(17),
            fecha_cierre=date(2026, 3, 5),
            vencimiento=26,
        ),
        make_portfolio(
            "L_Resto",
            feb(17),
            fecha_trandeuda=feb(18),
            fecha_cierre=feb(28),
            cant_cod_luna_unique=12345,
        ),
        make_portfolio("L_CF_ANN_3", feb(18), vencimiento=16),
        make_portfolio(
            "L_Futuro", date(2026, 3, 3), fecha_cierre_planificada=date(2026, 3, 6)
        ),
    ]
    listings = sample_rows(
        500,
        cod_cuenta=[*accounts, "Z"],
        nro_documento=bills,
        monto_exigible=amounts,
        creado_el=timestamps,
    )
    edge_case_filenames = [
        None,
        "manual.txt",
        "tran_deuda_1702",
        "TRAN_DEUDA_2902.txt",
        "TRAN_DEUDA_0013",
        "TRAN_DEUDA_0002",
    ]
    edge_case_filenames += [
        "TRAN_DEUDA_1 TRAN_DEUDA_16022026",
        *["TRAN_DEUDA_3112.txt", "TRAN_DEUDA_1602.txt"] * 3,
    ]
    for row in listings:
        use_standard_filename = row["creado_el"] is not None and rng.random() < 0.6
        row["archivo"] = (
            f"TRAN_DEUDA_{row['creado_el']:%d%m}.txt"
            if use_standard_filename
            else rng.choice(edge_case_filenames)
        )
    listings += [debt("Z", "B_UNASSIGNED", feb(16)), debt("LATE", "B_LATE", feb(17))]
    assignments = sample_rows(
        70,
        cod_luna=clients,
        cuenta=accounts,
        archivo=[
            *(f"{row['archivo']}.txt" for row in calendar),
            "L_Resto",
            "other.txt",
        ],
        cliente=["Zed", "Álvaro"],
        telefono=[*["", "000"] * 20, "A2", "555"],
        negocio=["MOVIL", "FIJO"],
        tramo_gestion=["AL VCTO", "ENTRE 4 Y 15D", "al vcto"],
        zona=["N", "S"],
        min_vto=[
            *offset_dates,
            *(feb(28) + timedelta(days) for days in (30, 31, 60, 61, 90, 91)),
        ],
        fraccionamiento=["SI", "si", "NO"],
        creado_el=timestamps[::9],
    )
    call_pools = {
        "document": documents,
        "fecha_hora": timestamps_with_outliers,
        "management": outcomes,
        "sub_management": details,
    }
    promise_timestamps = [at(day, hour) for day in offset_dates for hour in (0, 23)]
    return {
        "calendario": calendar,
        "asignacion_raw": [*assignments, make_assignment("12", "LATE", "L_CF_ANN_3")],
        "tran_deuda_raw": listings,
        "contactos_bot": sample_rows(
            420,
            **call_pools,
            compromiso=answers,
            fecha_compromiso=promise_timestamps,
            weight=weights,
        ),
        "contactos_humano": sample_rows(
            240,
            **call_pools,
            nombre_agente=agents,
            n3=["", "a note"],
            monto_compromiso=amounts,
            fecha_compromiso=offset_dates,
            weight=weights,
        ),
        "pagos_raw": sample_rows(
            220,
            nro_documento=[*bills, "b1", "B_UNASSIGNED", "B_LATE"],
            fecha_pago=timestamps_with_outliers,
            monto_cancelado=amounts,
        ),
        "homologa_bot": sample_rows(
            90,
            bot_management=outcomes,
            bot_sub_management=details,
            bot_compromiso=answers,
            contactabilidad_homologada=["TITULAR", "FALLA", "CONTACTO_DIRECTO"],
            es_pdp_homologado=[0, 1, 2],
        ),
        "homologa_humano": sample_rows(
            8,
            management=outcomes,
            contactabilidad=["TITULAR", "Ñ"],
            pdp=["SI", "si", "SÍ", ""],
        ),
        "homologa_usuario": sample_rows(8, usuario=["ana", "luis", "SIN_AGENTE"]),
        **_generate_edge_case_logs(
            rng,
            [
                *timestamps,
                at(date(2025, 11, 29), 23),
                at(date(2025, 11, 30), 0),
                at(date(2025, 9, 1)),
            ],
        ),
        "tarifa_canal": sample_rows(
            10,
            canal_origen=["BOT", "HUMANO", "bot"],
            vigente_desde=EDGE_CASE_DATES[1::2],
            tarifa=[0.035, 0.05, 1.2],
        ),
    }


def _generate_edge_case_logs(
    rng: random.Random, timestamps: list[datetime]
) -> dict[str, list[dict]]:
    process_dates = [
        *map(str, EDGE_CASE_DATES[:3]),
        "2026-02-30",
        "2026-2-1",
        "2026-02-01T00",
        None,
    ]
    parameters = [
        json.dumps({"fecha_proceso": day, "modo_ejecucion": "FULL"})
        for day in process_dates
    ]
    parameters += [
        None,
        "",
        "[]",
        '{"modo_ejecucion": "FULL", "fecha_proc',
        '{"a": {"modo_ejecucion": "X"}}',
    ]
    parameters += [
        json.dumps({"archivos_detectados": files}) for files in ('a, "ñ"', None)
    ]
    stages = ["stage_deudas", "DEUDAS", "Stage_stage_x", " pagos"]
    statuses = [
        "INICIADO",
        "INICIADO",
        "COMPLETADO",
        "SUCCESS",
        "WARNING",
        "ERROR",
        "error",
    ]
    durations = [None, 0.0, -1.5, 59.9, 1800.0, 1801.0]
    log_a = [
        {
            "log_id": str(log_id),
            "proceso": rng.choice(["p", "q"]),
            "etapa": rng.choice(stages),
            "fecha_inicio": (start := rng.choice(timestamps[::3])),
            "fecha_fin": (
                None
                if (duration := rng.choice(durations)) is None
                else start + timedelta(seconds=duration)
            ),
            "registros_procesados": rng.choice([None, 0, 5]),
            "parametros": rng.choice(parameters),
            "estado": rng.choice(statuses),
            "mensaje_error": rng.choice([None, "failed"]),
            "observaciones": rng.choice([None, "fine"]),
        }
        for log_id in range(120)
    ]
    log_b = [
        {
            "registrado_el": rng.choice(timestamps),
            "stage_name": rng.choice(stages),
            "fecha_proceso": rng.choice(EDGE_CASE_DATES),
            "status": rng.choice(statuses),
            "records_processed": rng.choice([None, 0, 5]),
            "duration_seconds": rng.choice(durations),
            "message": rng.choice([None, "fine"]),
            "execution_parameters": rng.choice(parameters),
        }
        for _ in range(120)
    ]
    return {"run_log_a": log_a, "run_log_b": log_b + log_b[:20]}
