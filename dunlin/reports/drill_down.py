"""Per-client event timeline built from the staged tables."""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.groups import with_row_number
from dunlin.operators.joins import lookup_join, prefilter_by_keys
from dunlin.sources.warehouse import Warehouse

# Event types, in their sort order within a day.
EVENTS = ["ASIGNACION", "DEUDA", "GESTION", "PAGO"]

# Maximum number of clients in a literal IN filter, which is pushed down to the scan. Larger sets use a join.
MAX_LITERAL_CLIENTS = 1000

_DETAILS = [
    "cod_cuenta",
    "nro_documento",
    "timestamp_gestion",
    "canal_origen",
    "secuencia_gestion",
]


def client_history(
    warehouse: Warehouse, *, client: str | None = None, account: str | None = None
) -> DataFrame:
    """Return the assignments, debts, calls and payments of one client, all holders of one account, or all clients.

    `orden` numbers each client's events by date, event type, time and then their other values. IDs are matched as
    exact strings, and an unknown ID returns no rows. Debts without a client are excluded. The tables are clustered by
    these IDs, so a lookup skips row groups that cannot match.
    """
    filter_clients = _build_client_filter(warehouse, client, account)
    # Each source table with the SQL expressions for its events' portfolio, detail and amount.
    sources = [
        (warehouse.assignments, "archivo", "segmento_gestion", "double(NULL)"),
        (warehouse.debts, "archivo_cartera", "archivo", "monto_exigible"),
        (warehouse.contacts, "archivo_cartera", "grupo_respuesta", "monto_compromiso"),
        (warehouse.payments, "id_archivo_asignacion", "tipo_pago", "monto_pagado"),
    ]
    event_dfs = (
        filter_clients(table.read()).selectExpr(
            "string(cod_luna) AS cod_luna",
            f"{table.spec.partition} AS fecha",
            f"'{event_type}' AS evento",
            f"{portfolio} AS archivo_cartera",
            *(
                name if name in table.schema.names else f"NULL AS {name}"
                for name in _DETAILS
            ),
            f"{detail} AS detalle",
            f"{amount} AS monto",
        )
        for event_type, (table, portfolio, detail, amount) in zip(EVENTS, sources)
    )
    timeline = reduce(DataFrame.union, event_dfs)
    event_rank = F.array_position(F.lit(EVENTS), F.col("evento"))
    time_order = [
        "fecha",
        event_rank,
        "timestamp_gestion",
        "canal_origen",
        "secuencia_gestion",
    ]
    sort_keys = [
        *time_order,
        "archivo_cartera",
        "cod_cuenta",
        "nro_documento",
        "detalle",
    ]
    numbered = with_row_number(
        timeline, ["cod_luna"], sort_keys, "orden", sized_by=timeline
    )
    return numbered.select("cod_luna", "orden", *timeline.columns[1:])


def _build_client_filter(
    warehouse: Warehouse, client: str | None, account: str | None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a staged table to the requested clients."""
    if client is not None and account is not None:
        raise ValueError("look up either a client or an account")
    if client is not None:
        return lambda df: _filter_by_clients(df, [client])
    if account is None:
        return lambda df: df.filter("cod_luna IS NOT NULL")

    holders = (
        warehouse.assignments.read()
        .filter(F.col("cod_cuenta") == account)
        .select("cod_luna")
        .distinct()
    )
    if (
        len(
            holder_ids := [
                holder for (holder,) in holders.take(MAX_LITERAL_CLIENTS + 1)
            ]
        )
        <= MAX_LITERAL_CLIENTS
    ):
        return lambda df: _filter_by_clients(df, holder_ids)

    def semi_join_holders(df: DataFrame) -> DataFrame:
        candidates = prefilter_by_keys(
            df.withColumn("cod_luna", F.col("cod_luna").cast("string")), holders
        )
        return lookup_join(candidates, holders, ["cod_luna"], "left_semi")

    return semi_join_holders


def _filter_by_clients(df: DataFrame, client_ids: list[str]) -> DataFrame:
    """Filter by client ID using literals of the column's type, since a cast would prevent predicate pushdown."""
    if dict(df.dtypes)["cod_luna"] == "string":
        return df.filter(F.col("cod_luna").isin(client_ids))
    numeric_ids = [
        int(client_id)
        for client_id in client_ids
        if re.fullmatch("0|-?[1-9][0-9]{0,18}", client_id)
    ]
    return df.filter(
        F.col("cod_luna").isin(
            [value for value in numeric_ids if -(2**63) <= value < 2**63]
        )
    )
