"""Record linkage of client ids that belong to the same debtor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.components import connected_components
from dunlin.operators.joins import lookup_join


def link_clients(raw_assignments: DataFrame) -> DataFrame:
    """Group clients connected by shared accounts or phones, using the smallest client id as the group id.

    Phone numbers with no digit from 1 to 9 are treated as placeholders and ignored.
    """
    valid_assignments = raw_assignments.filter("cod_luna IS NOT NULL")
    identifiers = valid_assignments.selectExpr(
        "cod_luna",
        "stack(2, 'account', nullif(cuenta, ''), 'phone', if(telefono RLIKE '[1-9]', telefono, NULL)) AS (kind, mark)",
    ).filter("mark IS NOT NULL")
    # Link clients that share an identifier to the smallest id among them: one edge per client instead of one per pair.
    shared_identifiers = (
        identifiers.groupBy("mark", "kind")
        .agg(F.min("cod_luna").alias("anchor"), F.max("cod_luna").alias("other"))
        .filter("anchor <> other")
    )
    edges = lookup_join(
        identifiers, shared_identifiers, ["mark", "kind"], "inner"
    ).select("cod_luna", "anchor")
    components = connected_components(edges).withColumnRenamed("node", "cod_luna")
    group_sizes = components.groupBy(F.col("root").alias("grupo")).agg(
        (F.count("*") + 1).alias("clientes_grupo")
    )
    clients = (
        valid_assignments.select("cod_luna")
        .distinct()
        .join(components, "cod_luna", "left")
    )
    client_groups = clients.select(
        "cod_luna", F.coalesce("root", "cod_luna").alias("grupo")
    )
    return (
        lookup_join(client_groups, group_sizes, ["grupo"])
        .select(*client_groups.columns, "clientes_grupo")
        .fillna(1)
    )
