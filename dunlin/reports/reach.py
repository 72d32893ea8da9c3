"""Approximate distinct counts of clients called over any date range, using stored HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.sources.table import TableSpec

# 2^14 registers give a standard error below one percent and use at most 16 KiB per sketch.
SKETCH_PRECISION = 14

DAILY_REACH = TableSpec(
    "alcance_diario",
    "fecha_gestion date, canal_origen string, total_gestiones bigint, clientes binary, mes date",
    partition="mes",
    keys=("mes", "fecha_gestion", "canal_origen"),
)


def daily_sketches(calls_df: DataFrame) -> DataFrame:
    """Compute the call count and an HLL sketch of client IDs per day and channel."""
    return calls_df.groupBy("fecha_gestion", "canal_origen").agg(
        F.count("*").alias("total_gestiones"),
        F.hll_sketch_agg("cod_luna", SKETCH_PRECISION).alias("clientes"),
        F.trunc("fecha_gestion", "month").alias("mes"),
    )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Roll up call counts and estimated distinct clients by day, by month and overall, per channel and combined."""
    channels = F.explode(F.array("canal_origen", F.lit("AMBOS")))
    periods = F.expr(
        "explode(array(string(fecha_gestion), date_format(fecha_gestion, 'yyyy-MM'), 'TOTAL'))"
    )
    return (
        sketches_df.withColumn("canal_origen", channels)
        .withColumn("periodo", periods)
        .groupBy("canal_origen", "periodo")
        .agg(
            F.sum("total_gestiones").alias("total_gestiones"),
            F.hll_sketch_estimate(F.hll_union_agg("clientes")).alias(
                "clientes_estimados"
            ),
        )
    )
