"""SparkSession setup and recommended configuration for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and timestamp display, not results.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, files are cheap to list and open, and small inputs should still use all cores.
SINGLE_MACHINE_CONFIG = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; `config` overrides the recommended settings."""
    config = dict(config or {})
    builder = SparkSession.builder.appName("dunlin").config(
        map=RECOMMENDED_CONFIG | config
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_machine(spark):
        for key in SINGLE_MACHINE_CONFIG.keys() - config.keys():
            spark.conf.set(key, SINGLE_MACHINE_CONFIG[key])
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
