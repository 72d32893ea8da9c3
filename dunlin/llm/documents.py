"""Helpers for reading documents, materializing intermediate results and joining results back to source rows."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.ranking import keep_first
from dunlin.sources.scratch import materialize, materialize_in_buckets, materialized

# Shuffle files are no longer needed once the rows are on shared storage, so let Spark clean them up immediately.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_documents(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, dropping null ids and replacing null text with an empty string."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.filter(F.col("doc_id").isNotNull()).select(
        doc_id, text_or_empty().alias("text"), *extra_columns
    )


def join_source_rows(
    results: DataFrame, docs: DataFrame, fingerprint: Column
) -> DataFrame:
    """Join each result to its source document on `doc_id` and `fingerprint`, adding the document as the struct `row`.

    The struct avoids name collisions with the result columns. Source rows with the same join key are deduplicated,
    keeping the first when ordered by their non-text columns.
    """
    join_keys = ["doc_id", "fingerprint"]
    source_rows = select_documents(
        docs, fingerprint.alias("fingerprint"), F.struct("*").alias("row")
    ).drop("text")
    tiebreaker = F.col("row").dropFields("text").cast("string")
    return results.join(
        keep_first(source_rows.repartition(*join_keys), join_keys, [tiebreaker]),
        join_keys,
    )


def save(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint directory so they survive executor loss, and return the saved copy."""
    with _temporary_conf(rows.sparkSession, _WRITE_CONF):
        return materialize(rows)


def save_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `save`, but bucket by `key` so that grouping by it needs no further shuffle."""
    with _temporary_conf(rows.sparkSession, _WRITE_CONF):
        return materialize_in_buckets(rows, key, num_buckets)


@contextmanager
def saved(
    rows: DataFrame, parquet_options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like `save`, but keep the saved copy only for the duration of the `with` block."""
    with ExitStack() as stack:
        with _temporary_conf(rows.sparkSession, _WRITE_CONF):
            saved_rows = stack.enter_context(materialized(rows, parquet_options))
        yield saved_rows


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield
