"""Read a feed as a stream and upsert its micro-batches into a table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dunlin.sources.files import list_names
from dunlin.sources.raw import RAW_SCHEMAS
from dunlin.sources.scratch import scratch_root, scratch_scope
from dunlin.streaming.live import LiveTable


def read_feed(
    spark: SparkSession, feed_name: str, source_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream, using the feed's declared schema."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[feed_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def start_upsert_stream(
    table: LiveTable,
    stream: DataFrame,
    trigger_interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a streaming query that upserts each micro-batch into a table.

    Rows may arrive arbitrarily late, so no watermark could safely evict a key from a state store. The target table
    holds the state instead.

    Args:
        trigger_interval: Time between micro-batches, such as "1 minute". If omitted, the query stops once caught up.
        transform: Converts a micro-batch to the table's schema, if the stream doesn't already match it.
    """
    scratch_root(table.spark)
    checkpoint = f"{table.path}/_checkpoint"
    has_batches = table.last_batch() >= 0
    if has_batches and not list_names(table.spark, checkpoint):
        raise RuntimeError(
            f"{table.path} has rows but no checkpoint, so it is unknown which files they came from"
        )
    if not has_batches and list_names(table.spark, f"{checkpoint}/commits"):
        raise RuntimeError(
            f"{table.path} lacks the batches that its checkpoint records, so they would be skipped"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            table.add(transform(batch_df), batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(upsert_batch)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint)
        .start()
    )
