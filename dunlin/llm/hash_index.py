"""An extendible hash index (Fagin et al., 1979) of distinct keys, stored as Parquet files on shared storage.

A bucket holds the keys that share a hash prefix. Buckets are numbered like binary heap nodes: bucket 1 covers all
hashes, and bucket b splits into 2b and 2b + 1. The directory has one slot per prefix at the global depth, and each
slot points to a bucket. The directory doubles when an overfull bucket's local depth equals the global depth.

Each bucket is owned by one task, which merges the new keys in its hash range into the stored keys. Hash collisions
are resolved by chaining, and keys are compared byte for byte. All steps are DataFrame operations.
"""

import math
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.dealing import deal
from dunlin.llm.documents import saved
from dunlin.sources.files import broadcast_limit, list_names
from dunlin.sources.scratch import new_scratch_folder

# Caps the directory size. With the default bucket size the cap is reached at 128 TiB of keys, after which buckets grow
# instead of splitting.
MAX_DEPTH = 22
# Caps the broadcast of hot hashes. Any hash outside the top N accounts for less than 1/N of a batch.
MAX_HOT_HASHES = 1 << 16

_ENTRY_BYTES = 64
_SLOT_BYTES = 80
_ENTRY_COLUMNS = ["hash", "key", "best", "copies"]
_PAGE_SCHEMA = """hash long, link int, key string, digest binary, best struct<rank: long, id: long>, copies long,
    key_bytes long, generation string, bucket long"""


class HashIndex:
    """Tracks each key's occurrence count (`copies`) and its `best` row, the one with the lowest `rank`, then `id`.

    Each batch rewrites only the buckets it inserts into or splits, as a new generation of files, and then commits a
    new directory. Files are never overwritten, so a failed batch leaves the index unchanged. Concurrent writers are
    not supported.

    Args:
        spark: The Spark session.
        folder: Path of a new or existing index. Defaults to a scratch folder that lasts as long as the application.
        bucket_bytes: Size in bytes above which a bucket splits.
        hash_bits: Hash length, which must be the same for all batches. Fewer bits only lengthen the collision chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        bucket_bytes: int = 32 << 20,
        hash_bits: int = 64,
    ):
        self.spark = spark
        self.folder = folder or new_scratch_folder(spark, "index")
        self.bucket_bytes = bucket_bytes
        self.hash_bits = hash_bits

    def hash_of(self, key: Column) -> Column:
        return F.shiftleft(F.xxhash64(key), 64 - self.hash_bits)

    def directory(self) -> DataFrame:
        """Return the latest committed directory: each `slot` with its `bucket`, local `depth` and file `generation`."""
        for name in sorted(
            list_names(self.spark, f"{self.folder}/directory"), reverse=True
        ):
            if "_SUCCESS" in list_names(
                self.spark, path := f"{self.folder}/directory/{name}"
            ):
                return self.spark.read.schema(
                    "slot long, bucket long, depth int, generation string"
                ).parquet(path)
        return self._first_directory().withColumn(
            "generation", F.lit(None).cast("string")
        )

    def entries(self) -> DataFrame:
        """Return the stored keys, each with its `hash`, collision chain position (`link`) and SHA-256 `digest`."""
        if not list_names(self.spark, f"{self.folder}/buckets"):
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{_PAGE_SCHEMA}>>)) LIMIT 0"
            )
        pages = self.spark.read.schema(_PAGE_SCHEMA).parquet(f"{self.folder}/buckets")
        return pages.join(self.directory(), ["generation", "bucket"], "left_semi")

    def insert(self, batch: DataFrame, sizes: DataFrame) -> None:
        """Upsert a batch of rows with columns `key`, `rank` and `id`.

        `sizes` holds the `hash` and `key_bytes` of the same rows, so splits can be planned without reading the keys.
        """
        existing = self.entries()
        existing_sizes = existing.selectExpr("hash", "key_bytes", "0 AS new")
        by_hash = existing_sizes.unionByName(
            sizes.selectExpr("hash", "key_bytes", "1 AS new")
        ).groupBy("hash")
        hash_stats = by_hash.agg(
            (F.max("key_bytes") + _ENTRY_BYTES).alias("load"), F.sum("new").alias("new")
        )
        generation = f"g{uuid4().hex}"
        with saved(hash_stats) as hash_stats:
            directory, depth = self._split_overfull(hash_stats)
            with saved(
                self._renew_touched(directory, depth, hash_stats, generation)
            ) as directory:
                live_buckets = _broadcast_if_small(
                    directory.select("generation", "bucket"), depth
                )
                to_rewrite = existing.join(
                    live_buckets, ["generation", "bucket"], "left_anti"
                ).select(*_ENTRY_COLUMNS)
                entries = to_rewrite.unionByName(self._as_entries(batch, hash_stats))
                pages = _merge_by_bucket(entries, directory, depth).withColumn(
                    "generation", F.lit(generation)
                )
                writer = pages.write.mode("append").option("compression", "zstd")
                writer.partitionBy("generation", "bucket").parquet(
                    f"{self.folder}/buckets"
                )
                version = len(list_names(self.spark, f"{self.folder}/directory"))
                directory.write.parquet(f"{self.folder}/directory/{version:08d}")

    def _first_directory(self) -> DataFrame:
        # A literal bucket would be constant-folded into the join condition, leaving no join key.
        return self.spark.range(0, 1, numPartitions=1).selectExpr(
            "id AS slot", "id + 1 AS bucket", "0 AS depth"
        )

    def _split_overfull(self, hash_stats: DataFrame) -> tuple[DataFrame, int]:
        """Split overfull buckets and return the new directory and its global depth.

        Keys are never removed, so the depth never decreases.
        """
        total_bytes = hash_stats.agg(F.sum("load")).first()[0] or 1
        # Splitting much deeper than the total size requires would only isolate single keys larger than a bucket.
        depth_limit = min(
            max(math.ceil(math.log2(total_bytes / self.bucket_bytes)), 0) + 3, MAX_DEPTH
        )
        ancestors = F.array(
            *(_hash_prefix(depth) + 2**depth for depth in range(depth_limit))
        )
        by_bucket = hash_stats.select(
            F.explode(ancestors).alias("bucket"), "load"
        ).groupBy("bucket")
        is_overfull = (F.sum("load") > self.bucket_bytes) & (F.count("*") > 1)
        overfull_buckets = by_bucket.agg(is_overfull.alias("splits")).filter("splits")
        depth = (overfull_buckets.agg(F.max("bucket")).first()[0] or 0).bit_length()
        directory = self._first_directory()
        for _ in range(depth):
            doubled = directory.select(
                "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("bit")
            )
            directory = doubled.join(
                _broadcast_if_small(overfull_buckets, depth), "bucket", "left"
            ).selectExpr(
                "2 * slot + bit AS slot",
                "if(splits, 2 * bucket + bit, bucket) AS bucket",
                "if(splits, depth + 1, depth) AS depth",
            )
        return directory, depth

    def _renew_touched(
        self, directory: DataFrame, depth: int, hash_stats: DataFrame, generation: str
    ) -> DataFrame:
        """Assign `generation` to new or modified buckets. Existing buckets that receive no keys keep their files."""
        batch_slots = (
            hash_stats.filter("new > 0")
            .select(_hash_prefix(depth).alias("slot"))
            .distinct()
        )
        modified = directory.join(
            _broadcast_if_small(batch_slots, depth), "slot"
        ).select("bucket")
        existing = self.directory().select("bucket", "generation").distinct()
        unchanged = existing.join(
            _broadcast_if_small(modified, depth), "bucket", "left_anti"
        )
        return directory.join(
            _broadcast_if_small(unchanged, depth), "bucket", "left"
        ).fillna({"generation": generation})

    def _as_entries(self, batch: DataFrame, hash_stats: DataFrame) -> DataFrame:
        """Convert the batch to index entries, pre-aggregating hot keys to avoid skew in the shuffle by bucket."""
        best = F.struct(F.col("rank").cast("long").alias("rank"), "id")
        copies = F.lit(1).cast("long")
        entries = batch.select(self.hash_of(F.col("key")), "key", best, copies).toDF(
            *_ENTRY_COLUMNS
        )
        dup_size = (F.col("new") - 1) * F.col("load")
        hot = (
            hash_stats.filter(dup_size > self.bucket_bytes / 16)
            .orderBy(dup_size.desc(), "hash")
            .limit(MAX_HOT_HASHES)
        )
        hot = F.broadcast(hot.select("hash"))
        return entries.join(hot, "hash", "left_anti").unionByName(
            _aggregate_entries(entries.join(hot, "hash", "left_semi"))
        )


def compute_key_digest(key: Column) -> Column:
    return F.unhex(F.sha2(key, 256))


def _broadcast_if_small(df: DataFrame, depth: int) -> DataFrame:
    """Hint a broadcast join if the directory fits the session's broadcast threshold, and a sort-merge join otherwise.

    Assumes `df` has at most one row per directory slot.
    """
    return df.hint(
        "broadcast"
        if 2**depth * _SLOT_BYTES <= broadcast_limit(df.sparkSession)
        else "merge"
    )


def _hash_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def _aggregate_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    return entries.groupBy("hash", *group_cols, "key").agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies")
    )


def _merge_by_bucket(entries: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """Partition entries by their bucket's first slot, merge equal keys and number the keys in each collision chain."""
    first_slot = F.expr(
        f"int(shiftleft(bucket, {depth} - depth) - {2**depth}) AS owner"
    )
    with_bucket = entries.withColumn("slot", _hash_prefix(depth)).join(
        _broadcast_if_small(directory, depth), "slot"
    )
    partitioned = deal(
        with_bucket.select(*_ENTRY_COLUMNS, "bucket", first_slot), "owner", 2**depth
    )
    chain_window = Window.partitionBy("hash", "owner", "bucket").orderBy("key")
    return _aggregate_entries(partitioned, "owner", "bucket").select(
        *_ENTRY_COLUMNS,
        "bucket",
        F.row_number().over(chain_window).alias("link"),
        compute_key_digest(F.col("key")).alias("digest"),
        F.octet_length("key").cast("long").alias("key_bytes"),
    )
