"""Pack document chunks into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest chunk that still fits. If capacity remains, its shortest chunk is
swapped for the pair of unpacked chunks that best fills the resulting space.

Chunks are hash-partitioned into shards, so every shard has the same length distribution as the corpus, and each shard
is packed independently. This leaves about one partially filled sequence per shard. Only the lengths are sent to Python;
the token ids stay in Spark-managed memory, which can spill to disk.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import runs, rebatch_by_keys
from dunlin.llm.dealing import deal


def pack_pieces(
    chunks_df: DataFrame, num_docs: int, capacity: int = 2048, shard_docs: int = 8192
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it. Chunks are packed contiguously and never split.

    Ties in length are broken by ascending `doc_id` and `piece`, so packing is deterministic. Duplicate chunks are each
    packed, and empty input gives empty output. Other columns, such as the token ids, are passed through, except that
    an existing `sequence_id` or `offset` (e.g. from an earlier packing) is overwritten.

    Args:
        chunks_df: Rows with `doc_id`, `piece` and a `length` from 1 to `capacity`, as produced by `tokenize_documents`.
        num_docs: Approximate number of source documents, used to size the shards without tokenizing twice.
        capacity: Maximum number of tokens per sequence.
        shard_docs: Average number of documents whose chunks a task packs together.
    """

    @F.arrow_udf("sequence_id long, offset long")
    def assign_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for table in rebatch_by_keys(
            map(pa.RecordBatch.from_struct_array, batches), ["shard"]
        ):
            shard_ids = table["shard"].to_numpy()
            lengths = table["length"].to_numpy()
            for start, count in zip(*runs(shard_ids)):
                bins, offsets = best_two_fit(lengths[start : start + count], capacity)
                yield pa.StructArray.from_arrays(
                    [(int(shard_ids[start]) << 32) + bins, offsets],
                    ["sequence_id", "offset"],
                )

    num_shards = max(1, math.ceil(num_docs / shard_docs))
    sharded_df = chunks_df.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards))
        .cast("int")
        .alias("shard"),
    )
    sorted_df = deal(sharded_df, "shard", num_shards).sortWithinPartitions(
        "shard", "row.doc_id", "row.piece"
    )
    # A chunk's position depends on the other rows. Marking the UDF nondeterministic prevents filter pushdown past it,
    # and the `inline` generator prevents limit pushdown.
    packed_df = sorted_df.withColumn(
        "place", assign_positions.asNondeterministic()(F.struct("shard", "row.length"))
    )
    return packed_df.select("row.*", F.inline(F.array("place")))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and the ordered `doc_ids` and `lengths` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin index and offset within that bin."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    unpacked, bin_id = _ItemsByLength(lengths), 0
    while unpacked.lengths:
        items, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            items.append(unpacked.take(length))
            remaining -= length
        shortest = int(lengths[items[-1]])
        if (
            remaining
            and len(items) > 1
            and sum(pair := unpacked.tightest_pair(remaining + shortest)) > shortest
        ):
            evicted = items.pop()
            items.extend(map(unpacked.take, pair))
            unpacked.put(evicted, shortest)
        bins[items], offsets[items] = bin_id, np.cumsum(lengths[items]) - lengths[items]
        bin_id += 1
    return bins, offsets


class _ItemsByLength:
    """Unpacked items indexed by length. Bin capacity bounds the number of distinct lengths, whatever the item count."""

    def __init__(self, lengths: np.ndarray):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item, length in reversed(list(enumerate(lengths.tolist()))):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        item = self._items[length].pop()
        if not self._items[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return item

    def longest_within(self, capacity: int) -> int:
        """Return the largest available length that fits in `capacity`, or 0 if none does."""
        num_fitting = bisect_right(self.lengths, capacity)
        return self.lengths[num_fitting - 1] if num_fitting else 0

    def tightest_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill `capacity`, or an empty tuple if no pair fits."""
        best = ()
        low = 0
        high = bisect_right(self.lengths, capacity) - 1
        while low < high or (low == high and len(self._items[self.lengths[low]]) > 1):
            pair = self.lengths[high], self.lengths[low]
            if sum(pair) > capacity:
                high -= 1
            else:
                # On ties, prefer the most balanced pair, which saves the shortest items for later gaps.
                best = pair if sum(pair) >= sum(best) else best
                low += 1
        return best
