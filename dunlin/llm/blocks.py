"""Partition a corpus into bounded-size blocks so that documents are grouped identically across passes."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import ddl_to_arrow_schema
from dunlin.llm.documents import select_documents, save_bucketed
from dunlin.operators.sizing import MAX_BUCKETS

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 8

Columns = Mapping[str, pa.Array | pa.ChunkedArray | np.ndarray | list]


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned by id. A task processes one block at a time, sorted by `doc_id` and `text`.

    The order is deterministic, so an offset within a block refers to the same word or byte in every pass, even after
    a task retry. Duplicate texts and documents from the same source are distributed across all blocks.

    Texts are shuffled once into buckets on shared storage, each holding several blocks. Each pass reads the buckets
    directly, and only the side input, keyed by block, is shuffled.
    """

    docs: DataFrame
    text_bytes: int
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Self:
        docs = select_documents(docs)
        # Include the 8-byte id in the size to bound the number of empty texts per block.
        text_bytes = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(text_bytes / block_bytes), num_cores)
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
        # Hashing produces uneven buckets, so use at least two per core.
        num_buckets = min(
            max(math.ceil(num_blocks / BLOCKS_PER_TASK), 2 * num_cores), MAX_BUCKETS
        )
        return cls(
            save_bucketed(docs.withColumn("block", block_id), "block", num_buckets),
            text_bytes,
            num_blocks,
        )

    def map(self, func: Callable[[pa.Table], Columns], output_ddl: str) -> DataFrame:
        """Apply `func` to each block and return its output columns plus the `block` id."""
        schema = ddl_to_arrow_schema(output_ddl)

        def map_block(key, docs):
            return _to_block_table(func(_sort_documents(docs)), schema, key)

        return self.docs.groupBy("block").applyInArrow(
            map_block, f"{output_ddl}, block int"
        )

    def map_with(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        output_ddl: str,
    ) -> DataFrame:
        """Like `map`, but cogroup with `side_df` on `block` and also pass the matching rows to `func`."""
        schema = ddl_to_arrow_schema(output_ddl)

        def map_block(key, docs, side_rows):
            return _to_block_table(func(_sort_documents(docs), side_rows), schema, key)

        return (
            self.docs.groupBy("block")
            .cogroup(side_df.groupBy("block"))
            .applyInArrow(map_block, f"{output_ddl}, block int")
        )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def _to_block_table(
    columns: Columns, schema: pa.Schema, key: tuple[pa.Scalar, ...]
) -> pa.Table:
    table = pa.table(dict(columns), schema=schema)
    return table.append_column("block", pa.repeat(key[0], len(table)))
