"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A sketch small enough to broadcast saturates after a few gigabytes of text and then reports every key as repeated. This
sketch is sharded instead, with all counters for a key in the same shard.

1. Each block builds a local sketch of its keys. It is mostly empty, so it is stored in sparse form: 32-bit addresses,
   which determine the counter in each row, and the count to add at each. A key that occurs a million times in a block
   takes a single entry.
2. The task that owns a shard merges the local sketches by summing them into its counters. It responds to each block
   with the minimum counter for each of that block's addresses, in request order.
3. A second pass over the blocks reads the responses.

Sketches and responses are routed through relays (`relay`) to avoid shuffling one row per (block, shard) pair.

Collisions can only increase counters, so counts up to `MAX_COUNT` are never underestimated.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.llm.arrays import GOLDEN_RATIO_64, pack_binary, runs, unpack_binary
from dunlin.llm.blocks import DocumentBlocks, Columns
from dunlin.llm.relay import MESSAGE_SCHEMA, ShardLookup

MAX_COUNT = 2**16 - 1
COUNTERS_PER_KEY = 4

Parsed = TypeVar("Parsed")


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: `shards` shards, each with `depth` rows of `2 ** width_bits` counters."""

    shards: int
    width_bits: int = 23
    depth: int = 3

    @classmethod
    def sized_for(cls, num_keys: float) -> Self:
        """Create a sketch sized to overestimate about 1% of `num_keys` distinct keys."""
        return cls(max(1, math.ceil(num_keys * COUNTERS_PER_KEY / 2**cls.width_bits)))

    def scan(
        self,
        blocks: DocumentBlocks,
        parse_block: Callable[[pa.Table], tuple[np.ndarray, Parsed]],
        process_block: Callable[[pa.Table, Parsed, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Count keys across all blocks, then process each block with the corpus-wide estimates for its keys.

        Args:
            blocks: The corpus.
            parse_block: Returns a block's 64-bit keys and any parsed data that `process_block` needs.
            process_block: Builds the output from a block, its parsed data and the estimated counts.
            schema: Output schema of `process_block`, as a DDL string.
        """
        lookup = ShardLookup.between(
            blocks, self.shards, "addresses binary, counts binary", "counts binary"
        )
        sketches = blocks.map(
            lambda docs: lookup.ask(docs, self._sketch(parse_block(docs)[0])),
            MESSAGE_SCHEMA,
        )
        responses = lookup.answered(sketches, self._merge)

        def apply_estimates(docs: pa.Table, block_responses: pa.Table) -> Columns:
            keys, parsed = parse_block(docs)
            estimates, _ = unpack_binary(
                lookup.read(block_responses)["counts"], np.uint16
            )
            _, inverse_indices = np.unique(self._addresses(keys), return_inverse=True)
            return process_block(docs, parsed, estimates[inverse_indices])

        return blocks.map_with(responses, apply_estimates, schema)

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to addresses, with the shard ID in the high 32 bits and the shard-local address in the low 32."""
        return keys % np.uint64(self.shards << 32)

    def _sketch(self, keys: np.ndarray) -> Columns:
        addresses, counts = np.unique(self._addresses(keys), return_counts=True)
        shards = (addresses >> np.uint64(32)).astype(np.int32)
        starts, sizes = runs(shards)
        return {
            "shard": shards[starts],
            "addresses": pack_binary(addresses.astype(np.uint32), sizes),
            "counts": pack_binary(
                np.minimum(counts, MAX_COUNT).astype(np.uint16), sizes
            ),
        }

    def _merge(self, sketches: pa.Table) -> pa.Table:
        addresses, sizes = unpack_binary(sketches["addresses"], np.uint32)
        # Floats represent counts exactly well beyond MAX_COUNT and, unlike integers, never wrap on overflow.
        counts = unpack_binary(sketches["counts"], np.uint16)[0].astype(np.float32)
        min_counts = np.full(len(addresses), MAX_COUNT, np.float32)
        hashes = addresses.astype(np.uint64)
        for _ in range(self.depth):
            hashes ^= hashes >> np.uint64(31)
            hashes *= GOLDEN_RATIO_64
            buckets = (hashes >> np.uint64(64 - self.width_bits)).view(np.int64)
            counters = np.zeros(2**self.width_bits, np.float32)
            np.add.at(counters, buckets, counts)
            np.minimum(min_counts, counters[buckets], out=min_counts)
        return sketches.select(["block", "shard"]).append_column(
            "counts", pack_binary(min_counts.astype(np.uint16), sizes)
        )
