"""All-to-all exchange between corpus blocks and table shards that avoids shuffling one row per pair.

Blocks and shards have bounded sizes, so their counts grow linearly with the corpus and the number of pairs grows
quadratically. Rows are therefore batched into messages and routed through a butterfly network. Each hop replaces one
digit of a message's address (the node id in `stop`), most significant first, with that digit of its destination. Each
node deserializes its incoming messages and rebatches their rows.

No node holds much more data than a block or a shard, or sends more than `FAN_OUT` messages. The row count of a shuffle
thus grows linearly with the corpus, and the hop count logarithmically: three hops reach a billion destinations.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.llm.arrays import ddl_to_arrow_schema, runs
from dunlin.llm.blocks import DocumentBlocks, Columns
from dunlin.llm.dealing import deal
from dunlin.llm.documents import save

# Sized so that each message from a block carries a few kilobytes.
FAN_OUT = 1024

MESSAGE_SCHEMA = "stop int, parcel binary"


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle that routes rows of one schema to the receiver whose id is in the column named by `to`.

    Attributes:
        widths: For each hop, the number of nodes that share the rows for an equally sized range of receivers.
    """

    schema: pa.Schema
    to: str
    receivers: int
    widths: tuple[int, ...]

    @classmethod
    def of(cls, schema: pa.Schema, receiver_col: str, num_receivers: int) -> Self:
        num_hops = next(
            num_hops for num_hops in count(1) if FAN_OUT**num_hops >= num_receivers
        )
        base = next(
            base
            for base in count(math.floor(num_receivers ** (1 / num_hops)))
            if base**num_hops >= num_receivers
        )
        return cls(
            schema,
            receiver_col,
            num_receivers,
            tuple(base**digit for digit in reversed(range(num_hops))),
        )

    def bundle(self, rows: pa.Table, sender: int, hop: int = 0) -> pa.Table:
        """Serialize rows into `MESSAGE_SCHEMA` messages, one per next-hop node."""
        width = self.widths[hop]
        node_ids = rows[self.to].to_numpy() // width * width + sender % width
        order = np.argsort(node_ids, kind="stable")
        starts, sizes = runs(node_ids[order])
        columns = (
            rows[field.name].take(order).combine_chunks().cast(field.type)
            for field in self.schema
        )
        batch = pa.record_batch(list(columns), schema=self.schema)
        payloads = [
            batch.slice(start, size).serialize().to_pybytes()
            for start, size in zip(starts, sizes)
        ]
        return pa.table(
            {
                "stop": pa.array(node_ids[order][starts], pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def open(self, messages: pa.Table) -> pa.Table:
        batches = [
            pa.ipc.read_record_batch(payload.as_buffer(), self.schema)
            for payload in messages["parcel"]
        ]
        return pa.Table.from_batches(batches, self.schema).combine_chunks()

    def deliver(self, messages_df: DataFrame) -> DataFrame:
        """Forward first-hop messages until each message's `stop` is the final receiver of all its rows."""
        for hop in range(1, len(self.widths)):
            messages_df = self.at_stops(
                messages_df,
                lambda rows, node_id, hop=hop: self.bundle(rows, node_id, hop),
                MESSAGE_SCHEMA,
            )
        return messages_df

    def at_stops(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, int], pa.Table],
        output_schema: str,
    ) -> DataFrame:
        """Group messages by node and call `func` with each node's deserialized rows and id."""

        def process_node(key, messages):
            return func(self.open(messages), key[0].as_py())

        grouped_messages = deal(
            messages_df.select("stop", "parcel"), "stop", self.receivers
        ).groupBy("stop")
        return grouped_messages.applyInArrow(process_node, output_schema)


@dataclass(frozen=True)
class ShardLookup:
    """A request/response lookup from blocks to shards. Requests and responses both have `block` and `shard` columns."""

    outward: ShuffleRoute
    homeward: ShuffleRoute

    @classmethod
    def between(
        cls, blocks: DocumentBlocks, shards: int, request_ddl: str, response_ddl: str
    ) -> Self:
        """Create a lookup. `request_ddl` and `response_ddl` declare the columns in addition to `block` and `shard`."""
        request_schema, response_schema = (
            ddl_to_arrow_schema(f"block int, shard int, {columns}")
            for columns in (request_ddl, response_ddl)
        )
        return cls(
            ShuffleRoute.of(request_schema, "shard", shards),
            ShuffleRoute.of(response_schema, "block", blocks.count),
        )

    def ask(self, docs: pa.Table, requests: Columns) -> Columns:
        """Serialize a block's requests into `MESSAGE_SCHEMA` messages. Runs inside the block's task."""
        block = docs["block"][0]
        rows = pa.table(dict(requests), schema=self.outward.schema.remove(0))
        messages = self.outward.bundle(
            rows.append_column("block", pa.repeat(block, len(rows))), block.as_py()
        )
        return dict(zip(messages.column_names, messages.columns))

    def answered(
        self, requests_df: DataFrame, handler: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Call `handler` once per shard with all of its requests.

        Returns the response messages, persisted to shared storage, as a side input for `DocumentBlocks.map_with`.
        """
        delivered_df = self.outward.deliver(requests_df)
        responses_df = self.outward.at_stops(
            delivered_df,
            lambda rows, shard: self.homeward.bundle(handler(rows), shard),
            MESSAGE_SCHEMA,
        )
        return save(
            self.homeward.deliver(responses_df).withColumnRenamed("stop", "block")
        )

    def read(self, messages: pa.Table) -> pa.Table:
        """Deserialize a block's responses and sort them by shard. Runs inside the block's task."""
        return self.homeward.open(messages).sort_by("shard")
