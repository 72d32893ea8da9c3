import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dunlin.llm import relay
from dunlin.llm.count_min import CountMinSketch
from dunlin.llm.jaccard_join import JaccardJoin
from dunlin.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpus import collect_row_counts, documents, make_edge_case_rows, prose

SCHEMA = pa.schema({"sender": pa.int32(), "receiver": pa.int32()})


def run_all_to_all_exchange(
    num_senders: int, num_receivers: int
) -> tuple[dict[int, pa.Table], list[int], int]:
    """Simulate a shuffle that sends one row from each sender to each receiver.

    Return the final partitions, the number of batches per hop, and the maximum partition row count after any hop.
    """
    route = relay.ShuffleRoute.of(SCHEMA, "receiver", num_receivers)
    receiver_ids = np.arange(num_receivers)
    partitions = {
        sender: pa.table([np.full(num_receivers, sender), receiver_ids], schema=SCHEMA)
        for sender in range(num_senders)
    }
    batch_counts, max_partition_rows = [], 0
    for hop in range(len(route.widths)):
        received = defaultdict(list)
        for partition_id, rows in partitions.items():
            for batch in route.bundle(rows, partition_id, hop).to_pylist():
                received[batch["stop"]].append(batch)
        partitions = {
            partition_id: route.open(pa.Table.from_pylist(batches))
            for partition_id, batches in received.items()
        }
        batch_counts.append(sum(map(len, received.values())))
        max_partition_rows = max(max_partition_rows, *map(len, partitions.values()))
    return partitions, batch_counts, max_partition_rows


@pytest.mark.parametrize(
    ("senders", "receivers"), [(1, 1), (3, 50), (50, 3), (41, 17), (64, 65)]
)
def test_every_row_is_delivered_exactly_once(monkeypatch, senders, receivers):
    monkeypatch.setattr(relay, "FAN_OUT", 4)
    partitions, _, _ = run_all_to_all_exchange(senders, receivers)
    assert partitions.keys() == set(range(receivers))
    for partition_id, rows in partitions.items():
        assert sorted(zip(*rows.to_pydict().values())) == [
            (sender, partition_id) for sender in range(senders)
        ]


@pytest.mark.parametrize(("size", "hops"), [(16, 2), (64, 3), (256, 4)])
def test_batches_per_hop_scale_linearly_with_partition_count(monkeypatch, size, hops):
    monkeypatch.setattr(relay, "FAN_OUT", 4)
    _, batch_counts, max_partition_rows = run_all_to_all_exchange(size, size)
    assert batch_counts == [4 * size] * hops and max_partition_rows == size


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: remove_repeated_windows(
            docs, 3, 1000, CountMinSketch(11, width_bits=12)
        ),
        lambda docs: JaccardJoin(block_bytes=1000).components(docs),
    ],
    ids=["repeated windows", "near copies"],
)
def test_multi_hop_shuffle_matches_direct_shuffle(spark, monkeypatch, operator):
    rng = random.Random(22)
    texts = [prose(rng, rng.randrange(1, 20)) for _ in range(150)]
    docs = documents(
        spark,
        [*enumerate(rng.choices(texts, k=300)), *make_edge_case_rows(long_words=500)],
    )
    expected = collect_row_counts(operator(docs))
    monkeypatch.setattr(relay, "FAN_OUT", 3)
    assert collect_row_counts(operator(docs)) == expected and expected.total() > 300
