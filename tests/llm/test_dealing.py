import random

import pytest
from pyspark.sql import functions as F

from dunlin.llm import dealing
from dunlin.llm.count_min import CountMinSketch
from dunlin.llm.exact_dedup import find_duplicate_groups
from dunlin.llm.hash_index import HashIndex
from dunlin.llm.packing import pack_pieces
from dunlin.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpus import collect_row_counts, documents, prose

OPERATORS = {
    "buckets": lambda docs: find_duplicate_groups(
        docs, HashIndex(docs.sparkSession, bucket_bytes=3000)
    ),
    "blocks and sketch shards": lambda docs: remove_repeated_windows(
        docs, 3, 2000, CountMinSketch(7, width_bits=12)
    ),
    "packing shards": lambda docs: pack_pieces(
        docs.selectExpr("doc_id", "0 AS piece", "length(text) AS length"),
        300,
        256,
        shard_docs=40,
    ),
}


def test_multiples_of_a_power_of_two_are_partitioned_evenly(spark, monkeypatch):
    monkeypatch.setattr(dealing, "MAX_TASKS", 7)
    partitioned_df = dealing.deal(
        spark.range(70).selectExpr("int(8 * id) AS number"), "number", 560
    )
    assert collect_row_counts(partitioned_df.select(F.spark_partition_id())) == {
        (partition_id,): 10 for partition_id in range(7)
    }


@pytest.mark.parametrize("groups", OPERATORS)
def test_results_are_unchanged_when_groups_share_tasks(spark, monkeypatch, groups):
    rng = random.Random(12)
    texts = [prose(rng, rng.randrange(1, 20)) for _ in range(150)]
    docs = documents(spark, list(enumerate(rng.choices(texts, k=300))))
    baseline = collect_row_counts(OPERATORS[groups](docs))
    monkeypatch.setattr(dealing, "MAX_TASKS", 3)
    assert (
        collect_row_counts(OPERATORS[groups](docs)) == baseline
        and baseline.total() == 300
    )
