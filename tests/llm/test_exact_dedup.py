import hashlib
import random
from collections import Counter, defaultdict

import pytest

from dunlin.llm.exact_dedup import drop_duplicates, find_duplicate_groups
from dunlin.llm.hash_index import HashIndex
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    prose,
    get_sorted_rows_with_id,
    split_words,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "digest")


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        get_sorted_rows_with_id(rows), key=lambda row: (-len(row[1]), row[0])
    ):
        groups["".join(split_words(text))].append((doc_id, text))
    return groups


def compute_expected(rows):
    return Counter(
        (
            doc_id,
            members[0][0],
            len(members),
            rank == 0,
            hashlib.sha256(key.encode()).digest(),
        )
        for key, members in group_duplicates(rows).items()
        for rank, (doc_id, _) in enumerate(members)
    )


def corpus():
    rng = random.Random(5)
    texts = [prose(rng, 10) for _ in range(150)]
    texts += [
        *[texts[0]] * 100,
        texts[1].replace(" ", "\r\n"),
        texts[2].replace(" ", ""),
        texts[3].upper(),
    ]
    texts += ["a b", "ab ", "a b"]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *make_edge_case_rows()]


@pytest.mark.parametrize("hash_bits", [64, 3], ids=["no collisions", "long chains"])
def test_duplicate_groups_match_brute_force(spark, hash_bits):
    index = HashIndex(spark, bucket_bytes=12_000, hash_bits=hash_bits)
    assert collect_row_counts(
        find_duplicate_groups(documents(spark, corpus()), index), *COLUMNS
    ) == compute_expected(corpus())
    chains = collect_row_counts(index.entries(), "hash", "link")
    assert set(chains.values()) == {1} and (max(link for _, link in chains) > 1) == (
        hash_bits == 3
    )


def test_duplicate_groups_match_with_broadcast_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    groups = find_duplicate_groups(
        documents(spark, corpus()), HashIndex(spark, bucket_bytes=50_000)
    )
    assert collect_row_counts(groups, *COLUMNS) == compute_expected(corpus())


def test_directory_doubles_across_incremental_batches(spark, tmp_path):
    def open_index() -> HashIndex:
        return HashIndex(spark, str(tmp_path / "index"), bucket_bytes=4700)

    rows = corpus()[:250]
    find_duplicate_groups(documents(spark, rows[:10]), open_index())
    assert open_index().directory().count() == 1

    second_batch = find_duplicate_groups(documents(spark, rows[10:]), open_index())
    assert collect_row_counts(second_batch, *COLUMNS) == Counter(
        row for row in compute_expected(rows) if row[0] not in dict(rows[:10])
    )
    slots = open_index().directory().collect()
    depth = max(slot.depth for slot in slots)
    assert depth > 1 and sorted(slot.slot for slot in slots) == list(range(2**depth))
    assert all(
        slot.bucket == (2**depth + slot.slot) >> (depth - slot.depth) for slot in slots
    )
    assert (
        max(
            size
            for _, size in open_index()
            .entries()
            .groupBy("bucket")
            .sum("key_bytes")
            .collect()
        )
        <= 4700
    )

    (duplicate,) = find_duplicate_groups(
        documents(spark, [(5000, rows[5][1])]), open_index()
    ).collect()
    assert (duplicate.keep_id, duplicate.group_size, duplicate.kept) == (
        rows[5][0],
        2,
        False,
    )
    assert (
        len(
            {
                slot.bucket
                for slot in set(open_index().directory().collect()) - set(slots)
            }
        )
        == 1
    )
    assert open_index().entries().count() == 150


def test_drop_duplicates_returns_complete_rows(spark):
    docs = documents(spark, corpus())
    deduplicated = drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        members[0] for members in group_duplicates(corpus()).values()
    )


def test_empty_input(spark):
    assert drop_duplicates(documents(spark, [])).collect() == []
