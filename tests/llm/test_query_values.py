"""Check queries that have no reference SQL against plain Python, column by column, on the sample corpus."""

import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dunlin.llm import queries
from dunlin.llm.license_templates import ALL_RIGHTS_RESERVED
from tests.llm import test_neighbours, test_suffix_dedup
from tests.llm.corpus import collect_row_counts, split_words
from tests.llm.test_licenses import closest


@pytest.fixture(scope="module")
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(source_dir) -> list[dict]:
    return pq.read_table(f"{source_dir}/documents.parquet").to_pylist()


def test_nearest_neighbours(spark, source_dir):
    table = pq.read_table(f"{source_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    ranking = test_neighbours.compute_expected(
        vectors,
        [vec_id for vec_id in sorted(vectors) if vec_id % 100 == 0],
        k=len(vectors),
    )
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in ranking}
    expected = [
        (query_id, rank, vec_id) for query_id, rank, vec_id, _ in ranking if rank <= 10
    ]

    actual = sorted(queries.nearest_neighbours(spark, source_dir).collect())
    assert expected and [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert [row.score for row in actual] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in actual], rel=1e-12
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_document_licenses(spark, source_dir, docs):
    expected = {}
    for doc in docs:
        # Each notice in the sample corpus is on its own line.
        notices = [
            match
            for match in map(closest, set(doc["text"].split("\n")))
            if match[1] >= 0.8
        ]
        ranked = sorted(
            notices,
            key=lambda match: (match[0] == ALL_RIGHTS_RESERVED, -match[1], match[0]),
        )
        expected[doc["doc_id"]] = (
            *[*ranked, (None, None)][0],
            sorted({name for name, _ in notices}),
            len(notices),
        )
    assert {
        row[0]: row[1:]
        for row in queries.document_licenses(spark, source_dir).collect()
    } == expected
    assert len({license for license, *_ in expected.values()}) > 2


def test_repeated_bytes(spark, source_dir, docs):
    cleaned = test_suffix_dedup.brute_force(
        [(doc["doc_id"], doc["text"]) for doc in docs], 400
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in cleaned
    ]
    assert collect_row_counts(queries.repeated_bytes(spark, source_dir)) == Counter(
        expected
    )
    assert any(0 < removed < size for _, size, removed, *_ in expected)


def test_source_mix(spark, source_dir, docs):
    doc_sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((3, 1, 2)),
        )
    )
    targets = dict.fromkeys(source_sizes, 0)
    remaining_budget = Fraction(3, 2) * source_sizes.total()
    while remaining_budget:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * source_sizes[source]
        }
        for source, weight in uncapped_weights.items():
            targets[source] = min(
                targets[source]
                + remaining_budget * weight / sum(uncapped_weights.values()),
                2 * source_sizes[source],
            )
        remaining_budget = Fraction(3, 2) * source_sizes.total() - sum(targets.values())

    actual = {
        row.doc_id: row for row in queries.source_mix(spark, source_dir).collect()
    }
    sampled_words = Counter()
    assert actual.keys() == doc_sizes.keys()
    for source, row in ((doc["source"], actual[doc["doc_id"]]) for doc in docs):
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[source],
        ) and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(float(targets[source]))
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 16 for source, target in targets.items()
    )


def test_packing_plan(spark, source_dir, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = set()
    for doc in docs:
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.add(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )

    actual = queries.packing_plan(spark, source_dir).orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in actual
    ) == sorted(expected)
    for row in actual:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2
    )
