import math

import numpy as np
import pytest

from dunlin.llm.neighbours import (
    EXHAUSTIVE,
    BinaryCoder,
    SearchMetrics,
    SubstringTables,
    VectorIndex,
    recall,
)
from tests.llm.corpus import documents

SCHEMA = "vec_id long, embedding array<float>"


def compute_expected(
    vectors: dict[int, list[float]], query_ids, k: int = 10
) -> list[tuple[int, int, int, float]]:
    result = []
    for query_id in query_ids:
        candidate_ids = (
            vec_id
            for vec_id in vectors.keys() - {query_id}
            if len(vectors[vec_id]) == len(vectors[query_id])
        )
        ranked = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )
        result += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


def assert_same_neighbours(actual, expected):
    actual = sorted(actual.collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


@pytest.mark.parametrize("count", [1, 40, 3000])
def test_probe_finds_all_codes_within_hamming_radius(count):
    codes = np.random.default_rng(count).integers(2**64, size=count, dtype=np.uint64)
    query, seen = codes[0] ^ np.uint64(0b101), []
    for radius, rows in enumerate(SubstringTables(codes).probe(int(query))):
        seen += rows.tolist()
        assert set(np.flatnonzero(np.bitwise_count(codes ^ query) <= radius)) <= set(
            seen
        )
    assert sorted(seen) == list(range(count))


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(500, 64)) * np.linspace(0.1, 3, 64)
    coder = BinaryCoder.fit(sample)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    assert np.allclose(coder.projection.T @ coder.projection, np.eye(64))
    centred = sample - coder.centre
    assert (
        np.abs(centred @ coder.projection).sum()
        > np.abs(centred @ random_rotation).sum()
    )


@pytest.mark.parametrize(
    ("length", "spread"),
    [(64, 10.0), (96, 0.3), (6, 1.0)],
    ids=["even", "clustered", "short"],
)
def test_recall_against_brute_force(spark, length, spread):
    rng = np.random.default_rng(length)
    centres = rng.normal(size=(30, length))[np.arange(1500) % 30]
    points = (centres + spread * rng.normal(size=(1500, length))).astype("f4")
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = documents(spark, list(vectors.items()), SCHEMA)
    index = VectorIndex.build(df, sample_rows=500, shard_rows=600)
    queries = df.filter("vec_id % 50 = 0")
    exact = index.search(queries, margin=EXHAUSTIVE, block_rows=16)
    assert_same_neighbours(exact, compute_expected(vectors, range(0, 1500, 50)))
    assert recall(index.search(queries), exact) >= 0.9


def test_ignores_invalid_vectors(spark):
    vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [1.0, 0.0]}
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = documents(
        spark,
        [
            *vectors.items(),
            *vectors.items(),
            *enumerate(edge_cases, 10),
            (None, [1.0, 1.0]),
        ],
        SCHEMA,
    )
    assert_same_neighbours(
        VectorIndex.build(df).search(df), compute_expected(vectors, vectors)
    )


def test_search_matches_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(3)
    vectors = dict(
        enumerate(
            rng.normal(size=dim).astype("f4").tolist()
            for dim in [8] * 90 + [3] * 70 + [5, 5, 1]
        )
    )
    df = documents(spark, list(vectors.items()), SCHEMA)
    index = VectorIndex.build(df, shard_rows=60)
    assert set(index.coders) == {3, 8}
    assert_same_neighbours(
        exact := index.search(df, margin=EXHAUSTIVE), compute_expected(vectors, vectors)
    )
    assert recall(index.search(df), exact) >= 0.9


def test_probing_skips_most_of_clustered_index(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 64))[np.arange(4000) % 200] + 0.2 * rng.normal(
        size=(4000, 64)
    )
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "vec_id long, embedding array<double>"
    )
    index = VectorIndex.build(df)
    queries = df.filter("vec_id % 101 = 0")
    metrics = SearchMetrics(spark)
    assert (
        recall(
            index.search(queries, effort=metrics),
            index.search(queries, margin=EXHAUSTIVE),
        )
        >= 0.9
    )
    probed_fraction, reranked_fraction = metrics.shares()
    assert 0 < reranked_fraction < 0.02 and probed_fraction < 0.25


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0, 2.0])]], ids=["no rows", "only the query"]
)
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = documents(spark, rows, SCHEMA)
    assert VectorIndex.build(vectors).search(vectors).collect() == []


def test_pruning_in_later_rounds_preserves_neighbours_and_ties(spark):
    points = np.random.default_rng(5).normal(size=(3000, 32))
    points[2000:] = points[0]
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "vec_id long, embedding array<double>"
    )
    index = VectorIndex.build(df, shard_rows=40)
    queries = df.filter("vec_id % 100 = 0")
    exact = {
        (query_id, int(vec_id))
        for query_id in range(0, 3000, 100)
        for ranked_ids in [
            np.argsort(np.linalg.norm(points - points[query_id], axis=1), kind="stable")
        ]
        for vec_id in ranked_ids[ranked_ids != query_id][:10]
    }
    assert {
        (row.query_id, row.vec_id)
        for row in index.search(queries, margin=EXHAUSTIVE).collect()
    } == exact
    assert len(
        {(row.query_id, row.vec_id) for row in index.search(queries).collect()} & exact
    ) >= 0.95 * len(exact)
