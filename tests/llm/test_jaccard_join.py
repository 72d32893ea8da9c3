import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dunlin.llm.count_tree import CountTree, count_vectors
from dunlin.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    get_sorted_rows_with_id,
    split_words,
)


def build_shingle_sets(rows, shingle_words):
    sets = {}
    for doc_id, text in get_sorted_rows_with_id(rows):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
        sets.setdefault(
            doc_id,
            frozenset(tuple(words[start : start + shingle_words]) for start in starts),
        )
    return sets


def find_similar_pairs(sets, threshold_percent):
    pairs = combinations(sorted(sets.items()), 2)
    overlaps = (
        (left_id, right_id, len(a & b), len(a) + len(b))
        for (left_id, a), (right_id, b) in pairs
    )
    return {
        (left_id, right_id)
        for left_id, right_id, overlap, total in overlaps
        if overlap and 100 * overlap >= threshold_percent * (total - overlap)
    }


def compute_expected(rows, join):
    sets = build_shingle_sets(rows, join.shingle_words)
    components = {doc_id: {doc_id} for doc_id in sets}
    for left_id, right_id in find_similar_pairs(sets, join.percent):
        merged = components[left_id] | components[right_id]
        components.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in sets.items()
    )


def corpus():
    rng = random.Random(4)
    base = prose(rng, 120)
    boilerplate = prose(rng, 60)
    revisions = [prose(rng, 80)]
    for _ in range(12):
        revisions.append(apply_random_edits(rng, revisions[-1], 1))
    texts = [
        *revisions,
        *[base] * 20,
        *(apply_random_edits(rng, base, rng.randrange(1, 5)) for _ in range(60)),
    ]
    texts += [f"{boilerplate} {prose(rng, rng.randrange(2, 25))}" for _ in range(30)]
    texts += ["Two words", "two\nWORDS", "two words two", "École", "école"]
    # Boundary cases: 8 of 10 shared shingles meets the threshold exactly, while 7 of 9 falls below it.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in zip("ppqq", (14, 12, 13, 11))
    ]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(tile_sets=6, block_bytes=20_000),
        JaccardJoin(shingle_words=2, percent=55),
    ],
    ids=["whole cells", "crowded cells", "other settings"],
)
def test_components_match_brute_force(spark, join):
    actual = join.components(documents(spark, corpus()))
    assert collect_row_counts(
        actual, "doc_id", "n_shingles", "component_id"
    ) == compute_expected(corpus(), join)


def test_finds_all_edges_between_equivalence_classes(spark):
    classes, edges = JaccardJoin(tile_sets=16).links(documents(spark, corpus()))
    sets = build_shingle_sets(corpus(), 5)
    class_ids = {
        doc_id: min(d for d in sets if sets[d] == shingles) if shingles else doc_id
        for doc_id, shingles in sets.items()
    }
    assert collect_row_counts(classes, "doc_id", "class_id") == Counter(
        class_ids.items()
    )
    assert collect_row_counts(edges) == Counter(
        find_similar_pairs(
            {class_id: sets[class_id] for class_id in class_ids.values()}, 80
        )
    )


def test_deduplicate_keeps_one_complete_row_per_component(spark):
    docs = documents(spark, corpus())
    deduplicated = JaccardJoin().deduplicate(docs)
    roots = {root for _, _, root in compute_expected(corpus(), JaccardJoin())}
    first_texts = dict(get_sorted_rows_with_id(corpus())[::-1])
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated.fillna(""), "doc_id", "text") == Counter(
        (root, first_texts[root]) for root in roots
    )


def test_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_count_tree_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(0)
    clusters = rng.integers(2**63, size=(12, 60), dtype=np.uint64)
    sets = [
        rng.choice(clusters[i % 12], rng.integers(45, 61), replace=False)
        for i in range(400)
    ]
    points = count_vectors(
        np.concatenate(sets), np.array([len(hashes) for hashes in sets]), 64
    )
    tree = CountTree(points)
    for i, point in enumerate(points):
        within_bound = 100 * np.minimum(points, point).sum(axis=1) >= 80 * np.maximum(
            points, point
        ).sum(axis=1)
        actual = tree.search(point, 80)
        assert sorted(actual) == np.flatnonzero(within_bound).tolist()
        assert set(actual % 12) == {i % 12}
