import random
from collections import Counter
from fractions import Fraction

import pytest

from dunlin.llm.mixing import apply_mix, mix_sources, allocate_sainte_lague
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    prose,
    get_sorted_rows_with_id,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def test_sainte_lague_matches_sequential_allocation(spark):
    rng = random.Random(8)
    parties = []
    expected = Counter()
    for election in range(60):
        votes = [
            rng.choice([0, 3, 9, rng.randrange(10 ** rng.randrange(1, 7))])
            for _ in range(rng.randrange(9))
        ] + [3]
        seats, quotas = rng.choice([0, 1, rng.randrange(400)]), [0] * len(votes)
        for _ in range(seats):
            quotients = [
                Fraction(vote_count, 2 * quota + 1)
                for vote_count, quota in zip(votes, quotas)
            ]
            quotas[quotients.index(max(quotients))] += 1
        parties += [
            (election, name, vote_count, seats) for name, vote_count in enumerate(votes)
        ]
        expected.update((election, name, quota) for name, quota in enumerate(quotas))
    df = spark.createDataFrame(
        parties, "election int, name int, votes long, seats long"
    )
    assert (
        collect_row_counts(
            allocate_sainte_lague(df, "votes", "name", ["election"]),
            "election",
            "name",
            "quota",
        )
        == expected
    )


def corpus():
    """Generate rows for four sources of 500, 9,000, 3,500 and 7,000 words, in code-point order of source name."""
    rng = random.Random(9)
    sources = [
        source
        for source, count in (("Z", 10), ("a", 180), ("é", 70), (None, 140))
        for _ in range(count)
    ]
    return [
        (doc_id, prose(rng, 20 + 60 * (doc_id % 2)), source)
        for doc_id, source in enumerate(sources)
    ]


def summarize_by_source(mix):
    sampled_words, targets = Counter(), {}
    sources = [source for _, _, source in corpus()]
    for row in mix:
        sampled_words[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = row.target
    return sampled_words, targets


def test_redistributes_excess_from_capped_sources(spark):
    options = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2, "shard_docs": 50}
    mix = mix_sources(documents(spark, corpus(), SCHEMA), **options).collect()
    sampled_words, targets = summarize_by_source(mix)
    # With a 30,000-word budget, every source except "a" is capped at twice its size, so "a" gets the remainder.
    assert targets == pytest.approx({"Z": 1000, "a": 8000, "é": 7000, None: 14_000})
    assert dict(sampled_words) == pytest.approx(targets, abs=32)
    assert all(0 <= row.taken <= 2 * row.size for row in mix)
    assert sum(row.taken % row.size > 0 for row in mix) <= 1 + 4 + 2 + 3
    assert sorted(
        mix_sources(documents(spark, corpus()[::-1], SCHEMA), **options).collect()
    ) == sorted(mix)


def test_named_weights_set_totals_and_seed_changes_sample(spark):
    docs = documents(spark, corpus(), SCHEMA)
    weights = {"a": 1, None: 3}
    first, second = (
        mix_sources(docs, weights, budget=0.4, seed=seed).collect() for seed in (1, 2)
    )
    assert (
        summarize_by_source(first)[0]
        == summarize_by_source(second)[0]
        == Counter({"a": 2000, None: 6000})
    )
    assert sorted(first) != sorted(second)


def test_apply_mix_handles_edge_case_rows(spark):
    rows = [
        (*row, len(row[1] or ""))
        for row in (*corpus(), *((*row, "odd") for row in make_edge_case_rows()))
    ]
    docs = documents(spark, rows, f"{SCHEMA}, n_chars long")
    mix = mix_sources(docs, (3, 1, 2), budget=1.5, max_repeats=2)
    allocations = mix.collect()
    mixed = apply_mix(docs, mix)
    sizes = [
        (doc_id, len(split_words(text)))
        for doc_id, text, *_ in get_sorted_rows_with_id(rows)
    ]
    assert sorted((row.doc_id, row.size) for row in allocations) == sorted(sizes)
    assert mixed.columns == docs.columns
    remaining_words = Counter()
    for row in allocations:
        remaining_words[row.doc_id] += row.taken
    for row in mixed.collect():
        remaining_words[row.doc_id] -= len(split_words(row.text))
        assert row.n_chars == len(row.text)
        assert any(
            text.startswith(row.text)
            for doc_id, text, *_ in rows
            if doc_id == row.doc_id
        )
    assert not any(remaining_words.values())


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input(spark, rows):
    mix = mix_sources(documents(spark, rows, SCHEMA), [1])
    assert collect_row_counts(mix, "doc_id", "target", "taken") == Counter(
        (doc_id, 0.0, 0) for doc_id, *_ in rows
    )
