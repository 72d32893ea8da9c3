import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from dunlin.llm.collocations import PhraseMiner, _score
from dunlin.operators.sizing import KEY_FILTER_WORDS
from tests.llm.corpus import documents, make_edge_case_rows

SCHEMA = "doc_id long, text string, lang string"


def phrase_counts(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        lowercase_text = (text or "").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lowercase_text):
            words = re.findall(r"[^ \t]+", clause)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[start:] for start in range(size)))
                )
    return counts


def compute_expected(rows: list[tuple], miner: PhraseMiner) -> list[tuple]:
    result = []
    for lang, freq in phrase_counts(rows, miner.max_words).items():
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= miner.min_count
        }
        subphrase_pairs = (
            (words[i:j], words)
            for words in candidates
            for j in range(len(words) + 1)
            for i in range(j)
        )
        scored = []
        for words in candidates - {
            subphrase
            for subphrase, phrase in subphrase_pairs
            if subphrase != phrase and freq[phrase] >= freq[subphrase]
        }:
            score, k = min(
                (
                    1000
                    * freq[words]
                    * total_words
                    // (freq[words[:k]] * freq[words[k:]]),
                    k,
                )
                for k in range(1, len(words))
            )
            scored.append(
                (
                    " ".join(words),
                    freq[words],
                    freq[words[:k]],
                    freq[words[k:]],
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: miner.top], start=1)
        ]
    return sorted(result)


def mine(spark, rows: list[tuple], miner: PhraseMiner) -> tuple[list[tuple], list[int]]:
    result = miner.mine(documents(spark, rows, SCHEMA))
    return sorted(map(tuple, result.phrases.collect())), result.expanded


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Generate a corpus with Zipf-distributed word frequencies and collocations that mix rare and common words."""
    rng = random.Random(8)
    vocabulary = [f"W{i}" if i % 3 else f"é{i}" for i in range(150)]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    collocations = [
        " ".join(
            f"r{i}x{k}" if rng.random() < 0.7 else rng.choice(vocabulary[:2])
            for k in range(2 + i % 6)
        )
        for i in range(60)
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n"]

    def generate_text() -> str:
        parts = rng.choices(vocabulary, weights, k=60) + rng.sample(collocations, 5)
        return "".join(part + rng.choice(separators) for part in rng.sample(parts, 65))

    rows = [
        (doc_id, generate_text(), rng.choice(["aa", "aa", "bb", None, "und"]))
        for doc_id in range(400)
    ]
    return [
        *rows,
        *rows[:30],
        (1, "la " * 40, "cc"),
        (2, "alone", "dd"),
        *((*row, "bb") for row in make_edge_case_rows(5000)),
    ]


def test_pruning_preserves_top_phrases(spark, corpus):
    miner = PhraseMiner(min_count=5, top=25, wave_shares=(0.03, 0.3))
    phrases, expanded_counts = mine(spark, corpus, miner)
    assert phrases == compute_expected(corpus, miner)
    num_frequent_words = sum(
        count >= 5
        for counts in phrase_counts(corpus, 1).values()
        for count in counts.values()
    )
    assert sum(expanded_counts) < 0.8 * num_frequent_words


def test_phrases_match_reference_without_broadcast_or_effective_key_filter(
    spark, corpus, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, KEY_FILTER_WORDS: 16})
    miner = PhraseMiner(min_count=4, max_words=4, top=5000, wave_shares=(0.3,))
    assert mine(spark, corpus, miner)[0] == compute_expected(corpus, miner)


def test_phrases_match_reference_with_small_batches_and_multistage_shuffle(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr("dunlin.llm.phrase_counts.SHEET_BYTES", 2000)
    monkeypatch.setattr("dunlin.llm.phrase_counts.SHARD_KEYS", 10_000)
    monkeypatch.setattr("dunlin.llm.relay.FAN_OUT", 4)
    miner = PhraseMiner(min_count=6, top=1000, wave_shares=())
    assert mine(spark, corpus, miner)[0] == compute_expected(corpus, miner)


def test_expands_branch_whose_upper_bound_equals_pruning_threshold(spark):
    # Both bigrams score 1000 * 75 / 20. The one from the later round ranks first on count, even though the pruning
    # threshold was set in the earlier round.
    rows = [
        (1, "rare pair. " * 5 + "pair. " * 15 + "other. " * 10, "aa"),
        (2, "usual words. " * 20, "aa"),
    ]
    miner = PhraseMiner(min_count=5, max_words=2, top=1, wave_shares=(0.05,))
    assert mine(spark, rows, miner) == (
        [("aa", 1, "usual words", 20, 20, 20, 75, 3750)],
        [1, 4],
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**11 + 3
    total_words = 2 * 10**13 + 1
    left_count = 3 * 10**11 + 7
    right_count = 10**12 - 1
    counts_df = spark.createDataFrame(
        [(phrase_count, total_words, left_count, right_count)],
        "a long, n long, l long, r long",
    )
    assert counts_df.select(_score("l", "r")).first()[
        0
    ] == 1000 * phrase_count * total_words // (left_count * right_count)


def test_empty_input_returns_no_phrases(spark):
    assert mine(spark, [], PhraseMiner()) == ([], [])
