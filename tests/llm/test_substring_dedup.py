import random
from collections import Counter

import numpy as np
import pytest

from dunlin.llm.blocks import DocumentBlocks
from dunlin.llm.count_min import CountMinSketch
from dunlin.llm.substring_dedup import remove_repeated_windows
from dunlin.llm.words import Words
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    get_sorted_rows_with_id,
    split_words,
)


def compute_expected(rows, window):
    seen, result = set(), Counter()
    for doc_id, text in get_sorted_rows_with_id(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return result


def corpus():
    rng = random.Random(1)
    passage = prose(rng, 45)
    texts = [
        f"{prose(rng, rng.randrange(30))}\n{apply_random_edits(rng, passage, rng.randrange(2))}"
        for _ in range(60)
    ]
    texts += [
        passage.replace(" ", "\t \n"),
        passage.upper(),
        "la " * 70,
        prose(rng, 300, vocabulary=2),
    ]
    texts += [" ".join(passage.split()[:count]) for count in (19, 20)]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    ("window", "sketch"),
    [
        (20, None),
        (20, CountMinSketch(shards=5, width_bits=6)),
        (3, CountMinSketch(shards=3)),
    ],
    ids=["roomy sketch", "saturated sketch", "short window"],
)
def test_matches_brute_force(spark, window, sketch):
    deduped_df = remove_repeated_windows(
        documents(spark, corpus()), window, block_bytes=10_000, sketch=sketch
    )
    assert collect_row_counts(deduped_df) == compute_expected(corpus(), window)


def test_empty_input(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("width_bits", "least_exact"), [(8, 0), (20, 0.99)])
def test_count_min_sketch_never_underestimates(spark, width_bits, least_exact):
    def parse(docs):
        return (words := Words.of(docs["text"])).hashes(), words

    def emit_estimates(docs, words, estimates):
        return {"word": words.vocabulary.take(words.codes), "estimate": estimates}

    blocks = DocumentBlocks.of(documents(spark, corpus()), block_bytes=20_000)
    estimate_rows = (
        CountMinSketch(4, width_bits)
        .scan(blocks, parse, emit_estimates, "word string, estimate int")
        .collect()
    )
    exact_counts = Counter(
        word
        for _, text in get_sorted_rows_with_id(corpus())
        for word in split_words(text)
    )
    errors = np.array([row.estimate - exact_counts[row.word] for row in estimate_rows])
    assert len(errors) == exact_counts.total() and errors.min() >= 0
    assert (errors == 0).mean() >= least_exact
