import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from dunlin.llm.decontamination import Winnowing, _words
from dunlin.operators.sizing import KEY_FILTER_WORDS
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    get_sorted_rows_with_id,
)
from tests.support import explain_plan

ITEM_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[str]:
    lowercase_text = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)


def compute_expected(rows: list[tuple], items: list[tuple], window: int) -> Counter:
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := split(text):
            for start in range(max(len(words) - window, 0) + 1):
                item_ids_by_window[tuple(words[start : start + window])].add(item_id)
    results = Counter()
    for doc_id, text in set(get_sorted_rows_with_id(rows)):
        words, matched_positions, matched_ids = split(text), set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        starts = sorted(p for p in matched_positions if p - 1 not in matched_positions)
        ends = sorted(
            p + 1 for p in matched_positions if p + 1 not in matched_positions
        )
        results[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(zip(starts, ends)),
            tuple(sorted(map(str, matched_ids))),
        ] += 1
    return results


def overlaps(spark, rows, items, winnowing=Winnowing()) -> Counter:
    overlap_rows = winnowing.overlaps(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    ).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids))
        for row in overlap_rows
    )


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(3)
    preamble = prose(rng, 12)
    texts = [prose(rng, 40) for _ in range(8)] + [
        f"{preamble} {prose(rng, 15)}" for _ in range(4)
    ]
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (None, prose(rng, 30)),
        (20, None),
        (21, "?!"),
        (22, "One"),
    ]
    items += [(23, "ÉÑ 😀"), (24, prose(rng, 9)), (25, "la " * 30)]
    rows = [(doc_id, f"{prose(rng, 5)} {preamble}") for doc_id in range(500, 560)]
    for doc_id in range(300):
        words = (rng.choice(items)[1] or "").split()
        start = rng.randrange(len(words) // 2 + 1)
        passage = rng.choice([" ", ", ", "\n_"]).join(
            words[start : start + rng.randint(7, 14)]
        )
        rows.append(
            (
                doc_id,
                f"{prose(rng, rng.randrange(4))} {passage.upper()}.{prose(rng, rng.randrange(4))}",
            )
        )
    return [
        *rows,
        (400, f"{texts[0]} x {texts[1]} {texts[0]}"),
        (401, items[-2][1]),
        *make_edge_case_rows(),
    ], items


def test_overlaps_match_reference(spark, planted):
    assert overlaps(spark, *planted) == compute_expected(*planted, window=10)


def test_overlaps_match_reference_without_broadcast_or_effective_key_filter(
    spark, planted, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, KEY_FILTER_WORDS: 1})
    assert overlaps(spark, *planted) == compute_expected(*planted, window=10)


@pytest.mark.parametrize(("window", "gram"), [(7, 1), (7, 3), (7, 7)])
def test_finds_all_windows_with_many_duplicate_hashes(spark, window, gram):
    rng = random.Random(gram)
    rows, items = (
        [(i, prose(rng, 25, vocabulary=3)) for i in range(count)] for count in (200, 5)
    )
    assert overlaps(spark, rows, items, Winnowing(window, gram)) == compute_expected(
        rows, items, window
    )


def test_winnowing_keeps_about_a_third_of_ngrams_without_python_udfs_or_shuffle(spark):
    words_df = documents(spark, [(1, prose(random.Random(1), 6000))]).select(_words())
    fingerprints = Winnowing(window=10, gram=6)._fingerprints(words_df, [10])
    assert fingerprints.count() == pytest.approx(2000, rel=0.05)
    assert not re.search("Python|Arrow|Exchange", explain_plan(fingerprints))


def test_empty_tables(spark):
    assert overlaps(spark, [], [(1, "some words")]) == Counter()
    assert overlaps(spark, [(1, "some words")], []) == Counter([(1, 2, 0, (), ())])


def test_decontaminate_drops_documents_above_overlap_threshold(spark):
    rng = random.Random(2)
    benchmark_text = prose(rng, 10)
    docs = documents(
        spark,
        [
            (1, benchmark_text),
            (2, f"{benchmark_text} {prose(rng, 90)}"),
            (3, prose(rng, 50)),
            (4, None),
        ],
    )
    clean_df = Winnowing().decontaminate(
        docs, documents(spark, [(1, benchmark_text)], ITEM_SCHEMA), tolerated_percent=10
    )
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3, 4]
