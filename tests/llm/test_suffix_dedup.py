import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dunlin.llm import bwt
from dunlin.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    get_sorted_rows_with_id,
)


@settings(max_examples=60, deadline=None, database=None)
@given(
    strings=st.lists(st.lists(st.integers(1, 3), max_size=12), max_size=8),
    buffer_rows=st.integers(1, 40),
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, buffer_rows):
    symbols = [symbol for string in strings for symbol in (*string, bwt.END)]
    suffixes = sorted(
        (symbols[start : symbols.index(bwt.END, start)], start)
        for start in range(len(symbols))
    )
    expected = [
        (symbols[start - 1], len(commonprefix([suffix, prev_suffix])), start)
        for (suffix, start), (prev_suffix, _) in zip(suffixes, [([], 0), *suffixes])
    ]
    parent = tmp_path_factory.mktemp("passes")
    with bwt.work_folder(f"file:{parent}") as work_dir:
        assert (
            bwt.sort_suffixes(
                np.array(symbols, np.int64), work_dir, buffer_rows
            ).tolist()
            == expected
        )
    assert not list(parent.iterdir())


@pytest.mark.parametrize(
    ("location", "uri"),
    [
        ("s3a://bucket/run 1/bwt", "s3://bucket/run%201/bwt"),
        ("hdfs://namenode:8020/checkpoints", "hdfs://namenode:8020/checkpoints"),
        ("file:/mnt/shared/100%", "file:/mnt/shared/100%25"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(location, uri):
    assert bwt.to_arrow_uri(location) == uri


@pytest.mark.parametrize("parent", ["/on/every/machine", "unheard://of/storage"])
def test_work_folder_rejects_missing_or_unknown_uri_scheme(parent):
    with pytest.raises(OSError, match=parent), bwt.work_folder(parent):
        pass


def brute_force(rows, span):
    texts = [(doc_id, text.encode()) for doc_id, text in get_sorted_rows_with_id(rows)]
    counts = Counter(
        text[start : start + span]
        for _, text in texts
        for start in range(len(text) - span + 1)
    )
    result = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - span + 1):
            if counts[text[start : start + span]] > 1:
                removal_mask[start : start + span] = b"\1" * span
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sorted(result)


def assert_matches_brute_force(spark, rows, span, **options):
    result_rows = remove_repeated_bytes(
        documents(spark, rows), span, **options
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == brute_force(rows, span)


def test_duplicate_documents_repeated_passages_and_edge_cases(spark):
    rng = random.Random(2)
    original = prose(rng, 600)
    texts = [
        original,
        original,
        apply_random_edits(rng, original, 8),
        "é" * 700,
        "\0" * 401,
        "abc" * 300,
    ]
    for length in range(396, 410):
        passage = prose(rng, 100)[:length]
        texts += [
            f"{prose(rng, length % 9)}<{passage}>{prose(rng, 9)}",
            f"{prose(rng, 5)}({passage})",
            passage[1:-9],
        ]
    repeated_text = prose(rng, 90)
    split_text = prose(rng, 100)
    texts += [
        f"{repeated_text} between {repeated_text}",
        split_text,
        split_text[:300],
        split_text[300:],
        f"à{repeated_text[::-1]}é",
        f"Ġ{repeated_text[::-1]}è",
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 400)


@pytest.mark.parametrize("span", [8, 21])
def test_short_spans_in_low_entropy_text(spark, span):
    rng = random.Random(span)
    rows = [
        (doc_id, "".join(rng.choices("a\0é", (6, 3, 1), k=rng.randrange(150))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows, span, collection_size=2000, block_bytes=500)


def test_passage_with_contexts_exceeding_collection_size(spark):
    rng = random.Random(3)
    passage = prose(rng, 90)

    def make_context() -> str:
        return "".join(rng.choices("ab", k=40))

    rows = [(doc_id, make_context() + passage + make_context()) for doc_id in range(80)]
    assert_matches_brute_force(spark, rows, 400, collection_size=3)


def test_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
