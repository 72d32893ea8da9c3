import math
import os
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dunlin.llm import tokenizing
from dunlin.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from dunlin.llm.tokenizing import ID_TYPE, Encoder, tokenize_documents
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    prose,
    get_sorted_rows_with_id,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    # Greedy packing needs three bins: [5, 4], [4, 3, 2] and [2].
    lengths = np.array([5, 4, 4, 3, 2, 2])
    bins, _ = best_two_fit(lengths, 10)
    assert [lengths[bins == bin_id].tolist() for bin_id in range(bins.max() + 1)] == [
        [5, 3, 2],
        [4, 4, 2],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_bins_are_contiguous_and_within_capacity(lengths):
    lengths = np.array(lengths, np.int64)
    bins, offsets = best_two_fit(lengths, 30)
    bin_totals = Counter()
    for bin_id, offset, length in sorted(zip(bins, offsets, lengths)):
        assert offset == bin_totals[bin_id]
        bin_totals[bin_id] += length
    assert all(total <= 30 for total in bin_totals.values())
    assert sum(total <= 15 for total in bin_totals.values()) <= 1


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_bins_match_brute_force_pair_search(lengths):
    remaining, expected = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= 30:
                current_bin.append(remaining.pop(remaining.index(length)))
        swap_candidates = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= 30 - sum(current_bin[:-1])
        ]
        if swap_candidates and len(current_bin) > 1:
            pair = max(swap_candidates, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        expected.append(sorted(current_bin))
    bins, _ = best_two_fit(np.array(lengths, np.int64), 30)
    assert [
        sorted(np.array(lengths)[bins == bin_id])
        for bin_id in range(bins.max(initial=-1) + 1)
    ] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    rng = random.Random(10)
    parts = [
        *"aB1 \n\t\x0b\x1c\x85 ́éΣİß..,'😀\0",
        "'s",
        " the ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(60)]
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        ids, sizes = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected


def test_packed_sequences_preserve_all_documents(spark):
    rng = random.Random(11)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = [
        *enumerate(prose(rng, rng.randrange(70)) for _ in range(600)),
        (700, "a " * 255),
        *make_edge_case_rows(5000),
    ]
    expected = Counter()
    for doc_id, text in get_sorted_rows_with_id(rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], ID_TYPE
        )
        expected.update(
            (doc_id, start // 256, start, ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        )

    packed = pack_pieces(
        tokenize_documents(documents(spark, rows), get_tokenizer_path(), 256),
        len(rows),
        256,
        shard_docs=250,
    )
    assert collect_row_counts(packed, "doc_id", "piece", "start", "ids") == expected
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed).collect()
    }
    for piece in packed.collect():
        assert (
            sequences[piece.sequence_id][
                piece.offset : piece.offset + piece.length
            ].tobytes()
            == piece.ids
        )
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= math.ceil(sum(map(len, sequences.values())) / 256) + 4


def test_packing_is_stable_across_batch_sizes_and_downstream_operations(
    spark, configure
):
    pieces = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 30) AS length", "1 AS shard"
    )
    expected = collect_row_counts(pack_pieces(pieces, 500, 30, shard_docs=200))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    packed = pack_pieces(pieces.repartition(3), 500, 30, shard_docs=200)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert collect_row_counts(packed) == expected
    assert (
        collect_row_counts(packed.filter("doc_id % 3 = 0")) < expected
        and collect_row_counts(packed.limit(20)) < expected
    )
    assert (
        collect_row_counts(packed.join(pieces.select("doc_id"), "doc_id"))
        == collect_row_counts(packed.distinct().orderBy("length"))
        == expected
    )


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_documents(documents(spark, []), get_tokenizer_path()), 0
        ).collect()
        == []
    )
