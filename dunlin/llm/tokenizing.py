"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dunlin.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    pack_binary,
    iter_chunk_slices,
    concat_ranges,
    unpack_binary,
)
from dunlin.llm.documents import select_documents
from dunlin.llm.words import WHITESPACE_CHARS, Words
from dunlin.sources.files import input_bytes

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1 << 21

# Each task builds its own word cache, so it should read enough input to amortize the warm-up.
_TASK_BYTES = 128 << 20
_CHUNK_BYTES = 4 << 20
_ENCODE_BATCH_BYTES = 16 << 10
_LATIN_CODE_POINT_LIMIT = 0x250


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split sequences longer than `max_length` into pieces of that length.

    A null or empty text yields one piece containing only `end_id`, and long texts are never truncated. Duplicate
    rows are each encoded. Rows with a null id are dropped, other columns are ignored, and empty input gives empty
    output.

    Args:
        docs: The documents.
        tokenizer_file: Path to a `tokenizers` JSON file. It is read on the driver and sent to the tasks.
        max_length: Maximum number of token ids per piece.
        end_id: The end-of-document token id. No other special token is added.

    Returns:
        `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `ids`, packed as
        little-endian unsigned 32-bit integers.
    """
    docs = select_documents(docs)
    num_partitions = max(
        min(input_bytes(docs) // _TASK_BYTES, 2**31 - 1),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    tokenize_fn = partial(
        _tokenize_batches,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        max_length,
        end_id,
    )
    return docs.coalesce(num_partitions).mapInArrow(
        tokenize_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per distinct word when the tokenizer discards whitespace.

    Such a tokenizer never emits a token that crosses a word boundary, so a text's ids are the concatenated ids of its
    words. If it is also case-insensitive and splits off punctuation, "Word", "word," and "word." share one cached stem.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        sample = ["One", "2", "it's,", "(é)"]
        self._by_word = self._encodes_alike(
            [WHITESPACE_CHARS.join(sample) + WHITESPACE_CHARS, " ".join(sample)],
            sample * 2,
        )
        self._by_stem = self._encodes_alike(["One.", "éTC,"], ["one", ".", "étc", ","])
        self._latin = _LatinWordEncoder(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return unpack_binary(self._encode_each(texts), ID_TYPE)
        words = Words.of(texts)
        lookup_fn = self._look_up_stems if self._by_stem else self._look_up
        ids, tokens_per_word = unpack_binary(
            lookup_fn(words.vocabulary.cast(pa.string())).take(words.codes), ID_TYPE
        )
        return ids, np.diff(
            sizes_to_offsets(tokens_per_word)[sizes_to_offsets(words.counts)]
        )

    def _encodes_alike(self, texts: list[str], parts: list[str]) -> bool:
        return np.array_equal(
            *(
                unpack_binary(self._encode_each(pa.array(strings)))[0]
                for strings in (texts, parts)
            )
        )

    def _look_up_stems(self, vocabulary: pa.Array) -> pa.Array:
        """Look up alphabetic words as a stem plus an optional trailing period or comma, and all other words as is."""
        stems = pc.ascii_rtrim(vocabulary, ".,")
        suffix_lengths = (
            pc.binary_length(vocabulary).to_numpy() - pc.binary_length(stems).to_numpy()
        )
        is_alpha = pc.and_(
            pc.utf8_is_alpha(stems),
            pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1)),
        )
        is_splittable = is_alpha.to_numpy(zero_copy_only=False) & (suffix_lengths <= 1)
        stems = pc.if_else(is_splittable, pc.ascii_lower(stems), vocabulary)
        suffixes = pc.if_else(
            is_splittable & (suffix_lengths == 1),
            pc.utf8_slice_codeunits(vocabulary, -1),
            "",
        )
        parts = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], b"")

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        uncached_words = vocabulary.filter(is_cache_miss)
        words = pa.concat_arrays([self._words, uncached_words])
        ids = pa.concat_arrays(
            [self._ids, _encode_in_batches(uncached_words, self._latin.encode)]
        )
        self._words, self._ids = words[:REMEMBERED_WORDS], ids[:REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return _encode_in_batches(texts, partial(_ids, self._tokenizer))


class _LatinWordEncoder:
    """A fast path that passes words of Latin letters directly to the tokenizer's model.

    Normalizing and pre-tokenizing a word takes several times longer than merging its symbols. For these words both
    steps work per character, so a translation table replaces them. The fast path is only enabled if it matches the
    tokenizer's output on all those letters.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spelling = {}
        if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
            for letter in filter(str.isalpha, map(chr, range(_LATIN_CODE_POINT_LIMIT))):
                pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                    tokenizer.normalizer.normalize_str(letter)
                )
                if len(pre_tokens) == 1:
                    self._spelling[ord(letter)] = pre_tokens[0][0]
        alphabet = "".join(map(chr, self._spelling))
        self._letters = frozenset(alphabet)
        probe_words = [
            alphabet,
            alphabet[::-1],
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
        if any(self.encode(word) != _ids(tokenizer, word) for word in probe_words):
            self._letters = frozenset()

    def encode(self, word: str) -> list[int]:
        if word and self._letters.issuperset(word):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return _ids(self._tokenizer, word)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_in_batches(texts: pa.Array, encode: Callable[[str], list[int]]) -> pa.Array:
    encoded_batches = [pa.array([], pa.binary())]
    for chunk_slice in iter_chunk_slices(texts, _ENCODE_BATCH_BYTES):
        ids = pa.array(
            list(map(encode, texts[chunk_slice].to_numpy(zero_copy_only=False))),
            pa.list_(pa.int64()),
        )
        encoded_batches.append(
            pack_binary(
                ids.values.to_numpy().astype(ID_TYPE), ids.value_lengths().to_numpy()
            )
        )
    return pa.concat_arrays(encoded_batches)


def _tokenize_batches(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Encoder(definition)
    for batch in batches:
        # Workers are reused across tasks, and Arrow's pool would retain all memory freed by this and earlier jobs.
        pa.default_memory_pool().release_unused()
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            ids, token_counts = encoder.encode(batch["text"][chunk_slice])
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // max_length)
            doc_indices = sizes_to_parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "ids": pack_binary(ids, lengths),
                }
            )
