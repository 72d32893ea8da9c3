"""Count selected phrases in multiple passes over a corpus that is tokenized only once.

The corpus is stored as dictionary-encoded *chunks*: a few megabytes of single-language text as integer codes, plus
their vocabulary. A task matches candidate prefixes against a chunk with vectorized operations and emits one partial
count per phrase and chunk, regardless of how frequent the phrase is.

Candidate prefixes are held in a size-bounded Bloom filter. Membership depends only on a phrase's words, so either all
of its occurrences are counted or none are, and a saturated filter only causes extra phrases to be counted.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import (
    ddl_to_arrow_schema,
    hash_pair,
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    iter_chunk_slices,
    runs,
    unpack_binary,
)
from dunlin.llm.documents import saved, text_or_empty
from dunlin.llm.relay import MESSAGE_SCHEMA, ShuffleRoute
from dunlin.llm.words import Words
from dunlin.operators.sizing import key_filter_words

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"

SHEET_BYTES = 4 << 20
SHARD_KEYS = 4 << 20

# Sentinel used as both the code and the hash of a phrase boundary.
_BOUNDARY_CODE = 0
_NORMALISATION_TABLE = bytes.maketrans(
    (ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (ascii_lowercase + "." * len(PHRASE_DELIMITERS)).encode(),
)
_ENCODED_CHUNK_SCHEMA = (
    "lang string, vocabulary string, counts array<long>, hashes binary, codes binary"
)
# Keep row groups small: these rows are large, and a reader loads a whole row group at once.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(SHEET_BYTES),
    "parquet.page.size.row.check.min": "1",
}
# A key's low bits select three bits within a 64-bit filter word; the bits from `_WORD_SHIFT` up select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18


@dataclass(frozen=True)
class PhraseFilter:
    """A size-bounded Bloom filter over 64-bit phrase keys. Lookups may return false positives."""

    words: np.ndarray

    @classmethod
    def of_keys(cls, keys_df: DataFrame) -> Self:
        max_filter_words = 1 << key_filter_words(keys_df.sparkSession).bit_length() - 1
        mask_sql = " | ".join(
            f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        word_masks = (
            keys_df.groupBy(F.expr(f"(key >> {_WORD_SHIFT}) & {max_filter_words - 1}"))
            .agg(F.expr(f"bit_or({mask_sql})"))
            .toArrow()
        )
        words = np.zeros(
            min(1 << len(word_masks).bit_length(), max_filter_words), np.uint64
        )
        np.bitwise_or.at(
            words,
            word_masks[0].to_numpy() % len(words),
            word_masks[1].to_numpy().view(np.uint64),
        )
        return cls(words)

    @classmethod
    def of(cls, phrases_df: DataFrame) -> Self:
        """Build a filter from `lang` and `phrase` rows, containing each phrase and all of its prefixes."""
        return cls.of_keys(
            phrases_df.select("lang", F.col("phrase").alias("text")).mapInArrow(
                _prefix_keys, "key long"
            )
        )

    def __bool__(self) -> bool:
        return bool(self.words.any())

    def __or__(self, other: Self) -> Self:
        size = max(len(self.words), len(other.words))
        return type(self)(np.resize(self.words, size) | np.resize(other.words, size))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        words = self.words.take(
            (keys >> _WORD_SHIFT).view(np.int64) & len(self.words) - 1
        )
        return np.logical_and.reduce(
            [words >> (keys >> shift & 63) & 1 for shift in _BIT_SHIFTS]
        )


class _EncodedChunk(NamedTuple):
    """Text encoded as `codes` that start and end with `_BOUNDARY_CODE`, with a language-specific word hash per code."""

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def all_in(
        cls, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Self]]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            yield row, cls(
                unpack_binary(row["hashes"], np.uint64)[0],
                unpack_binary(row["codes"], np.int32)[0],
            )

    def phrases(
        self, prefix_filter: PhraseFilter, max_prefix_words: int, max_words: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the size, positions and keys of matching phrases for each size from 2 to `max_words`.

        A phrase matches if all of its prefixes of up to `max_prefix_words` words pass the filter.
        """
        is_start_word = prefix_filter.holds(self.hashes)
        is_start_word[_BOUNDARY_CODE] = False
        positions = np.flatnonzero(is_start_word.take(self.codes))
        keys = self.hashes.take(self.codes.take(positions))
        for size in range(2, max_words + 1):
            next_codes = self.codes[size - 1 :].take(positions)
            keys = hash_pair(keys, self.hashes.take(next_codes))
            match_indices = np.flatnonzero(
                (next_codes != _BOUNDARY_CODE)
                & (size > max_prefix_words or prefix_filter.holds(keys))
            )
            positions = positions.take(match_indices)
            keys = keys.take(match_indices)
            yield size, positions, keys


@dataclass(frozen=True)
class TokenizedCorpus:
    """A word-tokenized corpus, chunked by language, with ASCII letters lowercased."""

    sheets: DataFrame

    @classmethod
    @contextmanager
    def of(cls, docs_df: DataFrame) -> Iterator[Self]:
        """Tokenize the `text` column and persist the result to shared storage until the context exits."""
        lang_col = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
        schema = ddl_to_arrow_schema(_ENCODED_CHUNK_SCHEMA)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lang, texts in _group_by_language(batches):
                for chunk_slice in iter_chunk_slices(texts, SHEET_BYTES):
                    yield pa.record_batch(
                        _encode_chunk(lang, texts[chunk_slice]), schema=schema
                    )

        chunks_df = docs_df.select(
            lang_col.alias("lang"), text_or_empty().alias("text")
        ).mapInArrow(encode_batches, _ENCODED_CHUNK_SCHEMA)
        with saved(chunks_df, _SMALL_ROW_GROUPS) as chunks_df:
            yield cls(chunks_df)

    def word_counts(self) -> DataFrame:
        """Return the `count` of each word per `lang`, with the word in the `phrase` column."""
        vocabulary_df = self.sheets.selectExpr(
            "lang", "split(vocabulary, ' ') AS phrase", "counts"
        )
        words_df = vocabulary_df.select(
            "lang", F.inline_outer(F.arrays_zip("phrase", "counts"))
        ).filter("phrase <> '.'")
        return words_df.groupBy("lang", "phrase").agg(F.sum("counts").alias("count"))

    def frequent_extensions(
        self,
        prefix_filter: PhraseFilter,
        sizes: range,
        min_count: int,
        max_occurrences: int,
    ) -> PhraseFilter:
        """Build a filter of phrases of the given sizes that extend a shorter prefix and occur at least `min_count` times.

        Most extensions are rare, so they are counted by key and the keys are shuffled as packed binary. A hash collision
        only adds a false positive. `max_occurrences` is an upper bound on how often the prefixes occur and determines
        the number of counting tasks.
        """
        num_shards = max(math.ceil(max_occurrences * len(sizes) / SHARD_KEYS), 1)
        route = ShuffleRoute.of(
            ddl_to_arrow_schema("shard int, keys binary, counts binary"),
            "shard",
            num_shards,
        )

        def count_per_chunk(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, chunk in _EncodedChunk.all_in(batches):
                matched_keys = [
                    keys
                    for size, _, keys in chunk.phrases(
                        prefix_filter, sizes[0] - 1, sizes[-1]
                    )
                    if size in sizes
                ]
                keys, counts = np.unique(
                    np.concatenate(matched_keys), return_counts=True
                )
                shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int32)
                starts, lengths = runs(shard_ids)
                columns = [
                    shard_ids[starts],
                    pack_binary(keys, lengths),
                    pack_binary(counts.astype(np.uint32), lengths),
                ]
                sender = xxhash.xxh32_intdigest(keys[:8]) % num_shards
                yield from route.bundle(
                    pa.table(columns, schema=route.schema), sender
                ).to_batches()

        def select_frequent_keys(partial_counts: pa.Table, _: int) -> pa.Table:
            keys, inverse = np.unique(
                unpack_binary(partial_counts["keys"], np.int64)[0], return_inverse=True
            )
            return pa.table(
                {
                    "key": keys[
                        np.bincount(
                            inverse,
                            unpack_binary(partial_counts["counts"], np.uint32)[0],
                        )
                        >= min_count
                    ]
                }
            )

        messages_df = self.sheets.select("hashes", "codes").mapInArrow(
            count_per_chunk, MESSAGE_SCHEMA
        )
        return PhraseFilter.of_keys(
            route.at_stops(route.deliver(messages_df), select_frequent_keys, "key long")
        )

    def count(self, phrase_filter: PhraseFilter, max_words: int) -> DataFrame:
        """Return the `size` and exact count `a`, per `lang`, of each phrase of two or more words that passes the filter.

        The result may include false positives from the filter. `is_embedded` is true if all occurrences of a phrase
        are preceded by the same word, or all are followed by the same word.
        """

        def count_per_chunk(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, chunk in _EncodedChunk.all_in(batches):
                vocabulary = pc.split_pattern(row["vocabulary"], " ").flatten()
                for size, positions, _ in chunk.phrases(
                    phrase_filter, max_words, max_words
                ):
                    if len(positions):
                        counts = _count_phrases_at(chunk, vocabulary, size, positions)
                        yield counts.append_column(
                            "lang", pa.repeat(row["lang"][0], len(counts))
                        )

        output_schema = (
            "phrase string, size long, a long, before long, after long, lang string"
        )
        grouped_counts = (
            self.sheets.drop("counts")
            .mapInArrow(count_per_chunk, output_schema)
            .groupBy("lang", "phrase", "size")
        )
        is_embedded = _is_single_neighbour("before") | _is_single_neighbour("after")
        return grouped_counts.agg(
            F.sum("a").alias("a"), is_embedded.alias("is_embedded")
        )


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        order = np.argsort(lang_indices := languages.indices.to_numpy(), kind="stable")
        for lang, start, count in zip(
            languages.dictionary.to_pylist(), *runs(lang_indices[order])
        ):
            yield lang, batch["text"].take(order[start : start + count])


def _hash_vocabulary(lang: str, words: Words) -> np.ndarray:
    return words.vocabulary_hashes() ^ np.uint64(
        xxhash.xxh3_64_intdigest(lang.encode())
    )


def _encode_chunk(lang: str, texts: pa.Array) -> list:
    """Encode texts as the columns of one chunk.

    Every phrase boundary becomes the token ".", which appears first and is therefore assigned `_BOUNDARY_CODE`.
    """
    content = b"." + unpack_binary(pc.binary_join_element_wise(texts, "", "."))[
        0
    ].tobytes().translate(_NORMALISATION_TABLE)
    words = Words.of(
        pa.array([content.replace(b".", b" . ")], pa.binary()).view(pa.string())
    )
    hashes = _hash_vocabulary(lang, words)
    vocab_size = np.array([len(words.vocabulary)])
    hashes[_BOUNDARY_CODE] = _BOUNDARY_CODE
    vocabulary = pc.binary_join(to_list_array(words.vocabulary, vocab_size), " ")
    counts = to_list_array(np.bincount(words.codes), vocab_size)
    return [[lang], vocabulary, counts, [hashes.tobytes()], [words.codes.tobytes()]]


def _prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, phrases in _group_by_language(batches):
        words = Words.of(phrases)
        hashes = _hash_vocabulary(lang, words)[words.codes]
        offsets = sizes_to_offsets(words.counts)
        positions = offsets[:-1]
        ends = offsets[1:]
        keys = hashes[offsets[:-1]]
        while len(positions):
            yield pa.record_batch({"key": keys.view(np.int64)})
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            keys = hash_pair(keys[has_next], hashes[positions])


def _count_phrases_at(
    chunk: _EncodedChunk, vocabulary: pa.Array, size: int, positions: np.ndarray
) -> pa.RecordBatch:
    """Count the occurrences of each distinct phrase starting at `positions`.

    `before` and `after` hold the adjacent word's hash if it is the same for all occurrences, else `_BOUNDARY_CODE`.
    """
    phrase_ids = chunk.codes.take(positions)
    for offset in range(1, size):
        pairs = phrase_ids.astype(np.int64) * len(vocabulary) + chunk.codes[
            offset:
        ].take(positions)
        phrase_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
    counts = np.bincount(phrase_ids)
    sample_positions = np.empty(len(counts), np.int64)
    sample_positions[phrase_ids] = positions
    words = (
        vocabulary.take(chunk.codes[sample_positions + offset])
        for offset in range(size)
    )
    columns = {
        "phrase": pc.binary_join_element_wise(*words, " "),
        "size": np.full(len(counts), size),
        "a": counts,
    }
    for name, offset in {"before": -1, "after": size}.items():
        neighbour_codes = chunk.codes[sample_positions + offset]
        neighbour_codes[
            phrase_ids[
                chunk.codes.take(positions + offset) != neighbour_codes.take(phrase_ids)
            ]
        ] = _BOUNDARY_CODE
        columns[name] = chunk.hashes[neighbour_codes].view(np.int64)
    return pa.record_batch(columns)


def _is_single_neighbour(hash_col: str) -> Column:
    """Return an aggregate expression that is true if all chunks report the same adjacent word."""
    return (F.min(hash_col) == F.max(hash_col)) & (F.min(hash_col) != _BOUNDARY_CODE)
