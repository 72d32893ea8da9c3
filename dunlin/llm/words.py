"""Word splitting utilities. A word is a run of characters other than ASCII whitespace."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from dunlin.llm.arrays import to_contiguous_array, sizes_to_offsets, concat_ranges

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Used to size sketches for a corpus. Shorter words only increase their load factor.
TYPICAL_WORD_BYTES = 6


def fold_ascii_case(text: Column, from_chars: str, to_chars: str) -> Column:
    """Lowercase A-Z and translate `from_chars` to `to_chars` one for one. Non-ASCII letters keep their case."""
    return F.translate(text, ascii_uppercase + from_chars, ascii_lowercase + to_chars)


def split_on_spaces(text: Column) -> Column:
    """Split the text on space characters and drop empty strings."""
    return F.array_remove(F.split(text, " "), "")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        vocabulary: The distinct words.
        codes: The words of all texts in order, as indices into the vocabulary.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        trimmed = pc.ascii_trim_whitespace(to_contiguous_array(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, stable across batches."""
        return self.vocabulary_hashes()[self.codes]

    def vocabulary_hashes(self) -> np.ndarray:
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index in `codes` of each `width`-word window within a text, and the window count per text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return (
            concat_ranges(sizes_to_offsets(self.counts)[:-1], window_counts),
            window_counts,
        )
