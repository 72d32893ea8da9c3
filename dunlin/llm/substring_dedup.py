"""Remove word sequences that occurred earlier in the corpus, using a count-min sketch as a prefilter.

Most windows occur once, and grouping them all would shuffle several times the corpus size. The merged sketch can
only overestimate, so a window with an estimated count of 1 is guaranteed to be unique. Only the remaining windows
are grouped, by a 128-bit digest of their words, which also eliminates the sketch's false positives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from dunlin.llm.arrays import (
    changes,
    covered,
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    runs,
    unpack_binary,
    window_hashes,
)
from dunlin.llm.blocks import BLOCK_BYTES, DocumentBlocks, Columns
from dunlin.llm.count_min import CountMinSketch
from dunlin.llm.relay import MESSAGE_SCHEMA, ShardLookup
from dunlin.llm.words import TYPICAL_WORD_BYTES, Words

_DIGEST = np.dtype([("high", "u8"), ("low", "u8")])
_CANDIDATE_SCHEMA = "digests binary, doc_ids binary, starts binary, repeats binary"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    block_bytes: int = BLOCK_BYTES,
    sketch: CountMinSketch | None = None,
) -> DataFrame:
    """Remove every word covered by a window that also occurs at a smaller `doc_id` or earlier in the same text.

    Windows are compared against the original input, so the first occurrence of a passage is always kept. Null and
    empty texts have no words, texts shorter than the window keep all their words, and long texts are never
    truncated. Rows that share an id each produce an output row and are ordered by text, so one copy of a duplicate
    row stays intact. Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.

    Args:
        docs: The corpus.
        window: Window length in words.
        block_bytes: Bytes of text that a task holds in memory at a time.
        sketch: The prefilter, sized for the corpus by default. Its dimensions affect the cost, never the result.

    Returns:
        `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by single spaces.
    """
    blocks = DocumentBlocks.of(docs, block_bytes)
    sketch = sketch or CountMinSketch.sized_for(blocks.text_bytes / TYPICAL_WORD_BYTES)
    shard_lookup = ShardLookup.between(
        blocks, sketch.shards, _CANDIDATE_SCHEMA, "starts binary"
    )

    def build_candidate_requests(
        block: pa.Table, words: Words, estimates: np.ndarray
    ) -> Columns:
        return shard_lookup.ask(
            block,
            _find_candidate_windows(window, sketch.shards, block, words, estimates),
        )

    candidates = sketch.scan(
        blocks, partial(_window_keys, window), build_candidate_requests, MESSAGE_SCHEMA
    )
    repeats = shard_lookup.answered(candidates, _find_later_occurrences)
    output_schema = "doc_id long, n_words long, n_removed long, text string"
    return blocks.map_with(
        repeats, partial(_remove_duplicate_words, window, shard_lookup), output_schema
    ).drop("block")


def _window_keys(window: int, docs: pa.Table) -> tuple[np.ndarray, Words]:
    words = Words.of(docs["text"])
    starts, _ = words.window_starts(window)
    return window_hashes(words.hashes(), window)[starts], words


def _find_candidate_windows(
    window: int, num_shards: int, docs: pa.Table, words: Words, estimates: np.ndarray
) -> Columns:
    """Return the block's first occurrence of each candidate duplicate window, sharded by digest.

    Later occurrences within the block are known duplicates and are passed through in `repeats`. A shard therefore
    receives each digest at most once per block, however frequent the window is.
    """
    starts, windows_per_doc = words.window_starts(window)
    is_candidate = estimates > 1
    starts = starts[is_candidate].astype(np.uint32)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), windows_per_doc)[is_candidate]
    digests = _compute_window_digests(words, starts, window)
    # Dictionary codes are assigned in order of appearance, so each first occurrence raises the running maximum.
    codes = (
        pack_binary(digests, np.ones(len(digests), int))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_first = changes(np.maximum.accumulate(codes))
    shard_ids = (digests["low"] % np.uint64(num_shards)).astype(np.int32)
    first_indices = np.flatnonzero(is_first)
    first_indices = first_indices[np.argsort(shard_ids[first_indices], kind="stable")]
    shard_starts, shard_sizes = runs(shard_ids[first_indices])
    repeats = starts[~is_first]
    repeats_per_shard = np.diff(
        np.linspace(0, len(repeats), len(shard_sizes) + 1).astype(int)
    )
    return {
        "shard": shard_ids[first_indices[shard_starts]],
        "digests": pack_binary(digests[first_indices], shard_sizes),
        "doc_ids": pack_binary(doc_ids[first_indices], shard_sizes),
        "starts": pack_binary(starts[first_indices], shard_sizes),
        "repeats": pack_binary(repeats, repeats_per_shard),
    }


def _compute_window_digests(
    words: Words, starts: np.ndarray, window: int
) -> np.ndarray:
    delimited_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.binary()), b"", b" "
    ).take(words.codes)
    content, sizes = unpack_binary(delimited_words)
    content, offsets = content.tobytes(), sizes_to_offsets(sizes)
    byte_ranges = map(
        slice, offsets[starts].tolist(), offsets[starts + window].tolist()
    )
    return np.frombuffer(
        b"".join(
            [xxhash.xxh3_128_digest(content[byte_range]) for byte_range in byte_ranges]
        ),
        _DIGEST,
    )


def _find_later_occurrences(suspects: pa.Table) -> pa.Table:
    """Return each block's windows that duplicate one in an earlier document or earlier in the same block."""
    digests, sizes = unpack_binary(suspects["digests"], _DIGEST)
    doc_ids, _ = unpack_binary(suspects["doc_ids"], np.int64)
    starts, _ = unpack_binary(suspects["starts"], np.uint32)
    order = np.lexsort((doc_ids, digests["low"], digests["high"]))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~changes(digests["high"][order], digests["low"][order])
    duplicate_starts = pack_binary(
        starts[is_duplicate],
        np.diff(sizes_to_offsets(is_duplicate)[sizes_to_offsets(sizes)]),
    )
    responses = [duplicate_starts, suspects["repeats"].cast(pa.binary())]
    return pa.concat_tables(
        suspects.select(["block", "shard"]).append_column("starts", response)
        for response in responses
    )


def _remove_duplicate_words(
    window: int, inquiry: ShardLookup, docs: pa.Table, repeats: pa.Table
) -> Columns:
    words = Words.of(docs["text"])
    starts, _ = unpack_binary(inquiry.read(repeats)["starts"], np.uint32)
    keep_mask = ~covered(starts, starts + window, len(words.codes))
    kept_counts = np.diff(sizes_to_offsets(keep_mask)[sizes_to_offsets(words.counts)])
    kept_words = to_list_array(
        words.vocabulary.cast(pa.string()).take(words.codes[keep_mask]), kept_counts
    )
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - kept_counts,
        "text": pc.binary_join(kept_words, " "),
    }
