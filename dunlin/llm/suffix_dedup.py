"""Remove long duplicate byte strings using suffix arrays built column by column.

The column-wise construction (see `bwt`) takes one pass per symbol of the longest string, so it works best on many
short strings, and a task can only sort its own partition. These steps meet both constraints without missing a match:

1. Every window of `span` bytes has an *anchor* (a minimizer): its substring of a third of that length with the
   smallest hash. Equal windows have equal anchors at equal offsets. Consecutive windows that share an anchor form a
   *segment*.
2. Segments with a unique anchor can't repeat and are filtered out before the shuffle. Identical segments are
   deduplicated into one row with a copy count. The rest are partitioned by anchor, and skewed anchors (those with
   too many segments) are split using longer context.
3. Each task builds the BWT and LCP array for a few thousand segments at a time. A window repeats if its suffix lies
   in a run of rows whose common prefix covers it.

A symbol is eight bytes, aligned to the anchor, which cuts both the number of passes and the file length by a factor
of eight. Matches are still byte-exact: the BWT holds the bytes before a suffix, and the first mismatching symbols
give the bytes after the common prefix.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm import arrays, bwt
from dunlin.llm.arrays import (
    changes,
    sizes_to_offsets,
    sizes_to_parent_indices,
    pack_binary,
    concat_ranges,
    runs,
    unpack_binary,
)
from dunlin.llm.blocks import BLOCK_BYTES, DocumentBlocks, Columns
from dunlin.llm.count_min import CountMinSketch
from dunlin.llm.documents import save, saved
from dunlin.operators.joins import lookup_join
from dunlin.sources.files import qualify_path
from dunlin.sources.scratch import new_scratch_folder

SYMBOL_BYTES = 8

# A skewed anchor's windows are split into bands of this many offsets. A band of width 1 holds only equal windows.
_BAND_WIDTHS = (32, 4, 1)
_WINDOW_BATCH_SIZE = 1 << 16


class _Segments(NamedTuple):
    """Per-segment arrays: start offset in the block, window count, byte count before the anchor, and anchor hash."""

    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame,
    span: int = 400,
    collection_size: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `span` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including the first. They may overlap or lie in the same text, but never cross text
    boundaries. Null and empty texts have no bytes, and long texts are never truncated. Rows that share an id are
    treated as separate texts and each produce an output row, so repeated rows count as duplicates of each other.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.

    Args:
        docs: The corpus.
        span: Minimum length in bytes of a repeat to remove; at least 8.
        collection_size: Number of segments sorted together, and the maximum per anchor sent to one task.
        block_bytes: Bytes of text that a task holds in memory at a time.

    Returns:
        `doc_id`, `n_bytes`, `spans` (the maximal removed runs, as half-open byte ranges) and `kept`, the remaining
        bytes. `kept` is binary because a run may begin or end inside a multi-byte character.

    Raises:
        OSError: Before any job runs, if Arrow can't write under the session's checkpoint directory.
    """
    if span < SYMBOL_BYTES:
        raise ValueError(f"span must be at least {SYMBOL_BYTES}")
    search_fn = partial(
        _search_partition, span, collection_size, _create_scratch_dir(docs.sparkSession)
    )
    blocks = DocumentBlocks.of(docs, block_bytes)
    segments = CountMinSketch.sized_for(3 * blocks.text_bytes / span).scan(
        blocks,
        partial(_find_segments, span),
        partial(_extract_segments, span),
        "start long, anchor long, lead int, content binary",
    )
    segments = segments.withColumnRenamed("block", "origin").withColumn(
        "copies", F.lit(1)
    )
    repeats = _find_repeated_windows(
        segments, search_fn, span, collection_size, _BAND_WIDTHS
    )
    output_schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return blocks.map_with(
        repeats.withColumnRenamed("origin", "block"),
        partial(_remove_repeated_spans, span),
        output_schema,
    ).drop("block")


def _create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory on shared storage and check that it is writable the way tasks will access it."""
    scratch_dir = qualify_path(spark, new_scratch_folder(spark, "bwt"))
    with bwt.work_folder(scratch_dir):
        return scratch_dir


def _find_segments(span: int, docs: pa.Table) -> tuple[np.ndarray, _Segments]:
    content, sizes = unpack_binary(docs["text"])
    doc_starts = sizes_to_offsets(sizes)[:-1]
    is_window_start = arrays.covered(
        doc_starts, doc_starts + np.maximum(sizes - span + 1, 0), len(content)
    )
    anchor_bytes = span // 3
    position_mask = np.uint64(0xFFFFFFFF)
    segment_batches = []
    for base in range(0, max(len(content), 1), _WINDOW_BATCH_SIZE):
        hashes = (
            arrays.window_hashes(
                content[base : base + _WINDOW_BATCH_SIZE + span - 1], anchor_bytes
            )
            * arrays.GOLDEN_RATIO_64
        )
        # Pack the position into the low 32 bits, so the minimum carries its position and ties go to the leftmost.
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        starts = np.flatnonzero(is_window_start[base : base + _WINDOW_BATCH_SIZE])
        anchor_pos = (
            arrays.sliding_reduce(packed_hashes, span - anchor_bytes + 1, np.minimum)[
                starts
            ]
            & position_mask
        ).view(np.int64)
        run_starts, window_counts = runs(anchor_pos)
        segment_batches.append(
            (
                base + starts[run_starts],
                window_counts,
                anchor_pos[run_starts] - starts[run_starts],
                hashes[anchor_pos[run_starts]],
            )
        )
    segments = _Segments(*map(np.concatenate, zip(*segment_batches)))
    return segments.anchor, segments


def _extract_segments(
    span: int, docs: pa.Table, segments: _Segments, anchor_counts: np.ndarray
) -> Columns:
    starts, window_counts, anchor_offsets, anchors = (
        column[anchor_counts > 1] for column in segments
    )
    content = unpack_binary(docs["text"])[0].tobytes()
    byte_ranges = map(
        slice, starts.tolist(), (starts + window_counts + span - 1).tolist()
    )
    return {
        "start": starts,
        "anchor": anchors.view(np.int64),
        "lead": anchor_offsets,
        "content": [content[byte_range] for byte_range in byte_ranges],
    }


def _find_repeated_windows(
    segments: DataFrame,
    search_fn,
    span: int,
    max_segments: int,
    band_widths: tuple[int, ...],
) -> DataFrame:
    """The runs of repeated windows in the segments, as `origin`, `start` within it, and number of `windows`."""
    with saved(
        segments.withColumn("digest", F.unhex(F.sha2("content", 256)))
    ) as segments:
        distinct_segments = segments.groupBy("anchor", "lead", "content", "digest").agg(
            F.sum("copies").alias("copies")
        )
        segment_counts = segments.groupBy("anchor").agg(
            F.countDistinct(F.xxhash64("digest")).alias("segments")
        )
        skewed_anchors = save(
            segment_counts.filter(
                (F.col("segments") > max_segments) & F.lit(bool(band_widths))
            ).select("anchor")
        )
        unskewed_segments = lookup_join(
            distinct_segments, skewed_anchors, ["anchor"], "left_anti"
        )
        by_anchor = unskewed_segments.repartition("anchor").sortWithinPartitions(
            "anchor"
        )
        repeats = by_anchor.mapInArrow(
            search_fn, "origin binary, start long, windows long"
        )
        if not skewed_anchors.isEmpty():
            subsegments = _split_by_band(
                lookup_join(distinct_segments, skewed_anchors, ["anchor"], "left_semi"),
                span,
                band_widths[0],
            )
            repeats = repeats.unionByName(
                _find_repeated_windows(
                    subsegments, search_fn, span, max_segments, band_widths[1:]
                )
            )
        with saved(repeats.toDF("digest", "offset", "windows")) as repeats:
            occurrences = lookup_join(
                segments.select("digest", "origin", "start"),
                repeats,
                ["digest"],
                "inner",
            )
            return save(
                occurrences.selectExpr("origin", "start + offset AS start", "windows")
            )


def _split_by_band(segments: DataFrame, span: int, band_width: int) -> DataFrame:
    """Split segments where the anchor's offset in the window crosses a multiple of `band_width`.

    The windows in a band share all but `band_width - 1` of their bytes, which become the subsegment's new anchor.
    """
    last_lead_expr = f"lead - (length(content) - {span})"
    bands = segments.selectExpr(
        "*",
        f"explode(sequence(({last_lead_expr}) div {band_width}, lead div {band_width})) AS number",
    )
    subsegments = bands.selectExpr(
        "*",
        f"int(least(lead, number * {band_width} + {band_width - 1})) AS first",
        f"int(greatest({last_lead_expr}, number * {band_width})) AS last",
        f"substring(content, int(lead - number * {band_width} + 1), {span - band_width + 1}) AS core",
    )
    return subsegments.selectExpr(
        "digest AS origin",
        "bigint(lead - first) AS start",
        "xxhash64(anchor, number, core) AS anchor",
        f"substring(content, lead - first + 1, first - last + {span}) AS content",
        "first AS lead",
        "copies",
    )


def _search_partition(
    span: int, size: int, scratch: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated windows in a partition ordered by anchor, suffix-sorting about `size` segments at a time."""
    with bwt.work_folder(scratch) as work_dir:
        for table in arrays.rebatch_by_keys(batches, ["anchor"]):
            _, group_sizes = runs(table["anchor"].to_numpy())
            table = table.filter(
                (np.repeat(group_sizes, group_sizes) > 1)
                | (table["copies"].to_numpy() > 1)
            )
            group_starts, group_sizes = runs(table["anchor"].to_numpy())
            for offset, count in zip(
                *runs(np.repeat(group_starts // size, group_sizes))
            ):
                yield _search_collection(table.slice(offset, count), span, work_dir)


def _search_collection(
    segments: pa.Table, span: int, work_dir: bwt.ScratchDirectory
) -> pa.RecordBatch:
    content, sizes = unpack_binary(segments["content"])
    # Padding aligns the anchor to a symbol boundary and completes the last symbol. Candidate windows never include it.
    padding = -segments["lead"].to_numpy() % SYMBOL_BYTES
    symbol_counts = -(-(padding + sizes) // SYMBOL_BYTES) + 1
    symbol_offsets = sizes_to_offsets(symbol_counts)
    segment_starts = symbol_offsets[:-1] * SYMBOL_BYTES + padding
    aligned_bytes = np.zeros(symbol_offsets[-1] * SYMBOL_BYTES, np.uint8)
    aligned_bytes[
        arrays.covered(segment_starts, segment_starts + sizes, len(aligned_bytes))
    ] = content
    values = aligned_bytes.view(">u8").astype(np.uint64)
    symbols = np.unique(values, return_inverse=True)[1] + 1
    symbols[symbol_offsets[1:] - 1] = bwt.END

    rows = bwt.sort_suffixes(symbols, work_dir)
    suffixes = rows["suffix"].astype(np.int64)
    lcp = rows["lcp"].astype(np.int64)
    lcp_bytes = lcp * SYMBOL_BYTES + _common_prefix_bytes(
        values[suffixes + lcp], values[np.roll(suffixes, 1) + lcp]
    )

    segment_indices = sizes_to_parent_indices(symbol_counts)[suffixes]
    offset = suffixes * SYMBOL_BYTES - segment_starts[segment_indices]
    last_window_start = sizes[segment_indices] - span
    copies = segments["copies"].to_numpy()[segment_indices]
    repeat_starts = []
    # A window starts `lookback` bytes before a suffix. It repeats if another suffix that shares the rest of the window
    # is preceded by the same bytes.
    for lookback in range(SYMBOL_BYTES):
        candidates = np.flatnonzero(
            (offset >= lookback) & (offset - lookback <= last_window_start)
        )
        interval_ids = np.cumsum(lcp_bytes < span - lookback)[candidates]
        preceding_bytes = values[suffixes[candidates] - 1] & np.uint64(
            256**lookback - 1
        )
        order = np.lexsort((preceding_bytes, interval_ids))
        group_ids = np.cumsum(changes(interval_ids[order], preceding_bytes[order]))
        candidates = candidates[order]
        repeated = candidates[np.bincount(group_ids, copies[candidates])[group_ids] > 1]
        repeat_starts.append(suffixes[repeated] * SYMBOL_BYTES - lookback)

    starts = np.sort(np.concatenate(repeat_starts))
    run_starts, window_counts = runs(starts - np.arange(len(starts)))
    segment_indices = np.searchsorted(segment_starts, starts[run_starts], "right") - 1
    origin = arrays.to_contiguous_array(segments["digest"]).take(segment_indices)
    return pa.record_batch(
        {
            "origin": origin,
            "start": starts[run_starts] - segment_starts[segment_indices],
            "windows": window_counts,
        }
    )


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    powers = np.uint64(256) ** np.arange(SYMBOL_BYTES, dtype=np.uint64)
    return SYMBOL_BYTES - np.searchsorted(powers, left ^ right, "right")


def _remove_repeated_spans(span: int, docs: pa.Table, repeats: pa.Table) -> Columns:
    content, sizes = unpack_binary(docs["text"])
    doc_offsets = sizes_to_offsets(sizes)
    repeats = repeats.sort_by("start")
    starts = repeats["start"].to_numpy()
    ends = np.maximum.accumulate(starts + repeats["windows"].to_numpy() + span - 1)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    run_starts, run_lengths = runs(doc_indices, np.cumsum(starts > np.roll(ends, 1)))
    doc_indices = doc_indices[run_starts]
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]],
        ["start", "end"],
    )
    removed_sizes = np.bincount(doc_indices, ends - starts, len(sizes)).astype(np.int64)
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": sizes,
        "spans": arrays.to_list_array(
            spans, np.bincount(doc_indices, minlength=len(sizes))
        ),
        "kept": pack_binary(
            content[~arrays.covered(starts, ends, len(content))], sizes - removed_sizes
        ),
    }
