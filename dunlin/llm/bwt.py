"""Suffix array construction for a string collection, one column at a time using sequential file I/O.

Implements the algorithm of Bauer, Cox and Rosone ("Lightweight algorithms for constructing and inverting the BWT of
string collections", 2013), with the LCP extension of Cox, Garofalo, Rosone and Sciortino ("Lightweight LCP
construction for very large collections of strings", 2016).

Strings are processed right to left. Pass j inserts each string's suffix of length j, adding one symbol per string to
the Burrows-Wheeler transform (BWT). Each pass reads the previous pass's file sequentially and writes a new one.
Suffixes are never compared directly: the next suffix's position is derived from the rank of the inserted symbol, and
its longest common prefix (LCP) with each neighbour from the minimum LCP between two occurrences of that symbol.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyarrow import fs

from dunlin.llm.arrays import sizes_to_offsets

END = 0
BUFFER_ROWS = 1 << 16

# One suffix array entry: the preceding symbol, the LCP with the previous entry, and the suffix's start offset.
ROW = np.dtype([("bwt", "u4"), ("lcp", "u4"), ("suffix", "u4")])

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class ScratchDirectory:
    """Temporary directory for the intermediate files of one task attempt."""

    files: fs.FileSystem
    path: str

    def drain(self, name: int, buffer_rows: int) -> Iterator[np.ndarray]:
        """Yield a file's rows one buffer at a time, then delete the file. The last buffer is never full."""
        with self.files.open_input_stream(f"{self.path}/{name}") as source:
            while True:
                yield (
                    rows := np.frombuffer(
                        source.read_buffer(buffer_rows * ROW.itemsize), ROW
                    )
                )
                if len(rows) < buffer_rows:
                    break
        self.files.delete_file(f"{self.path}/{name}")

    def create(self, name: int):
        return self.files.open_output_stream(f"{self.path}/{name}")


def to_arrow_uri(location: str) -> str:
    """Convert a qualified Hadoop path to an Arrow URI. Paths without a scheme are rejected as machine-specific."""
    scheme, separator, path = location.partition(":/")
    if not separator:
        raise ValueError(f"{location} names no file system")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(path, safe='/:@')}"


@contextmanager
def work_folder(parent: str) -> Iterator[ScratchDirectory]:
    """Create a scratch directory under the qualified Hadoop path `parent`, and delete it on exit."""
    try:
        filesystem, root = fs.FileSystem.from_uri(to_arrow_uri(parent))
        filesystem.create_dir(path := f"{root}/{uuid4().hex}")
    except (OSError, ValueError, NotImplementedError) as error:
        raise OSError(
            f"suffixes are sorted through files under {parent}, where Arrow can't write: {error}"
        ) from error
    try:
        yield ScratchDirectory(filesystem, path)
    finally:
        filesystem.delete_dir(path)


def sort_suffixes(
    symbols: np.ndarray, scratch_dir: ScratchDirectory, buffer_rows: int = BUFFER_ROWS
) -> np.ndarray:
    """Return all suffixes of a collection as sorted `ROW` records, breaking ties by input string order.

    Args:
        symbols: The concatenated strings, encoded as small positive integers and each terminated by `END`.
        scratch_dir: Directory for the partial BWT. Intermediate files are deleted before returning.
        buffer_rows: Number of rows per file read.
    """
    suffixes = np.flatnonzero(symbols == END)
    positions = np.arange(len(suffixes))
    prev_lcp = np.zeros_like(suffixes)
    next_lcp = np.zeros_like(suffixes)
    # Number of suffixes so far, by first symbol.
    bucket_sizes = np.zeros(symbols.max(initial=END) + 1, np.int64)
    bucket_sizes[END] = len(suffixes)
    scratch_dir.create(pass_index := 0).close()
    while len(suffixes):
        new_rows = np.empty(len(suffixes), ROW)
        # Every full string is preceded by END. For the first string, the index wraps around to the final END.
        new_rows["bwt"], new_rows["lcp"], new_rows["suffix"] = (
            symbols[suffixes - 1],
            prev_lcp,
            suffixes,
        )
        is_inserted = np.zeros(len(bucket_sizes), bool)
        is_inserted[new_rows["bwt"]] = True
        with scratch_dir.create(pass_index + 1) as sink:
            occurrences = []
            for rows, is_new in _merge_rows(
                scratch_dir.drain(pass_index, buffer_rows),
                buffer_rows,
                new_rows,
                positions,
                next_lcp,
            ):
                sink.write(rows.view(np.uint8))
                occurrences.append(_scan_symbol_rows(rows, is_new, is_inserted))
        pass_index += 1

        rank, prev_lcp, next_lcp = _extend_suffixes(
            *map(np.concatenate, zip(*occurrences))
        )
        active = np.flatnonzero(new_rows["bwt"] != END)
        first_symbols = new_rows["bwt"][active]
        np.add.at(bucket_sizes, first_symbols, 1)
        positions = np.cumsum(bucket_sizes)[first_symbols - 1] + rank[active]
        order = np.argsort(positions)
        positions = positions[order]
        active = active[order]
        suffixes = suffixes[active] - 1
        prev_lcp = prev_lcp[active]
        next_lcp = next_lcp[active]
    return np.concatenate(list(scratch_dir.drain(pass_index, buffer_rows)))


def _merge_rows(
    buffers: Iterator[np.ndarray],
    buffer_rows: int,
    new_rows: np.ndarray,
    positions: np.ndarray,
    next_lcp: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge `new_rows` into the existing rows at `positions`, setting the LCP of each successor to `next_lcp`."""
    raw_dtype = np.dtype((np.void, ROW.itemsize))
    old_rows_before = positions - np.arange(len(positions))
    for buffer_index, old_rows in enumerate(buffers):
        rows_read = buffer_index * buffer_rows
        start, end = np.searchsorted(
            old_rows_before, (rows_read, rows_read + buffer_rows)
        )
        insert_indices = positions[start:end] - (rows_read + start)
        is_new = np.zeros(len(old_rows) + len(insert_indices), bool)
        is_new[insert_indices] = True
        # Pad by one row so that updating the last row's successor stays in bounds.
        padded = np.empty(len(is_new) + 1, ROW)
        rows = padded[:-1]
        rows.view(raw_dtype)[~is_new] = old_rows.view(raw_dtype)
        padded["lcp"][insert_indices + 1] = next_lcp[start:end]
        rows.view(raw_dtype)[insert_indices] = new_rows[start:end].view(raw_dtype)
        if len(rows):
            yield rows, is_new


def _scan_symbol_rows(
    rows: np.ndarray, is_new: np.ndarray, is_inserted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (symbol, minimum LCP since the previous match, is_new) for rows matching a symbol inserted this pass."""
    mask = is_inserted.take(rows["bwt"])
    # Always include the last row to carry the minimum LCP into the next buffer.
    mask[-1] = True
    indices = np.flatnonzero(mask)
    return (
        rows["bwt"][indices],
        np.minimum.reduceat(rows["lcp"], np.append(0, indices[:-1] + 1)),
        is_new[indices],
    )


def _extend_suffixes(
    symbols: np.ndarray, lcps: np.ndarray, is_new: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each new row's symbol rank, and its suffix's LCPs with both neighbours after prepending that symbol."""
    count = len(symbols)
    occurrences = np.sort(symbols.astype(np.int64) * count + np.arange(count))
    new_pos = np.flatnonzero(is_new)
    base = symbols[new_pos].astype(np.int64) * count
    occurrence_indices = np.searchsorted(occurrences, base + new_pos)
    rank = occurrence_indices - np.searchsorted(occurrences, base)
    prev_pos = occurrences[occurrence_indices - 1] - base
    next_pos = (
        np.append(occurrences, np.iinfo(np.int64).max)[occurrence_indices + 1] - base
    )
    # The LCP is zero when the neighbour starts with a different symbol.
    new_lcps = np.zeros(2 * len(new_pos), np.int64)
    matches = np.append(rank > 0, next_pos < count)
    new_lcps[matches] = 1 + _range_minima(
        lcps,
        np.append(prev_pos, new_pos)[matches] + 1,
        np.append(new_pos, next_pos)[matches] + 1,
    )
    return rank, new_lcps[: len(new_pos)], new_lcps[len(new_pos) :]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty half-open range, using two overlapping power-of-two ranges (sparse table)."""
    minima = np.empty(len(starts), values.dtype)
    levels = np.frexp(ends - starts)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        indices = np.flatnonzero(levels == level)
        width = 1 << level
        minima[indices] = np.minimum(
            values[starts[indices]], values[ends[indices] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima
