"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# 2^64 divided by the golden ratio, the standard multiplier for bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one half-open interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(width) passes, each combining two shorter windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values."""
    return sliding_reduce(values.astype(np.uint64, copy=False), width, hash_pair)


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    hashes = first * GOLDEN_RATIO_64
    hashes += second
    hashes ^= hashes >> np.uint64(29)
    return hashes


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive array segments into binary values, which Spark transfers without per-element processing."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize).cast(pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], data_buffer]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat array and per-row element counts. The column must have no nulls."""
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    binary_array = to_contiguous_array(column).cast(pa.large_binary())
    _, offsets, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes)).cast(pa.int32()), values
    )


def iter_chunk_slices(column: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices that divide the column into chunks of about `chunk_bytes` bytes without splitting any value."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for start, count in zip(*runs(sizes_to_offsets(sizes)[:-1] // chunk_bytes)):
        yield slice(int(start), int(start + count))


def rebatch_by_keys(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by `keys` so that no group is split across tables."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_group_start = int(
            runs(*(table[key].to_numpy() for key in keys))[0].max(initial=0)
        )
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending_batches = table.slice(last_group_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
