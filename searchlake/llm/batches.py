"""Helpers for processing Arrow batches in size-bounded slices within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Added to each row's text size, so that slices of empty strings are also bounded.
ROW_OVERHEAD_BYTES = 32


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is below `target_size`."""
    starts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def slice_by_text_size(texts: pa.Array, target_bytes: int) -> list[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + np.int64(ROW_OVERHEAD_BYTES), target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` of `column`, which must not contain nulls."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_size(batch[column], target_bytes)
    )
    # Python workers are reused, and an idle worker would otherwise hold on to its peak memory allocation.
    pa.default_memory_pool().release_unused()


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets of the string boundaries."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, the inverse of `get_string_buffers`. Offsets are in elements of `data`, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start
