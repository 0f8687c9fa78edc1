"""Ragged arrays in NumPy and Arrow, stored as flat values plus offsets (each segment's start, then the final end)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text processing uses tens of bytes of memory per input byte, so tasks work on slices of this size, or one longer text.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of segment starts to offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


def as_binary(items: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Cast string or binary values to one contiguous binary array, replacing nulls with empty byte strings."""
    items = items.cast(pa.large_binary()).fill_null(b"")
    return items.combine_chunks() if isinstance(items, pa.ChunkedArray) else items


def unpack(
    items: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Interpret each byte string as an array of `dtype` and return the flat values and offsets."""
    items = as_binary(items)
    _, offsets, data = items.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(items) + 1, 8 * items.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from flat values and offsets. Inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_groups(items: pa.Array, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate the byte strings in each group delimited by consecutive `offsets`."""
    data, item_offsets = unpack(items)
    return pack(data, item_offsets[offsets])


def distinct(items: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `items`, returning the distinct values in first-seen order and each item's index into them."""
    encoded = (
        pa.array(items) if isinstance(items, np.ndarray) else items
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def iter_slices(items: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string array into slices of about `target_bytes` each, without splitting any element."""
    bounds = run_offsets(changes(unpack(items)[1][:-1] // target_bytes)).tolist()
    return map(slice, bounds, bounds[1:])


def map_strings(
    column: Column | str,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a function over binary arrays to a column, slice by slice. Each task creates its own with `func_factory`.

    The Arrow UDF is marked non-deterministic only so that Spark evaluates it once, however often it is referenced.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in map(as_binary, batches):
            for batch_slice in iter_slices(batch):
                yield func(batch[batch_slice])

    return F.arrow_udf(apply, return_type).asNondeterministic()(column)
