"""NumPy and Arrow helpers for processing a block of rows within a task.

A ragged array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert the row lengths of a ragged array to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize a ragged array to one binary value per row, which Spark treats as opaque bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_ragged(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a non-null binary column into values and offsets. Inverse of ``pack_ragged``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Convert a ragged array to an Arrow list array, with null rows where ``null_mask`` is true."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values, mask=null_mask)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split rows into contiguous ranges, each with a total weight below ``limit`` excluding its last row."""
    return list(
        pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist())
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str, weight_col: str, limit: int
) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by ``key_col`` into tables of about ``limit`` total weight, keeping groups intact."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        group_starts = run_offsets(table[key_col].to_numpy())[:-1]
        group_weights = np.diff(
            lengths_to_offsets(table[weight_col].to_numpy())[group_starts]
        )
        for start, stop in split_by_weight(group_weights, limit):
            yield table[group_starts[start] : group_starts[stop]]
        pending = table[group_starts[-1] :]
    if pending:
        yield pending
