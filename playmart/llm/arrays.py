"""Helpers for runs, ranges and lists stored in flat NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For fingerprints, sorting is several times faster than hashing."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges, sorted by start. Return each merged range's first input index and end."""
    running_max_end = np.maximum.accumulate(ends)
    first_indices = np.flatnonzero(
        starts > np.concatenate([starts[:1] - 1, running_max_end[:-1]])
    )
    return first_indices, np.maximum.reduceat(ends, first_indices)


def find_matches(
    values: np.ndarray, among: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``among``, and the index of each one's first match there."""
    positions = pc.index_in(values, value_set=pa.array(among))
    return (
        np.flatnonzero(positions.is_valid().to_numpy(zero_copy_only=False)),
        positions.drop_null().to_numpy(),
    )


def to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the start offset of each list."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def pack_lists(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but pack each list as raw bytes to avoid per-element processing in Spark."""
    offsets = pa.array(np.append(starts, len(values)) * values.itemsize).cast(
        pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def unpack_lists(
    packed: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary lists into their flattened values and the length of each list."""
    values = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(packed).to_numpy().astype(np.int64) // values.itemsize,
    )
