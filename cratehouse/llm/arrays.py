"""NumPy and Arrow helpers shared by the kernels."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def component_labels(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given edge endpoints."""
    labels = np.arange(node_count)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.Array:
    """Build an Arrow list array from values and their row indices, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def binary_array(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow binary array from the bytes of each row, or each slice between ``bounds``."""
    if bounds is None:
        bounds = np.arange(len(values) + 1)
    offsets = (bounds * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
