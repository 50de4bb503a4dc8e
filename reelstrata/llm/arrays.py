"""NumPy helpers for ragged arrays, stored as contiguous runs of values in one flat array."""

import numpy as np

# The multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed unsigned 64-bit hash of each integer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ..., start + size - 1` of all runs."""
    offsets = run_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each run along the last axis. Empty runs sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(sizes)), dtype or values.dtype)
    non_empty = sizes > 0
    if non_empty.any():
        starts = run_offsets(sizes)[:-1][non_empty]
        sums[..., non_empty] = np.add.reduceat(values, starts, axis=-1, dtype=dtype)
    return sums


class UnionFind:
    """Union-find over `0 .. size - 1`. Lets a task emit an n-node component as n - 1 edges."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the components containing `a[i]` and `b[i]` for each `i`."""
        while len(a):
            a, b = self._roots(a), self._roots(b)
            roots_differ = a != b
            a, b = a[roots_differ], b[roots_differ]
            np.minimum.at(self._parent, np.maximum(a, b), np.minimum(a, b))

    def spanning_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots. A root is its component's smallest node."""
        nodes = np.flatnonzero(self._parent != np.arange(len(self._parent)))
        return nodes, self._roots(nodes)

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        parent = self._parent
        roots = parent[nodes]
        while (parent[roots] != roots).any():
            parent[roots] = parent[parent[roots]]
            roots = parent[roots]
        parent[nodes] = roots
        return roots
