"""Flat, robust-pruned proximity graph for one shard of unit vectors (Subramanya et al., 2019).

Queries traverse the graph in batches, so each step takes only a few vectorized operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelstrata.llm.arrays import run_offsets, concat_ranges

# An edge is pruned if a selected neighbour is closer to its target by at least this factor.
_ALPHA = 1.2
_N_MEDOIDS = 8
_KMEANS_STEPS = 8
_VALUES_PER_BATCH = 1 << 18
# Vector components per batch; small enough for the gathered vectors to fit in the CPU cache.
_GATHER_BATCH_SIZE = 1 << 16
_UNVISITED = np.float32(-2)


@dataclass(frozen=True)
class Graph:
    """CSR graph of unit `vectors`. Node i has edges to `targets[offsets[i] : offsets[i + 1]]`."""

    vectors: np.ndarray
    offsets: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(
        cls, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> "Graph":
        """Build an undirected graph from an edge list, removing duplicate edges."""
        n = len(vectors)
        edges = np.sort(np.concatenate([sources * n + targets, targets * n + sources]))
        sources, targets = np.divmod(edges[np.diff(edges, prepend=-1) > 0], n)
        return cls(vectors, run_offsets(np.bincount(sources, minlength=n)), targets)

    def search(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
        min_cosine: float = 1.0,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query batch's slice and cosine similarities, with -2 for unvisited nodes.

        Each query runs a beam search from its row of `entry_points`, expanding the top `beam` nodes
        visited so far. Nodes with a similarity of at least `min_cosine` are always expanded.
        """
        batch_size = _VALUES_PER_BATCH // len(self.vectors) + 1
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            yield batch, self._walk(
                queries[batch], entry_points[batch], beam, min_cosine
            )

    def _walk(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
        min_cosine: float,
    ) -> np.ndarray:
        """Run `search` for one batch of queries, evaluating only newly discovered nodes per step.

        The expansion threshold never decreases, so a skipped node cannot qualify later.
        """
        n = len(self.vectors)
        cosines = np.full(len(queries) * n, _UNVISITED)
        top_k = np.full((len(queries), beam), _UNVISITED)
        discovered, visited = np.zeros((2, len(cosines)), bool)
        discovered[np.arange(len(queries))[:, None] * n + entry_points] = True
        while len(frontier := np.flatnonzero(discovered ^ visited)):
            query = frontier // n
            node = frontier - query * n
            scores = paired_dots(queries, self.vectors, query, node)
            cosines[frontier], visited[frontier] = scores, True
            top_k = _merge_top_k(top_k, query, scores)
            to_expand = np.flatnonzero(
                scores >= np.minimum(top_k[:, 0], min_cosine)[query]
            )
            query, node = query[to_expand], node[to_expand]
            degrees = self.offsets[node + 1] - self.offsets[node]
            neighbours = self.targets[concat_ranges(self.offsets[node], degrees)]
            discovered[np.repeat(query * n, degrees) + neighbours] = True
        return cosines.reshape(-1, n)


def _merge_top_k(top_k: np.ndarray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Merge `values` into each row's top k, in ascending order. `rows` must be sorted ascending."""
    candidates = np.flatnonzero(values > top_k[:, 0][rows])
    counts = np.bincount(rows[candidates], minlength=len(top_k))
    new_values = np.full((len(top_k), counts.max()), _UNVISITED)
    new_values[rows[candidates], concat_ranges(0, counts)] = values[candidates]
    return np.sort(np.hstack([top_k, new_values]), axis=1)[:, -top_k.shape[1] :]


def paired_dots(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each `left[i]`, `right[j]` pair, in batches of bounded size."""
    dots = np.empty(len(i), left.dtype)
    batch_size = _GATHER_BATCH_SIZE // left.shape[1] + 1
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = np.einsum(
            "ij,ij->i", left.take(i[batch], axis=0), right.take(j[batch], axis=0)
        )
    return dots


def cluster_centres(vectors: np.ndarray, n_clusters: int, seed: int = 0) -> np.ndarray:
    """Compute up to `n_clusters` unit-length centroids using spherical k-means."""
    centroids = vectors[
        np.random.default_rng(seed).permutation(len(vectors))[:n_clusters]
    ]
    for _ in range(_KMEANS_STEPS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (assignments == np.arange(len(centroids))[:, None]).astype(
            vectors.dtype
        ) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the index of the vector nearest each centroid, for use as search entry points."""
    return (cluster_centres(vectors, _N_MEDOIDS) @ vectors.T).argmax(axis=1)


def build_edges(
    vectors: np.ndarray, degree: int, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an edge list (sources, targets) with at most `degree` outgoing edges per node.

    Starts from a random graph and refines it in two passes. Each pass searches for every node's own
    vector and prunes the visited nodes to select its neighbours. Searches also use reverse edges.
    """
    n, nodes = len(vectors), np.arange(len(vectors))
    entry_points = np.column_stack([np.tile(medoids(vectors), (n, 1)), nodes])
    sources = np.repeat(nodes, degree)
    targets = np.random.default_rng(0).permutation(sources)
    for _ in range(2):
        results = Graph.of(vectors, sources, targets).search(
            vectors, entry_points, beam
        )
        edges = [
            _robust_prune(vectors, nodes[batch], cosines, degree)
            for batch, cosines in results
        ]
        sources, targets = map(np.concatenate, zip(*edges))
    return sources, targets


def _robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, cosines: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges to each node's nearest candidates, pruning those occluded by a closer one."""
    cosines[np.arange(len(nodes)), nodes] = _UNVISITED
    n_candidates = min(2 * degree, len(vectors))
    candidates = np.argpartition(-cosines, n_candidates - 1, axis=1)[:, :n_candidates]
    order = np.argsort(-np.take_along_axis(cosines, candidates, axis=1), axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    cosines = np.take_along_axis(cosines, candidates, axis=1)

    # For unit vectors, 1 - cosine is half the squared Euclidean distance.
    candidate_vectors = vectors[candidates]
    occludes = (
        _ALPHA**2 * (1 - candidate_vectors @ candidate_vectors.mT)
        <= 1 - cosines[:, None, :]
    )
    selected = cosines > _UNVISITED
    for rank in range(n_candidates - 1):
        selected[:, rank + 1 :] &= ~(
            selected[:, rank, None] & occludes[:, rank, rank + 1 :]
        )
    rows, ranks = np.nonzero(selected & (selected.cumsum(axis=1) <= degree))
    return nodes[rows], candidates[rows, ranks]
