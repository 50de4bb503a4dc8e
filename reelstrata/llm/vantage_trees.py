"""Exact Hamming-distance matching of 64-bit fingerprints using vantage-point trees.

Each tree node (Yianilos, 1993) partitions fingerprints by their distance from a vantage point. By
the triangle inequality, two close fingerprints are at nearly the same distance from it, so only
those near the boundary need to be checked against both branches.

The top of a tree partitions the fingerprints into shards that overlap at the boundaries. It is
built a few levels at a time, inside tasks, from a bounded sample of each oversized shard, so
nothing is collected or broadcast. A cluster too dense for any vantage point is hash-partitioned,
with one shard per pair of parts. One task per shard then builds the rest of the tree and queries it
with the shard's members.

There are two trees, one for each half of the bits. A pair within distance d is within d // 2 on at
least one half, and this narrower boundary keeps the overlap small: for d = 3 a level replicates
about 14% of the fingerprints, compared with 28% for distances over all 64 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from reelstrata.llm.arrays import UnionFind, hash_uint64
from reelstrata.llm.tasks import explode_parts, repartition_and_group
from reelstrata.operators.joins import lookup
from reelstrata.operators.reports import union_all
from reelstrata.sources.scratch import materialize

_HALVES = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
_ALL_BITS = _HALVES[0] | _HALVES[1]

_N_VANTAGE_CANDIDATES = 4
# Split a node only if neither branch, including overlap, exceeds this fraction of its points.
_MAX_BRANCH_FRACTION = 0.8
_LEAF_SIZE = 128
_DISTANCES_PER_BATCH = 1 << 20

# Tree levels added per pass under an oversized shard, and the approximate sample size used.
_LEVELS_PER_PASS = 10
_SAMPLE_SIZE = 1 << 14
# New shards target this fraction of the limit, so sampling error rarely forces an extra pass.
_FILL_FACTOR = 0.75
_MAX_PAIRED_PARTS = 32
_ROUTING_BATCH_SIZE = 1 << 18

_SHARD_KEYS = ["half", "shard"]


@dataclass(frozen=True)
class _Split:
    """A node split. The inner branch is within `radius` of `vantage` under the mask `bits`.

    The distances of a matching pair from the vantage point differ by at most `reach`.
    """

    vantage: np.uint64
    bits: np.uint64
    radius: int
    reach: int

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ self.vantage) & self.bits)


def spanning_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    Args:
        fingerprints: A materialized table of distinct `fingerprint` values.
        max_distance: Maximum Hamming distance of a matching pair.
        shard_size: Maximum fingerprints searched per task, raised to the leaf size if smaller.
            Affects performance only, not the result.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        members = np.sort(_fingerprints_as_uint64(shard))
        union_find = UnionFind(len(shard))
        for a, b in _find_close_pairs(
            members, _HALVES[shard["half"][0].as_py()], max_distance
        ):
            union_find.link(a, b)
        a, b = union_find.spanning_links()
        return pa.table(
            {"a": members[a].view(np.int64), "b": members[b].view(np.int64)}
        )

    n_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    rows_per_core = len(_HALVES) * fingerprints.count() // n_cores
    shards = assign_overlapping_shards(
        fingerprints, max_distance, min(shard_size, rows_per_core)
    )
    return repartition_and_group(shards, *_SHARD_KEYS).applyInArrow(
        search_shard, "a long, b long"
    )


def assign_overlapping_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign distinct fingerprints to shards, with one row per (`half`, `shard`, `fingerprint`).

    Every pair within `max_distance` shares a shard. Sizes are exact counts, so no shard exceeds
    the larger of `shard_size` and the leaf size.
    """
    shard_size = max(shard_size, _LEAF_SIZE)
    half = explode(lit(list(range(len(_HALVES))))).alias("half")
    rows = fingerprints.select(half, lit(0).cast("long").alias("shard"), "fingerprint")
    completed = []
    while True:
        sizes = rows.groupBy(*_SHARD_KEYS).agg(count("*").alias("size"))
        oversized = materialize(sizes.filter(col("size") > shard_size))
        if oversized.isEmpty():
            return union_all([*completed, rows])
        completed.append(lookup(rows, oversized, _SHARD_KEYS, "left_anti"))
        rows = materialize(
            _split_shards(
                lookup(rows, oversized, _SHARD_KEYS), max_distance, shard_size
            )
        )


def _split_shards(rows: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Split shards of a known `size` into smaller ones, routing one bounded part per task.

    All parts of a shard receive the same sample, so they build identical subtrees.
    """
    size = col("size")
    row_hash = xxhash64("fingerprint", "shard")
    n_parts = F.ceil(size / _ROUTING_BATCH_SIZE)
    samples = materialize(
        rows.filter(pmod(row_hash, size) < _SAMPLE_SIZE)
        .groupBy(*_SHARD_KEYS, size)
        .agg(sort_array(collect_list("fingerprint")).alias("sample"))
    ).withColumn("part", explode_parts(n_parts))
    parts = rows.select(
        *_SHARD_KEYS, pmod(row_hash, n_parts).alias("part"), "fingerprint"
    )

    def route_part(part: pa.Table, sample_row: pa.Table) -> pa.Table:
        half, shard, size = (
            sample_row[name][0].as_py() for name in (*_SHARD_KEYS, "size")
        )
        sample = sample_row["sample"][0].values.to_numpy().view(np.uint64)
        points = _fingerprints_as_uint64(part)
        target_fraction = _FILL_FACTOR * shard_size / size
        if _choose_split(sample, _HALVES[half], max_distance):
            leaves = _route_to_leaves(
                points,
                sample,
                _HALVES[half],
                max_distance,
                target_fraction * len(sample),
            )
        else:
            leaves = _paired_parts(
                points, min(ceil(2 / target_fraction), _MAX_PAIRED_PARTS), shard
            )
        leaf_ids, members = zip(*leaves)
        shards = (
            hash_uint64(np.array(leaf_ids) + shard)
            .view(np.int64)
            .repeat(list(map(len, members)))
        )
        halves = np.full(len(shards), half, np.int32)
        fingerprints = np.concatenate(members).view(np.int64)
        return pa.table([halves, shards, fingerprints], [*_SHARD_KEYS, "fingerprint"])

    cogrouped = parts.groupBy(*_SHARD_KEYS, "part").cogroup(
        samples.groupBy(*_SHARD_KEYS, "part")
    )
    return cogrouped.applyInArrow(route_part, "half int, shard long, fingerprint long")


def _fingerprints_as_uint64(rows: pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _choose_split(
    points: np.ndarray, half_mask: np.uint64, max_distance: int
) -> _Split | None:
    """Return the most balanced split on `half_mask`, falling back to all bits, or None if too skewed."""
    vantages = points[
        np.linspace(0, len(points) - 1, _N_VANTAGE_CANDIDATES).astype(int)
    ]
    for bits, reach in ((half_mask, max_distance // 2), (_ALL_BITS, max_distance)):
        distances = np.bitwise_count((points ^ vantages[:, None]) & bits)
        n_within = np.cumsum(
            [np.bincount(row, minlength=65 + reach) for row in distances], axis=1
        )
        max_branch_size = np.maximum(
            n_within[:, reach:], len(points) - n_within[:, :65]
        )
        best, radius = np.unravel_index(max_branch_size.argmin(), max_branch_size.shape)
        if max_branch_size[best, radius] <= _MAX_BRANCH_FRACTION * len(points):
            return _Split(vantages[best], bits, int(radius), reach)
    return None


def _split_with_overlap(
    split: _Split, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inner and outer branches. Outer points that may match an inner one go in both."""
    distances = split.distances(points)
    return (
        points[distances <= split.radius + split.reach],
        points[distances > split.radius],
    )


def _route_to_leaves(
    points: np.ndarray,
    sample: np.ndarray,
    half_mask: np.uint64,
    max_distance: int,
    leaf_size: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Build a tree from `sample` and yield each leaf's ID with the `points` routed to it."""
    stack = [(1, points, sample)]
    while stack:
        node_id, points, sample = stack.pop()
        can_split = len(sample) > leaf_size and node_id < 1 << _LEVELS_PER_PASS
        if can_split and (split := _choose_split(sample, half_mask, max_distance)):
            child_ids = 2 * node_id, 2 * node_id + 1
            stack += zip(
                child_ids,
                _split_with_overlap(split, points),
                _split_with_overlap(split, sample),
            )
        else:
            yield node_id, points


def _paired_parts(
    points: np.ndarray, n_parts: int, seed: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash points into `n_parts` and yield a leaf per pair of parts, so any two points share a leaf."""
    part_ids = hash_uint64(points.view(np.int64) ^ seed) % n_parts
    for leaf_id, pair in enumerate(combinations(range(n_parts), 2), 1):
        yield leaf_id, points[np.isin(part_ids, pair)]


def _find_close_pairs(
    points: np.ndarray, half_mask: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of close `points` by building a tree and querying it with every point."""
    all_indices = np.arange(len(points))
    stack = [(all_indices, all_indices)]
    while stack:
        members, queries = stack.pop()
        node_points = points[members]
        split = (
            _choose_split(node_points, half_mask, max_distance)
            if len(node_points) > _LEAF_SIZE
            else None
        )
        if split is None:
            n_blocks = len(queries) * len(node_points) // _DISTANCES_PER_BATCH + 1
            for block in np.array_split(queries, n_blocks):
                matches = np.flatnonzero(
                    np.bitwise_count(points[block, None] ^ node_points) <= max_distance
                )
                yield block[matches // len(node_points)], members[
                    matches % len(node_points)
                ]
        else:
            is_inner = split.distances(node_points) <= split.radius
            distances = split.distances(points[queries])
            stack.append(
                (members[is_inner], queries[distances <= split.radius + split.reach])
            )
            stack.append(
                (members[~is_inner], queries[distances + split.reach > split.radius])
            )
