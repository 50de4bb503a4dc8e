"""Approximate nearest-neighbour search over points with coordinates and a set of tags.

The squared distance is the squared Euclidean distance plus the size of the tag sets' symmetric
difference. Candidates are found by sorting, so the work is linear in the number of points, and a
dense region or frequent tag set simply spans more partitions.
"""

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_get,
    col,
    concat,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from reelstrata.operators.keys import top_per_key
from reelstrata.operators.running import with_global_row_number
from reelstrata.sources.scratch import materialize

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Z-order curve quantizes coordinates to a resolution of 2**-12.
_CELLS_PER_UNIT = 2**12
_CURVE_BITS = 60


def nearest_neighbours(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    n_curves: int = 3,
    reach: int = 48,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` `neighbour` rows per `id`, with the exact `distance` and its rank `place`.

    `points` has a unique `id`, coordinates in `feature_cols` and an array of distinct `tags`. Each
    point is assigned to a bucket for its tag set, one for each subset with one tag removed (to
    match points that differ by a tag or two), and a global bucket. Each bucket is sorted along
    `n_curves` shifted Z-order curves (Chan, 1998), and each point is compared with the `reach`
    points on either side. Increasing `n_curves` or `reach` improves recall.

    The sorted rows are searched in blocks of `block_rows`, with `reach` rows of overlap on each
    side, so the result does not depend on partitioning.
    """
    if not k <= reach <= block_rows:
        raise ValueError("reach must lie between k and block_rows")
    positions = array(
        *[_z_order(feature_cols, shift=index / n_curves) for index in range(n_curves)]
    )
    point_cols = ["id", *feature_cols, "tags"]
    points = materialize(points.select(*point_cols, positions.alias("positions")))
    tags, curve = sort_array("tags"), col("curve")
    subset_buckets = transform(
        tags, lambda tag: xxhash64(curve, array_remove(tags, tag))
    )
    buckets = concat(array(curve.cast("bigint"), xxhash64(curve, tags)), subset_buckets)
    curve_points = points.select(
        *point_cols, posexplode("positions").alias("curve", "position")
    )
    bucketed = curve_points.withColumn("shelf", explode(buckets)).drop("curve")
    row_no = col("row_no")
    primary_block, *overlap_blocks = (
        floor((row_no + offset) / block_rows) for offset in (0, -reach, reach)
    )

    def search_block(block: pa.Table) -> pa.Table:
        (batch,) = block.sort_by("row_no").combine_chunks().to_batches()
        return _find_nearest_in_block(batch, list(feature_cols), k, reach)

    id_type = points.schema["id"].dataType.simpleString()
    candidates = (
        with_global_row_number(bucketed, ["shelf", "position", "id"], "row_no")
        .withColumn(
            "block", explode(array_distinct(array(primary_block, *overlap_blocks)))
        )
        .select(
            "block",
            row_no,
            "shelf",
            (col("block") == primary_block).alias("is_home"),
            *point_cols,
        )
        .groupBy("block")
        .applyInArrow(
            search_block, f"id {id_type}, neighbour {id_type}, distance double"
        )
    )
    deduplicated = candidates.repartition("id").distinct()
    return top_per_key(deduplicated, ["id"], ["distance", "neighbour"], k)


def _z_order(feature_cols: Sequence[str], shift: float) -> Column:
    """Return the position on a Z-order curve offset diagonally by fraction `shift` of its extent."""
    n_bits = _CURVE_BITS // len(feature_cols)
    cells = [
        floor(col(name) * _CELLS_PER_UNIT) + int(shift * 2**n_bits)
        for name in feature_cols
    ]

    def interleave_bits(position: Column, bit: Column) -> Column:
        return reduce(lambda acc, cell: acc * 2 + bit_get(cell, bit), cells, position)

    bit_indices = sequence(lit(n_bits - 1), lit(0))
    return aggregate(bit_indices, lit(0).cast("bigint"), interleave_bits)


def _find_nearest_in_block(
    points: pa.RecordBatch, feature_cols: list[str], k: int, reach: int
) -> pa.Table:
    """Find each `is_home` row's `k` nearest same-bucket rows within `reach` in a sorted block."""

    def get_windows(values: np.ndarray) -> np.ndarray:
        return sliding_window_view(np.pad(values, reach), 2 * reach + 1)

    buckets = points["shelf"].to_numpy()
    run_ids = np.cumsum(np.r_[True, buckets[1:] != buckets[:-1]])
    sq_distances = np.where(get_windows(run_ids) == run_ids[:, None], 0.0, np.inf)
    sq_distances[:, reach] = np.inf
    sq_distances[~points["is_home"].to_numpy(zero_copy_only=False)] = np.inf
    for word in _encode_tag_bitsets(points["tags"]):
        sq_distances += np.bitwise_count(get_windows(word) ^ word[:, None])
    for name in feature_cols:
        values = points[name].to_numpy()
        sq_distances += (get_windows(values) - values[:, None]) ** 2

    nearest = np.argpartition(sq_distances, min(k, 2 * reach), axis=1)[:, :k]
    row_idx, nearest_idx = np.nonzero(
        np.isfinite(np.take_along_axis(sq_distances, nearest, axis=1))
    )
    col_idx = nearest[row_idx, nearest_idx]
    ids = points["id"]
    return pa.table(
        [
            ids.take(row_idx),
            ids.take(row_idx + col_idx - reach),
            np.sqrt(sq_distances[row_idx, col_idx]),
        ],
        names=["id", "neighbour", "distance"],
    )


def _encode_tag_bitsets(tags: pa.ListArray) -> np.ndarray:
    """Encode each row's tags as a bitset, with one array of 64-bit words per 64 distinct tags."""
    codes = tags.flatten().dictionary_encode().indices.to_numpy().astype(np.uint64)
    bitsets = np.zeros((int(codes.max(initial=0)) // 64 + 1, len(tags)), np.uint64)
    row_idx = pc.list_parent_indices(tags).to_numpy()
    np.bitwise_or.at(bitsets, (codes // 64, row_idx), np.uint64(1) << (codes % 64))
    return bitsets
