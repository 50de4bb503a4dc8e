"""Partition vectors into overlapping shards of bounded size by recursive clustering.

A vector has the `HOME` role in its nearest shard. It is also a `MEMBER` of the second nearest, so
that the shards' graphs overlap, and a query-only `VISITOR` in any other shard with a nearby boundary.
An `IN_CORE` vector (see `dense_cores`) is never a query, so it is assigned only to its home shard.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, least, lit, pmod, xxhash64

from reelstrata.llm.proximity_graph import cluster_centres
from reelstrata.llm.tasks import explode_parts
from reelstrata.operators.joins import lookup
from reelstrata.operators.reports import union_all
from reelstrata.sources.scratch import materialize

VISITOR, MEMBER, HOME, IN_CORE = range(4)

_MAX_CLUSTERS = 256
_SAMPLES_PER_CLUSTER = 32
_ROUTING_BATCH_SIZE = 4096
# Well above rounding error and well below any meaningful difference in cosine similarity.
_TIE_TOLERANCE = 1e-9


def unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return `embedding` as L2-normalised float64 vectors. All must have the same dimension."""
    values = pa.chunked_array(rows["embedding"]).combine_chunks().flatten()
    vectors = values.to_numpy().astype(np.float64).reshape(len(rows), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_part(n_parts: Column) -> Column:
    """Hash each vector to one of its shard's `n_parts` tasks."""
    return pmod(xxhash64("id", "shard"), n_parts)


def assign_shards(assignments: DataFrame, shard_size: int, margin: float) -> DataFrame:
    """Return each vector's `id` and `embedding` once per `shard` in which it has a `role`.

    Args:
        assignments: A materialized table of `id`, `embedding`, `role` and `shard`, the string key
            of the group within which the vector is compared.
        shard_size: Maximum members per shard, including home vectors.
        margin: A vector is a visitor in shards whose boundary is within `margin / sqrt(dimension)`.
            The divisor accounts for how a distance shrinks when projected onto one direction.
    """
    rows = assignments.select("shard", "id", "embedding", "role")
    completed = []
    is_member = col("role") >= MEMBER
    n_members = col("n_members")
    for level in count():
        sizes = rows.groupBy("shard").agg(
            count_if(is_member).alias("n_members"), F.count("*").alias("n_rows")
        )
        oversized = materialize(sizes.filter(n_members > shard_size))
        if oversized.isEmpty():
            return union_all([*completed, rows])
        completed.append(rows.join(oversized, "shard", "left_anti"))
        rows = materialize(
            _split(lookup(rows, oversized, "shard"), shard_size, margin, level)
        )


def _split(rows: DataFrame, shard_size: int, margin: float, level: int) -> DataFrame:
    """Cluster a bounded sample of each shard's members, and route all its rows to the clusters."""
    # Allow for uneven cluster sizes and for each home vector being a member of two clusters.
    n_clusters = least(ceil(4 * col("n_members") / shard_size), lit(_MAX_CLUSTERS))
    n_parts = ceil(col("n_rows") / _ROUTING_BATCH_SIZE)
    sampling_hash = pmod(xxhash64("id", lit(level)), "n_members")
    sample = rows.filter(
        (col("role") >= MEMBER) & (sampling_hash < _SAMPLES_PER_CLUSTER * n_clusters)
    )

    def fit_centres(members: pa.Table) -> pa.Table:
        vectors = unit_vectors(members.sort_by("id"))
        centres = cluster_centres(vectors, members["n_clusters"][0].as_py(), seed=level)
        shard = members.select(["shard", "n_rows"])[:1]
        return shard.append_column("centres", [[centres.tobytes()]])

    def route_part(part: pa.Table, centres_row: pa.Table) -> pa.Table:
        part = part.sort_by("id")
        vectors = unit_vectors(part)
        centres = np.frombuffer(centres_row["centres"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        row, cluster, role = _assign_cluster_roles(
            vectors, part["role"].to_numpy(), centres, margin
        )
        shard_names = pa.array(
            [f"{part['shard'][0].as_py()}/{i}" for i in range(len(centres))]
        )
        routed_columns = {name: part[name].take(row) for name in ("id", "embedding")}
        return pa.table(
            {"shard": shard_names.take(cluster), **routed_columns, "role": role}
        )

    centres = (
        sample.withColumn("n_clusters", n_clusters)
        .groupBy("shard")
        .applyInArrow(fit_centres, "shard string, n_rows long, centres binary")
        .select("shard", "centres", explode_parts(n_parts).alias("part"))
    )
    columns = ["shard", "id", "embedding", "role"]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.select(columns).dtypes)
    parts = rows.select(*columns, assign_part(n_parts).alias("part")).groupBy(
        "shard", "part"
    )
    return parts.cogroup(centres.groupBy("shard", "part")).applyInArrow(
        route_part, schema
    )


def _assign_cluster_roles(
    vectors: np.ndarray, roles: np.ndarray, centres: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, cluster index and new role of each vector-to-cluster assignment."""
    # Break ties with noise so that duplicate vectors spread evenly over identical centres.
    noise = _TIE_TOLERANCE * np.random.default_rng(0).random(
        (len(vectors), len(centres))
    )
    similarities = vectors @ centres.T + noise
    ranked = np.argsort(-similarities, axis=1)
    rows = np.arange(len(vectors))
    nearest = ranked[:, 0]
    second = ranked[:, :2][:, -1]
    centre_distances = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[nearest]
    similarity_gaps = similarities[rows, nearest][:, None] - similarities
    in_margin = (
        similarity_gaps
        <= centre_distances * margin / np.sqrt(vectors.shape[1]) + 2 * _TIE_TOLERANCE
    )

    new_roles = np.where(in_margin & (roles != IN_CORE)[:, None], VISITOR, -1).astype(
        np.int32
    )
    new_roles[rows[roles == HOME], second[roles == HOME]] = MEMBER
    new_roles[rows, nearest] = roles
    row, cluster = np.nonzero(new_roles >= VISITOR)
    return row, cluster, new_roles[row, cluster]
