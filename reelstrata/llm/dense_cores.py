"""Exclude the dense centres of very large near-duplicate clusters from the graph search.

Any two vectors within half the link distance of the same point are linked. Such a *core* therefore
only needs to be counted, whereas searching it would take quadratic time. Links between its vectors
and nearby vectors outside it are still searched for in both directions, so no link is lost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelstrata.llm.tasks import Batches, share
from reelstrata.llm.vector_shards import HOME, IN_CORE, VISITOR, unit_vectors
from reelstrata.operators.joins import lookup
from reelstrata.sources.scratch import materialize

# Minimum number of sampled vectors a cluster needs to form a core.
_MIN_SAMPLED = 8
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Radii:
    """Minimum cosine similarities to a centre to be `inside` its core or `near` enough to link."""

    inside: float
    near: float

    @classmethod
    def of(cls, min_cosine: float) -> "_Radii":
        # For unit vectors, cosine distance is proportional to squared Euclidean distance.
        distance = 1 - min_cosine
        return cls(
            1 - distance * 0.5**2 + _ROUNDING_TOLERANCE,
            1 - distance * 1.5**2 - _ROUNDING_TOLERANCE,
        )


def with_roles(points: DataFrame, sample: pa.Table, min_cosine: float) -> DataFrame:
    """Assign each point a `role` in its `shard`, and replicate it to the shards of nearby cores.

    Cores are detected in `sample`, a sample of the points, which bounds the number of cores.
    """
    home_points = points.withColumn("role", lit(HOME))
    shards = pc.unique(sample["shard"]).to_pylist()
    vectors = {
        shard: unit_vectors(sample.filter(pc.field("shard") == shard))
        for shard in shards
    }
    centres = {
        shard: found
        for shard in shards
        if len(found := _find_core_centres(vectors[shard], min_cosine))
    }
    if not centres:
        return home_points
    broadcast_centres = share(points.sparkSession, centres)
    radii = _Radii.of(min_cosine)

    def assign_roles(batches: Batches) -> Batches:
        for batch in batches:
            has_cores = pc.is_in(
                batch["shard"], pa.array(broadcast_centres.value.keys())
            )
            yield _batch_with_roles(batch.filter(pc.invert(has_cores)), HOME)
            for shard in (
                broadcast_centres.value.keys() & pc.unique(batch["shard"]).to_pylist()
            ):
                group = batch.filter(pc.equal(batch["shard"], shard))
                yield from _assign_core_roles(
                    group, shard, broadcast_centres.value[shard], radii
                )

    return materialize(points.mapInArrow(assign_roles, home_points.schema))


def core_links(assignments: DataFrame) -> DataFrame:
    """Return each core member's `id`, in-core link count `n_near` and root vector `joined_to`."""
    members = assignments.filter(col("role") == IN_CORE)
    cores = members.groupBy("shard").agg(
        F.sum("n_copies").alias("size"), F.min("id").alias("least")
    )
    n_near = (col("size") - col("n_copies")).alias("n_near")
    return lookup(members, cores, "shard").select(
        "id", n_near, col("least").alias("joined_to")
    )


def _find_core_centres(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    adjacency = vectors @ vectors.T >= min_cosine
    centres = []
    while (
        cluster_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= _MIN_SAMPLED:
        vector_sum = vectors[cluster_mask].sum(axis=0)
        centres.append(vector_sum / np.linalg.norm(vector_sum))
        adjacency[:, cluster_mask] = False
    return np.array(centres)


def _assign_core_roles(
    batch: pa.RecordBatch, shard: str, centres: np.ndarray, radii: _Radii
) -> Batches:
    cosines = unit_vectors(batch) @ centres.T
    assigned_core = np.where(
        cosines.max(axis=1) >= radii.inside, cosines.argmax(axis=1), -1
    )
    yield _batch_with_roles(batch, np.where(assigned_core < 0, HOME, VISITOR))
    rows, core_ids = np.nonzero(cosines >= radii.near)
    shards = pa.array(
        [f"{shard}/core{core_id}" for core_id in range(len(centres))]
    ).take(core_ids)
    replicas = batch.take(rows).set_column(
        batch.schema.get_field_index("shard"), "shard", shards
    )
    yield _batch_with_roles(
        replicas, np.where(assigned_core[rows] == core_ids, IN_CORE, VISITOR)
    )


def _batch_with_roles(batch: pa.RecordBatch, roles: np.ndarray | int) -> pa.RecordBatch:
    columns = dict(zip(batch.column_names, batch.columns))
    return pa.record_batch(columns | {"role": np.full(len(batch), roles, np.int32)})
