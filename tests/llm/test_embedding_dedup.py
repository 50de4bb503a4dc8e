"""Test graph-based embedding deduplication against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelstrata.llm import dense_cores, proximity_graph
from reelstrata.llm.embedding_dedup import GraphSettings, near_duplicate_vectors
from reelstrata.llm.vector_shards import HOME, MEMBER, assign_shards
from tests.helpers import collect_rows, collect_sorted_rows
from tests.llm.samples import reference_connected_components, table


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors():
    """Isolated vectors, pairs straddling the threshold, a chain, clusters and exact duplicates."""
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(700, 32)))
    pairs = base[:200] + rng.uniform(0.05, 0.25, (200, 1)) * l2_normalize(
        rng.normal(size=(200, 32))
    )
    chain = [
        np.cos(angle) * base[300] + np.sin(angle) * base[301]
        for angle in np.arange(0, 1.6, 0.1)
    ]
    cluster = base[400] + 0.14 * l2_normalize(rng.normal(size=(450, 32)))
    dense_cluster = base[401] + rng.exponential(0.06, (500, 1)) * l2_normalize(
        rng.normal(size=(500, 32))
    )
    duplicates = [*base[[0] * 30], *3 * base[:5], *dense_cluster[:9]]
    return np.vstack([base, pairs, chain, cluster, dense_cluster, duplicates]).astype(
        np.float32
    )


def test_edges_and_components_match_brute_force(spark, vectors):
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    normalized = l2_normalize(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings = table(
        spark, "embeddings", zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    result = near_duplicate_vectors(embeddings, settings=GraphSettings(shard_size=300))
    result = result.toPandas().sort_values("vec_id")
    assert (result.n_links <= adjacency.sum(axis=1) - 1).all()
    assert (result.n_links == adjacency.sum(axis=1) - 1).mean() > 0.99
    assert result.component_id.tolist() == list(components.values())
    assert (result.kept == (result.vec_id == result.component_id)).all()
    assert result.audited_recall.min() > 0.99


def test_recall_audit_raises_when_search_is_too_narrow(spark, vectors):
    embeddings = table(
        spark, "embeddings", [(n, v, 0) for n, v in enumerate(vectors[:900].tolist())]
    )
    narrow_settings = GraphSettings(
        shard_size=300, border=0.01, min_recall=0.99, max_attempts=1
    )
    with pytest.raises(ArithmeticError, match="audited links"):
        near_duplicate_vectors(embeddings, settings=narrow_settings)


def test_shard_size_is_bounded_for_parallel_vectors(spark):
    rows = [(n, [2.0**n, 0.0], "all", HOME) for n in range(100)]
    points = table(
        spark, "id long, embedding array<float>, shard string, role int", rows
    )
    assignments = assign_shards(points, shard_size=70, margin=0.6)
    sizes = (
        assignments.where(col("role") >= MEMBER)
        .groupBy("shard")
        .count()
        .toPandas()["count"]
    )
    assert sizes.max() <= 70
    assert collect_sorted_rows(assignments.where(col("role") == HOME).select("id")) == [
        (n,) for n in range(100)
    ]


def test_large_dense_cluster_is_not_replicated_to_all_its_shards(spark):
    cluster = 1 + np.random.default_rng(0).normal(0, 0.05, (3000, 32))
    rows = [("all", n, vector, 1) for n, vector in enumerate(cluster.tolist())]
    points = table(
        spark, "shard string, id long, embedding array<float>, n_copies long", rows
    )
    points_with_roles = dense_cores.with_roles(
        points, points.limit(100).toArrow(), 0.98
    )
    assert assign_shards(
        points_with_roles, shard_size=300, margin=0.6
    ).count() == 2 * len(rows)
    assert collect_sorted_rows(dense_cores.core_links(points_with_roles)) == [
        (n, 2999, 0) for n in range(3000)
    ]


def test_pruning_bounds_degree_and_search_from_medoids_finds_nearest_neighbours(
    vectors,
):
    nodes = l2_normalize(vectors[:700])
    queries = l2_normalize(vectors[700:900])
    sources, targets = proximity_graph.build_edges(nodes, degree=12, beam=12)
    assert np.bincount(sources).max() <= 12
    entry_points = np.tile(proximity_graph.medoids(nodes), (len(queries), 1))
    visited = proximity_graph.Graph.of(nodes, sources, targets).search(
        queries, entry_points, beam=12
    )
    cosines = np.vstack([block for _, block in visited])
    assert (cosines.argmax(axis=1) == np.arange(200)).mean() > 0.97
    assert (cosines > -2).mean() < 0.6


def test_invalid_vectors_have_no_edges(spark):
    valid = [1.0, 2.0]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, valid, None),
        (13, valid, None),
        (14, [*valid, 0.0], 1),
        (15, valid, 2),
    ]
    rows += [(20, valid, 1), (21, [1e30, 2e30], 1), (22, valid, 1)]
    result = near_duplicate_vectors(
        table(spark, "embeddings", rows).withColumn("id", lit(0))
    )
    assert collect_sorted_rows(result.drop("audited_recall")) == [
        *((n, 0, n, True) for n in range(16)),
        *((n, 2, 20, n == 20) for n in (20, 21, 22)),
    ]


def test_rows_with_duplicate_or_null_ids_are_separate_vectors(spark):
    east = [1.0, 0.0]
    north = [0.0, 1.0]
    west = [-1.0, 0.0]
    rows = [
        (1, east),
        (1, east),
        (1, north),
        (2, [0.1, 1.0]),
        (None, [1.0, 0.1]),
        (None, west),
    ]
    result = near_duplicate_vectors(
        table(spark, "embeddings", [(*row, 0) for row in rows])
    )
    assert Counter(collect_rows(result.drop("audited_recall"))) == {
        (1, 2, 1, True): 2,
        (1, 1, 1, True): 1,
        (2, 1, 1, False): 1,
        (None, 2, 1, False): 1,
        (None, 0, None, True): 1,
    }
