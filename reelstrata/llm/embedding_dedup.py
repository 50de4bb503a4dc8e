"""Find near-duplicate vectors by cosine similarity using a proximity graph.

1. Identical vectors are deduplicated, the dense cores of very large clusters are counted, and all
   vectors are partitioned into overlapping shards of bounded size.
2. Each shard builds a robust-pruned graph, and each node's adjacency lists are merged.
3. Each vector runs a greedy search from the medoids of every shard it is in or near, expanding the
   search while it keeps finding nodes in range. Candidates are verified in double precision.
4. A sample of vectors is compared with all others by brute force. If recall on that sample is too
   low, the search is retried with a wider shard border and beam.

A link is counted only in its target's home shard, which avoids double counting. Tasks emit counts
and a spanning forest instead of pairs, so a dense cluster of n vectors produces n rows.
"""

from dataclasses import dataclass, replace
from math import inf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    flatten,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from reelstrata.llm import dense_cores, proximity_graph
from reelstrata.llm.arrays import UnionFind, run_offsets
from reelstrata.llm.tasks import (
    Batches,
    sample_by_hash,
    explode_parts,
    share,
    repartition_and_group,
    total,
)
from reelstrata.llm.vector_shards import (
    HOME,
    IN_CORE,
    MEMBER,
    assign_shards,
    assign_part,
    unit_vectors,
)
from reelstrata.operators.components import connected_components
from reelstrata.operators.joins import lookup
from reelstrata.operators.reports import union_all
from reelstrata.sources.scratch import materialize

# The search expands nodes within this multiple of the link distance.
_SEARCH_RADIUS_FACTOR = 1.5


@dataclass(frozen=True)
class GraphSettings:
    """Graph search parameters that trade cost against recall.

    Attributes:
        shard_size: Maximum number of nodes in a shard's graph.
        degree: Maximum number of edges per node in a shard.
        beam: Beam width of the greedy search.
        border: How far the search extends into a neighbouring shard, in standard deviations of a
            link's length along any one direction.
        n_audited: Maximum number of vectors sampled for the brute-force recall audit.
        min_recall: Minimum fraction of the audited links that the search must find.
        max_attempts: Maximum number of search attempts. Each retry doubles `beam` and `border`.
    """

    shard_size: int = 2048
    degree: int = 16
    beam: int = 12
    border: float = 3.0
    n_audited: int = 1000
    min_recall: float = 0.95
    max_attempts: int = 5


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link vectors with equal label and dimension whose cosine similarity is at least `min_cosine`.

    A vector gets no links if it is null, empty or zero, contains a null or non-finite component, or
    has a null label. Every row counts as a vector, including duplicate rows and rows with a null or
    duplicate id. `component_id` is null only if the component has no non-null id. No link is below
    `min_cosine`.

    Args:
        embeddings: DataFrame with `vec_id`, `label` and `embedding`.
        min_cosine: Minimum cosine similarity for a link, evaluated in double precision.
        settings: Graph search parameters.

    Returns:
        Each row's `vec_id`; `n_links`; `component_id`, the minimum id in its connected component;
        `kept`, whether that is its own id; and `audited_recall`, which is the same in every row and
        is null if no audited vector has a link.

    Raises:
        ArithmeticError: No attempt reached `settings.min_recall`.
    """
    vec_id = col("vec_id")
    embedding = col("embedding")
    shard = concat_ws(":", size(embedding), F.hex(col("label").cast("string")))
    digest = struct(
        *(xxhash64(lit(n), shard, embedding).alias(n) for n in ("high", "low"))
    )
    content = when(
        _is_valid_embedding(embedding) & col("label").isNotNull(), digest
    ).alias("content")
    rows = embeddings.select(
        vec_id.cast("long"), embedding, shard.alias("shard"), content
    )
    row_keys = materialize(rows.select(vec_id, "content"))
    points = _deduplicate_points(rows, row_keys)

    links, recall = _search_with_recall_check(
        points.drop("content", "first_id"), min_cosine, settings
    )
    degrees = links.groupBy("id").agg(F.sum("n_near").alias("n_near"))
    components = connected_components(links.select("id", "joined_to").toDF("a", "b"))
    linked = materialize(
        components.toDF("id", "component").join(points.select("id", "first_id"), "id")
    )
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("leader"))
    canonical_ids = lookup(linked, min_ids, "component").select("id", "leader")
    results = (
        points.drop("embedding")
        .join(degrees, "id", "left")
        .join(canonical_ids, "id", "left")
    )

    n_links = coalesce(col("n_copies") - 1, lit(0)) + coalesce("n_near", lit(0))
    component_id = coalesce("leader", "first_id", vec_id)
    return lookup(row_keys, results, "content", "left").select(
        vec_id,
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _deduplicate_points(rows: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row per non-null `content` digest, with `n_copies`, `first_id` and a unique `id`.

    `id` is `first_id`, falling back to part of the digest if that id is null or duplicated.
    """
    id_counts = row_keys.groupBy(col("vec_id").alias("first_id")).agg(
        count("*").alias("n_uses")
    )
    duplicate_ids = materialize(id_counts.filter(col("n_uses") > 1))
    points = (
        rows.dropna(subset="content")
        .groupBy("content", "shard", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("n_copies"))
    )
    point_id = coalesce(when(isnull("n_uses"), col("first_id")), "content.high")
    keyed_points = lookup(points, duplicate_ids, "first_id", "left").withColumn(
        "id", point_id
    )
    return materialize(keyed_points.drop("n_uses"))


def _is_valid_embedding(embedding: Column) -> Column:
    # Spark orders NaN above infinity, and an `array_contains` miss is null if any element is null.
    minimum = array_min(embedding)
    maximum = array_max(embedding)
    has_no_null = array_contains(embedding, lit(inf).cast("float")).isNotNull()
    return (
        has_no_null
        & (minimum > -inf)
        & (maximum < inf)
        & ((minimum != 0) | (maximum != 0))
    )


def _search_with_recall_check(
    points: DataFrame, min_cosine: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    sample = sample_by_hash(points, settings.n_audited, "id")
    sample_ids = sample["id"].to_pylist()
    exact_counts = dict(
        zip(sample_ids, _count_by_brute_force(points, sample, min_cosine))
    )
    linked_ids = [point_id for point_id in sample_ids if exact_counts[point_id]]
    groups = dense_cores.with_roles(points, sample, min_cosine)
    for _ in range(settings.max_attempts):
        graph_links = _search_neighbours(points, groups, min_cosine, settings)
        links = materialize(graph_links.union(dense_cores.core_links(groups)))
        if not linked_ids:
            return links, None
        counts = (
            links.filter(col("id").isin(linked_ids))
            .groupBy("id")
            .sum("n_near")
            .collect()
        )
        # Macro-average over vectors so that one large cluster cannot mask misses in small ones.
        recall = sum(n / exact_counts[point_id] for point_id, n in counts) / len(
            linked_ids
        )
        if recall >= settings.min_recall:
            return links, float(recall)
        settings = replace(settings, beam=2 * settings.beam, border=2 * settings.border)
    raise ArithmeticError(f"the search found only {recall:.1%} of the audited links")


def _count_by_brute_force(
    points: DataFrame, sample: pa.Table, min_cosine: float
) -> np.ndarray:
    """Return the exact link count of each sampled vector, excluding its exact duplicates."""
    shards = sample["shard"].to_numpy()
    rows_by_shard = {shard: np.flatnonzero(shards == shard) for shard in set(shards)}
    queries = {
        shard: (rows, sample["id"].to_numpy()[rows], unit_vectors(sample.take(rows)))
        for shard, rows in rows_by_shard.items()
    }
    broadcast_queries = share(points.sparkSession, queries)
    n_queries = len(sample)

    def count_links(batches: Batches) -> np.ndarray:
        counts = np.zeros(n_queries)
        for batch in batches:
            for shard in (
                broadcast_queries.value.keys() & pc.unique(batch["shard"]).to_pylist()
            ):
                rows, ids, vectors = broadcast_queries.value[shard]
                group = batch.filter(pc.equal(batch["shard"], shard))
                links = vectors @ unit_vectors(group).T >= min_cosine
                links &= ids[:, None] != group["id"].to_numpy()
                counts[rows] += links @ group["n_copies"].to_numpy()
        return counts

    return total(points, count_links, (n_queries,))


def _search_neighbours(
    points: DataFrame, groups: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return partial link counts (`n_near`) and spanning forest edges (`joined_to`) by `id`."""
    link_distance = sqrt(2 - 2 * min_cosine)
    sharded = assign_shards(
        groups, settings.shard_size, settings.border * link_distance
    )
    members = sharded.filter(col("role") >= MEMBER)

    def build_adjacency(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        vectors = unit_vectors(shard).astype(np.float32)
        sources, targets = proximity_graph.build_edges(
            vectors, settings.degree, settings.beam
        )
        offsets = run_offsets(np.bincount(sources, minlength=len(ids)))
        return pa.table(
            {"id": ids, "edges": pa.ListArray.from_arrays(offsets, ids[targets])}
        )

    def search_part(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        is_node = pc.field("edges").is_valid()
        return _search_shard(
            rows.filter(~is_node), rows.filter(is_node), min_cosine, settings.beam
        )

    adjacency = repartition_and_group(members, "shard").applyInArrow(
        build_adjacency, "id long, edges array<long>"
    )
    merged_edges = array_distinct(flatten(collect_list("edges"))).alias("edges")
    nodes = (
        adjacency.groupBy("id")
        .agg(merged_edges)
        .join(points.select("id", "n_copies"), "id")
    )

    # Split a skewed shard's queries across several tasks, each with a full copy of its graph.
    part_counts = sharded.groupBy("shard").agg(
        ceil(count_if(col("role") != IN_CORE) / (4 * settings.shard_size)).alias(
            "n_parts"
        ),
        bool_or(col("role") >= MEMBER).alias("has_graph"),
    )
    part_counts = materialize(
        part_counts.filter("has_graph AND n_parts > 0").drop("has_graph")
    )
    sharded = lookup(sharded, part_counts, "shard").withColumn(
        "query_part", assign_part(col("n_parts"))
    )
    visitors = sharded.filter(col("role") < MEMBER).withColumn(
        "part", col("query_part")
    )
    members = sharded.filter(col("role") >= MEMBER).withColumn(
        "part", explode_parts(col("n_parts"))
    )
    # Send edges to the tasks as separate rows to keep the vectors out of the join on id.
    graphs = members.select("shard", "part", "id").join(nodes, "id")
    task_rows = union_all([members, visitors, graphs])
    schema = "id long, n_near long, joined_to long"
    return repartition_and_group(task_rows, "shard", "part").applyInArrow(
        search_part, schema
    )


def _search_shard(
    points: pa.Table, nodes: pa.Table, min_cosine: float, beam: int
) -> pa.Table:
    """Search the shard's members for this task's queries. `nodes` must be in member order."""
    ids = points["id"].to_numpy()
    roles = points["role"].to_numpy()
    vectors = unit_vectors(points)
    members = np.flatnonzero(roles >= MEMBER)
    in_part = points["query_part"].to_numpy() == points["part"].to_numpy()
    queries = np.flatnonzero(in_part & (roles != IN_CORE))
    graph = _build_shard_graph(nodes, vectors[members].astype(np.float32))
    # Extra entry point: a member's own node, or a node adjacent by id for a query-only visitor.
    seed_nodes = np.minimum(np.searchsorted(members, queries), len(members) - 1)
    medoids = np.tile(proximity_graph.medoids(graph.vectors), (len(queries), 1))
    entry_points = np.column_stack([medoids, seed_nodes])

    weights = np.where(roles[members] >= HOME, nodes["n_copies"].to_numpy(), 0)
    n_near = np.zeros(len(ids), np.int64)
    forest = UnionFind(len(ids))
    # Relax the threshold to allow for float32 rounding error.
    candidate_cosine = min_cosine - 1e-4
    search_cosine = 1 - _SEARCH_RADIUS_FACTOR**2 * (1 - candidate_cosine)
    for block, cosines in graph.search(
        vectors[queries].astype(np.float32), entry_points, beam, search_cosine
    ):
        query, node = np.nonzero(cosines >= candidate_cosine)
        a, b = queries[block][query], members[node]
        is_link = (a != b) & (
            proximity_graph.paired_dots(vectors, vectors, a, b) >= min_cosine
        )
        np.add.at(n_near, a[is_link], weights[node[is_link]])
        forest.link(a[is_link], b[is_link])

    joined_to = ids.copy()
    children, roots = forest.spanning_links()
    joined_to[children] = ids[roots]
    links = pa.table({"id": ids, "n_near": n_near, "joined_to": joined_to})
    return links.filter((n_near > 0) | (joined_to != ids))


def _build_shard_graph(members: pa.Table, vectors: np.ndarray) -> proximity_graph.Graph:
    """Build the subgraph of the merged graph induced by a shard's members."""
    edges = members["edges"].combine_chunks()
    targets = (
        pc.index_in(edges.flatten(), members["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    sources = pc.list_parent_indices(edges).to_numpy()[targets >= 0]
    targets = targets[targets >= 0]
    return proximity_graph.Graph.of(vectors, sources, targets)
