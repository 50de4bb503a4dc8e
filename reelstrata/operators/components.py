"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from reelstrata.operators.joins import lookup
from reelstrata.sources.scratch import ScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node of its `component`.

    Nodes are 64-bit integers. Edge direction, duplicate edges and self-loops are ignored.

    Each iteration contracts nodes into nearby nodes with lower hashes and drops the resulting
    self-loops. The graph shrinks fast, so long chains need few iterations and later ones are cheap.
    """
    remaining_edges = ScratchTable(_normalize_edges(edges))
    contractions = []
    while not remaining_edges.rows.isEmpty():
        contractions.append(
            materialize(_find_contraction_targets(remaining_edges.rows))
        )
        edges = remaining_edges.rows
        for endpoint in ("a", "b"):
            edges = lookup(edges, contractions[-1].toDF(endpoint, "into"), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("into", endpoint)
        remaining_edges = remaining_edges.replaced_by(_normalize_edges(edges))

    # Resolve contractions in reverse so that each join is no larger than that iteration's graph.
    labels = (contractions.pop() if contractions else remaining_edges.rows).toDF(
        "node", "component"
    )
    for contraction in reversed(contractions):
        labels = lookup(contraction, labels.toDF("into", "component"), "into", "left")
        labels = labels.select("node", coalesce("component", "into").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_contraction_targets(edges: DataFrame) -> DataFrame:
    """Map each `node` to a target `into` by two hops to the lowest-hash neighbour (or itself)."""
    min_hash_endpoint = when(xxhash64("a") < xxhash64("b"), col("a")).otherwise(
        col("b")
    )
    parents = (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("via")
        )
        .groupBy("node")
        .agg(min_by("via", xxhash64("via")).alias("via"))
    )
    return lookup(parents, parents.toDF("via", "into"), "via").select("node", "into")
