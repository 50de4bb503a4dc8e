"""Graph algorithms on team memberships (see `teams`), where members of a team are adjacent.

Member-to-member edges are never materialized, as a team of k would produce k * (k - 1). Messages
pass along bipartite edges (routes) from members to teams and back, so a step costs two
aggregations. Both use map-side combining, and joins split a hub or very large team across tasks.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, posexplode, when

from reelstrata.operators.components import connected_components
from reelstrata.operators.joins import lookup
from reelstrata.operators.reports import union_all
from reelstrata.session import configured, partitions_for
from reelstrata.sources.scratch import ScratchTable, materialize

# Steps planned as one job before the state is materialized and checked for convergence.
_STEPS_PER_JOB = 6
# A member or team with more routes than this is a hot key worth splitting across tasks.
_HUB_ROUTE_THRESHOLD = 1_000_000
_MIN_ROUTES_PER_TASK = 25_000
# Omit the stage ID from generated class names, or the JVM would recompile the code for every step.
_CODEGEN_REUSE_CONFIG = {"spark.sql.codegen.useIdInClassName": "false"}


class TeamGraph:
    """A materialized bipartite graph with a `node` ID per member and a `slot` ID per team.

    Each member also has a private slot with a negative ID, which acts as a self-loop carrying its
    own state. Each step therefore reads the state only once, so the query plan grows linearly with
    the number of steps rather than exponentially.
    """

    def __init__(self, memberships: DataFrame):
        weight = col("weight")
        members = memberships.groupBy("member").agg(
            F.min("seat").alias("node"),
            F.sum(weight * (col("size") - 1)).alias("link_weight"),
            F.sum(weight).alias("n_projects"),
        )
        slots = memberships.groupBy("team").agg(F.min("seat").alias("slot"))
        team_routes = lookup(lookup(memberships, slots, "team"), members, "member")
        private_routes = members.withColumn("slot", -1 - col("node"))
        self._routes = materialize(
            union_all(
                [
                    team_routes.select("node", "slot", weight, "link_weight"),
                    private_routes,
                ]
            )
        )
        self._is_private = col("slot") < 0
        self._members = self._routes.filter(self._is_private).select("node", "member")

    def components(self) -> DataFrame:
        """Label each `member` with its connected `component`."""
        return self._members.join(self._components(), "node").drop("node")

    def hops_from(self, source: str) -> DataFrame:
        """Return the shortest path length `hops` from `source` to every other reachable `member`.

        Uses breadth-first search with no depth limit. Each step expands only the frontier, and the
        routes of already expanded members are pruned as the search proceeds.
        """
        routes = ScratchTable(self._routes.select("node", "slot"))
        hops = col("hops")
        next_hops = F.min(when(self._is_private, hops).otherwise(hops + 1)).alias(
            "hops"
        )
        source_node = self._members.filter(col("member") == source)
        visited = [source_node.select("node", lit(0).alias("hops"))]
        for depth in count(0, _STEPS_PER_JOB):
            reached = visited[-1].filter(hops == depth)
            end_depth = depth + _STEPS_PER_JOB
            for level in range(depth, end_depth):
                sent = lookup(routes.rows, reached, "node")
                by_slot = sent.filter(self._is_private | (hops == level)).groupBy(
                    "slot"
                )
                received = lookup(routes.rows, by_slot.agg(next_hops), "slot")
                reached = received.groupBy("node").agg(F.min(hops).alias("hops"))
            reached = materialize(reached)
            visited.append(reached.filter(hops > depth))
            if reached.filter(hops == end_depth).isEmpty():
                routes.free()
                return self._members.join(union_all(visited[1:]), "node").drop("node")
            expanded = reached.filter(hops < end_depth)
            routes = routes.replaced_by(
                lookup(routes.rows, expanded, "node", "left_anti")
            )

    def page_rank(
        self, damping: float = 0.85, tolerance: float = 1e-8, max_steps: int = 300
    ) -> DataFrame:
        """Compute the PageRank `rank` (mean 1) per `member`, weighting edges by shared projects.

        Power iteration scales the error by `damping` per step. The graph is undirected, so the
        eigenvalues are real and Chebyshev semi-iteration (Golub and Varga, 1961) improves that from
        0.85 to 0.56, needing a third of the steps. A component has converged, and is excluded from
        further steps, once every member's relative residual is below `tolerance`.
        """
        is_private = self._is_private
        # Each member sends a `share` of its rank to each team and receives each team's total. Its
        # own contribution to those totals is cancelled by a negative `intake` on the private slot.
        out_weight = when(is_private, 1.0).otherwise(col("weight") / col("link_weight"))
        in_weight = when(is_private, -col("n_projects") / col("link_weight")).otherwise(
            1.0
        )
        weighted = self._routes.select(
            "node", "slot", out_weight.alias("share"), in_weight.alias("intake")
        )
        routes = ScratchTable(lookup(weighted, self._components(), "node"))

        def sum_private(name: str) -> Column:
            return F.sum(when(is_private, col(name)))

        rank = col("rank")
        prev_rank = col("earlier")
        momentum = col("momentum")
        state_aggs = [
            sum_private("earlier").alias("earlier"),
            sum_private("momentum").alias("momentum"),
        ]
        slot_aggs = [F.sum(rank * col("share")).alias("total"), *state_aggs]
        inflow = F.sum(col("total") * col("intake"))
        node_aggs = [
            inflow.alias("inflow"),
            sum_private("total").alias("rank"),
            *state_aggs,
        ]
        node_aggs.append(F.max("component").alias("component"))
        target_rank = 1 - damping + damping * col("inflow")
        next_state_cols = [
            "node",
            "component",
            (prev_rank + momentum * (target_rank - prev_rank)).alias("rank"),
            rank.alias("earlier"),
            # Momentum is a column so that steps reuse generated code. It is 1 only in the first.
            (4 / (4 - damping**2 * when(momentum == 1, 2).otherwise(momentum))).alias(
                "momentum"
            ),
            (F.abs(target_rank - rank) / greatest(rank, lit(1 - damping))).alias(
                "error"
            ),
        ]

        initial_cols = [
            lit(1.0).alias(name) for name in ("rank", "earlier", "momentum")
        ]
        checkpoint = ScratchTable(self._members.select("node", *initial_cols))
        converged = []
        join, step_config = self._step_plan()
        for _ in range(max_steps // _STEPS_PER_JOB):
            state = checkpoint.rows
            out_routes = routes.rows.select("node", "slot", "share")
            in_routes = routes.rows.select("node", "slot", "intake", "component")
            for _ in range(_STEPS_PER_JOB):
                sent = join(out_routes, state.hint("shuffle_hash"), "node")
                slot_totals = sent.groupBy("slot").agg(*slot_aggs)
                received = join(in_routes, slot_totals.hint("shuffle_hash"), "slot")
                state = (
                    received.groupBy("node").agg(*node_aggs).select(*next_state_cols)
                )
            with configured(state.sparkSession, step_config):
                checkpoint = checkpoint.replaced_by(state)
            unconverged = (
                checkpoint.rows.filter(col("error") >= tolerance)
                .select("component")
                .distinct()
            )
            if unconverged.isEmpty():
                routes.free()
                ranks = union_all([*converged, checkpoint.rows])
                return self._members.join(ranks, "node").select("member", "rank")
            converged.append(
                materialize(
                    lookup(checkpoint.rows, unconverged, "component", "left_anti")
                )
            )
            routes = routes.replaced_by(
                lookup(routes.rows, unconverged, "component", "left_semi")
            )
        raise ArithmeticError(f"PageRank did not settle within {max_steps} steps")

    def _step_plan(self) -> tuple[Callable[..., DataFrame], dict[str, str]]:
        """Choose the join function and Spark config for joining a step's sums to the routes.

        Sums are hash-joined in the tasks that computed them, and a job's steps reuse the shuffled
        routes. A step then takes two shuffles, no sort and no replanning between stages. Shuffling
        the sums again only pays off for a hub, where adaptive execution can split the skewed key.
        """
        endpoints = self._routes.select(
            posexplode(array("node", "slot")).alias("side", "end")
        )
        if (
            not endpoints.groupBy("side", "end")
            .count()
            .filter(col("count") > _HUB_ROUTE_THRESHOLD)
            .isEmpty()
        ):
            return lookup, _CODEGEN_REUSE_CONFIG
        max_partitions = 1 + self._routes.count() // _MIN_ROUTES_PER_TASK
        return lambda routes, sums, key: routes.join(sums, key), {
            **_CODEGEN_REUSE_CONFIG,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(
                min(max_partitions, partitions_for(self._routes))
            ),
        }

    def _components(self) -> DataFrame:
        team_routes = self._routes.filter(~self._is_private)
        representatives = team_routes.groupBy("slot").agg(F.min("node").alias("b"))
        return connected_components(
            lookup(team_routes, representatives, "slot").withColumnRenamed("node", "a")
        )
