"""Graph algorithms implemented as joins and aggregations over an edge table.

Edges have a `source` and a `target`, both non-empty strings. Messages to a node are combined map-side
before each shuffle, so a high-degree node costs no more than its edges. Iterations are checkpointed in
the shared directory.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.scratch import (
    SizedCheckpoint,
    checkpoint,
    broadcast_if_small,
    checkpoint_with_size,
    materialize_to_parquet,
)

_POOL_NODE = ""
_STEPS_PER_CHECKPOINT = 5
_MERGES_PER_TABLE = 4
# Up to this many edges, an iteration broadcasts the edges instead of the node values.
_SMALL_GRAPH_EDGES = 100_000
# Shortcut edges are added after these shortest-path iterations, for nodes within the out-degree limit below.
_STEPS_WITH_SHORTCUTS = range(6, 11)
_SHORTCUT_FAN_OUT = 32
# Decimal addition is associative, unlike double addition. One spare digit of precision prevents rounding.
_COST_TYPE = "DECIMAL(37, 12)"
_STEP_COLUMNS = ("node", "next", "step_cost", "step_hops")


def page_rank(
    edges: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node`'s PageRank `score` after `num_iterations`. Each edge `weight` must be positive.

    Scores start uniform and sum to 1. A dangling node (no outgoing edges) distributes its score over all
    nodes. A virtual pool node receives a copy of the contributions to dangling nodes and redistributes
    it, so each iteration is a single join and sum, with no total to collect in between.
    """
    edges = checkpoint(edges)
    endpoints = F.stack(
        F.lit(2), "source", F.col("weight").cast("double"), "target", F.lit(0.0)
    ).alias("node", "weight")
    nodes = checkpoint_with_size(
        edges.select(endpoints).groupBy("node").agg(F.sum("weight").alias("outflow"))
    )
    uniform_prob = 1.0 / max(nodes.row_count, 1)
    is_dangling = (F.col("outflow") == 0).cast("double")
    receivers = F.stack(
        F.lit(2), "node", F.lit(1.0), F.lit(_POOL_NODE), is_dangling
    ).alias("receiver", "copy")

    edge_transitions = edges.join(
        nodes.hinted(), F.col("source") == F.col("node")
    ).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
        F.lit(0.0).alias("base"),
    )
    pool_transitions = nodes.rows.select(
        F.lit(_POOL_NODE),
        "node",
        F.lit(damping * uniform_prob),
        F.lit((1 - damping) * uniform_prob),
    )
    transitions = checkpoint_with_size(
        edge_transitions.union(pool_transitions)
        .join(nodes.hinted(), F.col("target") == F.col("node"))
        .select("source", "share", "base", receivers)
        .filter((F.col("copy") > 0) | (F.col("source") == _POOL_NODE))
        .groupBy(F.col("source").alias("node"), "receiver")
        .agg(
            *[
                F.sum(F.col(name) * F.col("copy")).alias(name)
                for name in ("share", "base")
            ]
        )
    )

    def sum_contributions(rows: DataFrame, contribution: Column) -> DataFrame:
        return rows.groupBy(F.expr("receiver AS node")).agg(
            F.sum(contribution).alias("score")
        )

    scores = sum_contributions(
        nodes.rows.select(receivers), F.col("copy") * uniform_prob
    )
    for iteration in range(1, num_iterations + 1):
        scores = sum_contributions(
            _join_outgoing_edges(transitions, scores), F.expr("score * share + base")
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0 and iteration < num_iterations:
            scores = checkpoint(scores)
    return scores.filter(F.col("node") != _POOL_NODE)


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins`, with its minimum `cost` and the fewest `hops` at that cost.

    Edge costs must be positive. They are summed exactly to twelve decimal places, and a total of 10^25
    raises an overflow error. Each iteration relaxes only the edges leaving the frontier, the nodes whose
    paths just improved. A high iteration count indicates long chains, so shortcut edges are added to let
    later iterations cover several hops at once.
    """
    adjacency = materialize_to_parquet(
        edges.selectExpr("source", "target", f"CAST(cost AS {_COST_TYPE})", "1L").toDF(
            *_STEP_COLUMNS
        ),
        "moves",
    )
    frontier = checkpoint_with_size(
        origins.distinct().selectExpr(
            "node", f"CAST(0 AS {_COST_TYPE}) AS cost", "0L AS hops"
        )
    )
    visited = frontier.rows
    for iteration in count(1):
        if not frontier.row_count:
            return _select_min_cost_paths(visited, "node").withColumn(
                "cost", F.col("cost").cast("double")
            )
        candidates = adjacency.join(frontier.hinted(), "node").selectExpr(
            "next AS node",
            f"CAST(cost + step_cost AS {_COST_TYPE}) AS cost",
            "hops + step_hops AS hops",
        )
        known_paths = visited.selectExpr("node AS known", "struct(cost, hops) AS path")
        is_dominated = F.expr("node = known AND path <= struct(cost, hops)")
        frontier = checkpoint_with_size(
            _select_min_cost_paths(candidates, "node").join(
                known_paths, is_dominated, "left_anti"
            )
        )
        visited = visited.union(frontier.rows)
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            visited = materialize_to_parquet(
                _select_min_cost_paths(visited, "node"), "paths"
            )
            frontier = frontier._replace(
                rows=materialize_to_parquet(frontier.rows, "frontier")
            )
        if iteration in _STEPS_WITH_SHORTCUTS and frontier.row_count:
            adjacency = _add_shortcut_edges(adjacency)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with a `group` label that identifies its connected component.

    Each round merges every node into the minimum of itself and its neighbours under a reseeded hash. That
    shrinks the graph by a constant fraction, so even long chains need only about log(n) rounds.
    """

    def select_min_hash_neighbours(links: DataFrame, level: int) -> DataFrame:
        def build_sort_key(col_name: str) -> Column:
            return F.struct(
                F.xxhash64(F.lit(str(level)), col_name).alias("order"),
                F.col(col_name).alias("name"),
            )

        min_node = F.min(F.least(build_sort_key("source"), build_sort_key("target")))[
            "name"
        ]
        return links.groupBy(F.col("source").alias("node")).agg(min_node.alias("group"))

    return _contract_until_converged(
        edges.withColumn("weight", F.lit(1)),
        select_min_hash_neighbours,
        keep_loops=False,
    )


def detect_communities(edges: DataFrame, resolution: float) -> DataFrame:
    """Assign each `node` to a community (`group`) by greedy modularity merging on edge `weight`.

    The gain from merging two nodes is their edge weight minus `resolution` times the weight expected
    from their volumes (weighted degrees). A node merges into the neighbour with the highest positive gain
    if that neighbour is larger and does not move itself, so every community is connected. Merged nodes are
    contracted into one. A hub linked to all nodes in proportion to their volume yields no gain.
    """

    def select_best_merges(links: DataFrame, level: int) -> DataFrame:
        volumes = checkpoint_with_size(
            links.groupBy("source").agg(F.sum("weight").cast("double").alias("own"))
        )
        total_volume = volumes.rows.agg(F.sum("own")).scalar()
        gain = (
            F.col("weight") - resolution * F.col("own") * F.col("other") / total_volume
        )
        is_larger = (F.col("other") > F.col("own")) | (
            (F.col("other") == F.col("own")) & F.expr("target > source")
        )
        candidates = (
            links.join(volumes.hinted(), "source")
            .join(volumes.hinted(volumes.rows.toDF("target", "other")), "target")
            .select(
                "source", "target", gain.alias("gain"), is_larger.alias("is_larger")
            )
            .filter((F.col("source") != F.col("target")) & (F.col("gain") > 0))
        )
        best_candidates = candidates.groupBy("source").agg(
            F.expr("max(struct(gain, is_larger, target)) AS best")
        )
        # In a chain, every node may target the next, blocking the merges. Defer the moves of half the targets.
        is_deferred = F.col("is_chosen") & (F.xxhash64(F.lit(str(level)), "node") > 0)
        merges = (
            best_candidates.filter("best.is_larger")
            .selectExpr(
                "stack(2, source, best.target, best.target, NULL) AS (node, partner)"
            )
            .groupBy("node")
            .agg(
                F.max("partner").alias("group"),
                F.expr("bool_or(partner IS NULL) AS is_chosen"),
            )
            .filter(F.col("group").isNotNull() & ~is_deferred)
            .drop("is_chosen")
        )
        merges = checkpoint(merges)
        return merges.join(
            merges.selectExpr("node AS leaver"), F.expr("group = leaver"), "left_anti"
        )

    return _contract_until_converged(edges, select_best_merges, keep_loops=True)


def attach_to_groups(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Propagate group labels from `members` (`node`, `group`, group `priority`) to all reachable nodes.

    Each unassigned node joins the neighbouring group with the highest priority, with ties broken by
    total edge `weight` to the group. Connected groups remain connected.
    """
    links = edges.selectExpr(
        "stack(2, source, target, target, source) AS (joiner, node)", "weight"
    )
    members = frontier = materialize_to_parquet(
        members.select("node", "group", "priority"), "members"
    )
    while not frontier.isEmpty():
        frontier = materialize_to_parquet(
            links.join(members.selectExpr("node AS joiner"), "joiner", "left_anti")
            .join(frontier, "node")
            .groupBy("joiner", "group", "priority")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("joiner")
            .agg(F.expr("max(struct(priority, weight, group)) AS best"))
            .selectExpr("joiner AS node", "best.group", "best.priority"),
            "members",
        )
        members = members.union(frontier)
    return members


def _contract_until_converged(
    edges: DataFrame,
    select_merges: Callable[[DataFrame, int], DataFrame],
    keep_loops: bool,
) -> DataFrame:
    """Contract an undirected graph until `select_merges` returns no more `node` to `group` merges."""
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    links = checkpoint(_summed(edges.select(both_directions, "weight")))
    nodes = links.select(
        F.col("source").alias("node"), F.col("source").alias("group")
    ).distinct()
    merge_history: list[SizedCheckpoint] = []
    while True:
        merges = checkpoint_with_size(
            select_merges(links, len(merge_history)).filter(
                F.col("node") != F.col("group")
            )
        )
        if not merges.row_count:
            break
        merge_history.append(merges)
        contracted = _relabel(
            _relabel(links, "source", merges.hinted()), "target", merges.hinted()
        )
        contracted = _summed(
            contracted
            if keep_loops
            else contracted.filter(F.col("source") != F.col("target"))
        )
        # Size estimates multiply at every join and survive checkpoints, stalling planning. Parquet resets them.
        links = (
            checkpoint(contracted)
            if len(merge_history) % _MERGES_PER_TABLE
            else materialize_to_parquet(contracted, "links")
        )

    for level, merges in enumerate(merge_history, start=1):
        nodes = _relabel(nodes, "group", merges.hinted())
        if level % (2 * _MERGES_PER_TABLE) == 0:
            nodes = checkpoint(nodes)
    return nodes


def _relabel(rows: DataFrame, col_name: str, merges: DataFrame) -> DataFrame:
    """Replace each node ID in `col_name` with the group it was merged into, if any."""
    joined = rows.join(merges.toDF(col_name, "moved_to"), col_name, "left")
    return joined.selectExpr(
        f"* EXCEPT (`{col_name}`, moved_to)",
        f"coalesce(moved_to, `{col_name}`) AS `{col_name}`",
    )


def _summed(links: DataFrame) -> DataFrame:
    return links.groupBy("source", "target").agg(F.expr("sum(weight) AS weight"))


def _join_outgoing_edges(edges: SizedCheckpoint, node_values: DataFrame) -> DataFrame:
    """Join `node_values` (one row per `node`) to each node's outgoing edges for one iteration."""
    if edges.row_count <= _SMALL_GRAPH_EDGES and edges.fits_broadcast:
        # The edge broadcast is reused by all iterations up to the next checkpoint.
        return node_values.join(edges.hinted(), "node")
    return edges.rows.join(broadcast_if_small(node_values), "node")


def _select_min_cost_paths(paths: DataFrame, *ends: str) -> DataFrame:
    """Return the minimum-cost path for each `ends` key, breaking ties by fewest hops."""
    best = F.min(F.struct(*paths.drop(*ends).columns)).alias("best")
    return paths.groupBy(*ends).agg(best).select(*ends, "best.*")


def _add_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Add two-edge shortcuts among nodes with low out-degree. Costs sum exactly, so results are unchanged."""
    low_degree_nodes = (
        edges.groupBy("node").count().filter(F.col("count") <= _SHORTCUT_FAN_OUT)
    )
    eligible_edges = edges.join(
        broadcast_if_small(low_degree_nodes), "node", "left_semi"
    )
    shortcuts = eligible_edges.join(
        eligible_edges.toDF("next", "beyond", "more_cost", "more_hops"), "next"
    ).selectExpr(
        "node",
        "beyond",
        f"CAST(step_cost + more_cost AS {_COST_TYPE})",
        "step_hops + more_hops",
    )
    return materialize_to_parquet(
        _select_min_cost_paths(
            edges.union(shortcuts.filter("node != beyond")), "node", "next"
        ),
        "shortcuts",
    )
