"""Find connected members within groups of any size, without materializing all pairs."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.components import find_local_roots
from spokeline.llm.tasks import ArrowColumns, KernelOutput, Materializer, map_groups
from spokeline.scratch import broadcast_if_small, checkpoint_with_size

# Takes a tile's payloads and its left and right row indices, and returns a mask of the matching pairs.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

_FOREST_DDL = "group LONG, id LONG, root LONG"


def find_links_within_groups(
    members_df: DataFrame,
    compare: Comparison,
    block_weight: int,
    materialize: Materializer,
) -> DataFrame:
    """Return (`id`, `root`) edges with the same connectivity as an all-pairs comparison within each `group`.

    `members_df` has columns `group`, `id`, `payload` (the value to compare), `weight` and `centrality`. Groups
    are hash-partitioned into blocks of about `block_weight`, and a task processes at most two blocks at a time.

    Each block is first compared with itself and with the anchor, its group's most central member.
    Members connected to the anchor need not be compared with each other, so a group of near-duplicates
    takes linear time. Only the remaining unmatched members are then compared with all blocks.
    """
    members_df = materialize(members_df)
    kernel = partial(_build_tile_forest, compare)
    num_blocks = F.ceil(F.sum("weight") / block_weight)
    large_groups = checkpoint_with_size(
        members_df.groupBy("group")
        .agg(
            F.least(num_blocks, F.count("*")).alias("blocks"),
            F.max_by("id", "centrality").alias("anchor"),
        )
        .filter("blocks > 1")
    )
    block_ids_expr = "if(id = anchor, sequence(0, blocks - 1), array(pmod(xxhash64(id), coalesce(blocks, 1))))"
    partitioned_df = members_df.join(large_groups.hinted(), "group", "left").selectExpr(
        "group",
        "id",
        "payload",
        "id <=> anchor AS is_anchor",
        f"explode({block_ids_expr}) AS block",
    )
    forests_df = map_groups(partitioned_df, ["group", "block"], kernel, _FOREST_DDL)
    if not large_groups.row_count:
        return forests_df

    forests_df = materialize(forests_df)
    anchored_df = (
        forests_df.join(large_groups.hinted(), "group")
        .filter("root = anchor")
        .select("group", "id", "root")
    )
    flagged_df = materialize(
        members_df.join(large_groups.hinted(), "group")
        .join(broadcast_if_small(anchored_df), ["group", "id"], "left")
        .selectExpr(
            "group",
            "id",
            "payload",
            "weight",
            "root IS NULL AND id != anchor AS is_stray",
        )
    )
    unmatched_forests_df = map_groups(
        _tile_unmatched_members(flagged_df, block_weight),
        ["group", "first", "second"],
        kernel,
        _FOREST_DDL,
    )
    return forests_df.union(unmatched_forests_df)


def _tile_unmatched_members(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition unmatched members into each group's first blocks and pair those with every block in the group."""
    block_counts_df = members_df.groupBy("group").agg(
        *[
            F.expr(
                f"least(ceil(sum(if({predicate}, weight, 0)) / {block_weight}), count_if({predicate})) AS {name}"
            )
            for name, predicate in (("strays", "is_stray"), ("others", "NOT is_stray"))
        ]
    )
    return (
        members_df.join(
            broadcast_if_small(block_counts_df.filter("strays > 0")), "group"
        )
        .selectExpr(
            "*",
            "if(is_stray, pmod(xxhash64(id), strays), strays + pmod(xxhash64(id), others)) AS block",
            "explode(sequence(0, strays + if(is_stray, others, 0) - 1)) AS partner",
        )
        .selectExpr(
            "group",
            "id",
            "payload",
            "NOT is_stray AS is_anchor",
            "block",
            "least(block, partner) AS first",
            "greatest(block, partner) AS second",
        )
    )


def _build_tile_forest(compare: Comparison, tile: ArrowColumns) -> KernelOutput:
    """Yield an edge from each non-root row to its component's root within the tile, preferring anchors as roots."""
    ids = tile["id"].to_numpy()
    block_ids = tile["block"].to_numpy()
    left = np.flatnonzero(block_ids == block_ids.min())
    right = np.flatnonzero(block_ids == block_ids.max())
    left_matches, right_matches = np.nonzero(compare(tile["payload"], left, right))
    order = np.lexsort([ids, ~tile["is_anchor"].to_numpy(zero_copy_only=False)])
    ranks = np.argsort(order)
    ids = ids[order]
    roots = ids[
        find_local_roots(
            len(ids), ranks[left[left_matches]], ranks[right[right_matches]]
        )
    ]
    has_parent = roots != ids
    if has_parent.any():
        yield tile["group"][: has_parent.sum()], ids[has_parent], roots[has_parent]
