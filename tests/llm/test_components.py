"""Test connected components and within-group links against a pure Python reference implementation."""

import random
from itertools import combinations, pairwise

import numpy as np

from spokeline.llm.components import find_connected_components, find_local_roots
from spokeline.llm.group_links import find_links_within_groups
from spokeline.llm.tasks import scratch_tables
from tests.llm.corpus import create_arrow_df, reference_components


def test_local_roots_match_reference_on_random_graph():
    src, dst = np.random.default_rng(0).integers(300, size=(2, 200))
    assert dict(enumerate(find_local_roots(300, src, dst))) == reference_components(
        range(300), zip(src, dst)
    )


def test_components_handle_long_chains_hubs_and_duplicate_edges(spark, as_if_large):
    shuffled_ids = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *pairwise(shuffled_ids),
        *pairwise(range(1000, 1200)),
        *[(2**62, leaf) for leaf in range(2000, 2200)] * 2,
    ]
    components_df = find_connected_components(
        create_arrow_df(spark, edges, "a LONG, b LONG")
    ).rows
    assert dict(components_df.collect()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_multi_block_groups_match_all_pairs_components(spark):
    def is_close(payloads, left, right):
        assert len(payloads) <= 60, "a task sees two blocks at most"
        return abs(payloads.to_numpy()[left, None] - payloads.to_numpy()[right]) <= 2

    rng = random.Random(2)
    members = [
        (0, node_id, rng.choice([50, rng.randrange(200)])) for node_id in range(120)
    ]
    members += [(1, 200, 1), (1, 201, 3), (1, 202, 9), (2, 203, 1)]
    members_df = create_arrow_df(spark, members, "group LONG, id LONG, payload LONG")
    members_df = members_df.selectExpr("*", "1 AS weight", "id AS centrality")
    with scratch_tables(spark, "test") as store:
        actual_edges = (
            find_links_within_groups(members_df, is_close, 16, store)
            .select("id", "root")
            .collect()
        )
    reference_edges = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and abs(a[2] - b[2]) <= 2
    ]
    node_ids = [member[1] for member in members]
    assert reference_components(node_ids, actual_edges) == reference_components(
        node_ids, reference_edges
    )
    assert len(actual_edges) < len(reference_edges) / 2
