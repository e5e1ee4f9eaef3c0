"""Tests that compare the graph algorithms with pure Python reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

import pytest

from spokeline.analytics import network
from spokeline.operators import graph
from spokeline.plans import archive
from spokeline.scratch import SizedCheckpoint
from tests.helpers import to_multiset, run_duckdb, create_df, create_trips_from_routes


def load_routes(data_dir):
    return run_duckdb(
        data_dir, "SELECT from_station_name, to_station_name FROM ({{archive_trips}})"
    )[1]


def make_station_chain(prefix, length):
    """Return the edges of a path graph with station names in shuffled order."""
    return list(
        pairwise(
            f"{prefix}{number}"
            for number in random.Random(2).sample(range(length), length)
        )
    )


def compute_page_rank(routes):
    stations = {station for route in routes for station in route}
    out_degree = Counter(origin for origin, _ in routes)
    scores = dict.fromkeys(stations, 1 / len(stations))
    for _ in range(20):
        contributions = dict.fromkeys(
            stations, sum(scores[s] for s in stations - set(out_degree)) / len(stations)
        )
        for origin, destination in routes:
            contributions[destination] += scores[origin] / out_degree[origin]
        scores = {
            station: 0.15 / len(stations) + 0.85 * total
            for station, total in contributions.items()
        }
    return scores


def compute_shortest_paths(edges, origin):
    paths, queue = {}, [(Decimal(0), 0, origin)]
    while queue:
        cost, hops, station = heapq.heappop(queue)
        if station not in paths:
            paths[station] = (station, float(cost), hops)
            for source, target, seconds in edges:
                if source == station:
                    heapq.heappush(
                        queue, (cost + Decimal(str(seconds)), hops + 1, target)
                    )
    return paths.values()


def compute_connected_components(routes):
    components = {station: {station} for route in routes for station in route}
    for origin, destination in routes:
        merged = components[origin] | components[destination]
        components |= dict.fromkeys(merged, merged)
    return [
        (s, min(members), len(members), sum(origin in members for origin, _ in routes))
        for s, members in components.items()
    ]


def test_pagerank_with_dangling_nodes_and_self_loops(spark, as_if_large):
    routes = [("A", "B")] * 3 + [
        ("A", "A"),
        ("B", "A"),
        ("B", "dead end"),
        ("source", "A"),
        ("X", "Y"),
    ]
    assert dict(
        network.compute_station_pagerank(
            create_trips_from_routes(spark, routes)
        ).collect()
    ) == pytest.approx(compute_page_rank(routes), rel=1e-9)


def test_pagerank_without_dangling_nodes(spark, awkward_dir):
    scores = dict(archive.station_flow_rank(spark, awkward_dir).collect())
    assert scores == pytest.approx(
        compute_page_rank(load_routes(awkward_dir)), rel=1e-9
    )


def test_connected_components_ignore_edge_direction_in_long_chains(spark, as_if_large):
    alternating_edges = [
        route[:: 1 if i % 2 else -1]
        for i, route in enumerate(make_station_chain("c", 400))
    ]
    routes = (
        alternating_edges
        + [("hub", f"s{i}") for i in range(50)]
        + [("alone", "alone")] * 2
    )
    assert to_multiset(
        network.find_station_networks(create_trips_from_routes(spark, routes))
    ) == to_multiset(compute_connected_components(routes))


def test_connected_components_on_sample_archive(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert to_multiset(archive.station_networks(spark, data_dir)) == to_multiset(
        compute_connected_components(load_routes(data_dir))
    )


def test_shortest_paths_on_long_chain_with_ties(spark, either_size):
    chain_edges = make_station_chain("c", 120)
    nodes = [chain_edges[0][0], *(target for _, target in chain_edges)]
    edges = [(*edge, 10.0) for edge in chain_edges] + [
        (nodes[i], nodes[i + 2], 20.0 + i % 2) for i in range(0, 100, 7)
    ]
    edges += [
        (nodes[0], nodes[-1], 5000.0),
        (nodes[60], nodes[0], 1.0),
        ("unreached", nodes[0], 1.0),
    ]
    edges_df = create_df(spark, edges, "source STRING, target STRING, cost DOUBLE")
    origin_df = create_df(spark, [nodes[:1]], "node STRING")
    assert to_multiset(graph.shortest_paths(edges_df, origin_df)) == to_multiset(
        compute_shortest_paths(edges, nodes[0])
    )


@pytest.mark.parametrize("shortcuts", [True, False])
def test_fractional_cost_ties_do_not_depend_on_shortcut_edges(
    spark, monkeypatch, shortcuts
):
    if not shortcuts:
        monkeypatch.setattr(graph, "_STEPS_WITH_SHORTCUTS", ())
    edges = [(f"s{i}", f"s{i + 1}", (0.1, 0.7, 0.2)[i % 3]) for i in range(24)]
    edges += [(f"s{i}", f"s{i + 2}", 0.8) for i in range(0, 24, 3)]
    edges_df = create_df(spark, edges, "source STRING, target STRING, cost DOUBLE")
    paths = graph.shortest_paths(
        edges_df, create_df(spark, [["s0"]], "node STRING")
    ).collect()
    assert ("s24", 8.0, 16) in paths and to_multiset(paths) == to_multiset(
        compute_shortest_paths(edges, "s0")
    )


def test_shortest_paths_expands_only_frontier_nodes(spark, monkeypatch):
    frontier_sizes = []
    original_hinted = SizedCheckpoint.hinted
    monkeypatch.setattr(
        SizedCheckpoint,
        "hinted",
        lambda frontier: frontier_sizes.append(frontier.row_count)
        or original_hinted(frontier),
    )
    edges = [("hub", f"s{i}", 1.0) for i in range(50)] + [
        ("s0", "far", 1.0),
        ("far", "end", 1.0),
        ("end", "hub", 1.0),
    ]
    edges_df = create_df(spark, edges, "source STRING, target STRING, cost DOUBLE")
    assert (
        graph.shortest_paths(
            edges_df, create_df(spark, [["hub"]], "node STRING")
        ).count()
        == 53
    )
    assert frontier_sizes == [1, 50, 1, 1]


@pytest.mark.parametrize("sample", [True, False])
def test_travel_times_from_busiest_station(spark, data_root, awkward_dir, sample):
    data_dir = str(data_root / "sf0.01") if sample else awkward_dir
    visits = Counter(station for route in load_routes(data_dir) for station in route)
    _, edges = run_duckdb(
        data_dir,
        """SELECT from_station_name, to_station_name, list_sort(list(seconds))[(count(*) + 1) // 2]
           FROM ({{archive_trips}}) WHERE seconds > 0 GROUP BY 1, 2 HAVING count(*) >= 3""",
    )
    hub = min(visits, key=lambda station: (-visits[station], station))
    assert to_multiset(archive.hub_travel_times(spark, data_dir)) == to_multiset(
        compute_shortest_paths(edges, hub)
    )


def test_zones_recover_communities_that_share_a_hub(spark):
    rng = random.Random(4)
    communities = [[f"{prefix}{number}" for number in range(8)] for prefix in "abcdef"]
    routes = [("alone", "alone")]
    for community in communities:
        routes += [tuple(rng.sample(community, 2)) for _ in range(400)]
        routes += [
            tuple(rng.sample([rng.choice(community), "hub"], 2)) for _ in range(200)
        ]
    rows = network.assign_service_zones(
        create_trips_from_routes(spark, routes)
    ).collect()

    stations_by_zone = defaultdict(set)
    for row in rows:
        stations_by_zone[row.zone].add(row.station)
    assert all(zone in stations for zone, stations in stations_by_zone.items())
    detected = {
        frozenset(stations - {"hub"}) for stations in stations_by_zone.values()
    } - {frozenset()}
    assert detected == {frozenset(community) for community in [*communities, ["alone"]]}
    assert sum(row.visits for row in rows) == 2 * len(routes)
    assert sum(row.visits * row.inside_share for row in rows) >= 2 / 3 * 2 * len(routes)


def test_sample_zones_are_connected_and_non_hub_zones_have_mostly_internal_trips(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    rows = archive.station_zones(spark, data_dir).collect()
    zone_by_station = {row.station: row.zone for row in rows}
    neighbours = defaultdict(set)
    for origin, destination in set(load_routes(data_dir)):
        if zone_by_station[origin] == zone_by_station[destination]:
            neighbours[origin].add(destination)
            neighbours[destination].add(origin)
    visited = frontier = set(zone_by_station.values())
    while (
        frontier := {
            neighbour for station in frontier for neighbour in neighbours[station]
        }
        - visited
    ):
        visited = visited | frontier
    assert visited == set(zone_by_station)
    assert all(row.zone_inside_share > 0.5 for row in rows if not row.is_hub_zone)
    assert sum(row.visits for row in rows if not row.is_hub_zone) > 0.7 * sum(
        row.visits for row in rows
    )


def test_uniform_chain_is_partitioned_into_zones_in_few_merge_rounds(
    spark, monkeypatch
):
    merge_calls = []
    original_summed = graph._summed
    monkeypatch.setattr(
        graph,
        "_summed",
        lambda edges_df: merge_calls.append(1) or original_summed(edges_df),
    )
    routes = list(pairwise(f"s{number:03d}" for number in range(300)))
    zones = [
        row.zone
        for row in network.assign_service_zones(create_trips_from_routes(spark, routes))
        .orderBy("station")
        .collect()
    ]
    assert (
        sum(left != right for left, right in pairwise(zones))
        == len(set(zones)) - 1
        < 40
    )
    assert len(merge_calls) < 20
