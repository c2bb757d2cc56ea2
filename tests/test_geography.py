"""Verify nearest neighbours and site assignments against a brute-force pairwise comparison."""

import math
from itertools import permutations
from random import Random

import pytest

from measurelake.operators import proximity
from measurelake.operators.components import connected_components
from measurelake.operators.neighbours import nearest_neighbours
from measurelake.operators.proximity import ProximityGraph
from measurelake.plans.stations.geography import assign_sites
from tests.rows import table, to_sorted_tuples

_rng = Random(5)
POSITIONS = [
    *[(52.0, 13.0)] * 12,
    *((52 + _rng.gauss(0, 2e-5), 13 + _rng.gauss(0, 2e-5)) for _ in range(60)),
    *((52 + _rng.uniform(0, 0.02), 13 + _rng.uniform(0, 0.03)) for _ in range(120)),
    *((50 + _rng.random(), 5 + _rng.random()) for _ in range(40)),
    *((40 + 0.0017 * step, 2.0) for step in range(40)),
    *[(90.0, 0.0), (90.0, 77.0), (89.999, -100.0), (0.0, 0.0), (-0.0, 1e-4)],
    *[(-10.0, 180.0), (-10.0, -180.0), (-10.0, -179.999)],
]
VALID_STATION_POSITIONS = {f"s{_rng.random():.9f}": position for position in POSITIONS}
INVALID_STATION_POSITIONS = {
    "no lat": (None, 13.0),
    "too far north": (90.1, 0.0),
    "no number": (52.0, math.nan),
}


def metres(a: str, b: str) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, VALID_STATION_POSITIONS[station]) for station in (a, b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(
        12_742_000 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def make_catalog(spark, stations):
    rows = (
        dict(station_id=station, lat=lat, lon=lon)
        for station, (lat, lon) in stations.items()
    )
    return table(spark, rows, "station_catalog")


def expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@pytest.mark.parametrize("count, reach", [(5, 10_000), (1, 30)])
def test_nearest_neighbours(spark, count, reach):
    expected = []
    for station in sorted(VALID_STATION_POSITIONS):
        nearest = sorted(
            (metres(station, other), other)
            for other in VALID_STATION_POSITIONS
            if other != station
        )
        expected += [
            (station, other, rank, distance)
            for rank, (distance, other) in enumerate(nearest[:count], start=1)
            if distance <= reach
        ]
    neighbours_df = nearest_neighbours(
        make_catalog(spark, VALID_STATION_POSITIONS | INVALID_STATION_POSITIONS),
        count,
        reach,
    )
    assert to_sorted_tuples(neighbours_df) == sorted(expected)


def test_assign_sites_groups_stations_transitively(spark):
    edges = (
        pair
        for pair in permutations(VALID_STATION_POSITIONS, 2)
        if metres(*pair) <= 200
    )
    components = expected_components(
        VALID_STATION_POSITIONS | INVALID_STATION_POSITIONS, edges
    )
    expected = sorted(
        (station, min(component), len(component))
        for station, component in components.items()
    )
    assert (
        to_sorted_tuples(
            assign_sites(
                make_catalog(spark, VALID_STATION_POSITIONS | INVALID_STATION_POSITIONS)
            )
        )
        == expected
    )


@pytest.mark.parametrize("smallest_side", [1e-7, 200])
def test_finds_all_edges_when_subdividing_dense_cells(
    spark, monkeypatch, smallest_side
):
    monkeypatch.setattr(proximity, "_SMALLEST_SIDE_M", smallest_side)
    graph = ProximityGraph(700, box_points=1)
    nodes_df = graph.with_nodes(make_catalog(spark, VALID_STATION_POSITIONS))
    node_by_station = dict(nodes_df.select("station_id", "node").collect())
    pairs = (
        (a, b)
        for a, b in permutations(VALID_STATION_POSITIONS, 2)
        if node_by_station[a] < node_by_station[b]
    )
    expected = {
        (node_by_station[a], node_by_station[b])
        for a, b in pairs
        if metres(a, b) <= 700
    }
    assert {tuple(edge) for edge in graph.links(nodes_df).collect()} == expected


def test_connected_components_handles_chain_star_and_redundant_edges(spark):
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1300)]
    edges += [(2000, 2001), (2001, 2000), (2000, 2000)]
    labels = dict(
        connected_components(spark.createDataFrame(edges, ["a", "b"])).collect()
    )
    components = expected_components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == components.keys()
    assert all(
        labels[node] == labels[min(component)] in component
        for node, component in components.items()
    )
