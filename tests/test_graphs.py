"""Test the graph algorithms and the rebalancing plan against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from curbline.operators import graphs
from curbline.operators.rebalancing import solve_min_cost_flow
from curbline.plans import shared_sql
from curbline.plans.fleet import fleet_rebalancing_plan
from tests.support import assert_rows, create_df, collect_rows, run_sql

# A cycle with a costly direct edge, a self-loop, a dangling node, and a separate chain with unsorted ids.
EDGES = {
    (1, 2): 1.5,
    (2, 3): 2.0,
    (3, 1): 4.0,
    (1, 3): 9.0,
    (2, 2): 1.0,
    (3, -4): 1.0,
    (50, 90): 1.0,
    (70, 90): 2.0,
    (70, 80): 3.0,
    (60, 80): 1.0,
}
NODES = sorted({node for edge in EDGES for node in edge})


@pytest.fixture(scope="module")
def links(spark):
    rows = (
        {"source": a, "target": b, "weight": w, "length": w}
        for (a, b), w in EDGES.items()
    )
    return create_df(
        spark, rows, "source int, target int, weight double, length double"
    )


def test_pagerank_matches_stationary_distribution(links):
    damping = 0.85
    weights = np.array([[EDGES.get((a, b), 0) for b in NODES] for a in NODES])
    weights[weights.sum(axis=1) == 0] = 1
    transition = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(NODES)
    expected_ranks = np.linalg.matrix_power(transition, 200)[0].tolist()
    result = graphs.pagerank(links, damping)
    assert_rows(result, list(zip(NODES, expected_ranks, strict=True)))


def test_shortest_paths_match_exhaustive_search(links):
    shortest = defaultdict(lambda: math.inf)

    def explore_paths(path, length):
        for (source, target), edge_length in EDGES.items():
            if source == path[-1] and target not in path:
                shortest[path[0], target] = min(
                    shortest[path[0], target], length + edge_length
                )
                explore_paths([*path, target], length + edge_length)

    for node in NODES:
        explore_paths([node], 0)
    assert_rows(
        graphs.shortest_paths(links), [(*pair, shortest[pair]) for pair in shortest]
    )


def test_connected_components_ignore_edge_direction(links):
    expected = [(node, -4 if node < 50 else 50) for node in NODES]
    assert_rows(graphs.connected_components(links), expected)


def test_components_and_shortest_paths_converge_on_long_chains(spark):
    def build_chain(nodes):
        rows = ({"source": a, "target": b, "length": 1.0} for a, b in pairwise(nodes))
        return create_df(spark, rows, "source int, target int, length double")

    nodes = random.Random(5).sample(range(1500), 1500)
    assert_rows(
        graphs.connected_components(build_chain(nodes)), [(node, 0) for node in nodes]
    )
    expected_paths = [(a, b, b - a) for a, b in combinations(range(9), 2)]
    assert_rows(graphs.shortest_paths(build_chain(range(9))), expected_paths)


def test_min_cost_flow_matches_brute_force_assignment_cost():
    rng = random.Random(6)
    for _ in range(200):
        origins, destinations = (rng.choices(range(size), k=6) for size in (3, 4))
        supply = np.bincount(origins, minlength=3)
        demand = np.bincount(destinations, minlength=4)
        cost = np.array(rng.choices(range(9), k=12), dtype=float).reshape(3, 4)
        flow = solve_min_cost_flow(supply, demand, cost)
        assert flow.min() >= 0
        assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) == demand).all()
        assignments = set(permutations(destinations))
        assert (flow * cost).sum() == min(
            cost[origins, assignment].sum() for assignment in assignments
        )


def test_rebalancing_plan_clears_every_surplus_at_minimum_cost(spark, any_data):
    statement = f"""
        WITH {shared_sql.HISTORY}
        SELECT * EXCLUDE (trip_id) FROM (
            SELECT DISTINCT trip_id, hour(trip_start_timestamp),
                COLUMNS('^pickup.*(area|itude)$'), COLUMNS('^dropoff.*(area|itude)$')
            FROM history
        ) WHERE COLUMNS(*) IS NOT NULL"""
    surplus, points = Counter(), defaultdict(list)
    for hour, *endpoints in collect_rows(run_sql(statement, any_data)):
        for (area, *point), cabs in ((endpoints[:3], -1), (endpoints[3:], 1)):
            surplus[hour, area] += cabs
            points[area].append(point)
    centroids = {
        area: _to_unit_vector(*np.mean(coords, axis=0))
        for area, coords in points.items()
    }

    def distance(origin, destination):
        return (
            2
            * 3958.8
            * math.asin(math.dist(centroids[origin], centroids[destination]) / 2)
        )

    moves_by_hour = defaultdict(list)
    for hour, origin, destination, cabs, miles in collect_rows(
        fleet_rebalancing_plan(spark, any_data)
    ):
        assert 0 < cabs <= min(surplus[hour, origin], -surplus[hour, destination])
        assert miles == pytest.approx(distance(origin, destination), abs=1e-6)
        surplus.update({(hour, origin): -cabs, (hour, destination): cabs})
        moves_by_hour[hour].append((origin, destination))
    assert not any(surplus.values())

    # A plan is optimal iff no cyclic swap of destinations saves miles, i.e. there is no negative cycle.
    for moves in moves_by_hour.values():
        swap_cost = np.array(
            [[distance(a, d) - distance(a, b) for _, d in moves] for a, b in moves]
        )
        swap_cost += 1e-5
        for via in range(len(moves)):
            swap_cost = np.minimum(swap_cost, swap_cost[:, [via]] + swap_cost[[via], :])
        assert swap_cost.diagonal().min() >= 0


def _to_unit_vector(latitude, longitude):
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
