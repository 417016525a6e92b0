"""Compare graph algorithms with pure Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from grantbook.operators.networks.queries import sharing_influence_rank
from grantbook.plans import graphs
from tests.support.tables import read_tables, tuples


@pytest.fixture
def steps(monkeypatch):
    """Return a list that records one entry per graph algorithm iteration."""
    iterations, original_counted = [], graphs.counted

    def counted_spy(*args):
        iterations.append(1)
        return original_counted(*args)

    monkeypatch.setattr(graphs, "counted", counted_spy)
    return iterations


def test_find_ancestors_handles_long_chains_cycles_and_orphans(spark, steps):
    parents = {0: None, **{i: i - 1 for i in range(1, 200)}}
    parents |= {300 + i: 300 + (i + 1) % 37 for i in range(37)}
    parents |= {400: 305, 401: 400, 500: 500, 600: 999, 601: 600}
    nodes = [(node, parent, -node) for node, parent in parents.items()]

    ancestors_df = graphs.find_ancestors(
        spark.createDataFrame(nodes, "id long, parent long, label long")
    )

    expected = []
    for node in parents:
        path = [node]
        while (ancestor := parents[path[-1]]) in parents and ancestor not in path:
            path.append(ancestor)
        status = (
            "rooted"
            if ancestor is None
            else "cyclic" if ancestor in path else "orphaned"
        )
        expected.append((node, path, [-n for n in path], status))
    assert sorted(tuples(ancestors_df)) == sorted(expected)
    assert len(steps) <= 9


def test_connected_components_of_long_chain_and_star(spark, steps):
    expected = [set(range(500)), set(range(1000, 1200)), {-7, 2**62}]
    chain = [(i, i + 1) for i in range(499)]
    star = [(1000, i) for i in range(1001, 1200)]
    edges_df = spark.createDataFrame([*chain, *star, (-7, 2**62)], ["a", "b"])
    components = defaultdict(set)
    for node, label in tuples(graphs.connected_components(edges_df)):
        components[label].add(node)
    assert sorted(components.values(), key=min) == sorted(expected, key=min)
    assert len(steps) <= 25


def test_shortest_distances_match_breadth_first_search(spark):
    rng = random.Random(3)
    edges = [
        (graph, rng.choice([None, *range(25)]), rng.randrange(25))
        for graph in range(40)
        for _ in range(45)
    ]
    expected = {}
    frontier, distance = {(graph, None) for graph in range(40)}, 1
    while (
        frontier := {(g, t) for g, s, t in edges if (g, s) in frontier}
        - expected.keys()
    ):
        expected |= dict.fromkeys(frontier, distance)
        distance += 1

    result_df = graphs.shortest_distances(
        spark.createDataFrame(edges, ["graph", "source", "target"])
    )
    assert {
        (graph, node): distance for graph, node, distance in tuples(result_df)
    } == expected


def test_shortest_distances_on_long_chain_converge_in_few_iterations(spark, steps):
    edges_df = spark.range(1000).selectExpr(
        "1L AS graph", "nullif(id, 0) AS source", "id + 1 AS target"
    )
    distances = tuples(graphs.shortest_distances(edges_df), "node", "distance")
    assert sorted(distances) == [(i, i) for i in range(1, 1001)]
    assert len(steps) <= 13


def test_influence_rank_matches_pagerank_power_iteration(spark, crowd, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_LANE", 2)
    tables = read_tables(crowd)
    employee_ids = {row["employee_id"] for row in tables["employees"]}
    grants = {
        (g["employee_id"], g["granted_by"], g["resource_id"])
        for g in tables["resource_access"]
    }
    edges = [
        (src, dst)
        for src, dst, _ in grants
        if src != dst and {src, dst} <= employee_ids
    ]
    out_degrees = Counter(src for src, _ in edges)
    scores = dict.fromkeys(employee_ids, 1 / len(employee_ids))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degrees
        )
        next_scores = dict.fromkeys(
            employee_ids, (0.15 + 0.85 * dangling_mass) / len(employee_ids)
        )
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degrees[src]
        scores = next_scores

    assert dict(tuples(sharing_influence_rank(spark, crowd))) == pytest.approx(
        scores, rel=1e-12
    )
