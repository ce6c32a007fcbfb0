"""Tests for graph jobs, against reference computations on the same edges."""

import random
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

from seektrail.analysis import navigation
from seektrail.operators import graph
from tests.compare import assert_same_rows, run_sql_definition


def test_page_rank_matches_power_iteration(spark, small_dir):
    edges = [
        tuple(row.values())[:3]
        for row in run_sql_definition(small_dir, "page_transitions")
    ]
    urls = {url for edge in edges for url in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    assert urls - out_weights.keys()

    scores = dict.fromkeys(urls, 1 / len(urls))
    for _ in range(20):
        dangling_share = sum(scores[url] for url in urls - out_weights.keys()) / len(
            urls
        )
        contributions = dict.fromkeys(urls, dangling_share)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            url: 0.15 / len(urls) + 0.85 * share for url, share in contributions.items()
        }
    assert_same_rows(navigation.page_rank(spark, small_dir), scores.items())


def test_splitting_high_degree_node_preserves_scores(spark):
    edges = spark.range(1, 10).selectExpr("0L AS src", "id AS dst", "1L AS weight")
    base_score = (0.15 + 0.85 * 0.9) / 10
    expected = [
        (0, base_score),
        *((spoke, base_score + 0.85 * 0.1 / 9) for spoke in range(1, 10)),
    ]
    assert_same_rows(
        graph.page_rank(edges, 0.85, iterations=1, edges_per_part=2), expected
    )


def test_steps_to_relevant_page_matches_bellman_ford(spark, small_dir):
    edges = [
        (row["from_url"], row["to_url"])
        for row in run_sql_definition(small_dir, "page_transitions")
    ]
    urls = {url for edge in edges for url in edge}
    nearest = {
        row["url"]: (0, row["url"])
        for row in run_sql_definition(small_dir, "active_bookmarks")
    }
    for _ in urls:
        for source, target in edges:
            if target in nearest:
                candidate = (nearest[target][0] + 1, nearest[target][1])
                nearest[source] = min(nearest.get(source, candidate), candidate)
    expected = [(url, *nearest.get(url, (None, None))) for url in urls]
    assert_same_rows(navigation.steps_to_relevant_page(spark, small_dir), expected)


def test_cycle_with_no_reachable_target_returns_nulls(spark):
    edges = spark.createDataFrame(
        [(1, 2), (2, 1), (3, 1), (4, 3), (4, 0)], "src int, dst int"
    )
    targets = spark.createDataFrame([(0,), (3,), (9,)], "node int")
    expected = [(0, 0, 0), (1, None, None), (2, None, None), (3, 0, 3), (4, 1, 0)]
    nearest = graph.find_nearest_targets(edges, targets)
    assert_same_rows(nearest.select("node", "hops", "target"), expected)


def test_long_chain_does_not_rematerialize_nodes_or_edges(spark, monkeypatch):
    monkeypatch.setattr(graph, "materialize", Mock(wraps=graph.materialize))
    edges = spark.range(1, 20).selectExpr("id AS src", "least(id - 1, 8) AS dst")
    nearest = graph.find_nearest_targets(
        edges, spark.sql("SELECT 0L AS node"), edges_per_part=2
    )
    assert_same_rows(nearest, [(node, 0, min(node, 9)) for node in range(20)])
    assert graph.materialize.call_count == 2


def test_connected_components_on_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    spokes = range(1000, 1100)
    edges = [*pairwise(chain), *((2000, spoke) for spoke in spokes)]
    components = graph.connected_components(
        spark.createDataFrame(edges * 2, "src int, dst int")
    )
    expected = [(node, 0) for node in chain] + [
        (node, 1000) for node in (*spokes, 2000)
    ]
    assert_same_rows(components, expected)
