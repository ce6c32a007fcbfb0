"""Graph algorithms over an edge list with the columns ``src`` and ``dst``.

Every step is a join or an aggregation, so no task collects a high-degree node's neighbours. Every
iteration is materialized to a table, so losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seektrail.operators.combine import lookup, spread, union_by_name
from seektrail.sources.files import append_to_table
from seektrail.workspace import cached, materialize, release_materialized, scratch_dir

_EXPLODE_PARTS_EXPR = "explode(sequence(0, parts - 1)) AS part"


def page_rank(
    edges: DataFrame, damping: float, iterations: int, edges_per_part: int = 100_000
) -> DataFrame:
    """Compute each node's PageRank ``score`` using edge ``weight`` and a fixed iteration count.

    Scores start uniform and sum to 1. Dangling nodes distribute their score evenly to all nodes.

    The edges are partitioned once, and each iteration joins the scores to them. A high-degree
    node's edges are salted into several parts, and its score is replicated to each part.
    """
    edges = materialize(edges)
    num_parts = F.floor(F.count("weight") / edges_per_part) + 1
    nodes = materialize(
        edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"), num_parts.alias("parts"))
    )
    num_nodes = max(nodes.count(), 1)
    normalized_edges = lookup(
        edges.withColumnRenamed("src", "node"), nodes, ["node"]
    ).selectExpr(
        "node",
        "pmod(xxhash64(dst), parts) AS part",
        "dst",
        "weight / outgoing AS share",
    )

    scores = nodes.withColumn("score", F.lit(1 / num_nodes))
    to_release = []
    with cached(
        spread(normalized_edges, "node", "part").sortWithinPartitions("node", "part")
    ) as partitioned_edges:
        for _ in range(iterations):
            replicated_scores = scores.selectExpr("node", _EXPLODE_PARTS_EXPR, "score")
            contributions = partitioned_edges.join(replicated_scores, ["node", "part"])
            received = materialize(
                union_by_name(
                    nodes,
                    contributions.selectExpr(
                        "dst AS node", "share * score AS received"
                    ),
                )
                .groupBy("node")
                .agg(F.sum("received").alias("received"), F.max("parts").alias("parts"))
                .fillna(0)
            )
            release_materialized(*to_release)
            to_release = [received]
            dangling_mass = 1 - (received.agg(F.sum("received")).first()[0] or 0)
            score = (
                1 - damping + damping * dangling_mass
            ) / num_nodes + damping * F.col("received")
            scores = received.withColumn("score", score)
    return scores.select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with ``component``, the smallest node in its connected component.

    The graph is undirected and must have no self-loops. Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converge
    in few iterations even for a long chain.
    """
    links = edges.selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    ).distinct()
    links = materialize(links)
    while not _is_forest_of_stars(links):
        previous_links = links
        large_star_links = materialize(_large_star(links))
        links = materialize(_small_star(large_star_links))
        release_materialized(previous_links, large_star_links)
    leaves = links.selectExpr("high AS node", "low AS component")
    return leaves.union(links.selectExpr("low AS node", "low AS component").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup(links, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    relink_exprs = ("IF(low = smallest, high, low) AS high", "smallest AS low")
    return lookup(links, min_neighbours, ["high"]).selectExpr(*relink_exprs).distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_leaf").alias("leaf")
    )
    return degrees.filter("leaf AND links > 1").isEmpty()


def find_nearest_targets(
    edges: DataFrame, targets: DataFrame, edges_per_part: int = 100_000
) -> DataFrame:
    """Find each node's nearest ``target`` in `targets` and its distance in ``hops``.

    Ties go to the smallest target, and both columns are null if no target is reachable. Runs a
    multi-source breadth-first search backwards from the targets. The edges are partitioned once,
    as in `page_rank`, and each iteration writes only the newly reached nodes.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr("stack(2, src, 0, dst, 1) AS (node, incoming)")
        .groupBy("node")
        .agg(F.expr(f"sum(incoming) DIV {edges_per_part} + 1 AS parts"))
    )
    incoming_edges = lookup(edges.withColumnRenamed("dst", "node"), nodes, ["node"])
    salted_edges = incoming_edges.selectExpr(
        "node", "pmod(xxhash64(src), parts) AS part", "src"
    )
    reverse_edges = lookup(
        salted_edges, nodes.withColumnRenamed("node", "src"), ["src"]
    )

    visited_dir = scratch_dir(edges.sparkSession, "settled")
    reached = nodes.join(targets, "node", "left_semi").withColumn(
        "target", F.col("node")
    )
    with cached(
        spread(reverse_edges, "node", "part").sortWithinPartitions("node", "part")
    ) as partitioned_edges:
        for hops in count():
            visited = append_to_table(
                reached.withColumn("hops", F.lit(hops)), visited_dir
            )
            frontier = visited.filter(F.col("hops") == hops)
            if frontier.isEmpty():
                break
            replicated_frontier = frontier.selectExpr(
                "node", _EXPLODE_PARTS_EXPR, "target"
            )
            reached = (
                partitioned_edges.join(replicated_frontier, ["node", "part"])
                .groupBy(F.col("src").alias("node"), "parts")
                .agg(F.min("target").alias("target"))
                .join(visited, "node", "left_anti")
            )
    return nodes.join(visited, "node", "left").select("node", "target", "hops")
