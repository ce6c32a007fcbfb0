"""Reports on page engagement and navigation between pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import HOUR_MS, elapsed_ms
from seektrail.operators import bookmarks, graph, pages
from seektrail.operators.combine import full_outer_join
from seektrail.operators.medians import compute_exact_medians
from seektrail.operators.ordered import with_previous
from seektrail.sources.archive import read_activity
from seektrail.vocabulary import BOOKMARKS, VISITS
from seektrail.workspace import materialize


def moves(activity: DataFrame, reach_ms: int = HOUR_MS) -> DataFrame:
    """Return transitions where a user entered ``dst`` within `reach_ms` of another page, ``src``."""
    return (
        with_previous(pages.filter_page_enters(activity), ["user_id"], "url", "at_ms")
        .filter("url != previous.url")
        .filter(elapsed_ms("previous.at_ms", "at_ms") <= reach_ms)
        .selectExpr("user_id", "previous.url AS src", "url AS dst")
    )


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct visitors, dwell time and active bookmark counts per page."""
    activity = read_activity(spark, data_dir, VISITS, BOOKMARKS)
    stays = materialize(pages.compute_page_stays(activity).select("url", "stay_ms"))
    visits = pages.page_visits(activity)
    active_bookmarks = bookmarks.get_bookmark_status(
        bookmarks.get_toggles(activity)
    ).filter("kept")
    page_metrics = full_outer_join(
        ["url"],
        visits.groupBy("url").agg(F.count_distinct("user_id").alias("visitors")),
        active_bookmarks.groupBy("url").agg(F.count("*").alias("keepers")),
        stays.groupBy("url").agg(
            F.count("*").alias("stays"), F.sum("stay_ms").alias("total_ms")
        ),
        compute_exact_medians(stays, ["url"], "stay_ms", "median_ms"),
    )
    count_cols = ["visitors", "keepers", "stays"]
    return page_metrics.fillna(0, [*count_cols, "total_ms"]).selectExpr(
        "url",
        *count_cols,
        "total_ms / 1000 AS total_stay_s",
        "median_ms / 1000 AS median_stay_s"
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and distinct users for each pair of source and destination pages."""
    return (
        moves(read_activity(spark, data_dir, VISITS))
        .groupBy(F.col("src").alias("from_url"), F.col("dst").alias("to_url"))
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def page_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over the navigation graph, with edges weighted by transition count."""
    transitions = moves(read_activity(spark, data_dir, VISITS))
    edges = transitions.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    return graph.page_rank(edges, damping, iterations).withColumnRenamed("node", "url")


def steps_to_relevant_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's navigation hop count to the nearest bookmarked relevant page."""
    activity = read_activity(spark, data_dir, VISITS, BOOKMARKS)
    edges = moves(activity).select("src", "dst").distinct()
    active_bookmarks = bookmarks.get_bookmark_status(
        bookmarks.get_toggles(activity)
    ).filter("kept")
    return graph.find_nearest_targets(
        edges, active_bookmarks.selectExpr("url AS node")
    ).selectExpr("node AS url", "hops", "target AS nearest_url")
