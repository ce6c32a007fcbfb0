"""Reports on submitted search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import HOUR_MS, elapsed_ms
from seektrail.functions.text import terms
from seektrail.operators import bookmarks, graph, pages
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, as_of, with_previous
from seektrail.sources.archive import read_activity
from seektrail.vocabulary import BOOKMARKS, QUERIES, VISITS
from seektrail.workspace import materialize


def _attribute_to_queries(
    events: DataFrame, queries: DataFrame, reach_ms: int
) -> DataFrame:
    """As-of join events to the user's latest ``query``; keep those less than `reach_ms` after it."""
    joined = as_of(events, queries, ["user_id"], "query")
    return joined.filter(elapsed_ms("query.at_ms", "at_ms") < reach_ms)


def query_outcomes(
    spark: SparkSession, data_dir: str, reach_ms: int = HOUR_MS
) -> DataFrame:
    """Report each query's page opens, dwell time, bookmarks and abandonment up to the next query."""
    activity = read_activity(spark, data_dir, QUERIES, VISITS, BOOKMARKS)
    queries = activity.filter(F.col("source") == QUERIES).select(
        "user_id", "at_ms", "seq"
    )
    events = union_by_name(
        pages.filter_page_enters(activity).selectExpr(
            "user_id", "at_ms", "url", "at_ms AS open_ms"
        ),
        pages.compute_page_stays(activity).selectExpr(
            "user_id", "enter_ms AS at_ms", "stay_ms"
        ),
        bookmarks.get_additions(activity).selectExpr(
            "user_id", "at_ms", "true AS bookmarked"
        ),
    )
    outcomes = (
        _attribute_to_queries(materialize(events), queries, reach_ms)
        .groupBy(F.col("query.seq").alias("seq"))
        .agg(
            F.count_distinct("url").alias("pages_opened"),
            F.min("open_ms").alias("open_ms"),
            F.sum("stay_ms").alias("stay_ms"),
            F.count("bookmarked").alias("bookmarks_added"),
        )
    )
    return (
        queries.join(outcomes, "seq", "left")
        .fillna(0, ["pages_opened", "stay_ms", "bookmarks_added"])
        .selectExpr(
            "seq",
            "user_id",
            "at_ms AS ts_ms",
            "pages_opened",
            "(open_ms - at_ms) / 1000 AS first_open_s",
            "stay_ms / 1000 AS stay_s",
            "bookmarks_added",
            "pages_opened = 0 AND bookmarks_added = 0 AS abandoned",
        )
    )


def query_reformulations(
    spark: SparkSession, data_dir: str, reach_ms: int = HOUR_MS
) -> DataFrame:
    """Classify each query by how its terms differ from those of the user's previous query."""
    queries = (
        read_activity(spark, data_dir, QUERIES)
        .select(
            "seq", "user_id", *ORDER_COLUMNS, terms(F.col("query_text")).alias("terms")
        )
        .filter("size(terms) > 0")
    )
    is_recent = elapsed_ms("previous.at_ms", "at_ms") <= reach_ms
    shared_count = F.col("shared")
    current_count = F.array_size("terms")
    previous_count = F.array_size("previous.terms")
    reformulation_type = (
        F.when(F.isnull("previous"), "first")
        .when(
            (shared_count == current_count) & (shared_count == previous_count), "repeat"
        )
        .when(shared_count == previous_count, "narrowed")
        .when(shared_count == current_count, "widened")
        .when(shared_count > 0, "changed")
        .otherwise("new")
    )
    return (
        with_previous(queries, ["user_id"], "seq", "at_ms", "terms")
        .withColumn("previous", F.when(is_recent, F.col("previous")))
        .withColumn(
            "shared", F.array_size(F.array_intersect("terms", "previous.terms"))
        )
        .select(
            "seq",
            "user_id",
            F.col("previous.seq").alias("previous_seq"),
            reformulation_type.alias("kind"),
            (shared_count / (current_count + previous_count - shared_count)).alias(
                "similarity"
            ),
        )
    )


def frequent_query_terms(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return the terms that occur in at least 1 / `one_in` of all queries, with their query counts.

    The counts are exact: partial aggregation already reduces a frequent term to one row per task.
    """
    queries = read_activity(spark, data_dir, QUERIES).filter("query_text IS NOT NULL")
    return (
        queries.select(F.explode(terms(F.col("query_text"))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("queries"))
        .filter(F.col("queries") * one_in >= queries.agg(F.count("*")).scalar())
    )


def query_page_clusters(
    spark: SparkSession, data_dir: str, reach_ms: int = HOUR_MS
) -> DataFrame:
    """Cluster queries by connected component in the graph linking them to bookmarked pages."""
    activity = read_activity(spark, data_dir, QUERIES, BOOKMARKS)
    query_key = F.array_join(F.sort_array(terms(F.col("query_text"))), " ").alias("key")
    queries = activity.filter(F.col("source") == QUERIES).select(
        "user_id", "at_ms", "seq", query_key
    )
    # Queries sort before pages, so a component's smallest node is its smallest query.
    edges = (
        _attribute_to_queries(bookmarks.get_additions(activity), queries, reach_ms)
        .filter("query.key != ''")
        .selectExpr(
            "struct(false AS is_page, query.key AS name) AS src",
            "struct(true AS is_page, url AS name) AS dst",
        )
    )
    components = graph.connected_components(edges)
    members = components.selectExpr("node.*", "component.name AS cluster_key")
    cluster_sizes = members.groupBy("cluster_key").agg(
        F.count_if(~F.col("is_page")).alias("cluster_queries"),
        F.count_if("is_page").alias("cluster_pages"),
    )
    return lookup(
        members.filter("NOT is_page"), cluster_sizes, ["cluster_key"]
    ).selectExpr("name AS query_key", "cluster_key", "cluster_queries", "cluster_pages")
