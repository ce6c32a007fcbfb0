"""User-level reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import elapsed_ms
from seektrail.operators import (
    bookmarks,
    markers,
    pages,
    studies,
    totals,
    waits,
    writing,
)
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, RunningAggregate, as_of, running
from seektrail.operators.pages import USER_PAGE_KEYS
from seektrail.sources.archive import read_activity
from seektrail.sources.files import write_table
from seektrail.vocabulary import BOOKMARKS, KEYSTROKES, QUERIES, VISITS
from seektrail.workspace import materialize, scratch_dir

BACKSPACE = 8


def user_metric_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide row per user summarizing all nine metrics. Missing values are null."""
    output_dir = output_dir or scratch_dir(spark, "profiles")
    activity = read_activity(spark, data_dir)
    result_waits = waits.search_waits(activity).filter("outcome = 'results'")
    profiles = totals.compute_final_values(
        activity,
        activity.select("user_id").distinct(),
        studies.get_study_members(activity),
        markers.flag_quoted_queries(activity)
        .groupBy("user_id")
        .agg(F.avg("quoted").alias("quote_share")),
        markers.filter_challenge_starts(activity)
        .groupBy("user_id")
        .agg(F.count("*").alias("challenges")),
        result_waits.groupBy("user_id").agg(F.avg("wait_s").alias("mean_wait_s")),
    ).selectExpr(
        "user_id",
        "study_id",
        *totals.VALUE_COLUMNS.values(),
        "total_page_stay_s / stays AS mean_page_stay_s",
        "quote_share",
        "mean_wait_s",
        "coalesce(challenges, 0) AS challenges",
    )
    return write_table(profiles, f"{output_dir}/profiles")


def typing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize keystrokes into typing bursts, with each burst's duration and backspace count."""
    activity = read_activity(spark, data_dir, KEYSTROKES, QUERIES, VISITS)
    gaps = writing.keystroke_gaps(activity, "key_code")
    # Keystrokes are in the same burst if and only if they share the latest preceding boundary.
    bursts = gaps.groupBy("user_id", "boundary_ms").agg(
        F.min_by("origin.seq", F.struct(*ORDER_COLUMNS)).alias("first_seq"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count("*").alias("presses"),
        F.count_if(F.col("key_code") == BACKSPACE).alias("backspaces"),
        (elapsed_ms("min(ts_ms)", "max(ts_ms)") / 1000).alias("duration_s"),
        F.max("gap_ms").alias("longest_pause_ms"),
    )
    return bursts.drop("boundary_ms")


def active_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's time on pages without double-counting overlapping tabs."""
    stays = pages.compute_page_stays(read_activity(spark, data_dir, VISITS))
    open_page_deltas = materialize(
        stays.select("user_id", "enter_ms", "exit_ms")
    ).selectExpr("user_id", "stack(2, enter_ms, 1L, exit_ms, -1L) AS (at_ms, change)")
    aggregates = {
        "open_pages": RunningAggregate(F.sum, F.col("change"), inclusive=False),
        "previous_ms": RunningAggregate(F.max, F.col("at_ms"), inclusive=False),
    }
    # Exits sort before enters with the same timestamp, so adjacent stays don't overlap.
    intervals = running(
        open_page_deltas, ["user_id"], aggregates, order=("at_ms", "change")
    )
    duration_ms = elapsed_ms("previous_ms", "at_ms")
    return (
        intervals.filter("open_pages > 0")
        .groupBy("user_id")
        .agg(
            (F.sum(duration_ms * F.col("open_pages")) / 1000).alias(
                "total_page_stay_s"
            ),
            (F.sum(duration_ms) / 1000).alias("active_s"),
            F.max("open_pages").alias("max_open_pages"),
        )
    )


def bookmark_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each relevant bookmark as added while reading, after a visit, or with no prior visit.

    Bookmarks on unvisited pages are the reason precision can exceed 1.
    """
    activity = read_activity(spark, data_dir, VISITS, BOOKMARKS)
    additions = materialize(bookmarks.get_additions(activity))
    bookmarked_pages = additions.select(*USER_PAGE_KEYS).distinct()
    visits = lookup(
        pages.page_visits(activity), bookmarked_pages, USER_PAGE_KEYS, "left_semi"
    )
    first_visits = visits.groupBy(*USER_PAGE_KEYS).agg(F.min("at_ms").alias("at_ms"))
    stays = pages.compute_page_stays(visits).selectExpr(
        *USER_PAGE_KEYS, "enter_ms AS at_ms", "exit_ms"
    )
    page_views = materialize(union_by_name(first_visits, stays))
    is_reading = F.col("at_ms") < F.col("sighting.exit_ms")
    context = (
        F.when(is_reading, "reading")
        .when(F.isnotnull("sighting"), "seen")
        .otherwise("unseen")
    )
    return as_of(additions, page_views, USER_PAGE_KEYS, "sighting").select(
        "origin.seq",
        *USER_PAGE_KEYS,
        F.col("at_ms").alias("ts_ms"),
        context.alias("context"),
        F.when(is_reading, elapsed_ms("sighting.at_ms", "at_ms") / 1000).alias(
            "read_s"
        ),
    )
