"""Batch jobs that compute individual metrics over the archive using client timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators import (
    bookmarks,
    markers,
    pages,
    studies,
    totals,
    waits,
    writing,
)
from seektrail.sources.archive import read_activity
from seektrail.vocabulary import APP_EVENTS, BOOKMARKS, KEYSTROKES, QUERIES, VISITS


def total_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct pages that each user visited."""
    return pages.total_cover(pages.page_visits(read_activity(spark, data_dir, VISITS)))


def cover_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time page visits per user in one-minute windows."""
    return pages.count_new_pages_per_window(
        pages.page_visits(read_activity(spark, data_dir, VISITS))
    )


def relevant_bookmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the relevant pages that each user still has bookmarked at the end of the archive."""
    toggles = bookmarks.get_toggles(read_activity(spark, data_dir, BOOKMARKS))
    return bookmarks.relevant_bookmarks(toggles)


def search_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's ratio of relevant bookmarks to distinct pages visited."""
    return totals.search_precision(read_activity(spark, data_dir, VISITS, BOOKMARKS))


def writing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the seconds that each user spent typing queries."""
    return writing.writing_time(
        read_activity(spark, data_dir, KEYSTROKES, QUERIES, VISITS)
    )


def page_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each completed visit's dwell time, from its first enter event to the next exit."""
    return pages.compute_page_stays(read_activity(spark, data_dir, VISITS)).selectExpr(
        "origin.seq",
        "user_id",
        "url",
        "enter_ms",
        "exit_ms",
        "stay_ms / 1000 AS stay_s",
    )


def total_page_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total page dwell time in seconds."""
    return pages.compute_total_page_stay(
        pages.compute_page_stays(read_activity(spark, data_dir, VISITS))
    )


def if_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each submitted query contains a quote character."""
    flags = markers.flag_quoted_queries(read_activity(spark, data_dir, QUERIES))
    return flags.selectExpr("seq", "user_id", "ts_ms", "quoted AS metric_value")


def challenge_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a metric value of 1.0 for each search challenge start event."""
    starts = markers.filter_challenge_starts(read_activity(spark, data_dir, APP_EVENTS))
    return starts.select("seq", "user_id", "ts_ms", F.lit(1.0).alias("metric_value"))


def first_query_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the per-second timer ticks from opening the search page to reaching results."""
    timers = waits.clocks(
        waits.get_search_navigations(read_activity(spark, data_dir, VISITS))
    )
    return waits.generate_ticks(timers).selectExpr(
        "origin.seq", "user_id", "at_ms AS ts_ms", "waited_ms / 1000 AS metric_value"
    )


def search_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per wait for search results, with its duration and outcome."""
    return waits.search_waits(read_activity(spark, data_dir, VISITS)).selectExpr(
        "origin.seq", "user_id", "at_ms AS start_ms", "outcome", "wait_s"
    )


def first_seen_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study from each user's earliest record."""
    return studies.get_first_studies(read_activity(spark, data_dir)).selectExpr(
        "user_id", "study_id", "at_ms AS first_ms", "source AS source_table"
    )
