"""Page visit and dwell time (page stay) metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seektrail.functions.clock import MINUTE_MS, SECOND_MS, elapsed_ms, floor_to
from seektrail.operators.ordered import ORDER_COLUMNS, first_per_key, spans
from seektrail.vocabulary import PAGE_ENTER, PAGE_EXIT, PAGE_MARKER, VISITS

USER_PAGE_KEYS = ("user_id", "url")


def page_visits(activity: DataFrame, marker: str = PAGE_MARKER) -> DataFrame:
    """Return visits, in any state, whose URL contains the page marker."""
    return activity.filter((F.col("source") == VISITS) & F.col("url").contains(marker))


def filter_page_enters(activity: DataFrame) -> DataFrame:
    """Return the page enter events."""
    return page_visits(activity).filter(F.col("visit_state") == PAGE_ENTER)


def first_visits(visits: DataFrame, *columns: str) -> DataFrame:
    """Return the first visit per user and URL, with its ordering columns and `columns`."""
    return first_per_key(
        visits.selectExpr(*USER_PAGE_KEYS, *ORDER_COLUMNS, *columns), USER_PAGE_KEYS
    )


def total_cover(visits: DataFrame) -> DataFrame:
    """Count the distinct URLs per user."""
    return visits.groupBy("user_id").agg(F.count_distinct("url").alias("total_cover"))


def count_new_pages_per_window(
    visits: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Count the URLs each user visited for the first time in each tumbling window."""
    first_visit_windows = visits.groupBy(*USER_PAGE_KEYS).agg(
        floor_to(F.min("at_ms"), window_ms).alias("window_start_ms")
    )
    window_end = F.try_add("window_start_ms", F.lit(window_ms)).alias("window_end_ms")
    return first_visit_windows.groupBy("user_id", "window_start_ms", window_end).agg(
        F.count("*").alias("new_pages")
    )


def build_visit_spans(visits: DataFrame, *extra_keys: str) -> DataFrame:
    """Build spans from the first unmatched enter to the next exit per user, URL and `extra_keys`."""
    state = F.col("visit_state")
    enter_exit_events = visits.filter(state.isin(PAGE_ENTER, PAGE_EXIT))
    return spans(enter_exit_events, [*USER_PAGE_KEYS, *extra_keys], state == PAGE_ENTER)


def get_closed_visits(page_spans: DataFrame) -> DataFrame:
    """Return closed spans of any duration from `build_visit_spans`, timestamped at their exit."""
    closed_spans = page_spans.filter("closed IS NOT NULL").selectExpr(
        *USER_PAGE_KEYS,
        "closed.at_ms",
        "closed.origin",
        "opened.ts_ms AS enter_ms",
        "closed.ts_ms AS exit_ms",
    )
    return closed_spans.withColumn("stay_ms", elapsed_ms("enter_ms", "exit_ms"))


def stays(page_spans: DataFrame) -> DataFrame:
    """Return the closed spans from `build_visit_spans` that have a positive duration."""
    return get_closed_visits(page_spans).filter("stay_ms > 0")


def compute_page_stays(activity: DataFrame) -> DataFrame:
    """Return all completed page visits with a positive duration."""
    return stays(build_visit_spans(page_visits(activity)))


def compute_total_page_stay(page_stays: DataFrame) -> DataFrame:
    """Count each user's stays and sum their duration in seconds. Overlapping tabs each count."""
    return page_stays.groupBy("user_id").agg(
        F.count("*").alias("stays"),
        (F.sum("stay_ms") / SECOND_MS).alias("total_page_stay_s"),
    )
