"""The records underlying the metrics, for auditing how a user's values were derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators import bookmarks, pages, totals, waits, writing
from seektrail.operators.combine import union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, as_of
from seektrail.sources.archive import provenance_exprs, read_activity, table_name_expr
from seektrail.vocabulary import (
    BOOKMARKS,
    KEYSTROKES,
    PAGE_STAY,
    QUERIES,
    VISITS,
    WRITING_TIME,
)

_RECORD_COLUMNS = ("seq", "user_id", "study_id", "url", "ts_ms")


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visit records that qualify as page visits."""
    return pages.page_visits(read_activity(spark, data_dir, VISITS)).select(
        *_RECORD_COLUMNS, "visit_state"
    )


def first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first visit record for each user and page."""
    visits = pages.page_visits(read_activity(spark, data_dir, VISITS))
    return pages.first_visits(visits, "study_id", "visit_state").selectExpr(
        "user_id", "url", "origin.seq", "study_id", "at_ms AS ts_ms", "visit_state"
    )


def open_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page visits that have an enter event but no matching exit."""
    spans = pages.build_visit_spans(
        pages.page_visits(read_activity(spark, data_dir, VISITS))
    )
    return spans.filter("closed IS NULL").selectExpr(
        "user_id", "url", "opened.origin.seq", "opened.ts_ms AS enter_ms"
    )


def search_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page-enter events that start a wait (search page) or stop one (results pages)."""
    navigations = waits.get_search_navigations(read_activity(spark, data_dir, VISITS))
    return navigations.select("origin.seq", "user_id", "ts_ms", "is_start")


def relevant_bookmark_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bookmark records that are both relevant and user-made."""
    actions = bookmarks.filter_relevant_actions(
        read_activity(spark, data_dir, BOOKMARKS)
    )
    return actions.select(*_RECORD_COLUMNS, "bookmark_action")


def bookmark_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actions that change the bookmark state of a relevant page."""
    toggles = bookmarks.get_toggles(read_activity(spark, data_dir, BOOKMARKS))
    return bookmarks.transitions(toggles).selectExpr(
        "origin.seq", "user_id", "url", "at_ms AS ts_ms", "delta"
    )


def active_bookmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the relevant pages that each user still has bookmarked, and since when."""
    return bookmarks.active(
        bookmarks.get_toggles(read_activity(spark, data_dir, BOOKMARKS))
    )


def search_keystrokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keystrokes that were typed on a search page."""
    keystrokes = writing.filter_search_keystrokes(
        read_activity(spark, data_dir, KEYSTROKES)
    )
    return keystrokes.select(*_RECORD_COLUMNS, "key_code")


def typing_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the queries and page visits that end a typing session, one per row."""
    boundaries = writing.boundaries(read_activity(spark, data_dir, QUERIES, VISITS))
    return boundaries.selectExpr(*provenance_exprs(), "user_id", "ts_ms")


def boundary_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's boundary timestamps into one ascending array.

    Hourly arrays are sorted in parallel and only concatenated per user. The full array must still
    fit in one row, so prefer `typing_boundaries` if it could exceed Spark's 2 GB row limit.
    """
    hourly = writing.group_boundaries_by_hour(
        read_activity(spark, data_dir, QUERIES, VISITS)
    )
    sorted_hours = F.sort_array(F.collect_list(F.struct("hour_ms", "boundary_times")))
    return hourly.groupBy("user_id").agg(
        F.sum(F.size("boundary_times")).alias("boundaries"),
        F.flatten(sorted_hours["boundary_times"]).alias("boundary_times"),
    )


def keystroke_boundary_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each search keystroke to the latest query or page visit strictly before it."""
    activity = read_activity(spark, data_dir, KEYSTROKES, QUERIES, VISITS)
    keystrokes = writing.filter_search_keystrokes(activity)
    cutoff_expr = "try_subtract(ts_ms, 1) AS at_ms"
    probes = keystrokes.selectExpr("seq", "user_id", "ts_ms", cutoff_expr)
    boundaries = writing.boundaries(activity).select("user_id", *ORDER_COLUMNS)
    return as_of(probes, boundaries, ["user_id"], "boundary").selectExpr(
        "seq",
        "user_id",
        "ts_ms",
        "boundary.at_ms AS boundary_ms",
        f"{table_name_expr('boundary.origin')} AS boundary_table",
        "boundary.origin.seq AS boundary_seq",
    )


def keystroke_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each search keystroke with its latest earlier boundary and the typing time it adds."""
    gaps = writing.keystroke_gaps(
        read_activity(spark, data_dir, KEYSTROKES, QUERIES, VISITS)
    )
    return gaps.select(
        "origin.seq", "user_id", "ts_ms", "previous_ms", "boundary_ms", "gap_ms"
    )


def valid_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual durations in the totals: positive typing gaps and positive page stays."""
    activity = read_activity(spark, data_dir, KEYSTROKES, QUERIES, VISITS)
    durations = union_by_name(
        totals.measure(writing.counted_gaps(activity), WRITING_TIME, "gap_ms"),
        totals.measure(pages.compute_page_stays(activity), PAGE_STAY, "stay_ms"),
    )
    return totals.as_metrics(durations).selectExpr(
        "user_id",
        "metric_type",
        "metric_value AS duration_s",
        "at_ms AS ts_ms",
        *provenance_exprs(),
    )
