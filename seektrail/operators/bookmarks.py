"""Bookmark state and counts for relevant pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seektrail.operators.ordered import ORDER_COLUMNS, spans
from seektrail.operators.pages import USER_PAGE_KEYS
from seektrail.vocabulary import BOOKMARK, BOOKMARKS, UNBOOKMARK


def filter_relevant_actions(activity: DataFrame) -> DataFrame:
    """Return bookmark records that are relevant and user-made. Removals also need both flags."""
    return activity.filter(F.col("source") == BOOKMARKS).filter(
        "relevant AND user_made"
    )


def get_toggles(activity: DataFrame) -> DataFrame:
    """Return relevant requests to add (``opens`` is true) or remove a bookmark."""
    action = F.col("bookmark_action")
    return (
        filter_relevant_actions(activity)
        .filter(F.col("url").isNotNull() & action.isin(BOOKMARK, UNBOOKMARK))
        .select(
            *USER_PAGE_KEYS,
            *ORDER_COLUMNS,
            "ts_ms",
            (action == BOOKMARK).alias("opens")
        )
    )


def transitions(toggles: DataFrame) -> DataFrame:
    """Return state-changing toggles, with ``delta`` 1 or -1. Every page starts unbookmarked."""
    return (
        spans(toggles, USER_PAGE_KEYS, F.col("opens"))
        .selectExpr(
            *USER_PAGE_KEYS, "stack(2, opened, 1, closed, -1) AS (action, delta)"
        )
        .filter("action IS NOT NULL")
        .selectExpr(*USER_PAGE_KEYS, "action.at_ms", "action.origin", "delta")
    )


def get_additions(activity: DataFrame) -> DataFrame:
    """Return the actions that add a relevant bookmark, excluding no-ops."""
    return transitions(get_toggles(activity)).filter("delta = 1").drop("delta")


def active(toggles: DataFrame) -> DataFrame:
    """Return the bookmarks still active after the last toggle, with the time each was added."""
    open_spans = spans(toggles, USER_PAGE_KEYS, F.col("opens")).filter("closed IS NULL")
    return open_spans.selectExpr(*USER_PAGE_KEYS, "opened.ts_ms AS since_ms")


def get_bookmark_status(toggles: DataFrame) -> DataFrame:
    """Return each (user, URL) pair ever bookmarked, with ``kept`` true if it is still active.

    The status depends only on the last toggle, so no ordered pass over the toggles is needed.
    """
    status = toggles.groupBy(*USER_PAGE_KEYS).agg(
        F.max_by("opens", F.struct(*ORDER_COLUMNS)).alias("kept"),
        F.bool_or("opens").alias("ever"),
    )
    return status.filter("ever").drop("ever")


def relevant_bookmarks(toggles: DataFrame) -> DataFrame:
    """Count the active bookmarks of each user who has ever added one."""
    status = get_bookmark_status(toggles)
    return status.groupBy("user_id").agg(F.count_if("kept").alias("relevant_bookmarks"))
