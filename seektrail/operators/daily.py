"""Daily per-user summaries for computing the running metrics without the raw records.

Each user and day has one row for typing, with a null ``url``, and one row per page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seektrail.functions.clock import DAY_MS, SECOND_MS, elapsed_ms
from seektrail.operators import bookmarks, pages, totals, writing
from seektrail.operators.combine import full_outer_join, union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, spans
from seektrail.operators.pages import USER_PAGE_KEYS
from seektrail.vocabulary import PAGE_ENTER, PAGE_EXIT

KEYS = ("user_id", "day", "url")

# Out-of-range client times are clamped to the first or last day to bound the number of days.
_LAST_DAY = 2**16 - 1


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``, the UTC day of ``at_ms`` as days since the epoch."""
    day = F.expr(f"int(least(greatest(at_ms DIV {DAY_MS}, 0), {_LAST_DAY}))")
    return df.withColumn("day", day)


def summarise(activity: DataFrame) -> DataFrame:
    """Build daily summaries. `activity` must contain all records for each user and day it covers.

    A page's ``stay_ms`` sums the visits that start and end on that day. A visit carried over from
    an earlier day runs until ``closes_ms``, after which it counts towards ``stay_ms``. ``opens_ms``
    is the start of a visit that is still open at the end of the day.
    """
    dated_activity = with_day(activity)
    visits = pages.page_visits(dated_activity)
    state = F.col("visit_state")
    toggles = with_day(bookmarks.get_toggles(activity))
    facts = union_by_name(
        visits.select(
            *KEYS,
            F.lit(True).alias("visited"),
            (state == PAGE_EXIT).alias("is_exit"),
            F.when(state.isin(PAGE_ENTER, PAGE_EXIT), F.col("at_ms")).alias("moved_ms"),
        ),
        pages.build_visit_spans(visits, "day"),
        toggles.select(*KEYS, F.struct(*ORDER_COLUMNS, "opens").alias("toggle")),
    )
    page_summaries = facts.groupBy(*KEYS).agg(
        F.bool_or("visited").alias("visited"),
        F.sum(elapsed_ms("opened.at_ms", "closed.at_ms")).alias("stay_ms"),
        F.when(F.bool_or("is_exit"), F.min("moved_ms")).alias("closes_ms"),
        F.max(F.expr("IF(closed IS NULL, opened.at_ms, NULL)")).alias("opens_ms"),
        F.max("toggle")["opens"].alias("kept"),
        F.bool_or("toggle.opens").alias("ever"),
    )
    return union_by_name(
        page_summaries, writing.summarise_typing(dated_activity, "day")
    )


def compute_final_values(summaries: DataFrame) -> DataFrame:
    """Compute final metric values from each user's complete set of daily summaries.

    The result matches `totals.compute_final_values` on the underlying records.
    """
    bookmark_status = (
        summaries.filter("kept IS NOT NULL")
        .groupBy(*USER_PAGE_KEYS)
        .agg(F.max_by("kept", "day").alias("kept"), F.bool_or("ever").alias("ever"))
        .filter("ever")
    )
    boundary_events = summaries.selectExpr(
        *USER_PAGE_KEYS, "stack(2, closes_ms, false, opens_ms, true) AS (at_ms, opens)"
    ).selectExpr("*", "opens AS origin", "at_ms AS ts_ms")
    cross_day_stays = pages.stays(
        spans(
            boundary_events.filter("at_ms IS NOT NULL"), USER_PAGE_KEYS, F.col("opens")
        )
    )
    stays = union_by_name(
        *(df.select("user_id", "stay_ms") for df in (summaries, cross_day_stays))
    )
    typing = writing.merge_typing_summaries(summaries.filter("url IS NULL"), "user_id")
    return totals.with_precision(
        full_outer_join(
            ["user_id"],
            pages.total_cover(summaries.filter("visited")),
            bookmark_status.groupBy("user_id").agg(
                F.count_if("kept").alias("relevant_bookmarks")
            ),
            typing.select(
                "user_id", (F.col("typed_ms") / SECOND_MS).alias("writing_time_s")
            ),
            pages.compute_total_page_stay(stays.filter("stay_ms > 0")).drop("stays"),
        )
    )
