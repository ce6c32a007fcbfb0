"""Wait time from opening the search page until results appear."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.functions.clock import (
    BEGINNING_MS,
    END_MS,
    MINUTE_MS,
    SECOND_MS,
    ceil_to,
    floor_to,
)
from seektrail.operators.combine import spread
from seektrail.operators.ordered import ORDER_COLUMNS, with_next
from seektrail.vocabulary import PAGE_ENTER, RESULTS_MARKER, SEARCH_PAGE, VISITS

TICK_MS = SECOND_MS
MAX_WAIT_MS = 5 * MINUTE_MS


def get_search_navigations(
    activity: DataFrame,
    search_page: str = SEARCH_PAGE,
    results_marker: str = RESULTS_MARKER,
) -> DataFrame:
    """Return page-enter events for the search page (``is_start`` is true) and results pages."""
    url = F.col("url")
    return (
        activity.filter(
            (F.col("source") == VISITS) & (F.col("visit_state") == PAGE_ENTER)
        )
        .filter((url == search_page) | url.contains(results_marker))
        .select(
            "user_id", *ORDER_COLUMNS, "ts_ms", (url == search_page).alias("is_start")
        )
    )


def clocks(navigations: DataFrame) -> DataFrame:
    """Return one wait timer per start event, with the ``next`` navigation that stops it."""
    return with_next(navigations, ["user_id"], "at_ms", "is_start").filter("is_start")


def tick_range(
    tick_ms: int = TICK_MS, max_wait_ms: int = MAX_WAIT_MS
) -> tuple[Column, Column]:
    """Return the first and last tick of a timer from `clocks`. It has none unless first <= last."""
    end = F.least(
        F.try_add("ts_ms", F.lit(max_wait_ms)), F.least("next.at_ms", F.lit(END_MS)) - 1
    )
    start = F.greatest("at_ms", "ts_ms", F.lit(BEGINNING_MS))
    return ceil_to(start, tick_ms), floor_to(end, tick_ms)


def generate_ticks(
    timers: DataFrame,
    tick_ms: int = TICK_MS,
    max_wait_ms: int = MAX_WAIT_MS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode the timers from `clocks` into one row per tick, retaining the `keep` columns.

    Ticks fall on multiples of `tick_ms`. ``at_ms`` is the tick time, ``origin`` comes from the
    start event, and ``waited_ms`` ranges from 0 to `max_wait_ms`. No final value is emitted when
    a timer stops.
    """
    first_tick, last_tick = tick_range(tick_ms, max_wait_ms)
    timers_with_ticks = spread(timers.filter(first_tick <= last_tick), "origin")
    return generate_ticks_without_shuffle(timers_with_ticks, tick_ms, max_wait_ms, keep)


def generate_ticks_without_shuffle(
    timers: DataFrame,
    tick_ms: int = TICK_MS,
    max_wait_ms: int = MAX_WAIT_MS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Generate the same rows as `generate_ticks` without a shuffle.

    The timers must already be evenly partitioned and each have at least one tick.
    """
    tick_times = F.explode(
        F.sequence(*tick_range(tick_ms, max_wait_ms), F.lit(tick_ms))
    )
    ticks = timers.select(
        "user_id", tick_times.alias("at_ms"), "origin", "ts_ms", *keep
    )
    return ticks.selectExpr(
        "user_id", *ORDER_COLUMNS, "at_ms - ts_ms AS waited_ms", *keep
    )


def search_waits(activity: DataFrame, max_wait_ms: int = MAX_WAIT_MS) -> DataFrame:
    """Return each wait with its ``outcome`` (results, restarted or timeout) and ``wait_s``."""
    wait_ms = F.try_subtract("next.at_ms", "at_ms")
    within_timeout = wait_ms <= max_wait_ms
    outcome = F.when(F.col("next.is_start"), "restarted").otherwise("results")
    return clocks(get_search_navigations(activity)).select(
        "user_id",
        *ORDER_COLUMNS,
        F.when(within_timeout, outcome).otherwise("timeout").alias("outcome"),
        F.when(within_timeout, wait_ms / SECOND_MS).alias("wait_s"),
    )
