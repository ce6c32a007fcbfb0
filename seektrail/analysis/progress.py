"""Progress within challenge attempts: per-minute metrics and frequent action sequences."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.analysis.challenges import key_by_attempt
from seektrail.functions.clock import MINUTE_MS, SECOND_MS
from seektrail.operators import bookmarks, markers, pages, sequences, studies, totals
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, RunningAggregate, running
from seektrail.sources.archive import read_activity
from seektrail.vocabulary import (
    APP_EVENTS,
    BOOKMARKS,
    PRECISION,
    QUERIES,
    RELEVANT_BOOKMARKS,
    RUNNING_METRICS,
    TOTAL_COVER,
    TOTAL_PAGE_STAY,
    TOTALS,
    VISITS,
    WRITING_TIME,
)
from seektrail.workspace import materialize, release_materialized

ACTIONS = ("query", "page", "bookmark", "unbookmark")

_MINUTES_PER_BUCKET = 1024


def challenge_progress_curves(
    spark: SparkSession, data_dir: str, minute_ms: int = MINUTE_MS
) -> DataFrame:
    """Average the five running metrics per study and minute since the start of an attempt.

    A study has a row for each minute in which any of its attempts has a record of any kind. The
    means include all of its attempts, with the latest values carried forward for idle or finished
    ones. They are derived from cumulative sums of per-minute deltas, so idle minutes need no rows.
    """
    activity = read_activity(spark, data_dir)
    attempt_activity = key_by_attempt(activity, all_events=True)
    attempt_minutes = materialize(
        aggregate_attempt_minutes(attempt_activity, minute_ms)
    )
    deltas = _with_precision_change(attempt_minutes).withColumn(
        "user_id", F.col("user_id.user_id")
    )
    study_deltas = materialize(
        lookup(deltas, studies.get_study_members(activity), ["user_id"], "inner")
        .groupBy("study_id", "minute")
        .agg(
            F.count("*").alias("active_attempts"),
            *(F.sum(name).alias(name) for name in RUNNING_METRICS),
        )
    )
    release_materialized(attempt_activity, attempt_minutes)

    # Every attempt is active in minute 0 because it includes its own start event.
    aggregates = {
        "attempts": RunningAggregate(
            F.sum, F.expr("IF(minute = 0, active_attempts, 0)")
        )
    }
    aggregates |= {
        name: RunningAggregate(F.sum, F.col(name)) for name in RUNNING_METRICS
    }

    def mean_per_attempt(metric: str, unit: int = 1) -> Column:
        return F.col(metric).cast("double") / unit / F.col("attempts")

    return _accumulate_by_minute(study_deltas, "study_id", aggregates).select(
        "study_id",
        "minute",
        "attempts",
        "active_attempts",
        mean_per_attempt(TOTAL_COVER).alias("mean_cover"),
        mean_per_attempt(RELEVANT_BOOKMARKS).alias("mean_bookmarks"),
        mean_per_attempt(PRECISION).alias("mean_precision"),
        mean_per_attempt(WRITING_TIME, SECOND_MS).alias("mean_writing_s"),
        mean_per_attempt(TOTAL_PAGE_STAY, SECOND_MS).alias("mean_stay_s"),
    )


def aggregate_attempt_minutes(
    attempt_activity: DataFrame, minute_ms: int = MINUTE_MS
) -> DataFrame:
    """Sum the increments to the four totals per attempt and minute with at least one record.

    Expects the output of `key_by_attempt`.
    """
    minute_expr = f"try_subtract(at_ms, user_id.start_ms) div {minute_ms}"
    overflow_fallback = (
        f"(CAST(at_ms AS decimal(20)) - user_id.start_ms) div {minute_ms}"
    )
    metric_sums = (
        F.expr(f"sum(IF(metric_type = '{name}', amount, 0)) AS {name}")
        for name in TOTALS
    )
    records = union_by_name(
        totals.increments(attempt_activity), attempt_activity.select("user_id", "at_ms")
    )
    return records.groupBy(
        "user_id", F.expr(f"coalesce({minute_expr}, {overflow_fallback}) AS minute")
    ).agg(*metric_sums)


def _with_precision_change(attempt_minutes: DataFrame) -> DataFrame:
    """Add each minute's precision delta to the output of `aggregate_attempt_minutes`.

    The deltas are decimals, so they sum to the latest precision without floating-point drift.
    """

    def compute_precision(bookmark_count: Column, page_count: Column) -> Column:
        return F.zeroifnull(F.try_divide(bookmark_count, page_count)).cast(
            "decimal(36, 18)"
        )

    aggregates = {
        "marks": RunningAggregate(F.sum, F.col(RELEVANT_BOOKMARKS)),
        "cover": RunningAggregate(F.sum, F.col(TOTAL_COVER)),
    }
    bookmark_count, page_count = map(F.col, aggregates)
    previous_precision = compute_precision(
        bookmark_count - F.col(RELEVANT_BOOKMARKS), page_count - F.col(TOTAL_COVER)
    )
    running_totals = _accumulate_by_minute(attempt_minutes, "user_id", aggregates)
    return running_totals.withColumn(
        PRECISION, compute_precision(bookmark_count, page_count) - previous_precision
    )


def _accumulate_by_minute(
    df: DataFrame, key: str, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    return running(
        df, [key], aggregates, ("minute",), F.expr(f"minute div {_MINUTES_PER_BUCKET}")
    )


def frequent_action_sequences(
    spark: SparkSession,
    data_dir: str,
    min_length: int = 2,
    max_length: int = 5,
    min_support: float = 0.05,
) -> DataFrame:
    """Mine frequent action sequences across attempts and compute each pattern's success rate.

    An attempt matches a ``pattern`` if it contains those actions in order, with gaps allowed.
    ``support`` is the fraction of all attempts that match; the denominator includes attempts with
    no actions. An attempt succeeds if it has a relevant bookmark when it ends.
    """
    if not 1 <= min_length <= max_length or not 0 <= min_support <= 1:
        raise ValueError(
            "patterns need lengths of at least 1 and a support from 0 to 1"
        )
    activity = read_activity(spark, data_dir, VISITS, BOOKMARKS, QUERIES, APP_EVENTS)
    attempt_count = (
        markers.filter_challenge_starts(activity)
        .select("user_id", "ts_ms")
        .distinct()
        .count()
    )
    attempt_activity = key_by_attempt(activity)
    actions = materialize(extract_attempt_actions(attempt_activity))
    succeeded = (F.sum("delta") > 0).cast("bigint").alias("successes")
    digests = sequences.compute_digests(actions, ["user_id"], len(ACTIONS), max_length)
    outcomes = digests.join(actions.groupBy("user_id").agg(succeeded), "user_id")
    min_count = math.ceil(Fraction(str(min_support)) * attempt_count)
    patterns = sequences.mine_frequent_patterns(
        outcomes, max_length, min_count, "successes"
    )
    release_materialized(attempt_activity, actions)

    action_names = F.transform(
        "pattern", lambda action_index: F.lit(list(ACTIONS))[action_index]
    )
    return patterns.filter(F.size("pattern") >= min_length).select(
        F.array_join(action_names, ">").alias("pattern"),
        F.col("count").alias("attempts"),
        (F.col("count") / attempt_count).alias("support"),
        (F.col("successes") / F.col("count")).alias("success_share"),
    )


def extract_attempt_actions(attempt_activity: DataFrame) -> DataFrame:
    """Extract actions from the output of `key_by_attempt`.

    ``letter`` is an index into `ACTIONS`, and ``delta`` is the change in bookmark count.
    """
    query, page, bookmark, unbookmark = range(len(ACTIONS))
    action_specs = (
        (attempt_activity.filter(F.col("source") == QUERIES), query, 0),
        (pages.first_visits(pages.page_visits(attempt_activity)), page, 0),
        (
            bookmarks.transitions(bookmarks.get_toggles(attempt_activity)),
            f"IF(delta > 0, {bookmark}, {unbookmark})",
            "delta",
        ),
    )
    return union_by_name(
        *(
            df.selectExpr(
                "user_id",
                *ORDER_COLUMNS,
                f"{action_index} AS letter",
                f"{delta} AS delta",
            )
            for df, action_index, delta in action_specs
        )
    )
