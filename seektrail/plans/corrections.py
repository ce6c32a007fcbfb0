"""Corrections for live metrics: durations distorted by out-of-order events, and counter resets."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import SECOND_MS, elapsed_ms, clamp_to_long
from seektrail.operators import counters, pages, writing
from seektrail.operators.combine import union_by_name
from seektrail.operators.counters import COUNTER_KEYS
from seektrail.operators.totals import measure
from seektrail.session import run_concurrently
from seektrail.sources import activity_messages, log, metric_messages
from seektrail.sources.files import replace_table
from seektrail.vocabulary import GROWING_TOTALS, TOTAL_PAGE_STAY, WRITING_TIME
from seektrail.workspace import materialize, release_materialized, scratch_dir

_DURATION_COLUMNS = ("user_id", "source", "url", "visit_state", "ts_ms")


def reconcile_live_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each user's live duration totals with a replay of the log in client time.

    The live application processes messages in arrival order, so an out-of-order message is paired
    with the wrong keystroke or visit. Affected totals are written to the ``corrections`` table
    and invalid messages to ``quarantine``. A rerun overwrites both.
    """
    output_dir = output_dir or scratch_dir(spark, "reconciled")
    decoded = activity_messages.read_decoded(spark, log.activity_log_path(data_dir))
    projected = log.drop_valid_payloads(decoded).select(
        *log.RAW_COLUMNS, "status", *_DURATION_COLUMNS
    )
    messages = materialize(projected)
    compare = partial(compare_orders, log.with_arrival_order(log.accepted(messages)))
    write_quarantine = partial(
        replace_table, log.rejected(messages), f"{output_dir}/quarantine"
    )
    comparison, _ = run_concurrently(spark, [compare, write_quarantine])
    release_materialized(messages)
    replace_table(comparison.filter("status != 'equal'"), f"{output_dir}/corrections")
    return comparison


def compare_orders(activity: DataFrame) -> DataFrame:
    """Compare the duration totals of `activity` in ``at_ms`` order with those in client time.

    Ties in client time keep their original order. ``correction_ms`` is the replayed total minus
    the live total, treating a missing total as 0. It is exact, but clamped to the range of a long.
    """
    scanned = materialize(writing.scan_arrivals(writing.get_typing_events(activity)))
    live_gaps = writing.compute_arrival_gaps(scanned).filter("cut_at_ms IS NULL")
    replay = activity.withColumn("at_ms", F.col("ts_ms"))
    replay_gaps = writing.counted_gaps(replay).withColumn(
        "gap_ms", elapsed_ms("previous_at_ms", "at_ms")
    )
    totals = (
        union_by_name(
            _compute_durations(activity, live_gaps, "live"),
            _compute_durations(replay, replay_gaps, "replayed"),
        )
        .groupBy(*COUNTER_KEYS)
        .agg(F.sum("live").alias("live"), F.sum("replayed").alias("replayed"))
    )
    correction = F.zeroifnull("replayed") - F.zeroifnull("live")
    status = (
        F.when(F.isnull("replayed"), "live_only")
        .when(F.isnull("live"), "replay_only")
        .when(correction == 0, "equal")
        .otherwise("differs")
    )
    comparison = materialize(
        totals.select(
            *COUNTER_KEYS,
            (F.col("live").cast("double") / SECOND_MS).alias("live_s"),
            (F.col("replayed").cast("double") / SECOND_MS).alias("replayed_s"),
            clamp_to_long(correction).alias("correction_ms"),
            status.alias("status"),
        )
    )
    release_materialized(scanned)
    return comparison


def _compute_durations(
    activity: DataFrame, gaps: DataFrame, output_column: str
) -> DataFrame:
    """Return typing gaps and page stays in whole milliseconds, as decimals so sums are exact."""
    durations = union_by_name(
        measure(gaps, WRITING_TIME, "gap_ms"),
        measure(pages.compute_page_stays(activity), TOTAL_PAGE_STAY, "stay_ms"),
    )
    return durations.selectExpr(
        *COUNTER_KEYS, f"CAST(amount AS decimal(20)) AS {output_column}"
    )


def stitch_restarted_totals(
    spark: SparkSession, data_dir: str, metrics: Collection[str] = GROWING_TOTALS
) -> DataFrame:
    """Recover each user's overall totals from published counters that silently reset.

    ``overall_value`` sums the last value of every ``life`` (period between resets), so a page
    visited in two such periods counts twice.
    """
    return counters.aggregate_across_resets(
        _read_published_totals(spark, data_dir, metrics)
    )


def stitched_total_history(
    spark: SparkSession, data_dir: str, metrics: Collection[str] = GROWING_TOTALS
) -> DataFrame:
    """Return each published update of a total with its cumulative value across counter resets."""
    updates = materialize(_read_published_totals(spark, data_dir, metrics))
    position_columns = (f"origin.{name}" for name in log.POSITION)
    return counters.with_cumulative_values(updates).selectExpr(
        *position_columns,
        *COUNTER_KEYS,
        "at_ms AS arrival_ms",
        "life",
        "metric_value",
        "overall_value",
    )


def _read_published_totals(
    spark: SparkSession, data_dir: str, metrics: Collection[str]
) -> DataFrame:
    valid_messages = log.accepted(
        metric_messages.read_decoded(spark, log.metric_log_path(data_dir))
    )
    updates = log.with_arrival_order(
        valid_messages.filter(F.col("metric_type").isin(*metrics))
    )
    return counters.with_counter_resets(
        updates.select(*COUNTER_KEYS, "metric_value", "at_ms", "origin")
    )
