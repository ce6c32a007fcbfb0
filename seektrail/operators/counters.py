"""Reset handling for published counters, which increase until they expire and restart from zero.

Resets are not signalled, so they are detected from the values alone. A counter's *lifetime* begins
at its first update and at each update lower than the previous one. An equal value or a pause is not
a reset. Updates have ``user_id``, ``metric_type``, ``metric_value``, ``at_ms`` and ``origin``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seektrail.operators.ordered import (
    ORDER_COLUMNS,
    RunningAggregate,
    running,
    with_previous,
)

COUNTER_KEYS = ("user_id", "metric_type")


def with_counter_resets(updates: DataFrame) -> DataFrame:
    """Add ``begins``, true at the start of a lifetime, and ``lost``, the value before a reset."""
    is_reset = F.col("metric_value") < F.col("previous.metric_value")
    reset_cols = {
        "begins": F.isnull("previous") | is_reset,
        "lost": F.when(is_reset, F.col("previous.metric_value")),
    }
    return (
        with_previous(updates, COUNTER_KEYS, "metric_value")
        .withColumns(reset_cols)
        .drop("previous")
    )


def aggregate_across_resets(flagged_updates: DataFrame) -> DataFrame:
    """Aggregate the output of `with_counter_resets` per counter.

    Return the number of lifetimes, their total, and the value and start time of the latest one.
    """
    current_value = F.max_by("metric_value", F.struct(*ORDER_COLUMNS))
    return flagged_updates.groupBy(*COUNTER_KEYS).agg(
        F.count_if("begins").alias("lives"),
        (F.zeroifnull(F.sum("lost")) + current_value).alias("overall_value"),
        current_value.alias("current_value"),
        F.max(F.when(F.col("begins"), F.col("at_ms"))).alias("current_since_ms"),
    )


def with_cumulative_values(flagged_updates: DataFrame) -> DataFrame:
    """Add ``life`` (1-based lifetime index) and ``overall_value`` to `with_counter_resets` rows."""
    aggregates = {
        "life": RunningAggregate(F.sum, F.col("begins").cast("bigint")),
        "lost": RunningAggregate(F.sum, F.col("lost")),
    }
    overall = F.zeroifnull("lost") + F.col("metric_value")
    return (
        running(flagged_updates, COUNTER_KEYS, aggregates)
        .withColumn("overall_value", overall)
        .drop("begins", "lost")
    )
