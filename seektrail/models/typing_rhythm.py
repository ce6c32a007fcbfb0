"""Detect scripted or shared accounts from keystroke timing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import SECOND_MS, elapsed_ms
from seektrail.operators import writing
from seektrail.operators.ordered import ORDER_COLUMNS, with_previous
from seektrail.sources.archive import read_activity
from seektrail.sources.files import write_table
from seektrail.vocabulary import KEYSTROKES, QUERIES, VISITS
from seektrail.workspace import materialize, scratch_dir

# Possible resolutions of coarse client clocks.
_CLOCK_STEPS_MS = (1000, 100, 10)
# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_DEVIATIONS = 1.349
_MIN_DEVIATION = 0.05


def typing_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_gaps: int = 30,
    threshold: float = 5.0,
) -> DataFrame:
    """Compute and save a typing baseline over all users, then score each user against it.

    The ``verdict`` is the first that applies:

    ``too_few``
        The user has fewer than `min_gaps` inter-keystroke gaps.
    ``scripted``
        The gaps are far more uniform than the baseline: ``regularity`` exceeds `threshold`.
    ``shared``
        Keystrokes switch between pages or studies within a second far more often than the
        baseline, as when two sessions overlap: ``interleaving`` exceeds `threshold`.
    ``usual``
        Neither score exceeds `threshold`.

    Both scores are measured in standard deviations.
    """
    output_dir = output_dir or scratch_dir(spark, "typing")
    activity = read_activity(spark, data_dir, KEYSTROKES, QUERIES, VISITS)
    user_stats = materialize(
        _compute_gap_stats(activity)
        .join(_count_context_switches(activity), "user_id", "left")
        .fillna(0)
    )

    quartiles = F.percentile_approx("spread", [0.25, 0.5, 0.75])
    robust_stddev = (quartiles[2] - quartiles[0]) / _IQR_IN_DEVIATIONS
    baseline = user_stats.filter(F.col("gaps") >= min_gaps).agg(
        quartiles[1].alias("spread"),
        F.greatest(robust_stddev, F.lit(_MIN_DEVIATION)).alias("spread_deviation"),
        F.percentile_approx(F.col("jumps") / F.col("gaps"), 0.75).alias("jump_rate"),
    )
    baseline = write_table(baseline, f"{output_dir}/usual_rhythm").first()

    expected_switches = F.col("gaps") * F.lit(baseline.jump_rate)
    regularity = (F.lit(baseline.spread) - F.col("spread")) / baseline.spread_deviation
    interleaving = (F.col("jumps") - expected_switches) / F.sqrt(expected_switches + 1)
    verdict = (
        F.when(F.col("gaps") < min_gaps, "too_few")
        .when(regularity > threshold, "scripted")
        .when(interleaving > threshold, "shared")
        .otherwise("usual")
    )
    return user_stats.withColumns(
        {"regularity": regularity, "interleaving": interleaving, "verdict": verdict}
    )


def _compute_gap_stats(activity: DataFrame) -> DataFrame:
    """Compute each user's median gap and ``spread``, the log ratio of Q3 to Q1.

    The quartiles are widened by half the user's clock resolution. Otherwise, typing recorded with
    one-second resolution would look scripted.
    """
    gap = F.col("gap_ms")
    quartiles = F.percentile_approx(gap, [0.25, 0.5, 0.75], 1000)
    resolutions = (
        F.when(F.count_if(gap % ms == 0) > 0.5 * F.count(gap), ms)
        for ms in _CLOCK_STEPS_MS
    )
    half_tick = F.least(F.coalesce(*resolutions, F.lit(1)), quartiles[0]) / 2
    return (
        writing.counted_gaps(activity)
        .groupBy("user_id")
        .agg(
            F.count(gap).alias("gaps"),
            quartiles[1].alias("median_gap_ms"),
            F.log((quartiles[2] + half_tick) / (quartiles[0] - half_tick)).alias(
                "spread"
            ),
        )
    )


def _count_context_switches(activity: DataFrame) -> DataFrame:
    """Count each user's page or study changes between keystrokes less than a second apart."""
    keystrokes = (
        writing.filter_search_keystrokes(activity)
        .filter("study_id IS NOT NULL")
        .select("user_id", *ORDER_COLUMNS, F.xxhash64("url", "study_id").alias("place"))
    )
    return (
        with_previous(keystrokes, ["user_id"], "at_ms", "place")
        .filter("place != previous.place")
        .filter(elapsed_ms("previous.at_ms", "at_ms") < SECOND_MS)
        .groupBy("user_id")
        .agg(F.count("*").alias("jumps"))
    )
