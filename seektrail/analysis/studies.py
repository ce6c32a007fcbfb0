"""Study-level reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seektrail.functions.clock import utc_date
from seektrail.operators import bookmarks, pages, totals, waits, writing
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.medians import compute_exact_medians
from seektrail.operators.studies import get_study_members
from seektrail.sources.archive import read_activity
from seektrail.sources.files import write_table
from seektrail.vocabulary import VISITS
from seektrail.workspace import materialize, scratch_dir

# 2**14 registers take at most 16 kB per sketch and give a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def study_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each running metric, per study and across all users."""
    activity = read_activity(spark, data_dir)
    user_metrics = totals.final_metrics(
        totals.compute_final_values(activity, get_study_members(activity)), "study_id"
    )
    scope_expr = "stack(2, 'study', study_id, 'all', '') AS (scope, study_id)"
    scoped_metrics = (
        materialize(user_metrics)
        .selectExpr(scope_expr, "metric_type", "metric_value")
        .dropna()
    )

    group_keys = ["scope", "study_id", "metric_type"]
    stats = scoped_metrics.groupBy(*group_keys).agg(
        F.count("*").alias("users"),
        F.avg("metric_value").alias("mean_value"),
        F.stddev_samp("metric_value").alias("stddev_value"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
    )
    return stats.join(
        compute_exact_medians(
            scoped_metrics, group_keys, "metric_value", "median_value"
        ),
        group_keys,
    ).select(
        *group_keys,
        "users",
        "mean_value",
        "stddev_value",
        "min_value",
        "median_value",
        "max_value",
    )


def study_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` users in each study, ranked by search precision."""
    activity = read_activity(spark, data_dir)
    # For a small limit, Spark keeps only the top rows per map task, so large studies cause no skew.
    rank_window = Window.partitionBy("study_id").orderBy(
        F.desc("search_precision"), F.desc("relevant_bookmarks"), "user_id"
    )
    metric_cols = ("search_precision", "relevant_bookmarks", "total_cover")
    return (
        totals.search_precision(activity)
        .join(get_study_members(activity), "user_id")
        .select(
            "study_id",
            F.row_number().over(rank_window).alias("place"),
            "user_id",
            *metric_cols,
        )
        .filter(F.col("place") <= places)
    )


def bookmark_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recall against the relevant pages bookmarked by anyone in their study."""
    activity = read_activity(spark, data_dir)
    bookmark_status = bookmarks.get_bookmark_status(bookmarks.get_toggles(activity))
    bookmark_status = materialize(
        lookup(bookmark_status, get_study_members(activity), ["user_id"], "inner")
    )
    pool_sizes = bookmark_status.groupBy("study_id").agg(
        F.count_distinct("url").alias("pool_size")
    )
    user_counts = (
        bookmark_status.groupBy("user_id", "study_id")
        .agg(F.count_if("kept").alias("relevant_bookmarks"))
        .join(pages.total_cover(pages.page_visits(activity)), "user_id", "left")
    )
    return lookup(user_counts, pool_sizes, ["study_id"]).selectExpr(
        "user_id",
        "study_id",
        "relevant_bookmarks",
        "pool_size",
        "relevant_bookmarks / pool_size AS recall",
        "relevant_bookmarks / total_cover AS search_precision",
        "2 * relevant_bookmarks / (total_cover + pool_size) AS f_score",
    )


def approx_study_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each study's distinct users, pages and user-page pairs, per day and overall.

    A HyperLogLog sketch is stored per study and arrival date, and the overall estimates come
    from merging the stored sketches.
    """
    output_dir = output_dir or scratch_dir(spark, "reach")
    visits = pages.page_visits(read_activity(spark, data_dir, VISITS)).filter(
        "study_id IS NOT NULL"
    )
    # Hash the inputs first, because a sketch skips empty strings and takes a single column.
    sketch_inputs = {
        "users": ["user_id"],
        "pages": ["url"],
        "user_pages": ["user_id", "url"],
    }
    daily_sketches = visits.groupBy(
        "study_id", utc_date(F.unix_millis("msg_ts")).alias("day")
    ).agg(
        *(
            F.hll_sketch_agg(F.xxhash64(*cols), _SKETCH_BITS).alias(name)
            for name, cols in sketch_inputs.items()
        )
    )
    periods = F.explode(F.array(F.col("day").cast("string"), F.lit("all"))).alias(
        "period"
    )
    return (
        write_table(daily_sketches, f"{output_dir}/daily_sketches")
        .select("study_id", periods, *sketch_inputs)
        .groupBy("study_id", "period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            )
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of page stays, keystroke gaps and search waits in each study."""
    activity = read_activity(spark, data_dir)
    gaps = writing.counted_gaps(activity)
    result_waits = waits.search_waits(activity).filter("outcome = 'results'")
    stays = pages.compute_page_stays(activity)
    durations = union_by_name(
        stays.selectExpr(
            "user_id", "'pagestay' AS measure", "stay_ms / 1000 AS seconds"
        ),
        gaps.selectExpr("user_id", "'keygap' AS measure", "gap_ms / 1000 AS seconds"),
        result_waits.selectExpr("user_id", "'wait' AS measure", "wait_s AS seconds"),
    )
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        lookup(durations, get_study_members(activity), ["user_id"], "inner")
        .groupBy("study_id", "measure")
        .agg(F.count("*").alias("n"), quantiles.alias("q"))
        .selectExpr(
            "study_id", "measure", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
