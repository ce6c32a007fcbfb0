"""Running and final values of the per-user metrics.

Measurements share one long-format schema: ``user_id``, ``metric_type``, ``amount``, ``at_ms`` and
``origin``. An amount is a count or whole milliseconds, stored as a double, so sums are exact in any
order and extreme client timestamps can't overflow them. Only `as_metrics` converts to seconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.functions.clock import SECOND_MS, Expiry
from seektrail.operators import bookmarks, pages, writing
from seektrail.operators.combine import full_outer_join, union_by_name
from seektrail.operators.expiry import resets
from seektrail.operators.ordered import ORDER_COLUMNS, RunningAggregate, running
from seektrail.vocabulary import (
    DURATIONS,
    PRECISION,
    RELEVANT_BOOKMARKS,
    TOTAL_COVER,
    TOTAL_PAGE_STAY,
    TOTALS,
    WRITING_TIME,
)

# Maps each running metric to its column in the output of `compute_final_values`.
VALUE_COLUMNS = {
    TOTAL_COVER: "total_cover",
    RELEVANT_BOOKMARKS: "relevant_bookmarks",
    PRECISION: "search_precision",
    WRITING_TIME: "writing_time_s",
    TOTAL_PAGE_STAY: "total_page_stay_s",
}


def measure(df: DataFrame, metric_type: str, amount_expr: str = "1") -> DataFrame:
    """Convert rows to measurements of one type; `amount_expr` is a SQL expression over `df`."""
    return df.selectExpr(
        "user_id",
        f"'{metric_type}' AS metric_type",
        f"double({amount_expr}) AS amount",
        *ORDER_COLUMNS,
    )


def as_metrics(measurements: DataFrame) -> DataFrame:
    """Replace ``amount`` with the published ``metric_value``, converting durations to seconds."""
    divisor = F.when(F.col("metric_type").isin(*DURATIONS), SECOND_MS).otherwise(1)
    scaled = measurements.withColumn("amount", F.col("amount") / divisor)
    return scaled.withColumnRenamed("amount", "metric_value")


def increments(activity: DataFrame) -> DataFrame:
    """Compute the increments to the four totals, in client time and without expiry."""
    return union_by_name(
        measure(pages.first_visits(pages.page_visits(activity)), TOTAL_COVER),
        measure(
            bookmarks.transitions(bookmarks.get_toggles(activity)),
            RELEVANT_BOOKMARKS,
            "delta",
        ),
        measure(writing.counted_gaps(activity), WRITING_TIME, "gap_ms"),
        measure(pages.compute_page_stays(activity), TOTAL_PAGE_STAY, "stay_ms"),
    )


def compute_running_values(
    increments_df: DataFrame, expiry: Expiry | None = None
) -> DataFrame:
    """Compute the running total after each increment, along with the precision updates.

    An update to cover or bookmarks also updates precision whenever the user has both.
    """
    metric_type = F.col("metric_type")
    aggregates = {
        name: RunningAggregate(F.sum, F.when(metric_type == name, F.col("amount")))
        for name in TOTALS
    }
    has_both_counts = (F.col(TOTAL_COVER) > 0) & F.col(RELEVANT_BOOKMARKS).isNotNull()
    if expiry:
        deadline = F.when(
            metric_type == RELEVANT_BOOKMARKS, expiry.deadline(F.col("at_ms"))
        )
        increments_df = union_by_name(
            increments_df.withColumn("bookmarks_until", deadline),
            resets(increments_df, expiry),
        )
        aggregates["bookmarks_until"] = RunningAggregate(
            F.max, F.col("bookmarks_until")
        )
        has_both_counts &= F.col("bookmarks_until") > F.col("at_ms")

    running_total = F.coalesce(
        *(F.when(metric_type == name, F.col(name)) for name in TOTALS)
    )
    precision = F.when(
        metric_type.isin(TOTAL_COVER, RELEVANT_BOOKMARKS) & has_both_counts,
        F.try_divide(RELEVANT_BOOKMARKS, TOTAL_COVER),
    )
    updates = F.array(
        _update(metric_type, running_total), _update(F.lit(PRECISION), precision)
    )
    return (
        running(increments_df, ["user_id"], aggregates)
        .filter("origin IS NOT NULL")
        .select("user_id", F.inline(updates), *ORDER_COLUMNS)
        .filter("amount IS NOT NULL")
    )


def _update(metric_type: Column, amount: Column) -> Column:
    return F.struct(metric_type.alias("metric_type"), amount.alias("amount"))


def get_values_as_of(requests: DataFrame, increments_df: DataFrame) -> DataFrame:
    """Compute point-in-time values of users' running metrics. `requests` must be distinct.

    Each request gets the ``amount`` after all increments up to its ``at_ms``, and the timestamp of
    the latest one as ``updated_ms``. Both are null if the user had no value yet.
    """
    is_precision = F.col("metric_type") == PRECISION
    precision_inputs = F.lit([RELEVANT_BOOKMARKS, TOTAL_COVER])
    required_totals = F.explode(
        F.when(is_precision, precision_inputs).otherwise(F.array("metric_type"))
    )
    probes = requests.select(
        "*", required_totals.alias("total"), F.xxhash64("*").alias("turn")
    )
    timeline = union_by_name(
        probes, increments_df.withColumnRenamed("metric_type", "total")
    )
    aggregates = {
        "amount": RunningAggregate(F.sum, F.col("amount")),
        "updated_ms": RunningAggregate(
            F.max, F.when(F.isnotnull("amount"), F.col("at_ms"))
        ),
    }
    # Increments have a null ``turn``, so they sort before requests with the same timestamp.
    running_totals = running(
        timeline, ["user_id", "total"], aggregates, order=("at_ms", "turn")
    )

    def get_amount(total_name: str) -> Column:
        return F.max(F.when(F.col("total") == total_name, F.col("amount")))

    precision = get_amount(RELEVANT_BOOKMARKS) / get_amount(TOTAL_COVER)
    amount = F.when(is_precision, precision).otherwise(F.max("amount"))
    updated_ms = F.when(amount.isNotNull(), F.max("updated_ms"))
    by_request = running_totals.filter("turn IS NOT NULL").groupBy(*requests.columns)
    return by_request.agg(amount.alias("amount"), updated_ms.alias("updated_ms"))


def search_precision(activity: DataFrame) -> DataFrame:
    """Compute relevant bookmarks per distinct page for users with both. The ratio can exceed 1."""
    bookmark_counts = bookmarks.relevant_bookmarks(bookmarks.get_toggles(activity))
    return with_precision(
        bookmark_counts.join(pages.total_cover(pages.page_visits(activity)), "user_id")
    )


def compute_final_values(activity: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
    """Return one row per user with the five running metrics, null where the user has no value.

    Any `extra_dfs`, each with one row per user, are joined in the same shuffle.
    """
    return with_precision(
        full_outer_join(
            ["user_id"],
            pages.total_cover(pages.page_visits(activity)),
            bookmarks.relevant_bookmarks(bookmarks.get_toggles(activity)),
            writing.writing_time(activity),
            pages.compute_total_page_stay(pages.compute_page_stays(activity)),
            *extra_dfs,
        )
    )


def final_metrics(values: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the output of `compute_final_values` into one row per user and non-null metric."""
    value_columns = [
        F.col(column).cast("double").alias(name)
        for name, column in VALUE_COLUMNS.items()
    ]
    unpivoted = values.unpivot(
        ["user_id", *id_columns], value_columns, "metric_type", "metric_value"
    )
    return unpivoted.filter("metric_value IS NOT NULL")


def with_precision(counts: DataFrame) -> DataFrame:
    """Add ``search_precision``, the ratio of ``relevant_bookmarks`` to ``total_cover``."""
    return counts.withColumn(
        "search_precision", F.expr("relevant_bookmarks / total_cover")
    )
