"""Build the per-user state stores that dashboards read and run batch lookups against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import DAY_MS, SECOND_MS, floor_to
from seektrail.operators import bookmarks, pages, studies, totals, waits, writing
from seektrail.operators.combine import lookup, full_outer_join, union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, last_per_key
from seektrail.operators.ranges import range_join
from seektrail.plans.metrics import cover_per_minute
from seektrail.sources.archive import read_activity, read_requests
from seektrail.sources.files import write_table
from seektrail.sources.window_table import WindowTable
from seektrail.vocabulary import (
    BOOKMARKS,
    KEYSTROKES,
    PAGE_STAY,
    PRECISION,
    QUERIES,
    RELEVANT_BOOKMARKS,
    TOTAL_COVER,
    TOTAL_PAGE_STAY,
    TOTALS,
    VISITS,
    WATCHED_TOPICS,
    WRITING_TIME,
)
from seektrail.workspace import materialize, scratch_dir

# Store names used in dashboard requests, mapped to the backing metric or column.
METRIC_STORES = {
    "totalcover_store": TOTAL_COVER,
    "bmrelevant_store": RELEVANT_BOOKMARKS,
    "precision_store": PRECISION,
    "writing_time_store": WRITING_TIME,
    "total_page_stay_store": TOTAL_PAGE_STAY,
}
KEYSTROKE_STORE = "last_keystroke_store"
STAY_STORE = "page_stay_store"
NUMBER_STORES = {
    **{store: totals.VALUE_COLUMNS[metric] for store, metric in METRIC_STORES.items()},
    KEYSTROKE_STORE: "last_keystroke_ms",
    STAY_STORE: "last_stay_ms",
}
STUDY_STORE = "metadata_store"
WINDOW_STORE = "totalcover-store-windowed"

# Default bounds for `window_range`: 2025-03-10 00:00 UTC to 2025-03-24 00:00 UTC.
DEFAULT_FROM_MS = 1_741_564_800_000
DEFAULT_TO_MS = 1_742_774_400_000

_ENTRY_SCHEMA = (
    "store_name string, user_id string, number_value double, text_value string"
)
_REQUEST_COLUMNS = ("request_id", "store_name", "lookup_key")
_POINT_LOOKUP_FILTER = "from_ms IS NULL AND to_ms IS NULL"
# Up to this many requested users, broadcast their ID hashes to prefilter activity with a semi join.
_MAX_FILTERED_USERS = 1_000_000


def _summarise_page_stays(activity: DataFrame) -> DataFrame:
    """Compute the latest and total dwell time for each user with a completed visit."""
    visits = pages.get_closed_visits(
        pages.build_visit_spans(pages.page_visits(activity))
    )
    return visits.groupBy("user_id").agg(
        F.max_by("stay_ms", F.struct(*ORDER_COLUMNS))
        .try_cast("bigint")
        .alias("last_stay_ms"),
        (F.nullifzero(F.sum("stay_ms")) / SECOND_MS).alias("total_page_stay_s"),
    )


def latest_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest search keystroke time and latest completed visit's dwell time."""
    activity = read_activity(spark, data_dir, KEYSTROKES, VISITS)
    keystrokes = writing.filter_search_keystrokes(activity)
    keystroke_times = keystrokes.selectExpr("user_id", "ts_ms AS last_keystroke_ms")
    return full_outer_join(
        ["user_id"],
        keystroke_times,
        _summarise_page_stays(activity).drop("total_page_stay_s"),
    )


def store_entries(activity: DataFrame) -> DataFrame:
    """Build one row per store and user that has an entry. A known user's study may be null."""
    typing_exprs = (
        "user_id",
        "last_keystroke_ms",
        f"typed_ms / {SECOND_MS} AS writing_time_s",
    )
    values = totals.with_precision(
        full_outer_join(
            ["user_id"],
            pages.total_cover(pages.page_visits(activity)),
            bookmarks.relevant_bookmarks(bookmarks.get_toggles(activity)),
            writing.summarise_typing(activity).selectExpr(*typing_exprs),
            _summarise_page_stays(activity),
            studies.get_first_studies(activity).selectExpr(
                "user_id", "study_id", "true AS known"
            ),
        )
    )
    row_exprs = [
        f"'{store}', double({column}), NULL" for store, column in NUMBER_STORES.items()
    ]
    row_exprs.append(f"'{STUDY_STORE}', NULL, study_id")
    stack_args = ", ".join(row_exprs)
    unpivot = f"stack({len(row_exprs)}, {stack_args}) AS (store_name, number_value, text_value)"
    return (
        values.selectExpr("user_id", "known", unpivot)
        .filter(f"number_value IS NOT NULL OR (store_name = '{STUDY_STORE}' AND known)")
        .select("store_name", "user_id", "number_value", "text_value")
    )


def metric_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the current store entries, partitioned by store name, and return it."""
    output_dir = output_dir or scratch_dir(spark, "snapshot")
    entries = store_entries(read_activity(spark, data_dir))
    return write_table(entries, f"{output_dir}/stores", "store_name")


def bookkeeping_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the five internal state stores as of the end of the archive.

    ``dedup_store``
        Pages a user has visited or still has bookmarked, with the time of the first visit or the
        time the bookmark became active.
    ``page_sequence_store``
        Open visits and their enter timestamps.
    ``first_page_store``
        Users whose latest navigation opened the search page, with its timestamp. Excludes waits
        that had timed out by the archive's latest arrival time.
    ``reference_time_store``
        Typing boundary timestamps.
    ``ttl_store``
        Timestamps checked by a TTL sweep: the last publish time of each user's watched metrics and
        the last time each ``dedup_store`` key was accepted. Removing a bookmark does not delete
        its entry from this store.
    """
    activity = read_activity(spark, data_dir)
    end_ms = activity.agg(F.max(F.unix_millis("msg_ts"))).first()[0] or 0
    visits = pages.page_visits(activity)
    first_visits = visits.groupBy("user_id", "url").agg(F.min("at_ms").alias("at_ms"))
    active_bookmarks = bookmarks.active(bookmarks.get_toggles(activity))
    open_visits = pages.build_visit_spans(visits).filter("closed IS NULL")
    latest_navigations = last_per_key(
        waits.get_search_navigations(activity), ["user_id"]
    )
    open_waits = latest_navigations.filter(
        F.col("is_start") & (F.col("ts_ms") >= end_ms - waits.MAX_WAIT_MS)
    )
    max_at_ms = F.max("at_ms").alias("at_ms")
    latest_additions = (
        bookmarks.get_additions(activity).groupBy("user_id", "url").agg(max_at_ms)
    )

    def to_entries(
        store: str, df: DataFrame, kind_expr: str, url_expr: str, time_expr: str
    ) -> DataFrame:
        projected = df.selectExpr(
            f"'{store}'", "user_id", kind_expr, url_expr, time_expr
        )
        return projected.toDF("store_name", "user_id", "kind", "url", "time_ms")

    return union_by_name(
        to_entries("dedup_store", first_visits, f"'{VISITS}'", "url", "at_ms"),
        to_entries(
            "dedup_store", active_bookmarks, f"'{BOOKMARKS}'", "url", "since_ms"
        ),
        to_entries(
            "page_sequence_store", open_visits, f"'{VISITS}'", "url", "opened.ts_ms"
        ),
        to_entries("first_page_store", open_waits, f"'{VISITS}'", "NULL", "ts_ms"),
        to_entries(
            "reference_time_store",
            writing.boundaries(activity),
            "source",
            "NULL",
            "ts_ms",
        ),
        to_entries(
            "ttl_store",
            _get_last_publish_times(activity),
            "metric_type",
            "NULL",
            "at_ms",
        ),
        to_entries("ttl_store", first_visits, f"'{VISITS}'", "url", "at_ms"),
        to_entries("ttl_store", latest_additions, f"'{BOOKMARKS}'", "url", "at_ms"),
    )


def _get_last_publish_times(activity: DataFrame) -> DataFrame:
    """Return the last update time of each user's watched metrics.

    Precision updates whenever either of its input counts changes, once both exist.
    """
    by_user = totals.increments(activity).groupBy("user_id")
    count_update_times = F.col(TOTAL_COVER), F.col(RELEVANT_BOOKMARKS)
    has_both_counts = (
        count_update_times[0].isNotNull() & count_update_times[1].isNotNull()
    )
    return (
        by_user.pivot("metric_type", list(TOTALS))
        .agg(F.max("at_ms"))
        .withColumnRenamed(TOTAL_PAGE_STAY, PAGE_STAY)
        .withColumn(PRECISION, F.when(has_both_counts, F.greatest(*count_update_times)))
        .unpivot("user_id", list(WATCHED_TOPICS), "metric_type", "at_ms")
        .filter("at_ms IS NOT NULL")
    )


def _read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return spark.read.schema(_ENTRY_SCHEMA).parquet(f"{snapshot_dir}/stores")


def read_store(spark: SparkSession, snapshot_dir: str, store_name: str) -> DataFrame:
    """Read one store's entries from a snapshot written by `metric_snapshot`."""
    if store_name not in (*NUMBER_STORES, STUDY_STORE):
        raise KeyError(f"unknown store: {store_name}")
    entries = _read_snapshot(spark, snapshot_dir)
    return entries.filter(F.col("store_name") == store_name).drop("store_name")


def answer_lookups(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Resolve point lookups against entries from `store_entries`, a snapshot or a live job."""
    table = entries.withColumnRenamed("user_id", "lookup_key").withColumn(
        "status", F.lit("found")
    )
    is_known_store = F.col("store_name").isin(*NUMBER_STORES, STUDY_STORE)
    status = F.coalesce(
        "status", F.when(is_known_store, "missing"), F.lit("unknown_store")
    )
    return (
        lookup(
            requests.filter(_POINT_LOOKUP_FILTER), table, ["store_name", "lookup_key"]
        )
        .withColumn("status", status)
        .select(*_REQUEST_COLUMNS, "status", "number_value", "text_value")
    )


def metric_lookup(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Return each point lookup's current value and status: found, missing or unknown_store.

    Values are read from the `metric_snapshot` output in `snapshot_dir`, if given. Otherwise they
    are computed from the requested users' archived records.
    """
    requests = read_requests(spark, data_dir).filter(_POINT_LOOKUP_FILTER)
    if snapshot_dir:
        return answer_lookups(requests, _read_snapshot(spark, snapshot_dir))
    activity = read_activity(spark, data_dir)
    key_hashes = materialize(
        requests.select(F.xxhash64("lookup_key").alias("asked")).distinct()
    )
    if key_hashes.count() <= _MAX_FILTERED_USERS:
        activity = activity.join(
            F.broadcast(key_hashes), F.expr("xxhash64(user_id) = asked"), "semi"
        )
    return answer_lookups(requests, store_entries(activity))


def metric_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the value of each requested running metric as of the request time."""
    requests = (
        read_requests(spark, data_dir)
        .filter(_POINT_LOOKUP_FILTER)
        .filter(F.col("store_name").isin(*METRIC_STORES))
        .selectExpr(
            *_REQUEST_COLUMNS,
            "lookup_key AS user_id",
            "store_name AS metric_type",
            "unix_millis(requested_at) AS at_ms",
        )
        .replace(METRIC_STORES, subset="metric_type")
    )
    activity = read_activity(spark, data_dir, VISITS, BOOKMARKS, KEYSTROKES, QUERIES)
    results = totals.get_values_as_of(
        requests, materialize(totals.increments(activity).drop("origin"))
    )
    return totals.as_metrics(results).select(
        *_REQUEST_COLUMNS, "metric_value", "updated_ms"
    )


def user_window_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the per-minute page counts, bucketed by user to support single-user lookups."""
    table = user_windows(spark, output_dir or scratch_dir(spark, "windows"))
    return table.write(cover_per_minute(spark, data_dir), buckets)


def user_windows(spark: SparkSession, windows_dir: str) -> WindowTable:
    """Return the `WindowTable` for an output directory of `user_window_table`."""
    return WindowTable(spark, f"{windows_dir}/user_windows")


def user_window_range(
    spark: SparkSession, data_dir: str, windows_dir: str | None = None
) -> DataFrame:
    """Return the per-minute page counts that match each request's user and time range.

    Only the requested users' buckets are read from the table written by `user_window_table`.
    If `windows_dir` is not given, the table is written to a scratch directory first.
    """
    if not windows_dir:
        windows_dir = scratch_dir(spark, "windows")
        user_window_table(spark, data_dir, windows_dir)
    requests = (
        read_requests(spark, data_dir)
        .filter(F.col("store_name") == WINDOW_STORE)
        .filter("lookup_key IS NOT NULL AND from_ms <= to_ms")
        .selectExpr("request_id", "lookup_key AS user_id", "from_ms", "to_ms")
    )
    windows = user_windows(spark, windows_dir).of_users(requests)
    label = F.concat_ws("@", "user_id", "window_start_ms").alias("window_label")
    results = range_join(requests, windows, ["user_id"], "window_start_ms")
    return results.select("request_id", "window_start_ms", label, "new_pages")


def window_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_ms: int = DEFAULT_FROM_MS,
    to_ms: int = DEFAULT_TO_MS,
) -> DataFrame:
    """Write all per-minute page counts, partitioned by day, and read back a time range.

    Only windows that start between `from_ms` and `to_ms`, inclusive, are returned.
    """
    output_dir = output_dir or scratch_dir(spark, "windows")
    start_ms = F.col("window_start_ms")
    by_day = cover_per_minute(spark, data_dir).withColumn(
        "day_ms", floor_to(start_ms, DAY_MS)
    )
    stored = write_table(
        by_day.hint("rebalance", "day_ms"), f"{output_dir}/windows", "day_ms"
    )
    partition_filter = F.col("day_ms").between(from_ms - from_ms % DAY_MS, to_ms)
    return stored.filter(partition_filter & start_ms.between(from_ms, to_ms)).drop(
        "day_ms"
    )
