"""Clock skew correction from client time to server time.

A client's clock may be hours off and is occasionally reset, so it is corrected per session (the
``sitting`` column): a sequence of one user's records without a long pause. The offset is the
session's median delay from client time to arrival time, which is robust to late-arriving records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seektrail.functions.clock import (
    HOUR_MS,
    elapsed_ms,
    clamp_to_long,
    elapsed_ms_long,
)
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.medians import compute_exact_medians
from seektrail.operators.ordered import ORDER_COLUMNS, RunningAggregate, running
from seektrail.vocabulary import BOOKMARKS

MAX_PAUSE_MS = HOUR_MS

_DELIVERY_COLUMNS = ("seq", "msg_ts", "origin")
_SLOT_KEY = ["user_id", "slot"]
_SESSION_KEY = ["user_id", "sitting"]
_MAX_RECORDS_PER_TASK = 200_000
# Skew threshold: users with more records are split across tasks. This does not affect the result.
_CROWDED_RECORDS = 200_000


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate archived records, ignoring ``seq`` and arrival time. Keep the lowest ``seq``."""
    content_cols = [name for name in records.columns if name not in _DELIVERY_COLUMNS]
    deduplicated = records.groupBy(*content_cols, "origin.table_number").agg(
        F.min("seq").alias("seq"), F.min_by("msg_ts", "seq").alias("msg_ts")
    )
    return deduplicated.withColumn("origin", F.struct("table_number", "seq")).select(
        *records.columns
    )


def estimate_slot_offsets(
    records: DataFrame, max_pause_ms: int = MAX_PAUSE_MS
) -> DataFrame:
    """Compute the session (``sitting``) and ``offset_ms`` for each user and client time slot.

    A slot is too short to contain a session-ending pause, so sessionization runs on one summary
    per slot and avoids sorting a user's records. An even number of delays uses the lower median.
    """
    client_records = _with_time_slot(
        records.filter(F.col("source") != BOOKMARKS), max_pause_ms
    )
    slot_window = Window.partitionBy("user_id").orderBy("slot")
    slots = (
        client_records.groupBy(*_SLOT_KEY)
        .agg(
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            F.count("*").alias("records"),
        )
        .withColumn("paused_ms", F.lag("last_ms").over(slot_window))
        .withColumn("resumes", elapsed_ms("paused_ms", "first_ms") > max_pause_ms)
        .withColumn("sitting", F.count_if("resumes").over(slot_window))
        .drop("paused_ms", "resumes")
    )
    delays = client_records.select(
        *_SLOT_KEY, elapsed_ms_long("ts_ms", "unix_millis(msg_ts)").alias("delay")
    )
    session_delays = lookup(
        delays, slots.select(*_SLOT_KEY, "sitting"), _SLOT_KEY, "inner"
    )
    offsets = compute_exact_medians(
        session_delays, _SESSION_KEY, "delay", "offset_ms", F.min
    )
    return lookup(slots, offsets, _SESSION_KEY, "inner")


def correct_clock_skew(
    records: DataFrame, max_pause_ms: int = MAX_PAUSE_MS
) -> DataFrame:
    """Add ``offset_ms`` to each record and shift its ``at_ms`` by that offset.

    Bookmarks already have server timestamps and are not shifted.
    """
    offsets = estimate_slot_offsets(records, max_pause_ms).select(
        *_SLOT_KEY, "offset_ms"
    )
    return _apply_clock_offset(
        lookup(_with_time_slot(records, max_pause_ms), offsets, _SLOT_KEY)
    ).drop("slot")


def align_activity(
    activity: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
    max_pause_ms: int = MAX_PAUSE_MS,
) -> DataFrame:
    """Deduplicate records, correct clock skew and add a per-user row number as ``place``.

    Users who fit in one task are shuffled once for all three steps. The few skewed users are
    repartitioned for each step, and `keep` materializes the results that are read more than once.
    """
    user_counts = keep(activity.groupBy("user_id").count())
    skewed_users = F.broadcast(
        user_counts.filter(F.col("count") > _CROWDED_RECORDS).select("user_id")
    )
    num_partitions = (
        user_counts.agg(F.sum("count")).first()[0] or 0
    ) // _MAX_RECORDS_PER_TASK + 1
    num_partitions = max(
        num_partitions,
        int(activity.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    required_cols = ("user_id", *ORDER_COLUMNS, "source", "url", "ts_ms", "msg_ts")

    skewed = keep(
        deduplicate_records(activity.join(skewed_users, "user_id", "left_semi")).select(
            *required_cols
        )
    )
    skewed = keep(correct_clock_skew(skewed, max_pause_ms).drop("source", "msg_ts"))
    skewed = running(skewed, ["user_id"], {"place": RunningAggregate(F.sum, F.lit(1))})

    regular = activity.join(skewed_users, "user_id", "left_anti").repartition(
        num_partitions, "user_id"
    )
    regular = _apply_clock_offset(
        _with_offsets(deduplicate_records(regular).select(*required_cols), max_pause_ms)
    )
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy(*ORDER_COLUMNS)
    )
    return union_by_name(
        skewed,
        regular.withColumn("place", row_number.cast("bigint")).select(*skewed.columns),
    )


def _with_offsets(records: DataFrame, max_pause_ms: int) -> DataFrame:
    """Add the same ``offset_ms`` as `estimate_slot_offsets` to records partitioned by user."""
    time_window = Window.partitionBy("user_id", "timed").orderBy("ts_ms")
    delay_window = Window.partitionBy("user_id", "timed", "sitting").orderBy("delay")
    session_window = delay_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_distance = (
        2 * F.row_number().over(delay_window) - F.count("*").over(session_window) - 1
    )
    return (
        records.withColumn("timed", F.col("source") != BOOKMARKS)
        .withColumn("delay", elapsed_ms_long("ts_ms", "unix_millis(msg_ts)"))
        .withColumn("paused_ms", F.lag("ts_ms").over(time_window))
        .withColumn("resumes", elapsed_ms("paused_ms", "ts_ms") > max_pause_ms)
        .withColumn("sitting", F.count_if("resumes").over(time_window))
        .withColumn("middle", F.when(F.abs(midpoint_distance) <= 1, F.col("delay")))
        .withColumn("offset_ms", F.min("middle").over(session_window))
    )


def _apply_clock_offset(records: DataFrame) -> DataFrame:
    offset = F.when(F.col("source") == BOOKMARKS, 0).otherwise(F.col("offset_ms"))
    clamped_ms = clamp_to_long(F.col("ts_ms").cast("decimal(20)") + offset)
    corrected_ms = F.coalesce(F.try_add("ts_ms", offset), clamped_ms)
    return records.withColumns({"offset_ms": offset, "at_ms": corrected_ms})


def _with_time_slot(records: DataFrame, max_pause_ms: int) -> DataFrame:
    if max_pause_ms < 0:
        raise ValueError("the longest pause within a sitting can't be negative")
    width = max_pause_ms + 1
    return records.withColumn(
        "slot", F.expr(f"ts_ms div {width} - int(ts_ms % {width} < 0)")
    )
