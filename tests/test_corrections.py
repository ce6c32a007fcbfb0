"""Tests for corrections to published totals, using hand-computed expected values."""

import random

from pyspark.sql import functions as F

from seektrail.functions.clock import DAY_MS
from seektrail.operators import counters
from seektrail.plans import corrections
from seektrail.session import session_settings
from tests.builders import (
    T0,
    as_messages,
    enter,
    leave,
    message,
    keystroke,
    query,
    write_log,
)
from tests.compare import assert_same_rows, collect_tuples

A, B = "/page/a", "/page/b"


def make_messages_in_arrival_order(*records: dict) -> list[dict]:
    """Convert records to messages that arrive in the given order, regardless of client time."""
    return as_messages(
        [row | {"msg_ts": (T0 + n) * 1000} for n, row in enumerate(records)]
    )


def published(
    offset: int, elapsed_ms: float, value, metric: str = "totalcover", **overrides
) -> dict:
    body = {"userId": "u", "value": value, "type": metric}
    return (
        message(metric, offset, body, msg_ts=T0 * 1000 + int(elapsed_ms * 1000))
        | overrides
    )


def test_reconciliation_assigns_each_status_and_is_idempotent(spark, tmp_path):
    messages = make_messages_in_arrival_order(
        *(keystroke("steady", 0), keystroke("steady", 100), keystroke("steady", 301)),
        *(enter("steady", 400, A), leave("steady", 1400, A)),
        *(
            keystroke("overtaken", 0),
            keystroke("overtaken", 300),
            keystroke("overtaken", 100),
        ),
        keystroke("overtaken", 401),
        *(
            keystroke("late query", 0),
            keystroke("late query", 200),
            query("late query", 100, "x"),
        ),
        *(leave("early exit", 700, A), enter("early exit", 0, A)),
        *(enter("no stay", 5, A), leave("no stay", 5, A)),
    )
    data_dir = write_log(tmp_path, [*messages, message("visits", 99, "{")])
    mismatches = [
        ("overtaken", "writingtime", 0.601, 0.401, -200, "differs"),
        ("late query", "writingtime", 0.2, None, -200, "live_only"),
        ("early exit", "totalpagestay", None, 0.7, 700, "replay_only"),
    ]
    matches = [
        ("steady", "writingtime", 0.301, 0.301, 0, "equal"),
        ("steady", "totalpagestay", 1.0, 1.0, 0, "equal"),
    ]
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert_same_rows(
            corrections.reconcile_live_metrics(spark, data_dir, output_dir),
            mismatches + matches,
        )
    assert_same_rows(spark.read.parquet(f"{output_dir}/corrections"), mismatches)
    quarantined = spark.read.parquet(f"{output_dir}/quarantine")
    assert collect_tuples(quarantined.select("msg_value", "status")) == [
        (b"{", "malformed")
    ]


def test_corrections_are_exact_with_extreme_durations_and_preserve_tie_order(
    spark, tmp_path
):
    messages = make_messages_in_arrival_order(
        *(
            enter("u", 0, A),
            leave("u", 0, A, ts_ms=T0 + 2**60),
            leave("u", 1, B),
            enter("u", 0, B),
        ),
        *(leave("v", 0, A, ts_ms=2**63 - 1), enter("v", 0, A, ts_ms=-(2**63))),
        *(leave("tie", 0, A), enter("tie", 0, A), leave("tie", 9, A)),
    )
    reconciled_df = corrections.reconcile_live_metrics(
        spark, write_log(tmp_path, messages)
    )
    assert_same_rows(
        reconciled_df.select("user_id", "correction_ms", "status"),
        [("u", 1, "differs"), ("v", 2**63 - 1, "replay_only"), ("tie", 0, "equal")],
    )


def test_counter_reset_is_detected_only_when_value_decreases(spark, tmp_path):
    messages = [
        *(published(1, 0, 1), published(2, 1, 2), published(3, 2, 2)),
        published(4, 9 * DAY_MS, 3),
        *[published(5, 10 * DAY_MS, 1)] * 2,
        published(6, 10 * DAY_MS + 1, "unreadable"),
        published(7, 11 * DAY_MS, 2),
        # Messages in the same millisecond sort by exact timestamp, topic, partition and offset.
        published(9, 0.1, 4.0, "writingtime"),
        published(8, 0.2, 0.5, "writingtime", topic="another"),
        published(1, 0.2, 0.75, "writingtime"),
        published(0, 0.2, 0.25, "writingtime", msg_partition=1),
        published(1, 5, 0.1, "totalpagestay"),
        *(published(1, 0, 2, "bmrelevant"), published(2, 1, 1, "bmrelevant")),
    ]
    random.Random(0).shuffle(messages)
    data_dir = write_log(tmp_path, messages, "metric_messages")
    assert_same_rows(
        corrections.stitch_restarted_totals(spark, data_dir),
        [
            ("u", "totalcover", 2, 5.0, 2.0, T0 + 10 * DAY_MS),
            ("u", "writingtime", 3, 5.0, 0.25, T0),
            ("u", "totalpagestay", 1, 0.1, 0.1, T0 + 5),
        ],
    )
    history = corrections.stitched_total_history(spark, data_dir, ["totalcover"])
    assert_same_rows(
        history.select("msg_offset", "life", "overall_value"),
        [(1, 1, 1.0), (2, 1, 2.0), (3, 1, 2.0), (4, 1, 3.0), (5, 2, 4.0), (7, 2, 5.0)],
    )


def test_skewed_user_updates_are_distributed_across_partitions(spark):
    updates = spark.range(40_000).selectExpr(
        "'shared' AS user_id",
        "'totalcover' AS metric_type",
        "double(id % 100 + 1) AS metric_value",
        "id * 500 AS at_ms",
        "struct(id) AS origin",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        flagged_df = counters.with_counter_resets(updates)
        by_partition = flagged_df.select(
            "begins", F.spark_partition_id().alias("task")
        ).groupBy("task")
        partition_counts = collect_tuples(
            by_partition.agg(F.count("*"), F.count_if("begins"))
        )
    assert max(row_count for _, row_count, _ in partition_counts) < 10_000
    expected = ("shared", "totalcover", 400, 40_000.0, 100.0, 39_900 * 500)
    assert collect_tuples(counters.aggregate_across_resets(flagged_df)) == [expected]
