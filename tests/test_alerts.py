"""Tests for stalled-challenge alerts: boundary conditions, timers and restarts."""

from pathlib import Path

import pytest

from seektrail.definitions import load_definition
from seektrail.sources import log
from seektrail.streaming.alerts import (
    StalledChallengesJob,
    stalled_challenge_alerts_stream,
)
from tests.builders import T0, as_messages, enter, event, mark, query, write_log
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.failures import crash_before_commit

A, B = "/page/a", "/page/b"
STALL_TIMEOUT_MS = 300_000


def create_job(spark, data_dir: Path, **options) -> StalledChallengesJob:
    source = log.activity_log_path(str(data_dir))
    output = str(data_dir / "out")
    return StalledChallengesJob(spark, source, output, **options)


def make_alert(user: str, start_ms: int, queries: int = 0, new_pages: int = 0) -> tuple:
    return (
        user,
        T0 + start_ms,
        T0 + start_ms + STALL_TIMEOUT_MS,
        f"study-{user}",
        queries,
        new_pages,
    )


def test_alerts_respect_attempt_window_boundaries(spark, tmp_path):
    records = [
        *(
            enter("busy", 0, A),
            query("busy", 9, "before"),
            event("busy", 10, study_id="later"),
        ),
        *(
            event("busy", 10),
            query("busy", 10, "x"),
            enter("busy", 11, A),
            enter("busy", 12, B),
        ),
        *(
            query("busy", STALL_TIMEOUT_MS + 9, "y"),
            query("busy", STALL_TIMEOUT_MS + 10, "z"),
            mark("busy", STALL_TIMEOUT_MS + 10, A),
        ),
        *(event("helped", 0), mark("helped", 5, A), mark("helped", 6, A, "Unbookmark")),
        *(event("just in time", 7), mark("just in time", STALL_TIMEOUT_MS + 6, A)),
        *(mark("repeat", 0, A), event("repeat", 1), mark("repeat", 2, A)),
        mark("repeat", 3, B, relevant=False),
        *(
            event("again", 2),
            event("again", STALL_TIMEOUT_MS + 1),
            event("again", 2 * STALL_TIMEOUT_MS + 1),
        ),
    ]
    data_dir = write_log(tmp_path, as_messages(records))
    alerts = stalled_challenge_alerts_stream(spark, data_dir)
    restart_alerts = [
        make_alert("again", STALL_TIMEOUT_MS + 1),
        make_alert("again", 2 * STALL_TIMEOUT_MS + 1),
    ]
    assert_same_rows(
        alerts, [make_alert("busy", 10, 2, 1), make_alert("repeat", 1), *restart_alerts]
    )
    assert_matches_sql(
        alerts, data_dir, load_definition("stalled_challenge_alerts_stream")
    )


def test_inactive_user_alert_fires_exactly_at_timeout(spark, tmp_path):
    records = [query("u", 0, "x"), event("u", 0, msg_ts=T0 * 1000 + 400)]
    records += [
        query("other", STALL_TIMEOUT_MS - 1, "x"),
        query("other", STALL_TIMEOUT_MS, "x"),
    ]
    search, start, before_timeout, at_timeout = as_messages(records)
    for batch, expected in (
        ([search], []),
        ([start, before_timeout], []),
        ([at_timeout], [make_alert("u", 0, 1)]),
    ):
        write_log(tmp_path, batch)
        job = create_job(spark, tmp_path).catch_up()
        assert collect_tuples(job.result()) == expected
    with pytest.raises(ValueError, match="other patience"):
        create_job(spark, tmp_path, patience_ms=1).catch_up()


def test_alerts_are_emitted_exactly_once_after_crash_during_final_timers(
    spark, tmp_path
):
    write_log(tmp_path, as_messages([event("u", 0)]))
    create_job(spark, tmp_path).catch_up()
    with crash_before_commit(
        lambda *_: not create_job(spark, tmp_path).result().isEmpty()
    ):
        create_job(spark, tmp_path).finish()
    assert collect_tuples(create_job(spark, tmp_path).finish().result()) == [
        make_alert("u", 0)
    ]
    assert not spark.streams.active


def test_wall_clock_triggers_alert_when_source_is_idle(spark, tmp_path):
    write_log(tmp_path, as_messages([event("u", 0)]))
    job = create_job(spark, tmp_path, wall_clock=True).catch_up()
    assert collect_tuples(job.result()) == [make_alert("u", 0)]
