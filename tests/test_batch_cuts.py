"""Tests that file order never causes data loss, duplicates or timestamp changes in streams."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamReader

from seektrail.definitions import load_definition
from seektrail.functions.clock import DAY_MS, HOUR_MS, Expiry
from seektrail.sources import log
from seektrail.streaming import (
    active_users,
    alerts,
    landing,
    live_metrics,
    published,
    sessions,
    user_tables,
)
from seektrail.streaming.event_time import EventTimeJob
from seektrail.streaming.live_metrics import MetricsJob
from seektrail.streaming.user_totals import TotalsStage
from tests import builders
from tests.builders import (
    T0,
    as_messages,
    split_into_chunks,
    enter,
    event,
    mark,
    keystroke,
    query,
    write_log,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.failures import crash_before_commit
from tests.row_by_row import compute_live_updates


def read_sample_log(path: str) -> list[dict]:
    return pq.read_table(path).sort_by("msg_ts").to_pylist()


def by_partition(messages: list[dict]) -> list[list[dict]]:
    return [
        [msg for msg in messages if msg["msg_partition"] % 2 == parity]
        for parity in (0, 1)
    ]


def shuffled(messages: list[dict]) -> list[list[dict]]:
    return split_into_chunks(random.Random(0).sample(messages, len(messages)), 3)


@pytest.mark.parametrize(
    ("job", "split"),
    [
        (live_metrics.all_metrics_stream, by_partition),
        (live_metrics.all_metrics_stream, shuffled),
        (user_tables.cover_per_minute_stream, by_partition),
        (user_tables.first_seen_study_stream, by_partition),
        (sessions.search_sessions_stream, shuffled),
        (sessions.query_attribution_stream, by_partition),
        (published.metric_expiry_stream, shuffled),
        (alerts.stalled_challenge_alerts_stream, shuffled),
    ],
)
def test_output_is_unaffected_by_file_order_and_crash(
    spark, small_dir, tmp_path, job, split
):
    table = (
        "metric_messages"
        if job is published.metric_expiry_stream
        else "activity_messages"
    )
    data_dir = tmp_path / "study 1"
    for batch in split(read_sample_log(f"{small_dir}/{table}.parquet")):
        write_log(data_dir, batch, table)
    options = {"output_dir": str(tmp_path / "out"), "batch_size": 1}
    with crash_before_commit(lambda stage, _: stage.last_step().part == 1):
        job(spark, str(data_dir), **options)
    assert_matches_sql(
        job(spark, str(data_dir), **options), small_dir, load_definition(job.__name__)
    )


def test_ignores_duplicate_delivered_days_later(spark, tmp_path):
    first, later = as_messages([query("u", 0, "a"), query("u", 3 * DAY_MS, "b")])
    job = MetricsJob(spark, log.activity_log_path(str(tmp_path)), metrics=["ifquotes"])
    for batch in ([first, later], [first]):
        write_log(tmp_path, batch)
        job.catch_up()
    assert_same_rows(
        job.result().select("msg_offset", "emit_ms"), [(1, T0), (2, T0 + 3 * DAY_MS)]
    )


def test_wall_clock_mode_processes_backlog_first(spark, small_dir, tmp_path):
    for batch in split_into_chunks(
        read_sample_log(log.activity_log_path(small_dir)), 2
    ):
        write_log(tmp_path, batch)
    result = live_metrics.all_metrics_wall_clock_stream(
        spark, str(tmp_path), batch_size=1
    )
    assert_same_rows(result, compute_live_updates(small_dir, Expiry()))


def test_active_users_handles_out_of_order_files(spark, small_dir, tmp_path):
    for batch in shuffled(read_sample_log(log.activity_log_path(small_dir))):
        data_dir = write_log(tmp_path, batch)
        result = active_users.active_users_stream(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
    assert_matches_sql(result, small_dir, load_definition("active_users_stream"))


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    job = landing.LandingJob(
        spark, log.activity_log_path(str(tmp_path)), topics={"visits": "visits"}
    )
    first, second = as_messages([enter("u", 0, "/page/a"), enter("u", 1, "/page/b")])
    write_log(tmp_path, [first])
    job.catch_up()
    write_log(tmp_path, [second])
    os.utime(Path(job.source) / "part-1.parquet", (1000, 1000))
    assert job.catch_up().table("visits").count() == 2


def test_event_time_job_includes_table_arriving_one_trigger_late(spark, tmp_path):
    def make_non_visit_records(ms: int) -> list[dict]:
        return [
            mark("v", ms, "/page/a"),
            keystroke("v", ms),
            query("v", ms, "x"),
            event("v", ms),
        ]

    job = EventTimeJob(spark, str(tmp_path / "input"), str(tmp_path / "out"))
    for batch in (make_non_visit_records(HOUR_MS), [enter("u", 0, "/page/a")]):
        builders.write_archive(tmp_path / "input", batch)
        job.catch_up()
    history = job.finish().result().filter("user_id = 'u'")
    assert collect_tuples(history.select("metric_type", "ts_ms")) == [
        ("totalcover", T0)
    ]


@pytest.mark.parametrize("crash", [False, True])
def test_event_time_job_processes_complete_input_in_one_batch(spark, tmp_path, crash):
    data_dir = str(tmp_path / "input")
    non_visits = [
        mark("u", 1, "/page/a"),
        keystroke("u", 2),
        query("u", 3, "x"),
        event("u", 4),
    ]
    visits = [enter("u", 0, "/page/a"), enter("u", HOUR_MS, "/session/search")]
    builders.write_archive(tmp_path / "input", [*visits, *non_visits])

    def create_job() -> EventTimeJob:
        return EventTimeJob(spark, data_dir, str(tmp_path / "out"))

    if crash:
        with crash_before_commit(lambda stage, _: isinstance(stage, TotalsStage)):
            create_job().finish()
    job = create_job().finish()
    assert_matches_sql(job.result(), data_dir, load_definition("all_metrics"))
    assert all(
        stage.last_step().idle or stage.last_step().batch_id == 0
        for stage in job.stages
    )


def test_clock_does_not_advance_past_sparse_kafka_partition(
    spark, tmp_path, monkeypatch
):
    early, late, latest = as_messages(
        [enter("u", ms, f"/page/{ms}") for ms in (0, 1000, 2000)]
    )
    write_log(tmp_path, [late, latest])
    write_log(tmp_path, [early | {"msg_partition": 1, "msg_offset": 10**9}])
    captured_options = {}

    def fake_kafka_load(reader: DataStreamReader, **options):
        captured_options.update(options)
        messages = reader.schema(log.LOG_SCHEMA).parquet(
            log.activity_log_path(str(tmp_path))
        )
        return messages.toDF(
            "topic", "partition", "offset", "timestamp", "key", "value"
        )

    monkeypatch.setattr(DataStreamReader, "load", fake_kafka_load)
    job = MetricsJob(
        spark, "kafka://made-up:9092", metrics=["totalcover"], batch_size=2
    ).catch_up()
    assert (
        captured_options["format"] == "kafka"
        and "maxOffsetsPerTrigger" not in captured_options
    )
    assert job.stages[0].last_step()[:4] == (0, 1, T0 + 2000, T0 + 2000)
    published = job.result().select("emit_ms", "metric_value")
    assert_same_rows(published, [(T0, 1.0), (T0 + 1000, 2.0), (T0 + 2000, 3.0)])
