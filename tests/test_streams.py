"""Tests that the remaining streaming jobs match their SQL definitions regardless of batching."""

import random
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from seektrail.definitions import load_definition
from seektrail.sources import log
from seektrail.streaming import (
    active_users,
    alerts,
    landing,
    published,
    sessions,
    user_tables,
)
from seektrail.streaming.event_time import EventTimeJob
from seektrail.streaming.keyed_state import read_state
from tests import builders
from tests.builders import as_messages, split_into_chunks, write_archive, write_log
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples


def split_into_overlapping_parts(messages: list[dict]) -> list[list[dict]]:
    """Split into three batches at arrival-time ties, duplicating one message at each boundary."""
    tie_indices = [
        n
        for n, (a, b) in enumerate(pairwise(messages), 1)
        if a["msg_ts"] == b["msg_ts"]
    ]
    first_split = tie_indices[len(tie_indices) // 3]
    second_split = tie_indices[2 * len(tie_indices) // 3]
    return [
        messages[:first_split],
        messages[first_split - 1 : second_split],
        messages[second_split - 1 :],
    ]


def run_with_restarts(
    create_job, data_dir: Path, batches: list[list[dict]], table="activity_messages"
):
    for batch in batches:
        write_log(data_dir, batch, table)
        create_job().catch_up()
    return create_job().finish()


@pytest.mark.parametrize(
    "job",
    [
        active_users.active_users_stream,
        landing.ingest_activity_stream,
        published.metric_expiry_stream,
        published.metric_table_upsert_stream,
        sessions.query_attribution_stream,
        sessions.search_sessions_stream,
        user_tables.cover_per_minute_stream,
        user_tables.first_seen_study_stream,
        user_tables.warm_start_stream,
    ],
)
def test_stream_matches_sql_definition_on_sample_log(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), small_dir, load_definition(job.__name__))


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (active_users.ActiveUsersJob, "active_users_stream"),
        (alerts.StalledChallengesJob, "stalled_challenge_alerts_stream"),
        (sessions.AttributionJob, "query_attribution_stream"),
        (sessions.SessionsJob, "search_sessions_stream"),
        (user_tables.CoverWindowsJob, "cover_per_minute_stream"),
        (user_tables.FirstSeenStudyJob, "first_seen_study_stream"),
    ],
)
def test_restarts_do_not_change_results(spark, tmp_path, job_type, name):
    def create_job():
        return job_type(
            spark, log.activity_log_path(str(tmp_path)), str(tmp_path / "out")
        )

    batches = split_into_overlapping_parts(
        as_messages(builders.generate_messy_records(seed=8))
    )
    job = run_with_restarts(create_job, tmp_path, batches)
    assert_matches_sql(job.result(), str(tmp_path), load_definition(name))


def test_visit_is_attributed_to_same_millisecond_query_in_next_batch(spark, tmp_path):
    visit_record = builders.enter("u", 0, "/page/a")
    query_record = builders.query("u", 0, "tide", msg_ts=visit_record["msg_ts"] + 400)
    job = sessions.AttributionJob(spark, log.activity_log_path(str(tmp_path)))
    batches = split_into_chunks(as_messages([visit_record, query_record]), 2)
    attributed_df = run_with_restarts(lambda: job, tmp_path, batches).result()
    assert collect_tuples(attributed_df.select("query_text", "since_query_ms")) == [
        ("tide", 0)
    ]


def test_window_counts_new_pages_across_batches(spark, tmp_path):
    messages = as_messages(
        [builders.enter("u", 0, "/page/a"), builders.enter("u", 9, "/page/b")]
    )
    job = user_tables.CoverWindowsJob(spark, log.activity_log_path(str(tmp_path)))
    windows_df = run_with_restarts(
        lambda: job, tmp_path, split_into_chunks(messages, 2)
    ).result()
    assert collect_tuples(windows_df) == [("u", builders.T0, builders.T0 + 60_000, 2)]


def test_landing_ingests_each_message_once_regardless_of_order(spark, tmp_path):
    def create_job():
        return landing.LandingJob(
            spark, log.activity_log_path(str(tmp_path)), str(tmp_path / "out")
        )

    messages = as_messages(builders.generate_messy_records(seed=9))
    random.Random(0).shuffle(messages)
    job = run_with_restarts(create_job, tmp_path, split_into_chunks(messages, 2))
    assert_matches_sql(
        job.result(), str(tmp_path), load_definition("ingest_activity_stream")
    )
    queries_df = job.table("search_queries").drop("arrival_date", "batch_id")
    assert_matches_sql(queries_df, str(tmp_path), load_definition("ingest_queries"))


def test_warm_start_reads_the_archive_only_once(spark, tmp_path, messy_records):
    write_archive(tmp_path, messy_records[:150])
    archive_dirs = iter([str(tmp_path)])

    def create_job():
        source_path = log.activity_log_path(str(tmp_path))
        output_dir = str(tmp_path / "out")
        archive_dir = next(archive_dirs, str(tmp_path / "nowhere"))
        return user_tables.WarmStartJob(
            spark, source_path, output_dir, archive_dir=archive_dir
        )

    batches = split_into_chunks(
        as_messages(builders.generate_messy_records(seed=10, size=200)), 2
    )
    job = run_with_restarts(create_job, tmp_path, batches)
    assert_matches_sql(
        job.result(), str(tmp_path), load_definition("warm_start_stream")
    )


def test_metric_table_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    def create_job():
        return published.MetricTableJob(
            spark, log.metric_log_path(str(tmp_path)), str(tmp_path / "out")
        )

    messages = builders.generate_messy_metric_messages(seed=11)
    random.Random(0).shuffle(messages)
    job = run_with_restarts(
        create_job, tmp_path, split_into_chunks(messages, 3), "metric_messages"
    )
    assert_matches_sql(
        job.result(), str(tmp_path), load_definition("metric_table_upsert_stream")
    )
    assert not job.quarantined().isEmpty()

    job.process_batch(log.read_log(spark, f"{job.source}/part-2.parquet"), 2)
    assert_matches_sql(
        job.result(), str(tmp_path), load_definition("metric_table_upsert_stream")
    )


def test_metrics_expire_across_restarts_and_leave_no_state(spark, tmp_path):
    def create_job():
        source_path = log.metric_log_path(str(tmp_path))
        output_dir = str(tmp_path / "out")
        return published.MetricExpiryJob(spark, source_path, output_dir)

    batches = split_into_overlapping_parts(
        builders.generate_messy_metric_messages(seed=12)
    )
    job = run_with_restarts(create_job, tmp_path, batches, "metric_messages")
    assert_matches_sql(
        job.result(), str(tmp_path), load_definition("metric_expiry_stream")
    )
    assert read_state(
        spark, job.stages[0].folder, "user_id string", "expired_ms long"
    ).isEmpty()

    write_log(tmp_path, batches[-1], "metric_messages")
    with pytest.raises(StreamingQueryException, match="declared complete"):
        create_job().catch_up()


def test_event_time_job_matches_backfill_of_on_time_records(
    spark, tmp_path, messy_records
):
    valid_records = [
        row for row in messy_records if None not in (row["user_id"], row["ts_ms"])
    ]
    late_records = [
        row for row in valid_records if row["msg_ts"] // 1000 - row["ts_ms"] > 600_000
    ]
    on_time_dir = write_archive(
        tmp_path / "in_time", [row for row in valid_records if row not in late_records]
    )

    def create_job():
        return EventTimeJob(spark, str(tmp_path / "input"), str(tmp_path / "out"))

    for batch in split_into_chunks(messy_records, 2):
        write_archive(tmp_path / "input", batch)
        partial_results = set(collect_tuples(create_job().catch_up().result()))
    history_df = create_job().finish().result()

    assert_matches_sql(history_df, on_time_dir, load_definition("all_metrics"))
    assert partial_results and partial_results < set(collect_tuples(history_df))
    late_df = spark.read.parquet(str(tmp_path / "out" / "late")).select("seq")
    assert_same_rows(late_df, [(row["seq"],) for row in late_records])
