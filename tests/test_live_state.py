"""Tests for streaming state: contents, storage and read isolation."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from seektrail.definitions import load_definition
from seektrail.functions.clock import HOUR_MS, Expiry
from seektrail.plans.stores import NUMBER_STORES, STUDY_STORE
from seektrail.sources import activity_messages, log
from seektrail.sources.archive import read_requests
from seektrail.streaming.live_metrics import MetricsJob, live_state_lookup_stream
from seektrail.streaming.live_state import LiveState
from seektrail.streaming.page_state import VISIT, PageState
from seektrail.streaming.stage import Step
from seektrail.streaming.user_totals import TotalsStage, values_table
from tests.builders import (
    T0,
    as_messages,
    enter,
    event,
    leave,
    mark,
    keystroke,
    write_log,
    write_requests,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.failures import crash_before_commit

A, B, C = "/page/a", "/page/b", "/page/c"


def create_job(spark, base_dir: Path, **options) -> MetricsJob:
    return MetricsJob(
        spark, log.activity_log_path(str(base_dir)), str(base_dir / "out"), **options
    )


def entries(*values: float) -> list[tuple]:
    """Build the expected rows for a single user across all eight stores."""
    rows = [
        (store, "u", float(value), None) for store, value in zip(NUMBER_STORES, values)
    ]
    return [*rows, (STUDY_STORE, "u", None, "study-u")]


def test_lookups_match_sql_definition(spark, messy_dir):
    responses_df = live_state_lookup_stream(spark, messy_dir)
    assert_matches_sql(
        responses_df, messy_dir, load_definition("live_state_lookup_stream")
    )


def test_all_stores_update_atomically_on_commit(spark, tmp_path):
    first = [enter("u", 0, A), leave("u", 1000, A), mark("u", 1001, A)]
    first += [keystroke("u", 2000), keystroke("u", 2100)]
    second = [
        enter("u", 3000, B),
        leave("u", 3500, B),
        mark("u", 3501, B),
        enter("u", 3502, C),
    ]
    second += [
        keystroke("u", 4000),
        keystroke("u", 4300),
        keystroke("u", 4301, ts_ms=T0 + 7),
    ]
    second += [enter("u", 5000, "/session/search"), event("v", 5000, study_id=None)]
    messages = as_messages(first + second)
    expected_before = entries(1, 1, 1, 0.1, 1, T0 + 2100, 1000)
    expected_after = [
        *entries(3, 2, 2 / 3, 0.4, 1.5, T0 + 7, 500),
        (STUDY_STORE, "v", None, None),
    ]

    write_log(tmp_path, [msg for msg in messages if msg["msg_offset"] <= len(first)])
    job = create_job(spark, tmp_path).catch_up()
    old_snapshot = job.state()
    write_log(tmp_path, messages)
    with crash_before_commit(lambda stage, _: isinstance(stage, TotalsStage)):
        job.catch_up()
    uncommitted_df = values_table(spark, job.stages[0].folder).read()
    assert uncommitted_df.filter("user_id = 'v'").count() == 2
    assert_same_rows(job.state().entries(), expected_before)

    job = create_job(spark, tmp_path)
    job.start("1 second").processAllAvailable()
    try:
        state = job.state()
        assert_same_rows(state.entries(), expected_after)
        assert_same_rows(old_snapshot.entries(), expected_before)
        assert collect_tuples(state.store("totalcover_store")) == [("u", 3.0, None)]
        assert collect_tuples(state.store(STUDY_STORE, "v")) == [("v", None, None)]
        assert collect_tuples(state.store("open_visits", "u")) == [
            ("u", C, T0 + 3502, None)
        ]
        assert collect_tuples(state.store("running_clocks")) == [("u", T0 + 5000)]
        assert (
            state.store("set_bookmarks").count() == 2
            and state.store("boundaries").count() == 5
        )
    finally:
        job.stop()
    assert not spark.streams.active

    write_requests(
        tmp_path, [{"request_id": 1, "store_name": STUDY_STORE, "lookup_key": "v"}]
    )
    responses_df = state.answer(read_requests(spark, str(tmp_path)))
    assert collect_tuples(responses_df) == [(1, STUDY_STORE, "v", "found", None, None)]
    assert not any("activity_messages" in path for path in responses_df.inputFiles())
    with pytest.raises(KeyError, match="unknown store"):
        state.store("cover")
    with pytest.raises(FileNotFoundError):
        LiveState(spark, str(tmp_path / "nowhere"))


def test_seen_pages_use_spark_state_store_and_update_incrementally(spark, tmp_path):
    initial_visits = [enter("shared", n, f"/page/{n}") for n in range(300)]
    later_visits = [enter("shared", 900, "/page/7"), enter("shared", 901, A)]
    *first_batch, repeat_visit, new_visit = as_messages(initial_visits + later_visits)
    for batch in (first_batch, [repeat_visit, new_visit]):
        write_log(tmp_path, batch)
        job = create_job(spark, tmp_path, metrics=["totalcover"]).catch_up()
    assert collect_tuples(
        job.result().filter("msg_offset > 300").select("metric_value")
    ) == [(301.0,)]
    (state_op,) = [
        p.stateOperators[0]
        for p in job.stages[0].query.recentProgress
        if p.numInputRows
    ]
    assert (state_op.operatorName, state_op.numRowsTotal, state_op.numRowsUpdated) == (
        "dedupe",
        301,
        1,
    )
    parquet_files = Path(job.state_dir).rglob("*.parquet")
    assert not any(b"/page/299" in file.read_bytes() for file in parquet_files)


def test_hot_page_key_is_preaggregated_before_state_update(spark, tmp_path):
    records = []
    for ms in range(0, 3_000_000, 3000):
        records += [
            enter("shared", ms, A),
            mark("shared", ms + 1, A),
            leave("shared", ms + 2, A),
        ]
        records.append(mark("shared", ms + 3, A, "Unbookmark"))
    source = log.activity_log_path(write_log(tmp_path, as_messages(records)))
    activity_df = log.with_arrival_order(activity_messages.read_decoded(spark, source))
    rows = (
        PageState(["totalcover", "bmrelevant", VISIT]).summarise(activity_df).collect()
    )
    (summary,) = [row.summary for row in rows if row.summary]
    assert summary.count("metric_type") == 4 and len(rows) == 3 * 999 + 2


def test_timers_evict_keys_written_by_another_process(spark, tmp_path):
    visits = [
        enter(f"u{n}", 0, f"/page/{n}", visit_state="PageBlur") for n in range(200)
    ]
    *before_expiry, after_expiry = as_messages([*visits, enter("u0", 6 * HOUR_MS, A)])
    job = create_job(spark, tmp_path, metrics=["totalcover"], expiry=Expiry())
    write_log(tmp_path, before_expiry)
    command = [
        "live",
        job.source,
        job.output_dir,
        "--once",
        "--expire",
        "--metrics",
        "totalcover",
    ]
    submit_args = (
        "--master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    )
    subprocess.run(
        [sys.executable, "-m", "seektrail", *command],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        check=True,
        timeout=600,
    )
    assert job.state().store("seen_pages").count() == 200

    write_log(tmp_path, [after_expiry])
    state = job.catch_up().state()
    assert collect_tuples(state.store("seen_pages")) == [
        ("u0", A, T0 + 6 * HOUR_MS, T0 + 10 * HOUR_MS)
    ]
    assert collect_tuples(state.store("totalcover_store")) == [("u0", 1.0, None)]


def test_idle_step_fires_timers_without_reading_tables(spark, tmp_path, monkeypatch):
    write_log(
        tmp_path, as_messages([event("u", 0), enter("u", 500, "/session/search")])
    )
    job = create_job(spark, tmp_path, metrics=["firstquerytime", "ifquotes"]).catch_up()
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", None)
        for batch_id, (start_ms, end_ms) in enumerate([(500, 2000), (2000, 3001)], 1):
            for stage in job.stages:
                stage.feed(
                    Step(batch_id, 0, T0 + start_ms, T0 + end_ms, idle=True), None
                )
    for stage in job.stages:
        stage.stop()
    assert not any(
        progress.numInputRows for progress in job.stages[0].query.recentProgress
    )
    ticks = [
        (0.5, "study-u", T0 + 1000),
        (1.5, "study-u", T0 + 2000),
        (2.5, "study-u", T0 + 3000),
    ]
    assert_same_rows(job.result().select("metric_value", "study_id", "emit_ms"), ticks)
    assert collect_tuples(job.state().current_values("u")) == [
        ("u", "firstquerytime", *ticks[-1])
    ]
