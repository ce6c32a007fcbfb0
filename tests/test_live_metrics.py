"""Tests for the streaming job across micro-batch boundaries, restarts and failures."""

import json
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from seektrail.definitions import load_definition
from seektrail.functions.clock import HOUR_MS, Expiry
from seektrail.operators.quirks import Quirks
from seektrail.sources import files, log
from seektrail.streaming import live_metrics
from seektrail.streaming.live_metrics import MetricsJob, current_values
from tests import builders
from tests.builders import (
    T0,
    as_messages,
    enter,
    event,
    leave,
    mark,
    keystroke,
    query,
    write_log,
    write_requests,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql_definition,
    collect_tuples,
)
from tests.row_by_row import compute_live_updates


def create_job(spark, base_dir: Path, **options) -> MetricsJob:
    return MetricsJob(
        spark, log.activity_log_path(str(base_dir)), str(base_dir / "out"), **options
    )


def run_with_restarts(
    spark, base_dir: Path, batches: list[list[dict]], **options
) -> MetricsJob:
    for batch in batches:
        write_log(base_dir, batch)
        create_job(spark, base_dir, **options).catch_up()
    return create_job(spark, base_dir, **options).finish()


def values(job: MetricsJob) -> list[float]:
    return [
        row.metric_value
        for row in job.result().orderBy("emit_ms", "msg_offset").collect()
    ]


@pytest.mark.parametrize(
    "job",
    [
        live_metrics.total_cover_stream,
        live_metrics.relevant_bookmarks_stream,
        live_metrics.search_precision_stream,
        live_metrics.writing_time_stream,
        live_metrics.page_stay_stream,
        live_metrics.if_quotes_stream,
        live_metrics.first_query_time_stream,
        live_metrics.challenge_started_stream,
        live_metrics.all_metrics_legacy_stream,
    ],
)
def test_stream_matches_sql_definition(spark, messy_dir, job):
    assert_matches_sql(job(spark, messy_dir), messy_dir, load_definition(job.__name__))


def test_output_is_independent_of_batch_boundaries_and_restarts(spark, tmp_path):
    batches = builders.split_into_chunks(
        as_messages(builders.generate_messy_records(seed=5)), 3
    )
    batches[1].insert(0, batches[0][-1])
    job = run_with_restarts(spark, tmp_path, batches)

    expected = compute_live_updates(str(tmp_path))
    assert_same_rows(job.result(), expected)
    assert_matches_sql(
        job.result(), str(tmp_path), load_definition("all_metrics_stream")
    )

    latest = {row[:2]: row[:5] for row in expected}
    assert_same_rows(current_values(spark, job.state_dir), latest.values())
    statuses = [
        tuple(row.values())
        for row in run_sql_definition(str(tmp_path), "validate_messages")
    ]
    invalid = [row for row in statuses if row[-1] != "ok"]
    assert_same_rows(job.quarantined().select(*log.POSITION, "status"), invalid)


def test_default_expiry_matches_reference_on_sample_log(spark, small_dir):
    published_df = live_metrics.all_metrics_expiring_stream(spark, small_dir)
    assert_same_rows(published_df, compute_live_updates(small_dir, Expiry()))


@pytest.mark.parametrize(
    ("expiry", "first_gap_in_ms"),
    [(Expiry(2_000, 15_000), False), (Expiry(70_000, 30_000), True)],
)
def test_frequent_expiry_matches_reference_across_restarts(
    spark, tmp_path, expiry, first_gap_in_ms
):
    batches = builders.split_into_chunks(
        as_messages(builders.generate_messy_records(seed=6)), 2
    )
    job = run_with_restarts(
        spark, tmp_path, batches, expiry=expiry, quirks=Quirks(first_gap_in_ms)
    )
    assert_same_rows(
        job.result(), compute_live_updates(str(tmp_path), expiry, first_gap_in_ms)
    )


def test_backdated_keystrokes_respect_typing_boundaries_from_earlier_batches(
    spark, tmp_path
):
    boundaries = [query("u", 150, "x"), query("u", 900, "y")]
    keystrokes = [keystroke("u", 1000 + ms, ts_ms=T0 + ms) for ms in (100, 200, 500)]
    messages = as_messages(boundaries + keystrokes)
    job = run_with_restarts(
        spark, tmp_path, [messages[:2], messages[2:]], metrics=["writingtime"]
    )
    assert values(job) == [0.3]


def test_first_query_timers_tick_and_stop_across_batches(spark, tmp_path):
    search_url = "/session/search"
    results_url = "/session/search-result?q=x"
    records = [
        enter("silent", 0, results_url),
        enter("answered", 0, search_url),
        enter("stopped at the cut", 0, search_url),
        enter("silent", 500, search_url),
        enter("answered", 1500, results_url),
        event("other", 3000),
    ]
    *first, last = as_messages(
        [*records, enter("stopped at the cut", 3000, results_url)]
    )
    job = run_with_restarts(
        spark, tmp_path, [first, [last]], metrics=["firstquerytime"]
    )
    tick_counts = dict(collect_tuples(job.result().groupBy("user_id").count()))
    assert tick_counts == {"silent": 300, "answered": 2, "stopped at the cut": 3}


def test_expired_boundary_does_not_split_typing_gap(spark, tmp_path):
    later_ms = 6 * HOUR_MS
    before = [
        keystroke("u", 0),
        keystroke("u", 100),
        query("u", 200, "x", ts_ms=T0 + later_ms + 50),
    ]
    records = [
        *before,
        event("other", later_ms - 1),
        keystroke("u", later_ms),
        keystroke("u", later_ms + 300),
    ]
    messages = as_messages(records)
    batches = [messages[:3], messages[3:4], messages[4:]]
    job = run_with_restarts(
        spark, tmp_path, batches, metrics=["writingtime"], expiry=Expiry()
    )
    assert values(job) == [0.1, 0.3]


def test_failed_batch_is_retried_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    first, second = builders.split_into_chunks(
        as_messages(builders.generate_messy_records(seed=7, size=200)), 2
    )
    write_log(tmp_path, first)
    create_job(spark, tmp_path, metrics=["totalcover"]).catch_up()
    write_log(tmp_path, second)

    append_batch = files.append_batch

    def append_and_fail(*args):
        append_batch(*args)
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "append_batch", append_and_fail)
        create_job(spark, tmp_path, metrics=["totalcover"]).catch_up()

    published_df = (
        create_job(spark, tmp_path, metrics=["totalcover"]).catch_up().result()
    )
    assert_matches_sql(
        published_df, str(tmp_path), load_definition("total_cover_stream")
    )


def test_late_message_is_not_dropped(spark, tmp_path):
    late, early = as_messages(
        [enter("u", 0, "/page/a"), enter("u", 9 * HOUR_MS, "/page/b")]
    )
    job = run_with_restarts(spark, tmp_path, [[early], [late]], metrics=["totalcover"])
    published_df = job.result().select("msg_offset", "metric_value", "emit_ms")
    assert_same_rows(published_df, [(2, 1.0, T0 + 9 * HOUR_MS), (1, 2.0, T0)])


def test_state_shrinks_after_expiry(spark, tmp_path):
    visits = [enter(f"u{n}", 0, f"/page/{n * 7919}") for n in range(5000)]
    *before_expiry, after_expiry = as_messages(
        [*visits, enter("u0", 6 * HOUR_MS, "/page/0")]
    )
    state_sizes = []
    for batch in (before_expiry, [after_expiry]):
        write_log(tmp_path, batch)
        job = create_job(
            spark, tmp_path, metrics=["totalcover"], expiry=Expiry()
        ).catch_up()
        state_sizes.append(
            sum(file.stat().st_size for file in Path(job.state_dir).rglob("*.parquet"))
        )
    assert state_sizes[1] < 0.6 * state_sizes[0]
    assert collect_tuples(current_values(spark, job.state_dir).select("user_id")) == [
        ("u0",)
    ]


def test_lookups_are_served_from_live_state(spark, tmp_path):
    page_events = [
        enter("u", 0, "/page/a"),
        leave("u", 2000, "/page/a"),
        mark("u", 2500, "/page/a"),
    ]
    backdated = [
        enter("u", 3000, "/page/b"),
        leave("u", 3001, "/page/b", ts_ms=T0 + 2900),
    ]
    write_log(
        tmp_path,
        as_messages(
            [*page_events, *backdated, keystroke("u", 4000), keystroke("u", 4250)]
        ),
    )
    expected = [
        ("totalcover_store", "u", "found", 2.0, None),
        ("bmrelevant_store", "u", "found", 1.0, None),
        ("precision_store", "u", "found", 0.5, None),
        ("writing_time_store", "u", "found", 0.25, None),
        ("total_page_stay_store", "u", "found", 2.0, None),
        ("last_keystroke_store", "u", "found", T0 + 4250.0, None),
        ("page_stay_store", "u", "found", -100.0, None),
        ("metadata_store", "u", "found", None, "study-u"),
        ("totalcover_store", "U", "missing", None, None),
        ("cover", "u", "unknown_store", None, None),
    ]
    write_requests(
        tmp_path, [{"store_name": row[0], "lookup_key": row[1]} for row in expected]
    )
    responses_df = live_metrics.live_state_lookup_stream(spark, str(tmp_path))
    assert_same_rows(responses_df.drop("request_id"), expected)


def test_job_handles_extreme_client_timestamps(spark, tmp_path):
    records = []
    for ms, client_ts_ms in enumerate(
        [-(2**63), 2**63 - 1, 0, 2**63 - 1, 0, 2**63 - 1]
    ):
        build_visit = leave if ms % 2 else enter
        records += [
            keystroke("typist", ms, ts_ms=client_ts_ms),
            build_visit("reader", ms, "/page/a", ts_ms=client_ts_ms),
            enter("waiter", ms, "/session/search", ts_ms=client_ts_ms),
        ]
    job = run_with_restarts(spark, tmp_path, [as_messages(records)])
    counts = dict(collect_tuples(job.result().groupBy("metric_type").count()))
    assert counts == {
        "totalcover": 1,
        "writingtime": 3,
        "pagestay": 3,
        "totalpagestay": 3,
    }


def test_topics_are_configurable_and_messages_are_json_keyed_by_user(spark, tmp_path):
    messages = [
        msg | {"topic": "lab.queries"}
        for msg in as_messages([query("zoë", 0, "l'eau")])
    ]
    job = run_with_restarts(
        spark,
        tmp_path,
        [messages],
        metrics=["ifquotes"],
        topics={"search_queries": "lab.queries"},
        metric_topics={"ifquotes": "lab.quotes"},
    )
    msg = job.published().first()
    assert (tmp_path / "out" / "topics" / "topic=lab.quotes").is_dir()
    assert msg.msg_key == "zoë"
    assert json.loads(msg.msg_value) == {
        "userId": "zoë",
        "value": 1.0,
        "type": "lab.quotes",
        "metadata": {"studyId": "study-zoë"},
    }


def test_finished_job_flushes_timers_once_and_rejects_new_input(spark, tmp_path):
    first, second = as_messages([enter("u", ms, "/session/search") for ms in (0, 5000)])
    job = run_with_restarts(spark, tmp_path, [[first]], metrics=["firstquerytime"])
    assert values(job.finish()) == list(range(301))
    write_log(tmp_path, [second])
    with pytest.raises(StreamingQueryException, match="declared complete"):
        job.finish()


def test_strict_mode_reports_partition_and_offset_of_invalid_message(spark, tmp_path):
    write_log(tmp_path, [builders.message("visits", 41, "{")])
    with pytest.raises(
        StreamingQueryException, match="partition 0, offset 41: malformed"
    ):
        create_job(spark, tmp_path, strict=True).catch_up()


def test_rejects_restart_with_incompatible_config(spark, tmp_path):
    Path(log.activity_log_path(str(tmp_path))).mkdir()
    create_job(spark, tmp_path).catch_up()
    with pytest.raises(ValueError, match="other metrics, expiry or quirks"):
        create_job(spark, tmp_path, expiry=Expiry()).catch_up()


def test_rejects_unknown_metrics(spark, tmp_path):
    with pytest.raises(ValueError, match="metrics must be"):
        create_job(spark, tmp_path, metrics=["recall"])


def test_wall_clock_ticks_without_messages_and_across_restart(spark, tmp_path):
    now_offset_ms = int(time.time()) * 1000 - T0
    write_log(tmp_path, as_messages([enter("u", now_offset_ms, "/session/search")]))
    options = {"metrics": ["firstquerytime"], "wall_clock": True}

    job = create_job(spark, tmp_path, **options)
    streaming_query = job.start("1 second")
    while streaming_query.isActive and not streaming_query.lastProgress:
        time.sleep(0.1)
    job.stop()
    assert streaming_query.exception() is None
    before_restart = values(job)

    time.sleep(1)
    after_restart = values(create_job(spark, tmp_path, **options).catch_up())
    assert 0 < len(before_restart) < len(after_restart)
    assert after_restart == list(range(len(after_restart)))


def test_wall_clock_mode_processes_backlog_and_expires_state(
    spark, small_dir, tmp_path
):
    state_dir = str(tmp_path)
    published_df = live_metrics.all_metrics_wall_clock_stream(
        spark, small_dir, state_dir=state_dir
    )
    assert_same_rows(published_df, compute_live_updates(small_dir, Expiry()))
    remaining_metrics = {
        row.metric_type for row in current_values(spark, state_dir).collect()
    }
    assert remaining_metrics == {
        "pagestay",
        "ifquotes",
        "firstquerytime",
        "challengestarted",
    }
