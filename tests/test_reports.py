"""Tests for reports, using small hand-computed cases and boundary values."""

from datetime import date

import pytest

from seektrail.analysis import (
    challenges,
    data_quality,
    navigation,
    searches,
    studies,
    users,
)
from seektrail.functions.clock import HOUR_MS
from seektrail.models import classifiers, typing_rhythm
from seektrail.plans import cleanup, evidence, history, incremental, metrics, stores
from tests.builders import (
    T0,
    enter,
    event,
    leave,
    mark,
    message,
    keystroke,
    query,
    write_archive,
    write_log,
    write_requests,
)
from tests.compare import assert_same_rows, collect_tuples

A, B, C = "/page/a", "/page/b", "/page/c"


def test_metrics_reset_between_attempts(spark, tmp_path):
    records = [
        query("u", -1, "before any attempt"),
        *(event("u", 0), event("u", 0, "FirstChallengeStarted"), query("u", 0, None)),
        *(
            enter("u", 100, A),
            mark("u", 200, A),
            leave("u", 600, A),
            enter("u", 700, B),
        ),
        *(keystroke("u", 800), keystroke("u", 999)),
        *(event("u", 1000), keystroke("u", 1000), leave("u", 1500, B)),
    ]
    assert_same_rows(
        challenges.challenge_metrics(spark, write_archive(tmp_path, records)),
        [
            ("u", T0, T0 + 1000, 1, 2, 1, 0.5, 0.199, 0.5),
            ("u", T0 + 1000, None, 0, 1, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_funnel_step_counts_only_at_or_after_previous_step(spark, tmp_path):
    records = [
        *(event("all", 0), query("all", 5, "x"), enter("all", 5, A), mark("all", 5, A)),
        *(
            event("early", 0),
            enter("early", 4, A),
            query("early", 5, "x"),
            mark("early", 9, A),
        ),
        event("idle", 0),
    ]
    records = [row | {"study_id": "s"} for row in records] + [
        event("none", 0, study_id=None)
    ]
    funnel_df = challenges.search_funnel(spark, write_archive(tmp_path, records))
    assert collect_tuples(funnel_df) == [("s", 3, 2, 1, 1)]


def test_attribution_window_is_one_hour_exclusive_and_ties_go_to_last_query(
    spark, tmp_path
):
    records = [
        *(query("u", 0, "first"), query("u", 0, "second")),
        *(
            enter("u", HOUR_MS - 1, A),
            mark("u", HOUR_MS - 1, A),
            leave("u", HOUR_MS + 1999, A),
        ),
        *(enter("u", HOUR_MS, B), mark("u", HOUR_MS, B)),
    ]
    assert_same_rows(
        searches.query_outcomes(spark, write_archive(tmp_path, records)),
        [(1, "u", T0, 0, None, 0.0, 0, True), (2, "u", T0, 1, 3599.999, 2.0, 1, False)],
    )


def test_reformulation_window_is_one_hour_inclusive(spark, tmp_path):
    texts = ["Sun wind", '"WIND"\tsun', " ", "sun wind tide", "tide", "tide coal"]
    records = [query("u", 0, text) for text in texts]
    records += [query("u", HOUR_MS, "gas"), query("u", 2 * HOUR_MS + 1, "gas")]
    assert_same_rows(
        searches.query_reformulations(spark, write_archive(tmp_path, records)).drop(
            "user_id"
        ),
        [
            (1, None, "first", None),
            (2, 1, "repeat", 1.0),
            (4, 2, "narrowed", 2 / 3),
            (5, 4, "widened", 1 / 3),
            (6, 5, "narrowed", 0.5),
            (7, 6, "new", 0.0),
            (8, None, "first", None),
        ],
    )


def test_reading_interval_includes_enter_and_excludes_exit(spark, tmp_path):
    records = [
        *(
            mark("u", 0, A),
            mark("u", 900, B),
            mark("u", 50, C),
            mark("v", 0, A),
            mark("v", 0, B),
        ),
        *(enter("u", 0, A), leave("u", 900, A), enter("u", 0, B), leave("u", 900, B)),
        *(enter("u", 0, C), enter("v", 1, A), enter("v", -250, B), leave("v", 1, B)),
    ]
    contexts_df = users.bookmark_context(spark, write_archive(tmp_path, records))
    assert_same_rows(
        contexts_df.select("seq", "context", "read_s"),
        [
            (1, "reading", 0.0),
            (2, "seen", None),
            (3, "seen", None),
            (4, "unseen", None),
            (5, "reading", 0.25),
        ],
    )


def test_delay_of_exactly_ten_minutes_is_not_late(spark, tmp_path):
    delays = (0, 0, 600_000, 600_001, -1)
    records = [keystroke("u", 0, ts_ms=T0 - delay, study_id=None) for delay in delays]
    records += [keystroke("u", 0, ts_ms=None), keystroke("other", 0, seq=2**62)]
    report_df = data_quality.arrival_delay_report(
        spark, write_archive(tmp_path, records)
    )
    assert collect_tuples(report_df) == [
        ("keystrokes", date(2025, 3, 23), 6, 1, 1, 2, 1, 600_001)
    ]


def test_asof_lookup_includes_all_updates_at_request_timestamp(spark, tmp_path):
    write_archive(tmp_path, [enter("u", 10, A), enter("u", 10, B), mark("u", 20, A)])
    lookups = [("totalcover", "u", 9), ("totalcover", "u", 10), ("precision", "u", 19)]
    lookups += [("precision", "u", 99), ("precision", None, 99), ("metadata", "u", 99)]
    requests = [
        {"request_id": request_id, "store_name": f"{name}_store", "lookup_key": key}
        | {"requested_at": (T0 + ms) * 1000}
        for request_id, (name, key, ms) in enumerate(lookups)
    ]
    write_requests(tmp_path, requests)
    responses_df = stores.metric_lookup_asof(spark, str(tmp_path)).drop(
        "store_name", "lookup_key"
    )
    unmatched = [(request_id, None, None) for request_id in (0, 2, 4)]
    assert_same_rows(responses_df, [(1, 2.0, T0 + 10), (3, 0.5, T0 + 20), *unmatched])


def test_boundary_ends_burst_after_keystroke_with_same_timestamp(spark, tmp_path):
    records = [keystroke("u", ms) for ms in (0, 300, 400, 400 + HOUR_MS)] + [
        query("u", 300, "x")
    ]
    records[1]["key_code"] = 8
    bursts_df = users.typing_bursts(spark, write_archive(tmp_path, records))
    expected = [(1, 2, 1, 0.3, 300), (3, 2, 0, 3600.0, HOUR_MS)]
    assert_same_rows(bursts_df.drop("user_id", "start_ms", "end_ms"), expected)


def test_adjacent_stay_intervals_do_not_overlap(spark, tmp_path):
    records = [enter("u", 0, A), enter("u", 1000, B), enter("u", 2000, C)]
    records += [leave("u", 2000, A), leave("u", 3000, B), leave("u", 5000, C)]
    reading_time_df = users.active_reading_time(spark, write_archive(tmp_path, records))
    assert collect_tuples(reading_time_df) == [("u", 7.0, 5.0, 2)]


def test_transition_gap_is_measured_from_last_enter_of_source_page(spark, tmp_path):
    visits = [(0, A), (5, A), (HOUR_MS + 5, B), (2 * HOUR_MS + 6, C)]
    data_dir = write_archive(tmp_path, [enter("u", ms, url) for ms, url in visits])
    assert collect_tuples(navigation.page_transitions(spark, data_dir)) == [
        (A, B, 1, 1)
    ]


def test_recall_pool_includes_removed_bookmarks_and_excludes_null_study(
    spark, tmp_path
):
    records = [
        enter("u", 0, A),
        mark("u", 1, A),
        mark("v", 0, B),
        mark("v", 1, B, "Unbookmark"),
    ]
    records = [row | {"study_id": "s"} for row in records] + [
        mark("w", 0, C, study_id=None)
    ]
    assert_same_rows(
        studies.bookmark_recall(spark, write_archive(tmp_path, records)),
        [("u", "s", 1, 2, 0.5, 1.0, 2 / 3), ("v", "s", 0, 2, 0.0, None, None)],
    )


def test_leaderboard_breaks_precision_ties_by_bookmarks_then_user_id(spark, tmp_path):
    urls_by_user = {"b": [A], "a": [A], "Z": [A], "most": [A, B]}
    records = [
        action(user, 0, url, study_id="s")
        for user, urls in urls_by_user.items()
        for url in urls
        for action in (enter, mark)
    ]
    leaderboard_df = studies.study_leaderboard(spark, write_archive(tmp_path, records))
    assert_same_rows(
        leaderboard_df.select("place", "user_id"), enumerate(["most", "Z", "a", "b"], 1)
    )


def test_engagement_includes_unvisited_bookmarked_pages_and_interpolates_median(
    spark, tmp_path
):
    records = [
        enter("u", 0, A),
        leave("u", 1000, A),
        enter("v", 0, A),
        leave("v", 4000, A),
    ]
    records += [enter("w", 0, A), leave("w", 0, A), mark("u", 0, B)]
    engagement_df = navigation.page_engagement(spark, write_archive(tmp_path, records))
    assert_same_rows(engagement_df, [(A, 3, 0, 2, 5.0, 2.5), (B, 0, 1, 0, 0.0, None)])


def test_user_without_study_counts_only_in_overall_summary(spark, tmp_path):
    visited = {
        ("u", "s"): [A],
        ("v", "s"): [A, B, C],
        ("w", "t"): [A, B],
        ("x", None): [A, B, C],
    }
    records = [
        enter(user, 0, url, study_id=study)
        for (user, study), urls in visited.items()
        for url in urls
    ]
    records.append(event("no value", 0, study_id="s"))
    assert_same_rows(
        studies.study_metric_summary(spark, write_archive(tmp_path, records)),
        [
            ("study", "s", "totalcover", 2, 2.0, 2**0.5, 1.0, 2.0, 3.0),
            ("study", "t", "totalcover", 1, 2.0, None, 2.0, 2.0, 2.0),
            ("all", "", "totalcover", 4, 2.25, (11 / 12) ** 0.5, 1.0, 2.5, 3.0),
        ],
    )


def test_audit_ignores_duplicates_invalid_messages_and_unkeyed_message_partitions(
    spark, tmp_path
):
    def build_message(
        offset: int,
        key: str | None,
        user: str,
        study: str | None = "s",
        partition: int = 0,
    ):
        visit = {"url": A, "state": "PageEnter", "localTimeStamp": T0}
        payload = {"userId": user, "studyId": study, **visit}
        return message(
            "visits", offset, {"payload": payload}, key, msg_partition=partition
        )

    messages = [
        *(
            build_message(1, "sound", "sound"),
            build_message(2, None, "sound", None, partition=1),
        ),
        message("visits", 3, "not JSON", "sound", msg_partition=2),
        *(
            build_message(4, "renamed", "other"),
            build_message(4, "renamed", "other"),
            build_message(5, "renamed", "Renamed"),
        ),
        *(
            build_message(6, "moved", "moved"),
            build_message(6, "moved", "moved", partition=1),
        ),
        *(build_message(7, "twice", "twice"), build_message(8, None, "twice", "t")),
    ]
    assert_same_rows(
        data_quality.identity_audit(spark, write_log(tmp_path, messages)),
        [("renamed", 2, 2, 1, 1), ("moved", 2, 0, 2, 1), ("twice", 2, 0, 1, 2)],
    )


def test_snapshot_serves_lookups_without_archive(spark, tmp_path):
    snapshot_dir = str(tmp_path / "snapshot")
    stores.metric_snapshot(
        spark, write_archive(tmp_path / "old", [enter("u", 0, A)]), snapshot_dir
    )
    write_requests(
        tmp_path, [{"store_name": "totalcover_store", "lookup_key": k} for k in "uv"]
    )
    responses_df = stores.metric_lookup(spark, str(tmp_path), snapshot_dir)
    assert_same_rows(
        responses_df.select("status", "number_value"),
        [("found", 1.0), ("missing", None)],
    )


def test_bookkeeping_snapshot_includes_active_timers_and_all_expirable_state(
    spark, tmp_path
):
    records = [
        *(enter("u", 1, A), leave("u", 2, A), mark("u", 3, A), mark("u", 4, B)),
        *(
            mark("u", 5, B, "Unbookmark"),
            enter("u", 6, A),
            keystroke("u", 7),
            keystroke("u", 8),
        ),
        *(
            enter("waiting", 10, "/session/search"),
            enter("gave up", 9, "/session/search"),
        ),
        event("last", 300_010),
    ]
    snapshot_df = stores.bookkeeping_snapshot(spark, write_archive(tmp_path, records))
    last_emit_ms = {
        "totalcover": 1,
        "pagestay": 2,
        "bmrelevant": 5,
        "precision": 5,
        "writingtime": 8,
    }
    expected = [
        ("dedup_store", "u", "visits", A, 1),
        ("dedup_store", "u", "bookmarks", A, 3),
        ("page_sequence_store", "u", "visits", A, 6),
        ("first_page_store", "waiting", "visits", None, 10),
        *(("reference_time_store", "u", "visits", None, ms) for ms in (1, 2, 6)),
        *(
            ("ttl_store", "u", metric_type, None, ms)
            for metric_type, ms in last_emit_ms.items()
        ),
        ("ttl_store", "u", "visits", A, 1),
        ("ttl_store", "u", "bookmarks", A, 3),
        ("ttl_store", "u", "bookmarks", B, 4),
    ]
    assert_same_rows(snapshot_df, [(*entry, T0 + ms) for *entry, ms in expected])


@pytest.mark.parametrize(
    "job",
    [
        challenges.challenge_metrics,
        classifiers.challenge_success_model,
        cleanup.expire_idle_metrics,
        cleanup.expiring_dedup,
        data_quality.arrival_delay_report,
        evidence.keystroke_boundary_asof,
        history.all_metrics,
        incremental.incremental_metrics_merge,
        metrics.cover_per_minute,
        metrics.writing_time,
        navigation.page_transitions,
        searches.query_outcomes,
        searches.query_reformulations,
        typing_rhythm.typing_anomalies,
        users.active_reading_time,
        users.bookmark_context,
        users.typing_bursts,
    ],
)
def test_jobs_handle_extreme_client_timestamps(spark, tmp_path, job):
    min_ts = {"ts_ms": -(2**63)}
    max_ts = {"ts_ms": 2**63 - 1}
    records = [
        *(
            keystroke("typist", 0, **min_ts),
            keystroke("typist", 0, "/search/other", **max_ts),
        ),
        *(
            event("u", 0, **min_ts),
            enter("u", 0, A, **min_ts),
            query("u", 0, "x", **min_ts),
        ),
        *(mark("u", 0, A), leave("u", 0, A, **max_ts), enter("u", 0, B, **max_ts)),
        *(query("asker", 0, "x", **min_ts), query("asker", 0, "x", **max_ts)),
        *(enter("sound", 0, A), enter("sound", 1, B)),
    ]
    assert job(spark, write_archive(tmp_path, records)).collect()
