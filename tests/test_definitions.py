"""Every batch job that has a SQL definition returns what it says, with built-in operators only."""

import re
from functools import partial

import pytest

from seektrail.analysis import (
    challenges,
    data_quality,
    navigation,
    progress,
    searches,
    studies,
    users,
)
from seektrail.definitions import load_definition
from seektrail.operators.ordered import SLICE_ROWS_SETTING, SLICE_SETTING
from seektrail.plans import (
    cleanup,
    corrections,
    evidence,
    history,
    ingestion,
    metrics,
    stores,
    timeline,
)
from seektrail.session import run_concurrently, session_settings
from tests.compare import assert_matches_sql

JOBS = [
    challenges.challenge_metrics,
    challenges.search_funnel,
    cleanup.expiring_dedup,
    cleanup.merged_metrics,
    cleanup.metric_last_update,
    corrections.reconcile_live_metrics,
    corrections.stitch_restarted_totals,
    corrections.stitched_total_history,
    data_quality.arrival_delay_report,
    data_quality.identity_audit,
    evidence.active_bookmarks,
    evidence.bookmark_transitions,
    evidence.boundary_timeline,
    evidence.first_visits,
    evidence.keystroke_boundary_asof,
    evidence.keystroke_gaps,
    evidence.open_page_visits,
    evidence.page_visits,
    evidence.relevant_bookmark_actions,
    evidence.search_keystrokes,
    evidence.search_navigation,
    evidence.typing_boundaries,
    evidence.valid_measurements,
    history.all_metrics,
    history.enrich_with_study,
    history.metric_history,
    history.metric_records,
    ingestion.ingest_app_events,
    ingestion.ingest_bookmarks,
    ingestion.ingest_keystrokes,
    ingestion.ingest_queries,
    ingestion.ingest_visits,
    ingestion.read_activity_log,
    ingestion.read_metrics,
    ingestion.recover_change_events,
    ingestion.validate_messages,
    metrics.challenge_started,
    metrics.cover_per_minute,
    metrics.first_query_time,
    metrics.first_seen_study,
    metrics.if_quotes,
    metrics.page_stay,
    metrics.relevant_bookmarks,
    metrics.search_precision,
    metrics.search_waits,
    metrics.total_cover,
    metrics.total_page_stay,
    metrics.writing_time,
    navigation.page_engagement,
    navigation.page_transitions,
    navigation.steps_to_relevant_page,
    progress.challenge_progress_curves,
    progress.frequent_action_sequences,
    searches.frequent_query_terms,
    searches.query_outcomes,
    searches.query_page_clusters,
    searches.query_reformulations,
    stores.bookkeeping_snapshot,
    stores.latest_user_activity,
    stores.metric_lookup,
    stores.metric_lookup_asof,
    stores.metric_snapshot,
    stores.user_window_range,
    stores.user_window_table,
    stores.window_range,
    studies.bookmark_recall,
    studies.study_leaderboard,
    studies.study_metric_summary,
    timeline.aligned_activity_timeline,
    timeline.client_clock_offsets,
    users.active_reading_time,
    users.bookmark_context,
    users.typing_bursts,
    users.user_metric_profile,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_its_definition(spark, small_dir, messy_dir, capsys, job):
    def check(data_dir: str) -> None:
        result = job(spark, data_dir)
        result.explain()
        assert_matches_sql(result, data_dir, load_definition(job.__name__))

    run_concurrently(spark, [partial(check, small_dir), partial(check, messy_dir)])
    assert not re.search("Python|Cartesian|NestedLoop", capsys.readouterr().out)


def test_cutting_crowded_slices_changes_no_result(spark, messy_dir):
    def check(job) -> None:
        assert_matches_sql(
            job(spark, messy_dir), messy_dir, load_definition(job.__name__)
        )

    ordered_jobs = [
        challenges.challenge_metrics,
        cleanup.expiring_dedup,
        data_quality.arrival_delay_report,
        history.all_metrics,
        metrics.writing_time,
        progress.frequent_action_sequences,
        searches.query_outcomes,
        stores.metric_lookup_asof,
        users.active_reading_time,
        users.bookmark_context,
        users.typing_bursts,
    ]
    with session_settings(spark, {SLICE_SETTING: str(2**62), SLICE_ROWS_SETTING: "3"}):
        run_concurrently(spark, [partial(check, job) for job in ordered_jobs])
