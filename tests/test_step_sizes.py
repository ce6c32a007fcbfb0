"""Tests for intermediate row counts in the live metrics job."""

from seektrail.streaming import live_metrics, user_totals
from seektrail.vocabulary import WRITING_TIME
from tests.builders import T0, message, write_log
from tests.compare import assert_same_rows


def test_sweep_processes_only_latest_keystroke_per_user(spark, tmp_path, monkeypatch):
    original_after_sweeps = user_totals.TotalsStage._after_sweeps
    row_counts = []

    def after_sweeps_spy(stage, events_df, *args):
        row_counts.append(events_df.count())
        return original_after_sweeps(stage, events_df, *args)

    monkeypatch.setattr(user_totals.TotalsStage, "_after_sweeps", after_sweeps_spy)
    fields = {"url": "/session/search", "keyCode": 65}
    keystroke_messages = [
        message(
            "keystrokes", n, fields | {"localTimestamp": at_ms}, msg_ts=at_ms * 1000
        )
        for n, at_ms in enumerate(range(T0, T0 + 50_000, 1000))
    ]
    published_df = live_metrics.all_metrics_wall_clock_stream(
        spark, write_log(tmp_path, keystroke_messages), metrics=[WRITING_TIME]
    )
    assert_same_rows(
        published_df.select("metric_value"), [(float(n),) for n in range(1, 50)]
    )
    assert row_counts == [1]
