"""Tests for the aligned timeline, using hand-computed expected results."""

import pytest

from seektrail.definitions import load_definition
from seektrail.functions.clock import DAY_MS, HOUR_MS
from seektrail.operators import alignment
from seektrail.plans import timeline
from seektrail.sources.archive import read_activity
from seektrail.workspace import materialize
from tests.builders import T0, enter, event, mark, keystroke, query, write_archive
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples

A = "/page/a"


def delay_message(row: dict, delay_ms: float) -> dict:
    return row | {"msg_ts": row["msg_ts"] + int(delay_ms * 1000)}


def test_each_session_is_offset_by_its_lower_median_delay(spark, tmp_path):
    records = [
        delay_message(enter("u", 0, A), 10),
        delay_message(keystroke("u", 5), 20.9),
        delay_message(keystroke("u", 5), DAY_MS),
        delay_message(keystroke("u", 5, key_code=None), 30),
        delay_message(query("u", HOUR_MS + 5, "x"), DAY_MS),
        delay_message(event("u", 2 * HOUR_MS + 6), -7),
        mark("u", 20, A),
        keystroke("u", 0, ts_ms=None),
    ]
    data_dir = write_archive(tmp_path, records)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        timeline.aligned_activity_timeline(spark, data_dir, output_dir)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/timeline").select(
            "seq", "offset_ms", "aligned_ms", "place"
        ),
        [
            (7, 0, T0 + 20, 1),
            (1, 20, T0 + 20, 2),
            (2, 20, T0 + 25, 3),
            (4, 20, T0 + 25, 4),
            (5, 20, T0 + HOUR_MS + 25, 5),
            (6, -7, T0 + 2 * HOUR_MS - 1, 6),
        ],
    )
    assert_same_rows(
        timeline.client_clock_offsets(spark, data_dir),
        [("u", T0, T0 + HOUR_MS + 5, 4, 20), ("u", *[T0 + 2 * HOUR_MS + 6] * 2, 1, -7)],
    )


def test_client_clock_shift_does_not_change_aligned_timeline(
    spark, tmp_path, messy_dir, messy_records
):
    def shift_client_clock(row: dict) -> dict:
        has_client_timestamp = row["source"] != "bookmarks" and row["ts_ms"] is not None
        return (
            row | {"ts_ms": row["ts_ms"] - T0 - 20 * HOUR_MS - 17}
            if has_client_timestamp
            else row
        )

    shifted_dir = write_archive(tmp_path, list(map(shift_client_clock, messy_records)))
    shifted_df, original_df = (
        timeline.aligned_activity_timeline(spark, data_dir).select(
            "seq", "aligned_ms", "place"
        )
        for data_dir in (shifted_dir, messy_dir)
    )
    assert_same_rows(shifted_df, collect_tuples(original_df))


def test_extreme_timestamps_do_not_overflow(spark, tmp_path):
    records = [keystroke("u", 0, ts_ms=-(2**63)), keystroke("u", 1, ts_ms=2**63 - 1)]
    aligned_df = timeline.aligned_activity_timeline(
        spark, write_archive(tmp_path, records)
    )
    assert_same_rows(
        aligned_df.select("seq", "aligned_ms", "place"), [(1, -1, 1), (2, T0 + 1, 2)]
    )


def test_only_records_of_skewed_users_are_materialized(spark, tmp_path, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(timeline, "materialize", materialize_spy)
    data_dir = write_archive(tmp_path, [keystroke(f"u{n % 3}", n) for n in range(300)])
    assert timeline.aligned_activity_timeline(spark, data_dir).count() == 300
    assert sum(row_counts) == 3


@pytest.mark.parametrize("crowded_share", [0.5, 1])
def test_splitting_skewed_users_does_not_change_results(
    spark, messy_dir, monkeypatch, crowded_share
):
    user_counts_df = read_activity(spark, messy_dir).groupBy("user_id").count()
    row_counts = [0, *sorted(count for _, count in collect_tuples(user_counts_df))]
    skew_threshold = row_counts[int(len(row_counts) * (1 - crowded_share))]
    monkeypatch.setattr(alignment, "_CROWDED_RECORDS", skew_threshold)
    aligned_df = timeline.aligned_activity_timeline(spark, messy_dir)
    assert_matches_sql(
        aligned_df, messy_dir, load_definition("aligned_activity_timeline")
    )
