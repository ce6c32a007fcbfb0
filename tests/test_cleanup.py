"""Tests for state expiry in the batch replay, against a sequential reference implementation."""

from collections import defaultdict

import pytest

from seektrail.functions.clock import Expiry
from seektrail.plans.cleanup import expire_idle_metrics
from tests.builders import enter, write_archive
from tests.compare import assert_same_rows, run_sql_definition


def replay(data_dir: str, expiry: Expiry) -> list[tuple]:
    def compute_expiry_ms(ts_ms: int) -> int:
        return ((ts_ms + expiry.max_age_ms) // expiry.period_ms + 1) * expiry.period_ms

    def load_sorted_rows(name: str, time_col: str = "ts_ms") -> list[dict]:
        rows = [
            row | {"ts_ms": row[time_col]} for row in run_sql_definition(data_dir, name)
        ]
        return sorted(rows, key=lambda row: (row["ts_ms"], row["seq"]))

    updates = []
    totals = defaultdict(lambda: (0, 0, 0))

    def update_total(metric: str, row: dict, amount: int, divisor: int = 1) -> None:
        generation, total, expires_at = totals[row["user_id"], metric]
        if expires_at <= row["ts_ms"]:
            generation, total = generation + 1, 0
        total += amount
        totals[row["user_id"], metric] = (
            generation,
            total,
            compute_expiry_ms(row["ts_ms"]),
        )
        updates.append(
            (
                row["user_id"],
                metric,
                row["seq"],
                row["ts_ms"],
                generation,
                total / divisor,
            )
        )

    dedup_definitions = {
        "totalcover": "page_visits",
        "bmrelevant": "relevant_bookmark_actions",
    }
    for metric, name in dedup_definitions.items():
        expiry_by_key = defaultdict(int)
        for row in load_sorted_rows(name):
            key = (row["user_id"], row["url"])
            is_active = row["ts_ms"] < expiry_by_key[key]
            expected_action = "Unbookmark" if is_active else "Bookmark"
            if (
                row["url"] is not None
                and row.get("bookmark_action", "Bookmark") == expected_action
            ):
                expiry_by_key[key] = 0 if is_active else compute_expiry_ms(row["ts_ms"])
                update_total(metric, row, -1 if is_active else 1)
    for row in load_sorted_rows("page_stay", "exit_ms"):
        update_total("totalpagestay", row, row["exit_ms"] - row["enter_ms"], 1000)
    for row in load_sorted_rows("keystroke_gaps"):
        expires_at = totals[row["user_id"], "writingtime"][2]
        if row["gap_ms"] > 0 and not row["previous_ms"] < expires_at <= row["ts_ms"]:
            update_total("writingtime", row, row["gap_ms"], 1000)
    return updates


@pytest.mark.parametrize(
    "expiry", [Expiry(), Expiry(1_000, 5_000), Expiry(70_000, 30_000)]
)
def test_totals_match_sequential_replay(spark, messy_dir, expiry):
    assert_same_rows(
        expire_idle_metrics(spark, messy_dir, expiry), replay(messy_dir, expiry)
    )


def test_page_is_recounted_when_dedup_key_expires_before_total(spark, tmp_path):
    visits = [(0, "/page/a"), (500, "/page/b"), (700, "/page/a"), (1900, "/page/a")]
    data_dir = write_archive(
        tmp_path, [enter("u", second * 1000, url) for second, url in visits]
    )
    updates = expire_idle_metrics(spark, data_dir, Expiry(120_000, 600_000))
    expected = [(1, 1, 1.0), (2, 1, 2.0), (3, 1, 3.0), (4, 2, 1.0)]
    assert_same_rows(updates.select("seq", "life", "metric_value"), expected)


def test_expiry_policy_requires_positive_period():
    with pytest.raises(ValueError, match="positive period"):
        Expiry(period_ms=0)
