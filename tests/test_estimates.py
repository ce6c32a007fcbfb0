"""Tests that approximate jobs match exact results within their error bounds."""

import math
import random
from collections import defaultdict
from datetime import UTC
from itertools import combinations

import pytest

from seektrail.analysis import studies
from seektrail.analysis.similarity import similar_searchers
from tests.builders import enter, write_archive
from tests.compare import run_sql_definition, collect_tuples


@pytest.mark.parametrize("tables", ["medium_dir", "messy_dir"])
def test_reach_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs_by_group = defaultdict(set)
    for row in run_sql_definition(data_dir, "usable_records"):
        is_page = row["source_table"] == "visits" and "page" in (row["url"] or "")
        if is_page and row["study_id"] is not None:
            for period in ("all", row["msg_ts"].astimezone(UTC).date().isoformat()):
                pairs_by_group[row["study_id"], period].add(
                    (row["user_id"], row["url"])
                )

    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(studies.approx_study_reach(spark, data_dir))
    }
    assert estimates.keys() == pairs_by_group.keys()
    for key, pairs in pairs_by_group.items():
        users, urls = map(set, zip(*pairs))
        assert estimates[key] == pytest.approx(
            (len(users), len(urls), len(pairs)), rel=0.05
        )


@pytest.mark.parametrize("tables", ["medium_dir", "messy_dir"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    study_by_user = {
        row["user_id"]: row["study_id"]
        for row in run_sql_definition(data_dir, "first_seen_study")
    }
    durations = defaultdict(list)
    for row in run_sql_definition(data_dir, "valid_measurements"):
        measure = "keygap" if row["metric_type"] == "writingtime" else "pagestay"
        durations[study_by_user[row["user_id"]], measure].append(row["duration_s"])
    for row in run_sql_definition(data_dir, "search_waits"):
        if row["outcome"] == "results":
            durations[study_by_user.get(row["user_id"]), "wait"].append(row["wait_s"])

    estimates = collect_tuples(studies.approx_duration_quantiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        key for key in durations if key[0] is not None
    }
    for study_id, measure, n, *quantiles in estimates:
        sorted_durations = sorted(durations[study_id, measure])
        assert n == len(sorted_durations)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = min(math.ceil((probability + 0.005) * n) + 1, n)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def test_similar_searchers_has_exact_scores_and_high_recall(spark, tmp_path):
    rng = random.Random(0)
    pages_by_user = {"": {1, 2, 3, 4}, "small": {1, 2, 3, 4}}
    for cluster in range(30):
        pages = rng.sample(range(1, 400), rng.choice([6, 9, 40]))
        for member in range(8):
            sampled_pages = rng.sample(
                pages, round(len(pages) * rng.uniform(0.65, 1.0))
            )
            pages_by_user[f"{'éZa'[member % 3]}{cluster}-{member}"] = {
                0,
                *sampled_pages,
            }
    visits = [
        enter(user, 0, f"/page/{page}")
        for user, pages in pages_by_user.items()
        for page in pages
    ]

    expected_pairs = set()
    for a, b in combinations(
        sorted(user for user in pages_by_user if len(pages_by_user[user]) >= 5), 2
    ):
        overlap = len(pages_by_user[a] & pages_by_user[b])
        union_size = len(pages_by_user[a] | pages_by_user[b])
        if 10 * overlap >= 7 * union_size:
            expected_pairs.add((a, b, overlap, overlap / union_size))
    assert {0.7, 1.0} <= {pair[3] for pair in expected_pairs}

    actual_pairs = collect_tuples(
        similar_searchers(spark, write_archive(tmp_path, visits * 2))
    )
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.95 * len(expected_pairs)
    assert set(actual_pairs) <= expected_pairs
