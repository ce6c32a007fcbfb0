"""Tests for challenge progress curves and frequent action sequence mining."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from seektrail.analysis import challenges, progress
from seektrail.functions.clock import MINUTE_MS
from seektrail.operators import sequences
from seektrail.plans.metrics import first_seen_study
from tests.builders import (
    T0,
    enter,
    event,
    leave,
    mark,
    keystroke,
    query,
    write_archive,
)
from tests.compare import assert_same_rows, collect_tuples

A, B, C = "/page/a", "/page/b", "/page/c"


def find_subsequences(letters: list[int], max_length: int) -> set[tuple[int, ...]]:
    subsequences = {()}
    for symbol in letters:
        subsequences |= {
            (*prefix, symbol) for prefix in subsequences if len(prefix) < max_length
        }
    return subsequences - {()}


def test_idle_attempts_are_forward_filled_and_extreme_timestamp_adds_one_row(
    spark, tmp_path
):
    late_ms = 1000 * MINUTE_MS
    records = [
        *(event("u", 0), mark("u", 10, A), keystroke("u", MINUTE_MS - 100)),
        *(keystroke("u", MINUTE_MS), enter("u", MINUTE_MS + 1, A)),
        *(leave("u", 3 * MINUTE_MS + 1, A), enter("u", 3 * MINUTE_MS + 2, B)),
        mark("u", 7 * MINUTE_MS, A, "Unbookmark"),
        *(
            enter("v", late_ms - 1, A),
            event("v", late_ms),
            event("v", late_ms + 5 * MINUTE_MS, "Scrolled"),
        ),
        enter("v", late_ms, C, ts_ms=2**63 - 1),
    ]
    records = [
        *(row | {"study_id": "s"} for row in records),
        event("w", 0, study_id=None),
    ]
    assert_same_rows(
        progress.challenge_progress_curves(spark, write_archive(tmp_path, records)),
        [
            ("s", 0, 2, 2, 0.0, 0.5, 0.0, 0.0, 0.0),
            ("s", 1, 2, 1, 0.5, 0.5, 0.5, 0.05, 0.0),
            ("s", 3, 2, 1, 1.0, 0.5, 0.25, 0.05, 60.0),
            ("s", 5, 2, 1, 1.0, 0.5, 0.25, 0.05, 60.0),
            ("s", 7, 2, 1, 1.0, 0.0, 0.0, 0.05, 60.0),
            (
                "s",
                (2**63 - 1 - T0 - late_ms) // MINUTE_MS,
                2,
                1,
                1.5,
                0.0,
                0.0,
                0.05,
                60.0,
            ),
        ],
    )


def test_final_curve_values_equal_attempt_means(spark, messy_dir):
    curves_df = progress.challenge_progress_curves(spark, messy_dir).drop(
        "active_attempts"
    )
    final_df = curves_df.groupBy("study_id").agg(
        *(F.max_by(c, "minute") for c in curves_df.columns[2:])
    )
    attempts_df = challenges.challenge_metrics(spark, messy_dir)
    user_studies_df = first_seen_study(spark, messy_dir).filter("study_id IS NOT NULL")
    by_study = attempts_df.join(user_studies_df, "user_id").groupBy("study_id")
    assert_same_rows(
        final_df,
        collect_tuples(
            by_study.agg(F.count("*"), *map(F.avg, attempts_df.columns[4:]))
        ),
    )


def test_patterns_allow_gaps_and_count_each_attempt_once(spark, tmp_path):
    records = [
        *(
            event("u", 0),
            query("u", 1, "x"),
            enter("u", 2, A),
            enter("u", 3, A),
            mark("u", 4, A),
        ),
        *(event("u", 10), enter("u", 11, A), query("u", 11, None), mark("u", 12, A)),
        mark("u", 13, A, "Unbookmark"),
        *(query("v", -1, "x"), event("v", 0), query("v", 1, "x"), enter("v", 2, A)),
        *(enter("v", 3, B), event("idle", 0)),
    ]
    data_dir = write_archive(tmp_path, records)
    assert_same_rows(
        progress.frequent_action_sequences(
            spark, data_dir, max_length=3, min_support=0.5
        ),
        [
            ("query>page", 3, 0.75, 1 / 3),
            ("query>bookmark", 2, 0.5, 0.5),
            ("page>bookmark", 2, 0.5, 0.5),
            ("query>page>bookmark", 2, 0.5, 0.5),
        ],
    )
    with pytest.raises(ValueError, match="support from 0 to 1"):
        progress.frequent_action_sequences(spark, data_dir, min_support=5)


def test_digest_has_bounded_length_and_preserves_subsequences(spark):
    rng = random.Random(0)
    input_seqs = [
        rng.choices(range(4), [200, 20, 3, 1], k=size)
        for size in [*range(1, 200, 3), 5000]
    ]
    rows = [
        (key, 7000 * n, n, x)
        for key, seq in enumerate(input_seqs)
        for n, x in enumerate(seq)
    ]
    df = spark.createDataFrame(rows, "key int, at_ms bigint, origin int, letter int")
    digests = dict(collect_tuples(sequences.compute_digests(df, ["key"], 4, 5)))
    for key, seq in enumerate(input_seqs):
        assert find_subsequences(digests[key], 5) == find_subsequences(seq, 5)
        assert len(digests[key]) < math.comb(4 + 5, 4)


def test_frequent_patterns_match_brute_force_counts(spark):
    rng = random.Random(1)
    input_seqs = [rng.choices(range(3), k=rng.randrange(8)) for _ in range(80)]
    counts = Counter(
        p for seq in input_seqs for n in (1, 2, 3) for p in set(combinations(seq, n))
    )
    df = spark.createDataFrame([(seq,) for seq in input_seqs], "letters array<int>")
    expected = [
        (list(pattern), count) for pattern, count in counts.items() if count >= 14
    ]
    assert_same_rows(sequences.mine_frequent_patterns(df, 3, 14), expected)
