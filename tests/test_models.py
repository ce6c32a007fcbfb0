"""Tests for the models against simple baselines, held-out rows and synthetic patterns."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer

from seektrail.models import classifiers, recommendations
from seektrail.models.recommendations import page_recommendations
from seektrail.models.segments import searcher_segments
from seektrail.models.topics import query_topics
from seektrail.models.typing_rhythm import typing_anomalies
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
from tests.compare import assert_same_rows, run_sql_definition, collect_tuples


def log_loss(labels, scores) -> float:
    return -np.mean(
        np.log(np.where(labels, scores, 1 - np.asarray(scores)).clip(1e-15))
    )


def compute_best_logistic_loss(features, labels) -> float:
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        scores = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T @ (design_matrix * (scores * (1 - scores))[:, None])
        weights += np.linalg.lstsq(hessian, design_matrix.T @ (labels - scores))[0]
    return log_loss(labels, scores)


def test_page_relevance_beats_dwell_time_baseline_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    scored_pdf = classifiers.page_relevance_model(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    dwell_times = Counter()
    for row in run_sql_definition(medium_dir, "page_stay"):
        dwell_times[row["user_id"], row["url"]] += row["stay_s"]
    assert scored_pdf.set_index(["user_id", "url"]).stay_s.to_dict() == pytest.approx(
        dwell_times
    )
    assert (scored_pdf.label.isna() == (scored_pdf.fold == "unlabelled")).all()

    train = scored_pdf[scored_pdf.fold == "train"]
    test = scored_pdf[scored_pdf.fold == "test"]
    baseline = compute_best_logistic_loss(
        np.log(train.stay_s), train.label.to_numpy(float)
    )
    assert log_loss(train.label, train.score) <= baseline
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report.test_log_loss == pytest.approx(log_loss(test.label, test.score))
    assert report.test_log_loss < np.log(2)

    features_sql = "SELECT 60D AS stay_s, 1 AS stays, 4D AS page_log_stay, 9 AS readers"
    reloaded_model = SQLTransformer.load(str(tmp_path / "model"))
    assert 0 < reloaded_model.transform(spark.sql(features_sql)).first().score < 1


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(flip: bool) -> list[tuple]:
        records = []
        for n in range(40):
            user = f"u{n}"
            url = f"/page/{n % 7}"
            relevant = (n % 3 > 0) != (flip and n >= 30)
            stay_ms = 900 * (n % 3) + 400 * (n % 5 + 1)
            records += [enter(user, n, url), leave(user, n + stay_ms, url)]
            records.append(mark(user, n, url, relevant=relevant))
        data_dir = write_archive(tmp_path / str(flip), records)
        scored_df = classifiers.page_relevance_model(
            spark, data_dir, test_from_ms=T0 + 30
        )
        return collect_tuples(scored_df.select("user_id", "fold", "score"))

    original_scores = compute_scores(flip=False)
    assert len({score for _, fold, score in original_scores if fold == "test"}) > 1
    assert_same_rows(compute_scores(flip=True), original_scores)


def test_scores_default_to_half_with_single_class_training_set(spark, tmp_path):
    records = []
    for url, ms, relevant in [
        ("/page/a", 0, True),
        ("/page/b", 50, False),
        ("/page/c", 9, None),
    ]:
        records += [enter("u", ms, url), leave("u", ms + 1, url)]
        records.append(mark("u", ms, url, relevant=relevant))
    data_dir = write_archive(tmp_path, records)
    scored_df = classifiers.page_relevance_model(spark, data_dir, test_from_ms=T0 + 50)
    expected = [(True, "train", 0.5), (False, "test", 0.5), (None, "unlabelled", 0.5)]
    assert_same_rows(scored_df.select("label", "fold", "score"), expected)


def test_challenge_success_matches_logistic_regression_baseline(spark, medium_dir):
    scored_pdf = classifiers.challenge_success_model(spark, medium_dir).toPandas()
    attempts = run_sql_definition(medium_dir, "challenge_metrics")
    labels = {
        (row["user_id"], row["start_ms"]): row["relevant_bookmarks"] > 0
        for row in attempts
    }
    assert scored_pdf.set_index(["user_id", "start_ms"]).label.to_dict() == labels

    feature_cols = ["early_queries", "early_cover", "early_bookmarks"]
    assert (scored_pdf.groupby(feature_cols).score.nunique() == 1).all()
    train = scored_pdf[scored_pdf.fold == "train"]
    baseline = compute_best_logistic_loss(
        train[feature_cols].to_numpy(float), train.label.to_numpy(float)
    )
    assert log_loss(train.label, train.score) <= baseline + 0.01


def test_early_feature_window_ends_at_two_minutes_exclusive(spark, tmp_path):
    records = [
        query("u", -1, "before"),
        event("u", 0),
        query("u", 0, None),
        enter("u", 119_999, "/page/a"),
        mark("u", 119_999, "/page/a"),
        enter("u", 120_000, "/page/b"),
        mark("u", 120_000, "/page/a", "Unbookmark"),
    ]
    scored_df = classifiers.challenge_success_model(
        spark, write_archive(tmp_path, records)
    )
    assert collect_tuples(scored_df) == [("u", T0, 1, 1, 1, False, "train", 0.5)]


def compute_best_k_means_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[nearest == n].mean(axis=0) for n in np.unique(nearest)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segment_cost_is_close_to_best_of_ten_k_means_runs(spark, medium_dir):
    feature_names = ["totalcover", "bmrelevant", "writingtime", "totalpagestay"]
    totals = defaultdict(lambda: [0.0] * 4)
    for row in run_sql_definition(medium_dir, "final_metrics"):
        if row["metric_type"] in feature_names:
            totals[row["user_id"]][feature_names.index(row["metric_type"])] = row[
                "metric_value"
            ]
    users, segments, distances = zip(
        *collect_tuples(searcher_segments(spark, medium_dir))
    )
    assert sorted(users) == sorted(totals)

    log_totals, segments = np.log1p([totals[user] for user in users]), np.array(
        segments
    )
    points = (log_totals - log_totals.mean(axis=0)) / log_totals.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[segments], axis=1), abs=1e-6
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert np.square(distances).sum() <= 1.25 * compute_best_k_means_cost(points)


@pytest.mark.parametrize("covers", [[1, 1, 1], [1] * 30 + [2, 50, 51]])
def test_few_distinct_points_each_get_a_segment(spark, tmp_path, covers):
    visits = [
        enter(f"u{n}", 0, f"/page/{p}")
        for n, size in enumerate(covers)
        for p in range(size)
    ]
    assignments = searcher_segments(spark, write_archive(tmp_path, visits)).collect()
    assert len({row.segment for row in assignments}) == len(set(covers))
    assert max(row.distance for row in assignments) < 1e-9


@pytest.mark.parametrize("tables", ["medium_dir", "messy_dir"])
def test_recommendations_are_unseen_and_meet_popularity_baseline_hit_rate(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    histories = defaultdict(list)
    for row in sorted(
        run_sql_definition(data_dir, "first_visits"),
        key=lambda r: (r["ts_ms"], r["seq"]),
    ):
        histories[row["user_id"]].append(row["url"])
    held_out = {
        user: history.pop() for user, history in histories.items() if len(history) >= 5
    }
    visitor_counts = Counter(url for history in histories.values() for url in history)
    popular = sorted(visitor_counts, key=lambda url: (-visitor_counts[url], url))

    recommended = defaultdict(list)
    for row in page_recommendations(spark, data_dir).orderBy("place").collect():
        recommended[row.user_id].append(row)
    assert recommended.keys() <= held_out.keys()

    hits_over_baseline = 0
    for user, held_out_url in held_out.items():
        unseen = [url for url in popular if url not in histories[user]]
        urls = {row.url for row in recommended[user]}
        scores = [row.score for row in recommended[user]]
        assert urls <= set(unseen) and len(urls) == min(5, len(unseen))
        assert [row.place for row in recommended[user]] == list(range(1, len(urls) + 1))
        assert scores == sorted(scores, reverse=True)
        hits_over_baseline += (held_out_url in urls) - (held_out_url in unseen[:5])
    assert hits_over_baseline >= 0


def test_user_without_neighbours_falls_back_to_popular_pages(spark, tmp_path):
    visits = [enter("loner", n, f"/page/own-{n}") for n in range(6)]
    visits += [
        enter(f"u{n}-{visitor}", 0, f"/page/{n}")
        for n in range(9)
        for visitor in range(n)
    ]
    recommendations_df = page_recommendations(spark, write_archive(tmp_path, visits))
    expected = [("loner", rank, f"/page/{9 - rank}", 0.0) for rank in range(1, 6)]
    assert_same_rows(recommendations_df, expected)


def test_hub_page_with_many_tied_neighbours_yields_association_rules(spark, tmp_path):
    visits = [
        enter("u", n, f"/page/{name}")
        for n, name in enumerate([*"abcd", "hub", "last"])
    ]
    for n in range(200):
        visits += [
            enter(f"reader-{n}", 0, "/page/hub"),
            enter(f"reader-{n}", 1, f"/page/{n}"),
        ]
    recommendations_df = page_recommendations(spark, write_archive(tmp_path, visits))
    assert collect_tuples(recommendations_df.select("score")) == [(1 / 213,)] * 5


def test_rule_and_page_tables_are_not_broadcast(spark, small_dir, monkeypatch, capsys):
    def with_explain(write_fn):
        def wrapper(df, *args):
            df.collect()
            df.explain()
            return write_fn(df, *args)

        return wrapper

    for name in ("materialize", "write_table"):
        monkeypatch.setattr(
            recommendations, name, with_explain(getattr(recommendations, name))
        )
    page_recommendations(spark, small_dir)
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(0)
    true_topics = [rng.randrange(3) for _ in range(300)]
    texts = [
        " ".join(f"s{true_topic}w{rng.randrange(8)}" for _ in range(5))
        for true_topic in true_topics
    ]
    texts += [" ", "unheard", "long" * 100, None]
    records = [query(f"u{n}", 0, text) for n, text in enumerate(texts)]
    predictions = (
        query_topics(spark, write_archive(tmp_path, records), topics=6)
        .orderBy("seq")
        .collect()
    )

    assert predictions[300][2:] == (None, None, None)
    assert len(predictions) == 303 and all(
        None not in row for row in predictions[:300] + predictions[301:]
    )
    contingency_table = defaultdict(Counter)
    for row, true_topic in zip(predictions, true_topics):
        contingency_table[row.topic][true_topic] += 1
    assert sum(
        max(counts.values()) for counts in contingency_table.values()
    ) >= 0.95 * len(true_topics)
    assert predictions[0].topic_terms.startswith(f"s{true_topics[0]}")


def test_flags_scripts_and_shared_logins_but_not_low_resolution_clocks(spark, tmp_path):
    rng = random.Random(0)

    def simulate_typing(
        user: str, sigma: float, count=200, resolution_ms=1, url="/session/search"
    ) -> list[dict]:
        timestamps = np.cumsum([rng.lognormvariate(5.3, sigma) for _ in range(count)])
        return [
            keystroke(user, int(ts // resolution_ms * resolution_ms), url)
            for ts in timestamps
        ]

    records = [
        row
        for n in range(30)
        for row in simulate_typing(f"person-{n}", rng.uniform(0.55, 0.75))
    ]
    records += (
        simulate_typing("script", 0.03)
        + simulate_typing("coarse", 0.65, resolution_ms=1000)
        + simulate_typing("", 0.6, 5)
    )
    records += simulate_typing("kiosk", 0.65) + simulate_typing(
        "kiosk", 0.65, url="/session/search-result?q=x"
    )
    flagged_df = typing_anomalies(spark, write_archive(tmp_path, records)).where(
        "verdict != 'usual'"
    )
    expected = [("script", "scripted"), ("kiosk", "shared"), ("", "too_few")]
    assert_same_rows(flagged_df.select("user_id", "verdict"), expected)
