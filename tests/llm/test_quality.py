"""Tests for the conditional random field (CRF) and the quality classifier built on it."""

import math
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from seektrail.llm import crf
from seektrail.llm.quality import drop_low_quality, fit_quality, score_quality
from tests.compare import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    get_physical_plan,
    generate_text,
    words,
)


def generate_spam_line(rng: random.Random) -> str:
    """Generate a line of synthetic spam."""
    tokens = words(rng, rng.randint(10, 40))
    return rng.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * len(tokens)]
    )


def good_lines(rng: random.Random, count: int) -> list[str]:
    return [generate_text(rng, rng.randint(10, 40)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, label_rows = random.Random(4), [], []
    for doc_id in range(400):
        is_good = doc_id % 4 > 0
        lines = (
            good_lines(rng, 5)
            if is_good
            else [generate_spam_line(rng) for _ in range(6)] + good_lines(rng, 1)
        )
        rows.append((doc_id, "\n".join(rng.sample(lines, len(lines)))))
        label_rows.append((doc_id, int(is_good)))
    edge_case_labels = [
        (9001, 1),
        (9003, 0),
        (9004, None),
        (None, 1),
        (9005, 1),
        (9005, 0),
        (77_777, 0),
    ]
    return fit_quality(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows + edge_case_labels),
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 0, 7, 2, 4])
    scores = 3 * rng.normal(size=lengths.sum())
    transitions = rng.normal(size=(2, 2))
    expected, log_partition = [], 0
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(emissions))), int)
        path_weights = np.exp(
            paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected.extend(path_weights @ paths / path_weights.sum())
        log_partition += np.log(path_weights.sum())
    assert crf.marginals(scores, transitions, lengths) == pytest.approx(expected)
    _, log_terms = crf.forward_backward(scores, transitions, lengths)
    assert log_terms.sum() == pytest.approx(log_partition)


def test_fitted_crf_outperforms_independent_classification():
    rng = np.random.default_rng(1)
    lengths = np.full(100, 40)
    true_labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = (2 * true_labels - 1 + 1.5 * rng.normal(size=4000))[:, None]
    weights, transitions = crf.fit(features, true_labels, lengths, np.ones(100))
    predictions = crf.marginals(features @ weights, transitions, lengths) > 0.5
    assert (predictions == true_labels).mean() > 0.1 + (
        (features[:, 0] > 0) == true_labels
    ).mean()


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    rng = random.Random(5)
    lines = [
        *good_lines(rng, 3),
        generate_spam_line(rng),
        generate_spam_line(rng),
        *good_lines(rng, 2),
    ]
    row = score_quality(documents(spark, [(1, "\n\n".join(lines))]), model).first()
    assert row.good_lines == [True] * 3 + [False] * 2 + [True] * 2
    spam_fraction = len(lines[3] + lines[4]) / len("".join(lines))
    assert row.good_share == pytest.approx(1 - spam_fraction, abs=0.03)


def compute_reference_features(line: bytes, previous_line: bytes) -> list[float]:
    """Compute the features of a line already stripped of leading and trailing whitespace."""
    tokens = line.split()
    symbol_pattern = rb"[^a-zA-Z0-9\s.!?,;:'\"()\-\x80-\xff]"
    char_classes = (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.!?]",
        rb"[,;:'\"()-]",
        rb"[\x80-\xff]",
        symbol_pattern,
    )
    return [
        math.log(min(len(line), 1000)) / 4,
        1 / len(tokens),
        math.log(min(len(line) / len(tokens), 100)) / 2,
        *(
            math.sqrt(len(re.findall(pattern, line)) / len(line))
            for pattern in char_classes
        ),
        sum(bool(re.match(symbol_pattern, word[-1:])) for word in tokens) / len(tokens),
        sum(len(word) <= 3 for word in tokens) / len(tokens),
        sum(left == right for left, right in pairwise(tokens)) / len(tokens),
        1 - len(set(tokens)) / len(tokens),
        line[:1].isupper(),
        line[-1] in b".!?",
        sorted(tokens) == sorted(previous_line.split()),
    ]


def test_quality_score_matches_brute_force_enumeration(spark, model):
    rng, texts, expected = random.Random(11), [], []
    for num_lines in (1, 2, 5, 9):
        choices = [
            generate_spam_line(rng),
            *good_lines(rng, 2),
            " Übung 42 (a-b) $\t",
            "ok",
            "x" * 1200,
        ]
        texts.append("\n \n".join(rng.choices(choices, k=num_lines)))
        lines = [
            line.strip() for line in texts[-1].encode().split(b"\n") if line.strip()
        ]
        features = [
            compute_reference_features(line, previous_line)
            for previous_line, line in pairwise([b"", *lines])
        ]
        scaled = [
            np.zeros(16),
            *((features - model.centre) / model.scale),
            np.zeros(16),
        ]
        inputs = [
            [
                *scaled[i + 1],
                *scaled[i] / 4,
                *scaled[i + 2] / 4,
                i == 0,
                i == num_lines - 1,
                1,
            ]
            for i in range(num_lines)
        ]
        paths = np.array(list(product((0, 1), repeat=num_lines)))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_weights = np.exp(paths @ (inputs @ model.weights) + transition_scores)
        good_share = np.average(
            path_weights @ paths / path_weights.sum(), weights=list(map(len, lines))
        )
        expected += [
            1 / (1 + math.exp(-model.slope * good_share - model.intercept)),
            good_share,
        ]
    scored_rows = (
        score_quality(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [value for row in scored_rows for value in row[1:3]] == pytest.approx(
        expected, abs=1e-9
    )


def test_scoring_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(6)
    clean_text = "\n".join(good_lines(rng, 300))
    text_with_spam = "\n".join(
        [clean_text, *(generate_spam_line(rng) for _ in range(20_000))]
    )
    docs_df = documents(
        spark, [(1, clean_text), (2, text_with_spam), (3, clean_text), *EDGE_CASE_ROWS]
    )
    rows = collect_tuples(score_quality(docs_df, model).select("doc_id", "score"))
    scores = dict(rows)
    assert len(rows) == 3 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert scores[1] == scores[3] > 0.9 and scores[2] < 0.1
    assert scores[9001] == scores[9002] == scores[9003] == 0
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.count() == sum(score >= 0.3 for _, score in rows)


def test_keeps_all_non_blank_texts_when_fitted_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert (
        drop_low_quality(docs_df, fit_quality(docs_df, labels(spark, []))).count()
        == len(EDGE_CASE_ROWS) - 3
    )


def test_filtering_is_one_pass_without_a_shuffle(spark, model, small_dir):
    plan = get_physical_plan(
        drop_low_quality(spark.read.parquet(f"{small_dir}/documents.parquet"), model)
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
