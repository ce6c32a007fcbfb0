"""The Kneser-Ney toxicity models. The insults here are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from seektrail.llm import toxicity
from seektrail.llm.frames import store
from seektrail.llm.texts import chain
from seektrail.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, words

INSULTS = ["grumph", "zörk", "wet sock"]
HARMLESS = ["wet", "sock"]


def text(rng: random.Random, injected_terms: list[str], length: int = 150) -> str:
    tokens = words(rng, length, vocabulary=300)
    for _ in range(length // 25):
        tokens[rng.randrange(length)] = rng.choice(injected_terms)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(800)]
    rows = [
        (doc_id, text(rng, INSULTS if toxic else HARMLESS))
        for doc_id, toxic in label_rows
    ]
    edge_labels = [
        (9001, 1),
        (9003, 0),
        (9004, None),
        (None, 1),
        (9005, 1),
        (9005, 0),
        (-7, 0),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows + edge_labels)
    )


def compute_reference_log_ratios(
    training: list[tuple[str, int]], texts: list[str]
) -> list[float]:
    """Compute mean log ratios with dict-based models. Arrays hold [non-toxic, toxic] values."""

    def tokenize(content: str) -> list[str]:
        return [*re.findall(r"[^\W_]+", content.lower()), ""]

    def smooth_rates(freq: np.ndarray, prior: np.ndarray) -> np.ndarray:
        observed = (freq / class_priors + 0.1 * prior) / (freq.sum() + 0.1)
        weight = 1 / (1 + 0.01 * (freq.sum() - 1))
        gain = freq @ np.log(observed / prior)
        odds = 1e-3 * math.exp(weight * gain) / math.sqrt(weight * freq.sum())
        return (prior + odds * observed) / (1 + odds)

    def discount(count: np.ndarray) -> np.ndarray:
        return count - 0.75 * np.minimum(count, 1)

    labels_by_ngram = defaultdict(list)
    for content, label in training:
        tokens = ["", "", "", "", *tokenize(content)]
        for pos in range(len(tokens) - 4):
            labels_by_ngram[tuple(tokens[pos : pos + 5])].append(label)
    bigram_freqs = defaultdict(float)
    word_freqs = defaultdict(float)
    for (*_, previous, word), ngram_labels in labels_by_ngram.items():
        toxic_fraction = round(1024 * sum(ngram_labels) / len(ngram_labels)) / 1024
        bigram_freqs[previous, word] += np.array([1 - toxic_fraction, toxic_fraction])
        word_freqs[word] += np.array([1 - toxic_fraction, toxic_fraction])
    class_priors = (sum(word_freqs.values()) + 1) / (len(labels_by_ngram) + 2)

    word_rates = {
        word: smooth_rates(freq, np.ones(2)) for word, freq in word_freqs.items()
    }
    continuations = Counter(word for _, word in bigram_freqs)
    word_counts = {
        word: continuations[word] * rate for word, rate in word_rates.items()
    }
    total = sum(word_counts.values()) + 1
    oov_prob = (1 - sum(map(discount, word_counts.values())) / total) / (
        len(word_counts) + 1
    )
    context_totals = defaultdict(float)
    discounted = defaultdict(dict)
    for (previous, word), freq in bigram_freqs.items():
        count = (
            freq.sum() * smooth_rates(freq, word_rates[word])
            if freq.sum() > 1
            else np.ones(2)
        )
        context_totals[previous] += count
        discounted[previous][word] = discount(count) * (freq.sum() > 1)

    def log_ratio(previous: str, word: str) -> float:
        word_prob = discount(word_counts.get(word, 0)) / total + oov_prob
        context_total = context_totals.get(previous, 1)
        backoff = context_total - sum(discounted[previous].values())
        non_toxic, toxic = (
            discounted[previous].get(word, 0) + backoff * word_prob
        ) / context_total
        return math.log(toxic / non_toxic)

    return [
        np.mean([log_ratio(*pair) for pair in pairwise(["", *tokenize(t)])])
        for t in texts
    ]


def test_log_ratios_match_reference(spark):
    rng = random.Random(10)
    training = [
        (text(rng, HARMLESS if n % 3 else INSULTS), int(n % 3 == 0)) for n in range(90)
    ]
    training.append((training[0][0], 0))
    rows = [(doc_id, *row) for doc_id, row in enumerate(training)]
    docs = [row[:2] for row in rows]
    label_rows = [row[::2] for row in rows]
    fitted = fit_toxicity(documents(spark, docs), labels(spark, label_rows))
    texts = [
        text(rng, INSULTS),
        text(rng, HARMLESS),
        "Never seen: “ZÖRK”, wet sock!",
        "grumph",
    ]
    scored = (
        score_toxicity(documents(spark, enumerate(texts)), fitted)
        .orderBy("doc_id")
        .collect()
    )
    expected = compute_reference_log_ratios(training, texts)
    assert [row.log_ratio for row in scored] == pytest.approx(expected, abs=1e-5)


def test_next_word_probabilities_sum_to_one_in_both_models(model):
    tables = model.tables
    pairs = pd.Index(tables["pairs"])
    vocabulary = tables["words"]
    for i in range(0, len(vocabulary), 10):
        indices = pairs.get_indexer(chain(vocabulary[i : i + 1], vocabulary))
        backoff = tables["backoff"][i] * tables["word_mass"].sum(axis=0)
        assert tables["pair_mass"][indices].sum(axis=0) + backoff == pytest.approx(
            [1, 1], rel=1e-4
        )


def test_detects_toxic_words_and_phrases_in_unseen_texts(spark, model):
    rng = random.Random(8)
    cases = {
        "GRUMPH!": True,
        "“ZÖRK”": True,
        "wet sock": True,
        "sock": False,
        "novelty": False,
    }
    rows = [(doc_id, text(rng, [case])) for doc_id, case in enumerate(cases)]
    scores = dict(
        collect_tuples(
            score_toxicity(documents(spark, rows), model).select("doc_id", "score")
        )
    )
    assert {case: scores[doc_id] >= 0.5 for doc_id, case in enumerate(cases)} == cases


def test_scores_average_over_all_tokens_and_cover_edge_case_rows(spark, model):
    rng = random.Random(9)
    toxic = text(rng, INSULTS)
    non_toxic = text(rng, HARMLESS, 5000)
    rows = [
        (1, toxic),
        (2, f"{toxic} " * 3000),
        (3, non_toxic),
        (4, non_toxic + f" {toxic}" * 3000),
    ]
    scored = score_toxicity(documents(spark, rows + EDGE_CASE_ROWS), model).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert by_id[2].log_ratio == pytest.approx(by_id[1].log_ratio, rel=0.1)
    assert by_id[3].score < 0.5 < by_id[4].score
    assert by_id[9001].score == by_id[9002].score == by_id[9003].score == 0


def test_model_trained_without_toxic_labels_flags_nothing(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = fit_toxicity(docs, labels(spark, [(9004, 0), (9005, 0)]))
    assert score_toxicity(docs, model).where("score >= 0.5").isEmpty()


def test_fit_uses_all_labelled_documents_in_large_corpus(spark):
    ids = spark.range(51_000, numPartitions=4)
    docs = ids.selectExpr("id AS doc_id", "'word' || id AS text")
    fitted = fit_toxicity(docs, ids.selectExpr("id AS doc_id", "0 AS label"))
    assert len(fitted.tables["words"]) == 51_000 + 1


def test_multi_pass_join_scores_match_broadcast_scores(spark, monkeypatch):
    rng = random.Random(11)
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)]
    rows = [
        (doc_id, text(rng, INSULTS if toxic else HARMLESS))
        for doc_id, toxic in label_rows
    ]
    docs = store(documents(spark, rows + rows[:3] + EDGE_CASE_ROWS))

    def fit_and_score() -> Counter:
        return Counter(
            collect_tuples(
                score_toxicity(docs, fit_toxicity(docs, labels(spark, label_rows)))
            )
        )

    expected = fit_and_score()
    monkeypatch.setattr(toxicity, "_BROADCAST_ROWS", 100)
    monkeypatch.setattr(toxicity, "_PASS_BYTES", 1)
    monkeypatch.setattr(toxicity, "_MAX_PASSES", 2)
    monkeypatch.setattr(toxicity, "_BYTES_PER_TOKEN", 0.01)
    assert fit_and_score() == expected
    assert expected.total() == docs.count()


def test_unknown_features_are_filtered_before_join(spark, model, monkeypatch):
    rng = random.Random(12)
    unseen_words = " ".join(f"novelty{i}" for i in range(5000))
    docs = documents(spark, [(1, f"{text(rng, INSULTS)} {unseen_words}")])
    expected = collect_tuples(score_toxicity(docs, model))
    add_rare = toxicity._add_rare
    join_sizes = []

    def spy_add_rare(partial_scores, *args):
        join_sizes.append(partial_scores.selectExpr("sum(size(open))").first()[0])
        return add_rare(partial_scores, *args)

    monkeypatch.setattr(toxicity, "_add_rare", spy_add_rare)
    monkeypatch.setattr(toxicity, "_BROADCAST_ROWS", 100)
    assert collect_tuples(score_toxicity(docs, model)) == expected
    assert 0 < join_sizes[0] < 500
    # A saturated filter passes every feature to the join but must not affect the scores.
    monkeypatch.setattr(toxicity, "_MAX_FILTER_CELLS", 1)
    assert collect_tuples(score_toxicity(docs, model)) == expected
    assert join_sizes[1] > 10_000
