"""Shared training utilities for document classifiers: holdout split, sampling and model fitting."""

from collections import deque
from collections.abc import Callable
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.llm.frames import (
    ROW_KEY,
    doc_id,
    row_key,
    create_lookup_table,
    store,
    valid_text,
)
from seektrail.operators.combine import lookup

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null IDs are never held out."""
    return F.coalesce(
        F.crc32(doc_id().cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def filter_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` for each document whose labels are all 0 or all 1."""
    return (
        labels.select(doc_id(), F.col("label").cast("int"))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other AND label IN (0, 1)")
        .drop("other")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, size: Column, max_size: int, max_documents: int
) -> DataFrame:
    """Return a pseudo-random stratified sample with ``id``, ``text``, ``label`` and ``weight``.

    `labels` must have ``doc_id`` and ``label``. A document is eligible if its labels are all 0 or
    all 1 and its `size` is between 1 and `max_size`. Duplicate rows count once. Each class is
    capped at `max_documents` documents and a total size of `max_size`. Sample weights restore the
    original class proportions and have a mean of 1.
    """
    consistent_labels = filter_consistent_labels(labels)
    doc_sizes = docs.select(doc_id(), *row_key(), size.alias("size"))
    labelled = lookup(doc_sizes, consistent_labels, ["doc_id"], "inner").select(
        *ROW_KEY, "label", "size"
    )
    eligible = store(labelled.distinct()).filter(F.col("size").between(1, max_size))

    class_counts = dict(eligible.groupBy("label").count().collect())
    samples = {}
    for label in class_counts:
        shuffled = eligible.filter(F.col("label") == label).orderBy(
            F.xxhash64(*ROW_KEY), *ROW_KEY
        )
        rows = shuffled.limit(max_documents).collect()
        cumulative_sizes = accumulate(row["size"] for row in rows)
        samples[label] = [
            row for row, total in zip(rows, cumulative_sizes) if total <= max_size
        ]
    sampling_rate = sum(map(len, samples.values())) / max(sum(class_counts.values()), 1)
    weighted_rows = (
        (row.id, row.variant, label, sampling_rate * class_counts[label] / len(rows))
        for label, rows in samples.items()
        for row in rows
    )
    keys = create_lookup_table(
        docs.sparkSession,
        weighted_rows,
        "id long, variant long, label int, weight double",
    )
    texts = docs.select(*row_key(), valid_text())
    return store(texts.join(keys, ROW_KEY).distinct().drop("variant"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression coefficients. Features should be near unit scale."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ coefficients
        loss = weights @ (np.logaddexp(0, margins) - labels * margins)
        gradient = (weights * (sigmoid(margins) - labels)) @ features
        return loss + coefficients @ coefficients / 20, gradient + coefficients / 10

    return minimize(objective, np.zeros(features.shape[1]))


def calibrate(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map `scores` to the log-odds of label 1 (Platt scaling)."""
    mean, scale = scores.mean(), scores.std() or 1.0
    features = np.column_stack([(scores - mean) / scale, np.ones(len(scores))])
    slope, intercept = fit_logistic(features, labels, weights)
    return float(slope / scale), float(intercept - slope * mean / scale)


def calibrate_rows(df: DataFrame) -> tuple[float, float]:
    """Run a distributed `calibrate` on a materialized DataFrame with ``value`` and ``label``."""

    def sum_columns(*columns: Column) -> np.ndarray:
        # Sum as decimals so the result does not depend on aggregation order.
        return np.array(
            df.agg(*(F.sum(c.cast("decimal(28, 12)")) for c in columns)).first(), float
        )

    value, label = F.col("value"), F.col("label")
    count, total, sum_squares = sum_columns(F.lit(1), value, value * value)
    mean = float(total / count)
    scale = float(np.sqrt(max(sum_squares / count - mean**2, 0))) or 1.0
    feature = (value - mean) / scale

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        margin = feature * float(coefficients[0]) + float(coefficients[1])
        softplus = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
        error = F.exp(margin - softplus) - label
        loss, *gradient = sum_columns(softplus - label * margin, error * feature, error)
        return (
            loss + coefficients @ coefficients / 20,
            np.array(gradient) + coefficients / 10,
        )

    slope, intercept = minimize(objective, np.zeros(2))
    return float(slope / scale), float(intercept - slope * mean / scale)


def minimize(
    objective: Objective, point: np.ndarray, max_iter: int = 150
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. `objective` returns its value and gradient."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        for _ in range(40):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if value - new_value <= 1e-6 * max(abs(value), 1):
            break
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
