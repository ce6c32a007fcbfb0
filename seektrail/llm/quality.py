"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Each line is classified from its own features and those of the previous and next lines. The
length-weighted mean of the line probabilities is the document's good fraction, which a calibration
curve maps to the probability that the whole document would be labelled good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.llm import crf
from seektrail.llm.frames import doc_id, valid_text
from seektrail.llm.texts import Texts, between, is_space, owners, places, span_hashes
from seektrail.llm.training import (
    calibrate,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)

KEEP_THRESHOLD = 0.3

# Byte classes: lowercase, uppercase, digit, whitespace, sentence terminator, other punctuation,
# non-ASCII, symbol.
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _WIDE, _SYMBOL = range(8)
_NUM_FEATURES = 16


def _build_byte_classes() -> np.ndarray:
    byte_values = np.arange(256, dtype=np.uint8)
    conditions = [
        between(byte_values, "a", "z"),
        between(byte_values, "A", "Z"),
        between(byte_values, "0", "9"),
        is_space(byte_values),
        np.isin(byte_values, list(b".!?")),
        np.isin(byte_values, list(b",;:'\"()-")),
        byte_values >= 0x80,
    ]
    return np.select(conditions, range(len(conditions)), _SYMBOL).astype(np.uint8)


_BYTE_CLASSES = _build_byte_classes()


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's features and length, and the non-blank line count per text."""
    data = texts.data
    byte_classes = _BYTE_CLASSES.take(texts.data)
    word_starts, word_ends = texts.runs(byte_classes != _SPACE)
    line_starts, _ = texts.runs(data != ord("\n"))
    first_words = np.unique(
        np.append(np.searchsorted(word_starts, line_starts), len(word_starts))
    )
    word_counts = np.diff(first_words)
    first_words = first_words[:-1]
    starts = word_starts[first_words]
    ends = word_ends[first_words + word_counts - 1]
    lengths = ends - starts
    word_to_line = owners(word_counts)

    def byte_fraction(byte_class: int) -> np.ndarray:
        positions = np.flatnonzero(byte_classes == byte_class)
        return (
            np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        ) / lengths

    def word_fraction(selector: np.ndarray) -> np.ndarray:
        return (
            np.bincount(word_to_line[selector], minlength=len(word_counts))
            / word_counts
        )

    def adjacent_duplicate_fraction(keys: np.ndarray) -> np.ndarray:
        return word_fraction(np.flatnonzero(keys[1:] == keys[:-1]))

    hashes = span_hashes(data, word_starts, word_ends)
    word_keys = word_to_line << 32 | (hashes >> 32).astype(np.int64)
    counts = texts.per_text(starts)
    line_hashes = np.add.reduceat(hashes, first_words)
    features = [
        np.log(np.minimum(lengths, 1000)) / 4,
        1 / word_counts,
        np.log(np.minimum(lengths / word_counts, 100)) / 2,
        *(
            np.sqrt(byte_fraction(c))
            for c in (_UPPER, _DIGIT, _STOP, _PAUSE, _WIDE, _SYMBOL)
        ),
        word_fraction(byte_classes[word_ends - 1] == _SYMBOL),
        word_fraction(word_ends - word_starts <= 3),
        adjacent_duplicate_fraction(word_keys),
        adjacent_duplicate_fraction(np.sort(word_keys)),
        byte_classes[starts] == _UPPER,
        byte_classes[ends - 1] == _STOP,
        (line_hashes == np.roll(line_hashes, 1)) & (places(counts) > 0),
    ]
    return np.column_stack(features), lengths, counts


def _with_context_features(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, first/last-line flags and a bias term."""
    is_first = places(counts) == 0
    is_last = np.roll(is_first, -1)
    # Scaling down tightens the prior, so a neighbouring line rarely outweighs the line itself.
    previous = np.roll(features, 1, axis=0) * ~is_first[:, None] / 4
    following = np.roll(features, -1, axis=0) * ~is_last[:, None] / 4
    return np.column_stack(
        [features, previous, following, is_first, is_last, np.ones(len(is_first))]
    )


def _good_fraction(
    line_probs: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    text_idx = owners(counts)
    totals = np.bincount(text_idx, lengths, len(counts))
    return np.bincount(text_idx, line_probs * lengths, len(counts)) / np.maximum(
        totals, 1
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF with its feature scaling and score calibration parameters."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def good_lines(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        inputs = _with_context_features((features - self.centre) / self.scale, counts)
        return crf.marginals(
            (inputs * self.weights).sum(axis=1), self.transitions, counts
        )

    def assess(self, texts: Texts) -> pa.StructArray:
        """Return ``score``, ``good_share`` and ``good_lines`` for each text."""
        features, lengths, counts = line_features(texts)
        line_probs = self.good_lines(features, counts)
        good_fraction = _good_fraction(line_probs, lengths, counts)
        score = sigmoid(self.slope * good_fraction + self.intercept) * (counts > 0)
        fields = [score, good_fraction, _to_list_array(line_probs >= 0.5, counts)]
        return pa.StructArray.from_arrays(fields, ["score", "good_share", "good_lines"])


def _to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_lines: int = 25_000,
    max_documents: int = 10_000,
) -> QualityModel:
    """Fit a model on at most `max_lines` lines and `max_documents` whole documents per class.

    `labels` has ``doc_id`` and ``label`` (1 for good). Labels are per document, so line labels are
    inferred: all lines of a good document are good, while in a bad document the lowest-scoring line
    and any lines more typical of bad documents than of good ones are bad. Null and conflicting
    labels are excluded. If either class is missing, every non-blank text scores 0.5.
    """

    @F.arrow_udf("features array<double>, lengths array<long>")
    def extract_features(column: pa.Array) -> pa.Array:
        chunks = []
        for features, lengths, counts in map(
            line_features, Texts.of(column).portions()
        ):
            fields = [
                _to_list_array(features.ravel(), counts * _NUM_FEATURES),
                _to_list_array(lengths, counts),
            ]
            chunks.append(pa.StructArray.from_arrays(fields, ["features", "lengths"]))
        return pa.concat_arrays(chunks)

    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    sample = (
        sample_labelled_docs(docs, labels, newline_count + 1, max_lines, max_documents)
        .filter(F.col("text").rlike(r"\S"))
        .withColumns({"tie": F.xxhash64("text"), "lines": extract_features("text")})
        .select("id", "tie", "label", "weight", "lines.*")
    )
    model = _fit_sample(
        sample.toArrow().sort_by([("id", "ascending"), ("tie", "ascending")])
    )
    # Arrow would otherwise hold the sample's memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return model


def _fit_sample(sample: pa.Table) -> QualityModel:
    doc_labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    if len(np.unique(doc_labels)) < 2:
        ones = np.ones(_NUM_FEATURES)
        return QualityModel(
            ones, ones, np.zeros(3 * _NUM_FEATURES + 3), np.zeros((2, 2))
        )

    lengths = sample["lengths"].combine_chunks()
    counts = lengths.value_lengths().to_numpy().astype(np.int64)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.1)
    scaled = (features - centre) / scale
    line_labels = _infer_line_labels(scaled, counts, doc_labels)
    crf_params = crf.fit(
        _with_context_features(scaled, counts), line_labels, counts, weights
    )
    line_probs = QualityModel(centre, scale, *crf_params).good_lines(features, counts)
    good_fraction = _good_fraction(line_probs, lengths.flatten().to_numpy(), counts)
    return QualityModel(
        centre, scale, *crf_params, *calibrate(good_fraction, doc_labels, weights)
    )


def _infer_line_labels(
    features: np.ndarray, counts: np.ndarray, doc_labels: np.ndarray
) -> np.ndarray:
    weak_labels = np.repeat(doc_labels, counts)
    balanced_weights = len(weak_labels) / 2 / np.bincount(weak_labels)[weak_labels]
    inputs = np.column_stack([features, np.ones(len(features))])
    margins = inputs @ fit_logistic(inputs, weak_labels, balanced_weights)
    min_margins = np.repeat(
        np.minimum.reduceat(margins, np.cumsum(counts) - counts), counts
    )
    return ((weak_labels == 1) | (margins > np.maximum(min_margins, 0))).astype(
        np.int64
    )


def _predict_quality(model: QualityModel) -> Column:
    @F.arrow_udf("score double, good_share double, good_lines array<boolean>")
    def predict(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.assess(texts) for texts in Texts.of(column).portions()]
        )

    return predict(valid_text())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``good_share`` and ``good_lines`` per row, without a shuffle.

    ``good_lines`` has one label per non-blank line. Null, empty and blank texts score 0. The result
    depends only on the full text, so identical texts get the same score.
    """
    scored = docs.select(doc_id(), _predict_quality(model).alias("quality"))
    return scored.select("doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return docs.filter(_predict_quality(model)["score"] >= threshold)
