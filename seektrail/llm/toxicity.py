"""Toxicity scoring with interpolated Kneser-Ney bigram models of toxic and non-toxic text.

A text is scored by its per-token log-likelihood ratio under the two models. Independently smoothed
models would differ mostly through sampling noise on the many rare n-grams, so both back off to
pooled counts: a bigram to its count across both classes, and a word to its continuation count
across both. A class deviates from the pooled counts only to the extent that its own counts differ
significantly, and everything else cancels out of the ratio.

Word occurrences are deduplicated by context, so a duplicated passage is counted only once.

Training uses every labelled document, and the models are tables that grow with the corpus. Their
log ratio is a sum of one weight per word and one per bigram. The weights of the most frequent
features are broadcast, and the rest are looked up with a join. Most bigrams in a text have no
weight, so a Bloom filter drops them before the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.llm import tallies
from seektrail.llm.frames import doc_id, store, valid_text
from seektrail.llm.texts import Texts, between, chain, owners, places, span_hashes
from seektrail.llm.training import filter_consistent_labels, calibrate_rows
from seektrail.operators.combine import lookup, union_by_name
from seektrail.sources.files import estimate_input_bytes
from seektrail.workspace import release_materialized

DISCOUNT = 0.75

# Prior odds that an n-gram's frequency differs between the two classes.
_DISTINCTIVE_ODDS = 1e-3
# Correlation between occurrences of the same n-gram, due to topic and language.
_BURSTINESS = 0.01
# Avoids zero probability for an n-gram that was never observed in a class.
_PSEUDOCOUNT = 0.1
# Log ratios far beyond this scale are compressed so a few short texts cannot dominate calibration.
_RATIO_UNIT = 0.01
_CONTEXT_WORDS = 4
_BOUNDARY = np.uint64(0)

_CLASSES = (0, 1)
# Column prefixes for counts over all documents, and for counts excluding the calibration holdout.
_FOLDS = _ALL, _TRIAL = ("all_", "trial_")
_BIGRAM_KEY = ("word", "previous")
_BIGRAM_CONTEXT_KEY = (*_BIGRAM_KEY, "context")
# Fixed-point units for per-context class fractions and for weights, so sums are exact in any order.
_SHARE_UNIT = 2**-10
_WEIGHT_UNIT = 2**-26

# Performance tuning only; these never affect results.
_BROADCAST_ROWS = 1 << 20
_PASS_BYTES = 96 << 20
_MAX_PASSES = 4
_BYTES_PER_TOKEN = 6
_FEATURES_PER_CELL = 4
_MAX_FILTER_CELLS = 1 << 22
# A feature hash's low bits select three bits in a Bloom filter block; the rest select the block.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18


def _tokenize(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of lowercased words and the per-text token counts for each chunk.

    A boundary token is appended to each text and included in its count.
    """
    for chunk in Texts.of(column).portions():
        texts = Texts.of(pc.utf8_lower(column[: chunk.size]))
        data, column = texts.data, column[chunk.size :]
        word_mask = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        # Characters with these UTF-8 lead bytes are spaces, punctuation and symbols.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
                False
            )
        starts, ends = texts.runs(word_mask)
        word_counts = texts.per_text(starts)
        yield np.insert(
            span_hashes(data, starts, ends), np.cumsum(word_counts), _BOUNDARY
        ), word_counts + 1


@dataclass(frozen=True)
class ToxicityModel:
    """Bigram models of non-toxic (``_0``) and toxic (``_1``) text, with calibration parameters.

    ``P(word | previous) = pair_mass[pair] + backoff[previous] * word_mass[word]``.

    Attributes:
        words: One row per hashed ``word``, with its per-class ``word_mass`` and ``backoff``.
        pairs: One row per hashed bigram (``pair``) that occurs in more than one context, with its
            per-class ``pair_mass``.
        unknown_mass: The ``word_mass`` of an out-of-vocabulary word, whose ``backoff`` is 1.
        weights: The ``weight`` that each word or bigram (``feature``) adds to the log ratio,
            relative to an out-of-vocabulary feature.
    """

    words: DataFrame
    pairs: DataFrame
    unknown_mass: tuple[float, float]
    weights: DataFrame
    slope: float = 1.0
    intercept: float = -1.0

    @property
    def tables(self) -> dict[str, np.ndarray]:
        """Collect a small model to the driver for inspection, as arrays with a column per class.

        Rows align with the hashes in ``words`` and ``pairs``; an extra final row holds the
        out-of-vocabulary values.
        """
        words = self.words.toArrow()
        pairs = self.pairs.toArrow()

        def stack_classes(
            table: pa.Table, name: str, oov_row: tuple[float, float]
        ) -> np.ndarray:
            return np.vstack(
                [np.column_stack([table[f"{name}_{c}"] for c in _CLASSES]), oov_row]
            )

        return {
            "words": words["word"].to_numpy().view(np.uint64),
            "word_mass": stack_classes(words, "word_mass", self.unknown_mass),
            "backoff": stack_classes(words, "backoff", (1, 1)),
            "pairs": pairs["pair"].to_numpy().view(np.uint64),
            "pair_mass": stack_classes(pairs, "pair_mass", (0, 0)),
        }


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the full text of all labelled documents, after deduplicating rows.

    `labels` has ``doc_id`` and ``label`` (1 for toxic). Null labels, conflicting labels and empty
    texts are dropped. Calibration needs out-of-sample scores, so it is fitted on a 25% holdout,
    scored by models trained on the rest. If either class is missing, nothing is classified as
    toxic.
    """
    labelled, size = _prepare_training_rows(docs, labels)
    words, pairs = _count(labelled, size)
    holdout = labelled.where("unseen").select("doc_id", "label", "text")
    trial_model = _smooth(words, pairs, _TRIAL)
    holdout_scores = _compute_log_ratios(holdout, trial_model, _num_passes(size // 4))
    holdout_scores = store(
        holdout_scores.select(_compressed_ratio().alias("value"), "label")
    )
    release_materialized(trial_model.words, trial_model.weights)
    model = _smooth(words, pairs, _ALL)
    if holdout_scores.select("label").distinct().count() < 2:
        return model
    slope, intercept = calibrate_rows(holdout_scores)
    return replace(model, slope=slope, intercept=intercept) if slope > 0 else model


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a small materialized table, and a sort-merge join otherwise.

    Rows are counted because size on disk is not a reliable proxy for row count.
    """
    return df.hint("broadcast" if df.count() <= _BROADCAST_ROWS // 4 else "merge")


def _prepare_training_rows(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated training rows and their approximate text size in bytes."""
    size = F.sum(F.octet_length("text") + 1).alias("size")
    doc_stats = docs.groupBy(doc_id()).agg(F.count("*").alias("copies"), size)
    doc_labels = store(
        filter_consistent_labels(labels).join(doc_stats.hint("merge"), "doc_id")
    )
    texts = docs.where(F.octet_length("text") > 0).select(doc_id(), valid_text())
    labelled = texts.join(_broadcast_if_small(doc_labels), "doc_id")
    if not doc_labels.where("copies > 1").isEmpty():
        deduplicated = store(labelled.where("copies > 1").distinct())
        labelled = union_by_name(labelled.where("copies = 1"), deduplicated)
    is_holdout = F.pmod(F.xxhash64("doc_id"), 4) == 0
    return (
        labelled.withColumn("unseen", is_holdout),
        doc_labels.agg(F.sum("size")).first()[0] or 1,
    )


def _num_passes(size: int) -> int:
    """Return the number of passes for `size` bytes; only one pass's data is on disk at a time."""
    return min(size // _PASS_BYTES + 1, _MAX_PASSES)


def _count(labelled: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Count every word, and every bigram with more than one context, for both `_FOLDS`."""
    num_passes = _num_passes(size)
    buckets = math.ceil(size / _BYTES_PER_TOKEN / num_passes / tallies.BUCKET_ROWS)
    count_cols = [fold + name for fold in _FOLDS for name in ("uses", "toxic")]
    continuation_exprs = [
        f"bigint({fold}uses > 0) AS {fold}continuations" for fold in _FOLDS
    ]
    singleton_exprs = [
        f"bigint({fold}uses = 1) AS {fold}single_followers" for fold in _FOLDS
    ]

    def sum_by_word(*dfs: DataFrame) -> DataFrame:
        df = union_by_name(*dfs)
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in df.columns
            if name != "word"
        )
        return store(df.groupBy("word").agg(*sums))

    partial_counts, repeated_pairs = [], []
    for pass_idx in range(num_passes):
        pairs = store(_count_bigrams(labelled, pass_idx, num_passes, buckets))
        histories = pairs.selectExpr("previous AS word", *singleton_exprs)
        partial_counts.append(
            sum_by_word(
                pairs.selectExpr("word", *count_cols, *continuation_exprs), histories
            )
        )
        repeated_pairs.append(store(pairs.where("pair IS NOT NULL")))
        release_materialized(pairs)
    word_counts = sum_by_word(*partial_counts)
    release_materialized(*partial_counts)
    return word_counts, union_by_name(*repeated_pairs)


def _count_bigrams(
    labelled: DataFrame, pass_idx: int, num_passes: int, buckets: int
) -> DataFrame:
    """Count distinct contexts (``uses``) and their ``toxic`` portion for each bigram in one pass.

    Occurrences are partitioned by context, which spreads a frequent bigram across all buckets and
    avoids skew.
    """

    def extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            is_train = batch["seen"].to_numpy()
            offset = 0
            for words, counts in _tokenize(batch["text"]):
                prev_words = np.roll(words, 1)
                indices = np.flatnonzero(
                    (chain(prev_words, words) >> 32) % num_passes == pass_idx
                )
                text_idx = offset + owners(counts)[indices]
                positions = places(counts)[indices]
                offset = offset + len(counts)
                context = np.zeros(len(indices), np.uint64)
                for lag in range(2, _CONTEXT_WORDS + 1):
                    context = chain(
                        context,
                        words.take(indices - lag, mode="wrap") * (positions >= lag),
                    )
                yield pa.table(
                    {
                        "word": words[indices].view(np.int64),
                        "previous": prev_words[indices].view(np.int64),
                        "context": context.astype(np.int32),
                        f"{_ALL}texts": np.ones(len(indices), np.int8),
                        f"{_ALL}toxic": labels[text_idx],
                        f"{_TRIAL}texts": is_train[text_idx],
                        f"{_TRIAL}toxic": labels[text_idx] * is_train[text_idx],
                    }
                )

    def deduplicate_contexts(contexts: pa.Table) -> pa.Table:
        """Count each context once, split proportionally between the classes it occurs in."""
        columns = {name: contexts[name] for name in _BIGRAM_KEY}
        for fold in _FOLDS:
            total = contexts[f"{fold}texts"].to_numpy()
            toxic = contexts[f"{fold}toxic"].to_numpy()
            toxic_share = toxic / np.maximum(total, 1) / _SHARE_UNIT
            columns[f"{fold}uses"] = (total > 0).astype(np.int8)
            columns[f"{fold}toxic"] = (toxic_share + 0.5).astype(np.int16)
        return pa.table(columns)

    def add_pair_hashes(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for pairs in tables:
            hashes = tallies.key_hashes(pairs, ("previous", "word")).view(np.int64)
            masked_hashes = pa.array(hashes, mask=pairs[f"{_ALL}uses"].to_numpy() == 1)
            yield from pairs.append_column("pair", masked_hashes).select(
                output_cols
            ).to_batches(1 << 15)

    output_cols = [
        *_BIGRAM_KEY,
        "pair",
        *(fold + name for fold in _FOLDS for name in ("uses", "toxic")),
    ]
    texts = labelled.selectExpr(
        "text", "tinyint(label) AS label", "tinyint(NOT unseen) AS seen"
    )
    by_context = texts.mapInArrow(
        lambda batches: tallies.pack_by_bucket(
            extract_occurrences(batches), _BIGRAM_CONTEXT_KEY, buckets
        ),
        tallies.PACKED_SCHEMA,
    )
    by_pair = tallies.map_bucket_sums(
        by_context,
        _BIGRAM_CONTEXT_KEY,
        lambda tables: tallies.pack_by_bucket(
            map(deduplicate_contexts, tables), _BIGRAM_KEY, buckets
        ),
        tallies.PACKED_SCHEMA,
    )
    return tallies.map_bucket_sums(
        by_pair,
        _BIGRAM_KEY,
        add_pair_hashes,
        ", ".join(f"{n} long" for n in output_cols),
    )


def _expand_per_class(**templates: str) -> dict[str, Column]:
    """Expand each SQL template into one column per class, replacing ``#`` with the class label."""
    return {
        f"{name}_{c}": F.expr(template.replace("#", str(c)))
        for name, template in templates.items()
        for c in _CLASSES
    }


def _class_literals(name: str, values: list[float]) -> dict[str, Column]:
    return {f"{name}_{c}": F.lit(values[c]) for c in _CLASSES}


def _discounted_count_sql(count: str) -> str:
    return f"{count} - {DISCOUNT}D * least({count}, 1)"


def _select_fold(counts: DataFrame, fold: str) -> DataFrame:
    """Strip the `fold` prefix from its count columns and split ``uses`` by class."""
    renamed = counts.withColumnsRenamed(
        {name: name.removeprefix(fold) for name in counts.columns}
    )
    toxic = F.col("toxic") * _SHARE_UNIT
    return renamed.withColumns({"uses_0": F.col("uses") - toxic, "uses_1": toxic})


def _exact_class_sums(*names: str) -> list[Column]:
    """Build per-class sum expressions for the named columns.

    Whole and fractional parts are summed separately as integers, so sums are exact in any order.
    """
    sum_sql = "sum(floor({0})) + sum(bigint(({0} - floor({0})) * {1})) / {1}"
    columns = [f"{name}_{c}" for name in names for c in _CLASSES]
    return [
        F.zeroifnull(F.expr(sum_sql.format(name, 2**30))).alias(name)
        for name in columns
    ]


def _smooth(words: DataFrame, pairs: DataFrame, fold: str) -> ToxicityModel:
    """Estimate smoothed per-class probabilities. All singleton bigram mass goes to the backoff."""
    words = _select_fold(words, fold).where("uses > 0")
    pairs = _select_fold(pairs, fold).where("uses > 1")
    class_counts = words.agg(*_exact_class_sums("uses")).first()
    class_priors = [(class_counts[c] + 1) / (sum(class_counts) + 2) for c in _CLASSES]
    word_rates = _with_rates(
        words.withColumns(_expand_per_class(expected="1D")), class_priors
    )
    count_sql = "continuations * rate_#"
    word_rates = word_rates.withColumns(
        _expand_per_class(count=count_sql, kept=_discounted_count_sql(count_sql))
    )
    sums = word_rates.agg(
        *_exact_class_sums("count", "kept"), F.count("*").alias("words")
    ).first()
    totals = [sums[f"count_{c}"] + 1 for c in _CLASSES]
    oov_mass = [
        (1 - sums[f"kept_{c}"] / totals[c]) / (sums["words"] + 1) for c in _CLASSES
    ]
    word_rates = word_rates.withColumns(
        _class_literals("total", totals) | _class_literals("unknown", oov_mass)
    )
    unigram_cols = _expand_per_class(
        expected="rate_#", word_mass="kept_# / total_# + unknown_#"
    )
    words = store(
        word_rates.withColumns(unigram_cols).select(
            "word", "uses", "single_followers", *unigram_cols
        )
    )

    unigrams = _broadcast_if_small(words.select("word", *unigram_cols))
    count_cols = _expand_per_class(
        count="uses * rate_#", kept=_discounted_count_sql("uses * rate_#")
    )
    pairs = _with_rates(
        lookup(pairs, unigrams, ["word"], "inner"), class_priors
    ).withColumns(count_cols)
    history_totals = pairs.groupBy(F.col("previous").alias("word")).agg(
        *_exact_class_sums("count", "kept")
    )
    follower_cols = _expand_per_class(
        followers="1e-9 + single_followers + zeroifnull(count_#)"
    )
    backoff_cols = _expand_per_class(backoff="1 - zeroifnull(kept_#) / followers_#")
    words = words.join(history_totals.hint("merge"), "word", "left").withColumns(
        follower_cols
    )
    words = store(words.withColumns(backoff_cols).drop(*count_cols))

    histories = _broadcast_if_small(
        words.selectExpr("word AS previous", *follower_cols, *backoff_cols)
    )
    mass_cols = _expand_per_class(pair_mass="kept_# / followers_#")
    pairs = lookup(pairs, histories, ["previous"], "inner").withColumns(mass_cols)

    def compute_weights(
        rows: DataFrame, feature_col: str, factor_sql: str
    ) -> DataFrame:
        non_toxic, toxic = _expand_per_class(factor=factor_sql).values()
        weight = F.rint(F.log(toxic / non_toxic) / _WEIGHT_UNIT).cast("long")
        return rows.select(
            F.col(feature_col).alias("feature"), "uses", weight.alias("weight")
        )

    # Each token occurs once as the target and once as the history, so its weight covers both.
    vocabulary = words.withColumns(_class_literals("unknown", oov_mass))
    weights = union_by_name(
        compute_weights(vocabulary, "word", "word_mass_# * backoff_# / unknown_#"),
        compute_weights(pairs, "pair", "1 + pair_mass_# / (backoff_# * word_mass_#)"),
    )
    return ToxicityModel(
        words, pairs.select("pair", *mass_cols), tuple(oov_mass), store(weights)
    )


def _with_rates(rows: DataFrame, class_priors: list[float]) -> DataFrame:
    """Add each n-gram's per-class rate relative to the pooled rate, shrunk towards ``expected``.

    The observed rate is weighted by the posterior probability that the deviation is not due to
    chance, estimated with the Schwarz criterion (BIC).
    """
    observed_sql = (
        f"(uses_# / share_# + {_PSEUDOCOUNT}D * expected_#) / (uses + {_PSEUDOCOUNT}D)"
    )
    gain = sum(_expand_per_class(gain="uses_# * ln(seen_# / expected_#)").values())
    sample_weight = 1 / (1 + _BURSTINESS * (F.col("uses") - 1))
    log_odds = (
        sample_weight * gain
        - F.log(sample_weight * F.col("uses")) / 2
        + math.log(_DISTINCTIVE_ODDS)
    )
    return (
        rows.withColumns(_class_literals("share", class_priors))
        .withColumns(_expand_per_class(seen=observed_sql))
        .withColumn("distinctive", 1 / (1 + F.exp(-log_odds)))
        .withColumns(
            _expand_per_class(rate="expected_# + distinctive * (seen_# - expected_#)")
        )
    )


def _split_weights(weights: DataFrame) -> tuple[pa.Table, DataFrame | None]:
    """Split weights into a broadcastable table of the most frequent and the rest, if any."""
    freq_bin = F.floor(F.log2("uses") * 8)
    histogram = sorted(weights.groupBy(freq_bin).count().collect(), reverse=True)
    totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (row[0] for row, total in zip(histogram, totals) if total > _BROADCAST_ROWS), -1
    )
    common, rare = (
        weights.where(condition).drop("uses")
        for condition in (freq_bin > cutoff, freq_bin <= cutoff)
    )
    return common.toArrow(), rare if cutoff >= 0 else None


def _build_bloom_filter(rare: DataFrame | None) -> np.ndarray:
    """Build a Bloom filter of 64-bit blocks over ``feature``. Size is capped, so it can saturate."""
    if rare is None:
        return np.zeros(1, np.int64)
    blocks = np.zeros(
        min(rare.count() // _FEATURES_PER_CELL + 1, _MAX_FILTER_CELLS), np.int64
    )
    block_idx = (
        F.pmod(F.shiftright("feature", _CELL_SHIFT), len(blocks))
        .cast("int")
        .alias("cell")
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(feature, {n}) & 63))" for n in _BIT_SHIFTS
    )
    block_masks = store(
        rare.groupBy(block_idx).agg(F.expr(f"bit_or({mask_sql}) AS bits"))
    )
    collected = block_masks.toArrow()
    release_materialized(block_masks)
    blocks[collected["cell"].to_numpy()] = collected["bits"].to_numpy()
    return blocks


def _might_contain(blocks: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Test `features` for membership in a filter from `_build_bloom_filter`.

    There are no false negatives, and few false positives unless the filter is saturated.
    """
    masks = np.bitwise_or.reduce(
        [1 << (features >> shift & 63) for shift in _BIT_SHIFTS]
    )
    return blocks[(features >> _CELL_SHIFT) % len(blocks)] & masks == masks


def _compute_log_ratios(
    rows: DataFrame, model: ToxicityModel, num_passes: int
) -> DataFrame:
    """Replace ``text`` with its per-token toxic/non-toxic log-likelihood ratio (0 if no words)."""
    non_toxic, toxic = model.unknown_mass
    oov_weight = round(math.log(toxic / non_toxic) / _WEIGHT_UNIT)
    common, rare = _split_weights(model.weights)
    arrays = [
        *(column.to_numpy() for column in common.columns),
        _build_bloom_filter(rare),
    ]
    broadcast = rows.sparkSession.sparkContext.broadcast(arrays)
    passthrough_cols = rows.drop("text").columns

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = pd.Index(broadcast.value[0])
        weights = np.append(broadcast.value[1], 0)
        for batch in batches:
            remaining = batch.drop_columns("text")
            for words, counts in _tokenize(batch["text"]):
                chunk = remaining[: len(counts)]
                remaining = remaining[len(counts) :]
                ngrams = np.column_stack([words, chain(np.roll(words, 1), words)])
                hashes = ngrams.ravel().view(np.int64)
                starts = 2 * (np.cumsum(counts) - counts)
                weight_idx = features.get_indexer(hashes)
                misses = np.flatnonzero(weight_idx < 0)
                misses = misses[_might_contain(broadcast.value[2], hashes[misses])]
                offsets = np.append(
                    np.searchsorted(misses, starts), len(misses)
                ).astype(np.int32)
                chunk = chunk.append_column("tokens", pa.array(counts))
                chunk = chunk.append_column(
                    "sum", pa.array(np.add.reduceat(weights[weight_idx], starts))
                )
                yield chunk.append_column(
                    "open", pa.ListArray.from_arrays(offsets, hashes[misses])
                )

    def sum_common_weights(texts: DataFrame) -> DataFrame:
        extra_fields = "tokens long, sum long, open array<long>"
        return texts.mapInArrow(
            score_batches, f"{texts.drop('text').schema.toDDL()}, {extra_fields}"
        )

    if rare is None:
        totals = sum_common_weights(rows)
    else:
        pass_col = F.pmod(F.xxhash64(*rows.columns), num_passes)
        pass_dfs = (rows.where(pass_col == pass_idx) for pass_idx in range(num_passes))
        totals = union_by_name(
            *(_add_rare(sum_common_weights(df), rare) for df in pass_dfs)
        )
    per_token = (F.col("sum") / F.col("tokens") + oov_weight) * _WEIGHT_UNIT
    log_ratio = F.when(F.col("tokens") > 1, per_token).otherwise(0.0)
    return totals.select(*passthrough_cols, log_ratio.alias("log_ratio"))


def _add_rare(weighed: DataFrame, rare: DataFrame) -> DataFrame:
    """Add the weights of unresolved (``open``) features to ``sum`` and materialize the result.

    Only a row id is shuffled with each feature in the join.
    """
    texts = store(weighed.withColumn("row", F.monotonically_increasing_id()))
    features = texts.selectExpr("row", "explode(open) AS feature")
    matched = features.join(rare.hint("merge"), "feature")
    rare_sums = matched.groupBy("row").agg(F.sum("weight").alias("added"))
    joined = texts.drop("open").join(rare_sums.hint("merge"), "row", "left")
    totals = store(
        joined.withColumn("sum", F.expr("sum + zeroifnull(added)")).drop("row", "added")
    )
    release_materialized(texts)
    return totals


def _compressed_ratio() -> Column:
    return F.asinh(F.col("log_ratio") / _RATIO_UNIT)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and the ``log_ratio`` for each row.

    A null text, or one without a letter or digit, scores 0. The score depends only on the full
    text, so identical texts score the same. No shuffle is needed if the model can be broadcast.
    """
    has_words = F.col("text").rlike(r"[\p{L}\p{N}]").alias("has_words")
    texts = docs.select(doc_id(), has_words, valid_text())
    log_ratios = _compute_log_ratios(
        texts, model, _num_passes(estimate_input_bytes(docs))
    )
    probability = 1 / (
        1 + F.exp(-(model.slope * _compressed_ratio() + model.intercept))
    )
    score = F.when(F.col("has_words"), probability).otherwise(0.0)
    return log_ratios.select("doc_id", score.alias("score"), "log_ratio")
