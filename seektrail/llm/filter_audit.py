"""Audit how document filters overlap and what each one removes under every filter ordering.

The texts are scanned once to compute a bitmask of the filters each document fails. Spark counts the
masks per part, and that small aggregate is loaded into a count-weighted decision diagram. Swapping
adjacent levels enumerates all orderings; in each, the all-pass path gives the per-step counts.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.llm.diagrams import CountDiagram, Weight
from seektrail.llm.frames import doc_id, map_to_rows, store, text_bytes, valid_text
from seektrail.operators.combine import lookup, spread
from seektrail.workspace import release_materialized

MAX_FILTERS = 7


def basic_filters() -> dict[str, Column]:
    """Return failure conditions: too short (A), repetitive (B), excess uppercase (C), symbols (D)."""
    text = valid_text()
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words, n_distinct = (
        F.size(arr).cast("long") for arr in (words, F.array_distinct(words))
    )
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * n_uppercase > 2 * F.char_length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_filters(
    docs_df: DataFrame,
    filters: Mapping[str, Column],
    repeats: str | None = None,
    labels_df: DataFrame | None = None,
    part: str = "source",
) -> DataFrame:
    """Compute per-step counts for every ordering of `filters`, grouped by the `part` column.

    `filters` maps a letter to the condition under which a document fails; a null condition passes.
    `repeats` is the letter of an optional exact-duplicate filter. It fails a document whose text
    matches that of a smaller ``doc_id`` in any part, even if another filter removes that document.
    `labels_df` has ``doc_id`` and boolean label columns. See `audit_orders` for the output schema.

    Null texts and parts are treated as empty strings, and texts are never truncated. Every row is
    counted, and rows that share a ``doc_id`` are not duplicates of each other. A null id sorts last
    and has no labels. A document has a label if it is true in any of its label rows. Other columns
    are ignored, and empty input produces empty output.
    """
    letters = [*filters, *([repeats] if repeats else [])]
    _validate_filter_letters(letters)
    bits = (
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(filters.values())
    )
    evaluated_df = store(
        docs_df.select(
            doc_id(),
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            sum(bits, F.lit(0)).alias("mask"),
            *([F.unhex(F.sha2(text_bytes(), 256)).alias("digest")] if repeats else []),
        )
    )
    masks_df = (
        _with_duplicate_bit(evaluated_df, 1 << len(filters))
        if repeats
        else evaluated_df
    )
    label_cols = (
        [] if labels_df is None else [c for c in labels_df.columns if c != "doc_id"]
    )
    if label_cols:
        label_flags = F.array(*(F.bool_or(labels_df[c]) for c in label_cols)).alias(
            "labels"
        )
        masks_df = lookup(
            masks_df, labels_df.groupBy(doc_id()).agg(label_flags), ["doc_id"]
        )
    conditions = {c: F.col("labels")[index] for index, c in enumerate(label_cols)}
    audit_df = store(audit_orders(masks_df, letters, conditions))
    release_materialized(evaluated_df)
    return audit_df


def audit_orders(
    masks_df: DataFrame, letters: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Audit rows with a ``part`` and a ``mask``, where bit ``i`` marks failing ``letters[i]``.

    Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts. Each
    counts the rows ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it but were
    already removed) and ``unique_fails`` (fail only this filter). ``<name>_lost`` counts removed
    rows that match the named entry of `conditions`. ``shapley`` sums the rows removed by the step's
    ``filter`` over all orderings; divide by the number of orderings to get its Shapley value.
    """
    _validate_filter_letters(letters)
    weight = F.array(F.count("*"), *map(F.count_if, conditions.values())).alias(
        "weight"
    )
    mask_counts_df = masks_df.groupBy("part", "mask").agg(weight)
    # A part has at most 2 ** MAX_FILTERS distinct masks, regardless of its row count.
    mask_list = F.collect_list(F.struct("mask", "weight")).alias("masks")
    parts_df = spread(mask_counts_df, "part").groupBy("part").agg(mask_list)
    metrics = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *(f"{n}_lost" for n in conditions),
    )
    fields = (
        "part string",
        "filter_order string",
        "step int",
        *(f"`{n}` long" for n in metrics),
    )
    schema = ", ".join((*fields, "shapley long", "filter string"))
    return map_to_rows(parts_df, partial(_audit_parts, letters=letters), schema)


def _validate_filter_letters(letters: Sequence[str]) -> None:
    distinct_letters = {letter for letter in letters if len(letter) == 1}
    if not 1 <= len(distinct_letters) == len(letters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, each with its own letter"
        )


def _with_duplicate_bit(df: DataFrame, bit: int) -> DataFrame:
    """Set `bit` on all but the first copy of a text. The join key includes the id to avoid skew."""
    ranked_df = df.withColumn(
        "rank", F.struct(F.isnull("doc_id"), F.zeroifnull("doc_id"))
    )
    first_df = ranked_df.groupBy("digest").agg(
        F.min("rank").alias("rank"), F.lit(True).alias("first")
    )
    flagged_df = lookup(ranked_df, first_df, ["digest", "rank"])
    return flagged_df.withColumn("mask", F.expr(f"IF(first, mask, mask | {bit})"))


def _audit_parts(
    batches: Iterator[pa.RecordBatch], letters: Sequence[str]
) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.to_pylist():
            weights = {entry["mask"]: tuple(entry["weight"]) for entry in row["masks"]}
            yield from (
                (row["part"], *step) for step in _iter_audit_steps(weights, letters)
            )


def _iter_audit_steps(
    weights: Mapping[int, Weight], letters: Sequence[str]
) -> Iterator[tuple]:
    paths = list(CountDiagram(weights, len(letters)).every_order())
    # Applied first, a filter removes every row that fails it; applied last, only its unique fails.
    total_fails = {path[0].variable: path[0].removed[0] for path in paths}
    unique_fails = {path[-1].variable: path[-1].removed[0] for path in paths}
    shapley = Counter()
    for path in paths:
        shapley.update({step.variable: step.removed[0] for step in path})
    for path in paths:
        order = "".join(letters[step.variable] for step in path)
        for step_number, (bit, (kept, *_), (removed, *lost)) in enumerate(path, 1):
            overlaps = total_fails[bit] - removed, unique_fails[bit]
            yield order, step_number, kept, removed, *overlaps, *lost, shapley[
                bit
            ], letters[bit]
