"""Sequential pattern mining over a small alphabet, for sequences of any length.

MLlib's PrefixSpan requires each sequence to fit in one row, and a shared login's can be too long.
Only short subsequences matter, so each time slice is compressed to a *digest*, a sequence with
exactly the same subsequences up to the maximum length. The digests are then concatenated and
compressed again. With four letters and a maximum length of five, a digest has at most 125 letters,
regardless of the input length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, SLICE_COLUMN, with_slice
from seektrail.workspace import materialize, release_materialized


def digest(letters: Column, alphabet_size: int, max_length: int) -> Column:
    """Compress an array by dropping letters that end no new subsequence of up to `max_length`.

    Letters are integers from 0 to `alphabet_size` - 1. For each letter, the accumulator tracks the
    length of the shortest new subsequence that it would end
    (Fleischer and Kufleitner, "Testing Simon's congruence", 2018).
    """

    def step(acc: Column, letter: Column) -> Column:
        shortest = acc["shortest"][letter]

        def update_length(length: Column, index: Column) -> Column:
            return F.when(index == letter, shortest + 1).otherwise(
                F.least(length, shortest + 1)
            )

        updated_acc = F.struct(
            F.transform(acc["shortest"], update_length).alias("shortest"),
            F.array_append(acc["kept"], letter).alias("kept"),
        )
        return F.when(shortest <= max_length, updated_acc).otherwise(acc)

    initial_acc = F.struct(
        F.array_repeat(F.lit(1), alphabet_size).alias("shortest"),
        F.array().cast("array<int>").alias("kept"),
    )
    return F.aggregate(letters, initial_acc, step)["kept"]


def compute_digests(
    df: DataFrame, keys: Sequence[str], alphabet_size: int, max_length: int
) -> DataFrame:
    """Return the `digest` of each key's ordered ``letter`` values as the column ``letters``."""

    def merge_digests(
        parts: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        letters = F.flatten(
            F.sort_array(F.collect_list(F.struct(*order_by, "letters")))["letters"]
        )
        return parts.groupBy(*group_by).agg(
            digest(letters, alphabet_size, max_length).alias("letters")
        )

    row_digests = with_slice(df, keys).withColumn("letters", F.array("letter"))
    return merge_digests(
        merge_digests(row_digests, [SLICE_COLUMN, *keys], ORDER_COLUMNS),
        keys,
        [SLICE_COLUMN],
    )


def mine_frequent_patterns(
    sequences: DataFrame, max_length: int, min_count: int, *sum_columns: str
) -> DataFrame:
    """Find patterns that occur, with or without gaps, in at least `min_count` rows' ``letters``.

    Each ``pattern`` has the ``count`` of matching rows and the sums of their `sum_columns`.
    Each pass extends only the frequent patterns by one letter and projects each sequence to the
    suffix after the pattern's earliest match. Identical suffixes are aggregated into one row.
    """
    aggregates = [F.sum(name).alias(name) for name in ("count", *sum_columns)]
    suffix_expr = (
        "slice(letters, int(array_position(letters, letter)) + 1, size(letters))"
    )
    matches = sequences.selectExpr(
        "CAST(array() AS array<int>) AS pattern", "letters", "1L AS count", *sum_columns
    )
    frequent, projections = [], []
    for _ in range(max_length):
        extended = matches.withColumn(
            "letter", F.explode(F.array_distinct("letters"))
        ).selectExpr(
            "array_append(pattern, letter) AS pattern",
            f"{suffix_expr} AS letters",
            "count",
            *sum_columns,
        )
        projections.append(
            materialize(extended.groupBy("pattern", "letters").agg(*aggregates))
        )
        pattern_counts = projections[-1].groupBy("pattern").agg(*aggregates)
        frequent.append(pattern_counts.filter(F.col("count") >= min_count))
        matches = lookup(
            projections[-1], frequent[-1].select("pattern"), ["pattern"], "left_semi"
        )
    patterns = materialize(union_by_name(*frequent))
    release_materialized(*projections)
    return patterns
