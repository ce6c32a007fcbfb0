"""Find users who visited nearly the same pages, which may indicate copying or duplicate accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators import pages
from seektrail.operators.combine import lookup, join_many_to_many, union_by_name
from seektrail.operators.ordered import with_rank
from seektrail.operators.pages import USER_PAGE_KEYS
from seektrail.sources.archive import read_activity
from seektrail.vocabulary import VISITS
from seektrail.workspace import materialize


def similar_searchers(
    spark: SparkSession, data_dir: str, threshold: float = 0.7, min_pages: int = 5
) -> DataFrame:
    """Find pairs of users whose page sets have a Jaccard similarity of at least `threshold`.

    Candidates come from prefix filtering on the rarest pages and are then verified exactly, so
    there are no false negatives. Identical sets are compared once, using one representative user.
    """
    visits = pages.page_visits(read_activity(spark, data_dir, VISITS))
    user_pages = materialize(visits.select(*USER_PAGE_KEYS).distinct())
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "url")) for seed in range(2))
    )
    users = (
        user_pages.groupBy("user_id")
        .agg(F.count("*").alias("size"), fingerprint.alias("fingerprint"))
        .filter(F.col("size") >= min_pages)
    )
    set_ids = users.groupBy("size", "fingerprint").agg(F.min("user_id").alias("set_id"))
    user_sets = materialize(
        lookup(users, set_ids, ["size", "fingerprint"]).drop("fingerprint")
    )
    distinct_sets = user_sets.filter("user_id = set_id")
    set_pages = materialize(
        lookup(user_pages, distinct_sets, ["user_id"], "inner").drop("user_id")
    )

    matches = union_by_name(
        _count_shared_pages(
            _find_candidate_pairs(set_pages, threshold), set_pages
        ).filter(F.col("jaccard") >= threshold),
        distinct_sets.selectExpr(
            "set_id AS a", "set_id AS b", "size AS shared_pages", "1D AS jaccard"
        ),
    )
    for side in ("a", "b"):
        side_users = user_sets.selectExpr(
            f"set_id AS {side}", f"user_id AS owner_{side}"
        )
        matches = join_many_to_many(side_users, matches, [side])
    return matches.filter("a != b OR owner_a < owner_b").selectExpr(
        "least(owner_a, owner_b) AS user_a",
        "greatest(owner_a, owner_b) AS user_b",
        "shared_pages",
        "jaccard",
    )


def _find_candidate_pairs(set_pages: DataFrame, threshold: float) -> DataFrame:
    """Find candidate set pairs by prefix and positional filtering, with pages ordered rarest first.

    Starting at their first shared page, both sets must have enough pages left to reach `threshold`
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). As a result,
    very popular pages only generate candidates among users who visited few other pages.
    """
    page_frequencies = set_pages.groupBy("url").agg(F.count("*").alias("readers"))
    shared_pages = materialize(
        lookup(set_pages, page_frequencies.filter("readers > 1"), ["url"], "inner")
    )
    with_sort_key = shared_pages.withColumn("commonness", -F.col("readers"))
    prefixes = materialize(
        with_rank(with_sort_key, ["set_id"], "commonness", "url")
        .filter(F.col("rank") / F.col("size") >= threshold)
        .select("set_id", "size", "rank", "url")
    )
    left, right = (
        prefixes.toDF(side, f"size_{side}", f"left_{side}", "url") for side in "ab"
    )
    max_overlap = F.least("left_a", "left_b")
    return (
        join_many_to_many(left, right, ["url"])
        .filter("a < b")
        .filter(
            max_overlap / (F.col("size_a") + F.col("size_b") - max_overlap) >= threshold
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _count_shared_pages(candidates: DataFrame, set_pages: DataFrame) -> DataFrame:
    """Count each pair's shared pages using joins, to avoid collecting a whole set into one row."""
    left_pages = lookup(
        candidates, set_pages.selectExpr("set_id AS a", "url"), ["a"], "inner"
    )
    shared_count = F.count("*")
    return (
        lookup(
            left_pages,
            set_pages.selectExpr("set_id AS b", "url"),
            ["b", "url"],
            "left_semi",
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(
            shared_count.alias("shared_pages"),
            (shared_count / (F.col("size_a") + F.col("size_b") - shared_count)).alias(
                "jaccard"
            ),
        )
    )
