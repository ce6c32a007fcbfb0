"""Page recommendations based on co-occurrence in users' browsing histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seektrail.models.report import report
from seektrail.operators import pages
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.ordered import RunningAggregate, with_rank, running
from seektrail.operators.pages import USER_PAGE_KEYS
from seektrail.sources.archive import read_activity
from seektrail.sources.files import write_table
from seektrail.vocabulary import VISITS
from seektrail.workspace import materialize, scratch_dir

# Minimum number of pages for a user to get recommendations and have one page held out.
_MIN_PAGES = 5
# Added to a page's neighbour count to lower the confidence of rules from rarely read pages.
_SHRINKAGE = 10
# Recency decay: the weight of each of a user's pages relative to the next more recent one.
_DECAY = 0.7


def page_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    places: int = 5,
    neighbourhood: int = 3,
) -> DataFrame:
    """Write the top `places` unseen pages for each user and report the hit rate.

    The model has an association rule "readers of A also read B" for each pair of pages at most
    `neighbourhood` steps apart in a user's sequence of first visits. A candidate is scored by the
    best rule from any page in the user's history. Each user's last new page is held out of
    training, and counts as a hit if it is recommended.
    """
    output_dir = output_dir or scratch_dir(spark, "recommendations")
    first_visits = pages.first_visits(
        pages.page_visits(read_activity(spark, data_dir, VISITS))
    )
    first_visits = materialize(first_visits)
    numbered = running(
        first_visits, ["user_id"], {"step": RunningAggregate(F.sum, F.lit(1))}
    )
    page_counts = first_visits.groupBy("user_id").agg(F.count("*").alias("pages"))
    histories = materialize(
        _shuffle_join(numbered, page_counts, ["user_id"]).select(
            *USER_PAGE_KEYS, "step", "pages"
        )
    )

    is_eligible = F.col("pages") >= _MIN_PAGES
    is_held_out = is_eligible & (F.col("step") == F.col("pages"))
    train_df = histories.filter(~is_held_out)
    rules = _rules(train_df, neighbourhood)
    recommendations = _rank_recommendations(
        train_df, train_df.filter(is_eligible), rules, places
    )
    recommendations = write_table(recommendations, f"{output_dir}/suggestions")

    outcomes = histories.filter(is_held_out).join(
        _prevent_broadcast(recommendations), list(USER_PAGE_KEYS), "left"
    )
    counts = outcomes.agg(F.count("*").alias("users"), F.count("place").alias("hits"))
    metrics = counts.withColumn("hit_share", F.try_divide("hits", "users"))
    report("page_recommendations", metrics, output_dir)
    return recommendations


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected to the driver for a broadcast.

    Spark estimates a table's size from its size on disk. Repeated URLs compress so well that
    millions of rules look small enough to broadcast.
    """
    return df.hint("merge")


def _shuffle_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    return lookup(rows, _prevent_broadcast(lookup_df), join_keys, how)


def _rank_recommendations(
    train_df: DataFrame, seen: DataFrame, rules: DataFrame, places: int
) -> DataFrame:
    """Rank unseen pages by their best matching rule, falling back to popularity."""
    # For a user who has seen n pages, only each page's top n + places rules can affect the result.
    source_pages = _shuffle_join(seen, rules.groupBy("url").count(), ["url"], "inner")
    rule_ranks = F.expr(f"explode(sequence(1, least(count, pages - 1 + {places})))")
    recency = F.pow(F.lit(_DECAY), F.col("pages") - 1 - F.col("step"))
    scored = materialize(
        _shuffle_join(
            source_pages.withColumn("rank", rule_ranks), rules, ["url", "rank"], "inner"
        )
        .groupBy("user_id", F.col("neighbour").alias("url"))
        .agg(F.max(recency * F.col("confidence")).alias("score"))
        .join(_prevent_broadcast(seen), list(USER_PAGE_KEYS), "left_anti")
    )
    # For a user who has seen n pages, the n + places most popular pages include enough unseen ones.
    covered_users = scored.groupBy("user_id").count().filter(F.col("count") >= places)
    ranks = F.expr(
        f"explode(sequence(IF(step = 1, 1, step + {places}), step + {places}))"
    )
    fallback_ranks = _shuffle_join(
        seen, covered_users, ["user_id"], "left_anti"
    ).select("user_id", ranks.alias("rank"))
    popular_pages = _shuffle_join(
        fallback_ranks, _rank_by_popularity(train_df), ["rank"], "inner"
    )
    excluded = union_by_name(seen, scored).select(*USER_PAGE_KEYS)
    fallbacks = popular_pages.join(
        _prevent_broadcast(excluded), list(USER_PAGE_KEYS), "left_anti"
    )

    sort_keys = F.desc("score"), "rank", F.xxhash64("url"), "url"
    rank_window = Window.partitionBy("user_id").orderBy(*sort_keys)
    return (
        union_by_name(scored, fallbacks.withColumn("score", F.lit(0.0)))
        .select(
            "user_id", F.row_number().over(rank_window).alias("place"), "url", "score"
        )
        .filter(F.col("place") <= places)
    )


def _rules(train_df: DataFrame, neighbourhood: int) -> DataFrame:
    """Build association rules from ``url`` to ``neighbour``, ranked per URL by ``confidence``."""
    offsets = [offset for offset in range(-neighbourhood, neighbourhood + 1) if offset]
    shifted = train_df.withColumn("offset", F.explode(F.lit(offsets))).selectExpr(
        "user_id", "step + offset AS step", "url AS neighbour"
    )
    cooccurrences = train_df.join(_prevent_broadcast(shifted), ["user_id", "step"])
    pair_counts = materialize(cooccurrences.groupBy("url", "neighbour").count())
    url_totals = pair_counts.groupBy("url").agg(F.sum("count").alias("neighbours"))
    ranked = with_rank(
        pair_counts.withColumn("rarity", -F.col("count")),
        ["url"],
        "rarity",
        "neighbour",
    )
    confidence = f"count / (neighbours + {_SHRINKAGE}) AS confidence"
    rules = _shuffle_join(ranked, url_totals, ["url"]).selectExpr(
        "url", "rank", "neighbour", confidence
    )
    return materialize(rules)


def _rank_by_popularity(train_df: DataFrame) -> DataFrame:
    """Rank all URLs by descending reader count, starting at 1."""
    negated_counts = train_df.groupBy("url").agg((-F.count("*")).alias("rarity"))
    return with_rank(negated_counts, [], "rarity", "url").select("url", "rank")
