"""Logistic regression models for page relevance and challenge success.

Both use a time-based train/test split. Each job writes two outputs to its output directory:
``report``, the log loss on the test set, and ``model``, a ``SQLTransformer`` that adds a ``score``
column with the probability that the label is true.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.analysis.challenges import key_by_attempt
from seektrail.functions.clock import MINUTE_MS, elapsed_ms
from seektrail.models.report import report
from seektrail.operators import bookmarks, pages
from seektrail.operators.combine import lookup, full_outer_join
from seektrail.operators.ordered import ORDER_COLUMNS
from seektrail.operators.pages import USER_PAGE_KEYS
from seektrail.session import run_concurrently
from seektrail.sources.archive import read_activity
from seektrail.vocabulary import APP_EVENTS, BOOKMARKS, QUERIES, VISITS
from seektrail.workspace import materialize, scratch_dir

# Midnight UTC on 24 March 2025.
DEFAULT_TEST_FROM_MS = 1_742_774_400_000

_REG_PARAM = 0.001
_LOSS_TOLERANCE = 0.005


def page_relevance_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from_ms: int = DEFAULT_TEST_FROM_MS,
) -> DataFrame:
    """Predict the relevance of each page a user read, using only reading behaviour.

    The label is the relevance flag of the latest user-initiated bookmark action for that user and
    page, if any.
    """
    activity = read_activity(spark, data_dir, VISITS, BOOKMARKS)
    dwell_stats = materialize(
        pages.compute_page_stays(activity)
        .groupBy(*USER_PAGE_KEYS)
        .agg(
            (F.sum("stay_ms") / 1000).alias("stay_s"),
            F.count("*").alias("stays"),
            F.min("enter_ms").alias("first_ms"),
        )
    )
    page_stats = dwell_stats.groupBy("url").agg(
        F.avg(F.log("stay_s")).alias("page_log_stay"), F.count("*").alias("readers")
    )
    labels = (
        activity.filter(F.col("source") == BOOKMARKS)
        .filter("user_made AND relevant IS NOT NULL")
        .groupBy(*USER_PAGE_KEYS)
        .agg(F.max_by("relevant", F.struct(*ORDER_COLUMNS)).alias("label"))
    )
    examples = (
        lookup(dwell_stats, page_stats, ["url"])
        .join(labels, list(USER_PAGE_KEYS), "left")
        .withColumn("fold", _assign_fold("first_ms", test_from_ms))
    )
    features = ["ln(stay_s)", "ln(stays)", "page_log_stay", "ln(readers)"]
    scored = _learn("page_relevance", examples, features, output_dir)
    return scored.select(*USER_PAGE_KEYS, "stay_s", "label", "fold", "score")


def challenge_success_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from_ms: int = DEFAULT_TEST_FROM_MS,
    early_ms: int = 2 * MINUTE_MS,
) -> DataFrame:
    """Predict from early activity whether each attempt will end with a relevant bookmark."""
    attempt_activity = key_by_attempt(
        read_activity(spark, data_dir, VISITS, BOOKMARKS, QUERIES, APP_EVENTS)
    )
    is_early = elapsed_ms("user_id.start_ms", "ts_ms") < early_ms
    early_activity = attempt_activity.filter(is_early)
    early_queries = F.count_if(is_early & (F.col("source") == QUERIES)).alias(
        "early_queries"
    )
    early_bookmarks = bookmarks.relevant_bookmarks(
        bookmarks.get_toggles(early_activity)
    )
    count_columns = ["early_queries", "early_cover", "early_bookmarks"]
    examples = (
        full_outer_join(
            ["user_id"],
            attempt_activity.groupBy("user_id").agg(early_queries),
            pages.total_cover(pages.page_visits(early_activity)).toDF(
                "user_id", "early_cover"
            ),
            early_bookmarks.toDF("user_id", "early_bookmarks"),
            bookmarks.relevant_bookmarks(bookmarks.get_toggles(attempt_activity)),
        )
        .fillna(0)
        .selectExpr("user_id.*", *count_columns, "relevant_bookmarks > 0 AS label")
        .withColumn("fold", _assign_fold("start_ms", test_from_ms))
    )
    features = [*count_columns, *(f"log1p({column})" for column in count_columns)]
    return _learn("challenge_success", examples, features, output_dir)


def _assign_fold(time_column: str, test_from_ms: int) -> Column:
    labelled_fold = F.when(F.col(time_column) < test_from_ms, "train").otherwise("test")
    return F.when(F.isnull("label"), "unlabelled").otherwise(labelled_fold)


def _learn(
    model_name: str, examples: DataFrame, features: list[str], output_dir: str | None
) -> DataFrame:
    """Train, save and evaluate a model, and score all examples. `features` are SQL expressions."""
    output_dir = output_dir or scratch_dir(examples.sparkSession, model_name)
    examples = materialize(examples)
    model = _fit(examples.filter("fold = 'train'"), features)
    model.save(f"{output_dir}/model")

    scored = model.transform(examples)
    metrics = (F.count("*").alias("test_rows"), _log_loss().alias("test_log_loss"))
    report(model_name, scored.filter("fold = 'test'").agg(*metrics), output_dir)
    return scored


def _fit(train_df: DataFrame, features: list[str]) -> SQLTransformer:
    """Fit logistic regression with and without light regularisation.

    To avoid overconfidence, prefer the regularised model if its training loss is comparable.
    """
    if train_df.select("label").distinct().count() < 2:
        return _build_scorer(0.0, {})
    vectors = train_df.select(
        array_to_vector(F.array(*(F.expr(f"double({sql})") for sql in features))).alias(
            "features"
        ),
        F.col("label").cast("double"),
    )

    def fit_candidate(reg_param: float) -> tuple[SQLTransformer, float]:
        fitted = LogisticRegression(regParam=reg_param).fit(vectors)
        model = _build_scorer(
            fitted.intercept, dict(zip(features, fitted.coefficients.toArray()))
        )
        return model, model.transform(train_df).agg(_log_loss()).first()[0]

    fit_tasks = (partial(fit_candidate, reg_param) for reg_param in (0.0, _REG_PARAM))
    (baseline, baseline_loss), (regularised, loss) = run_concurrently(
        train_df.sparkSession, fit_tasks
    )
    return regularised if loss <= baseline_loss + _LOSS_TOLERANCE else baseline


def _build_scorer(intercept: float, weights: dict[str, float]) -> SQLTransformer:
    """Express the fitted model as SQL, so it is readable and Spark compiles it with the query."""
    logit = f"{intercept}D" + "".join(
        f" + {weight}D * {sql}" for sql, weight in weights.items()
    )
    return SQLTransformer(
        statement=f"SELECT *, 1 / (1 + exp(-({logit}))) AS score FROM __THIS__"
    )


def _log_loss() -> Column:
    return F.expr("avg(-ln(greatest(IF(label, score, 1 - score), 1e-15)))")
