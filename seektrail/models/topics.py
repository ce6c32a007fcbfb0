"""Query topic modelling with latent Dirichlet allocation (LDA)."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import MINUTE_MS, floor_to
from seektrail.functions.text import terms
from seektrail.operators.combine import spread, union_by_name
from seektrail.sources.archive import read_activity
from seektrail.sources.files import create_empty_df
from seektrail.vocabulary import QUERIES
from seektrail.workspace import materialize, scratch_dir

_SCHEMA = "seq bigint, user_id string, topic int, weight double, topic_terms string"
_SESSION_MS = 10 * MINUTE_MS
# With weaker priors, most queries collapse into a few topics early and training never recovers.
_DOCUMENT_PRIOR = 0.35
_TOPIC_PRIOR = 0.2
_TERMS_PER_LABEL = 5


def query_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: int = 20,
    width: int = 2**14,
    iterations: int = 30,
) -> DataFrame:
    """Return each query's dominant topic, with that topic's weight and top terms.

    All three are null only for a query without terms. No terms are dropped: they are hashed into
    `width` buckets to bound the model size, and a topic label lists the most frequent term in each
    top bucket. The fitted pipeline, which expects a ``terms`` column, is saved as ``model``.
    """
    output_dir = output_dir or scratch_dir(spark, "topics")
    queries = (
        read_activity(spark, data_dir, QUERIES)
        .filter("query_text IS NOT NULL")
        .select("seq", "user_id", "ts_ms", terms(F.col("query_text")).alias("terms"))
    )
    bucket_expr = f"string(pmod(xxhash64(term), {width}))"
    tokens = queries.selectExpr("user_id", "ts_ms", "explode(terms) AS term")
    tokens = tokens.withColumn("slot", F.expr(bucket_expr))
    buckets = sorted(row.slot for row in tokens.select("slot").distinct().collect())
    if not buckets:
        return union_by_name(
            create_empty_df(spark, _SCHEMA), queries.select("seq", "user_id")
        )

    hashing_sql = f"SELECT *, array_distinct(transform(terms, term -> {bucket_expr})) AS slots FROM __THIS__"
    vectorizer = CountVectorizerModel.from_vocabulary(buckets, "slots", "features")
    lda = _fit(tokens, vectorizer, topics, iterations)
    model = PipelineModel([SQLTransformer(statement=hashing_sql), vectorizer, lda])
    model.save(f"{output_dir}/model")

    weight = F.nullif(F.array_max("weights"), F.lit(0.0))
    topic = (F.array_position("weights", weight) - 1).cast("int")
    return (
        model.transform(spread(queries, "seq"))
        .withColumn("weights", vector_to_array(F.col("topicDistribution")))
        .select("seq", "user_id", topic.alias("topic"), weight.alias("weight"))
        .join(materialize(_build_topic_labels(tokens, buckets, lda)), "topic", "left")
        .select("seq", "user_id", "topic", "weight", "topic_terms")
    )


def _fit(
    tokens: DataFrame, vectorizer: CountVectorizerModel, topics: int, iterations: int
) -> LDAModel:
    """Fit LDA on one document per user session, since a single query is too short to train on.

    Hash buckets are deduplicated within each document, which bounds its size.
    """
    session_start = floor_to(F.col("ts_ms"), _SESSION_MS).alias("sitting_ms")
    sessions = tokens.groupBy("user_id", session_start).agg(
        F.collect_set("slot").alias("slots")
    )
    documents = materialize(
        vectorizer.transform(spread(sessions, "user_id", "sitting_ms"))
    )
    lda = LDA(
        k=topics,
        maxIter=iterations,
        seed=1,
        docConcentration=[_DOCUMENT_PRIOR],
        topicConcentration=_TOPIC_PRIOR,
        optimizeDocConcentration=False,
        subsamplingRate=0.2,
        learningOffset=1.0,
    )
    return lda.fit(documents)


def _build_topic_labels(
    tokens: DataFrame, buckets: list[str], lda: LDAModel
) -> DataFrame:
    """Return each ``topic`` with its ``topic_terms`` label."""
    top_buckets = (
        lda.describeTopics(_TERMS_PER_LABEL)
        .select("topic", F.posexplode("termIndices").alias("place", "index"))
        .withColumn("slot", F.get(F.split(F.lit(" ".join(buckets)), " "), "index"))
    )
    top_term = F.max_by("term", F.struct("count", "term")).alias("term")
    bucket_terms = tokens.groupBy("slot", "term").count().groupBy("slot").agg(top_term)
    sorted_terms = F.array_sort(F.collect_list(F.struct("place", "term")))["term"]
    terms_by_topic = top_buckets.join(bucket_terms, "slot").groupBy("topic")
    return terms_by_topic.agg(F.array_join(sorted_terms, " ").alias("topic_terms"))
