"""Metric messages: ``{"userId", "value", "type", "metadata": {"studyId"}}``, keyed by user."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions import strict_json
from seektrail.sources.activity_messages import decode_key
from seektrail.sources.log import POSITION, accepted, deduplicate_messages, read_log

MESSAGE_SCHEMA = (
    "userId string, value double, type string, metadata struct<studyId: string>"
)
METRIC_COLUMNS = ("user_id", "metric_type", "metric_value", "study_id")


def encode(
    metrics: DataFrame, topics: Mapping[str, str], *extra_cols: str | Column
) -> DataFrame:
    """Encode labelled metrics as ``topic``, ``msg_key`` and ``msg_value``, plus `extra_cols`.

    `topics` renames metric types. A message's ``type`` always equals its topic. Its ``metadata``
    is null for an unknown user, and has a null ``studyId`` if only the study is unknown.
    """
    renamed = metrics.replace(dict(topics), subset="metric_type") if topics else metrics
    body = F.struct(
        F.col("user_id").alias("userId"),
        F.col("metric_value").alias("value"),
        F.col("metric_type").alias("type"),
        F.when(F.col("user_known"), F.struct(F.col("study_id").alias("studyId"))).alias(
            "metadata"
        ),
    )
    return renamed.select(
        F.col("metric_type").alias("topic"),
        F.col("user_id").alias("msg_key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"),
        *extra_cols,
    )


def decode(log: DataFrame) -> DataFrame:
    """Parse messages into metric columns, with a validation ``status`` as for activity messages."""
    body_fields = "userId: string, value: variant, type: string, metadata: variant"
    parsed = strict_json.extract(
        strict_json.with_json_struct(log, "body", "msg_value", body_fields),
        log.columns,
        well_formed=F.isnotnull("body"),
        user_id=F.coalesce(decode_key(), "body.userId"),
        metric_type=F.col("body.type"),
        metric_value=strict_json.as_number(F.col("body.value"), "double"),
        study_id=F.try_variant_get("body.metadata", "$.studyId", "string"),
    )
    status = (
        F.when(F.isnull("msg_value"), "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.isnull("user_id"), "no_user")
        .when(F.isnull("metric_type") | F.isnull("metric_value"), "bad_field")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("well_formed")


def read_decoded(
    spark: SparkSession, location: str, topics: Collection[str] = ()
) -> DataFrame:
    """Read, deduplicate and decode the given metric topics, or all topics by default."""
    return decode(deduplicate_messages(read_log(spark, location, topics)))


def typed_rows(decoded: DataFrame) -> DataFrame:
    """Return valid metrics with their log position and arrival time, without the raw payload."""
    return accepted(decoded).selectExpr(
        *POSITION, *METRIC_COLUMNS, "unix_millis(msg_ts) AS arrival_ms"
    )
