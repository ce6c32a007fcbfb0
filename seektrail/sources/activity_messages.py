"""Decoding and validation of raw activity messages.

A message is either wrapped, ``{"payload": {fields}}``, or flat, ``{fields}``. Its ``status`` is the
first of the following that applies:

``empty``
    The message value is null.
``malformed``
    The value is not a UTF-8 encoded JSON object, or its payload is not an object.
``no_user``
    The message has neither a key nor a ``userId``.
``bad_field``
    A field required for the topic is missing, null or of the wrong type.
``ok``
    The message is valid.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions import strict_json
from seektrail.sources.archive import SOURCE_SPECIFIC_COLUMNS
from seektrail.sources.log import (
    accepted,
    deduplicate_messages,
    read_log,
    require_valid,
)
from seektrail.vocabulary import (
    APP_EVENTS,
    BOOKMARKS,
    KEYSTROKES,
    QUERIES,
    SOURCES,
    VISITS,
)

# Default topic name for each activity source.
DEFAULT_TOPICS = MappingProxyType({source: source for source in SOURCES})

# Message schemas. The client timestamp is `localTimeStamp` in wrapped messages and
# `localTimestamp` in flat ones.
_COMMON_FIELDS = (
    "userId: string, studyId: string, url: string, state: string, action: string, query: string,"
    " type: string, source: string, relevant: {flag}, userMade: {flag}, keyCode: {code}"
)
_PAYLOAD_SCHEMA_TEMPLATE = f"{_COMMON_FIELDS}, localTimeStamp: {{time}}"
_MESSAGE_SCHEMA_TEMPLATE = f"{_COMMON_FIELDS}, localTimestamp: variant, payload: struct<{_PAYLOAD_SCHEMA_TEMPLATE}>"
_TYPED_MESSAGE_SCHEMA = _MESSAGE_SCHEMA_TEMPLATE.format(
    flag="boolean", code="int", time="bigint"
)
_VARIANT_MESSAGE_SCHEMA = _MESSAGE_SCHEMA_TEMPLATE.format(
    flag="variant", code="variant", time="variant"
)
_CHANGE_EVENT_SCHEMA = (
    "operationType: string,"
    " fullDocument: struct<username: string, url: string, state: string, localTimestamp: variant>"
)

_REQUIRED_COLUMNS = {
    VISITS: ("url", "visit_state", "ts_ms"),
    BOOKMARKS: ("url", "relevant", "user_made"),
    KEYSTROKES: ("url", "key_code", "ts_ms"),
    QUERIES: ("query_text", "ts_ms"),
    APP_EVENTS: ("event_type", "ts_ms"),
}

_TYPED_COLUMNS = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "user_id": "string",
    "study_id": "string",
    "url": "string",
    "ts_ms": "bigint",
    "arrival_ms": "bigint",
}


def decode_key() -> Column:
    """Decode the message key as a string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col("msg_key").cast("string"))


def decode(
    messages: DataFrame, topics: Mapping[str, str] = DEFAULT_TOPICS
) -> DataFrame:
    """Add typed columns and a validation ``status`` to each message in the activity topics.

    ``user_id`` comes from the message key. The ``userId`` field is kept as ``claimed_user_id`` and
    is only a fallback for null keys. Bookmarks have no client timestamp, so their ``ts_ms`` is the
    arrival time. Supports both batch and streaming DataFrames.
    """
    source_by_topic = F.create_map(
        *(F.lit(x) for source, topic in topics.items() for x in (topic, source))
    )
    subscribed = messages.filter(F.col("topic").isin(*topics.values()))
    parsed = strict_json.with_typed_json_struct(
        subscribed,
        "body",
        "msg_value",
        _VARIANT_MESSAGE_SCHEMA,
        _TYPED_MESSAGE_SCHEMA,
        _cast_variant_message,
    ).withColumns(
        {
            "source": source_by_topic[F.col("topic")],
            "arrival_ms": F.unix_millis("msg_ts"),
        }
    )
    is_wrapped = F.isnotnull("body.payload")
    is_flat = F.isnotnull("body") & ~strict_json.has_member("msg_value", "payload")
    event_time = (
        F.when(F.col("source") == BOOKMARKS, F.col("arrival_ms"))
        .when(is_wrapped, F.col("body.payload.localTimeStamp"))
        .otherwise(strict_json.as_number(F.col("body.localTimestamp"), "bigint"))
    )

    def get_field(name: str) -> Column:
        return F.expr(f"IF(body.payload IS NULL, body.{name}, body.payload.{name})")

    typed = strict_json.extract(
        parsed,
        [*messages.columns, "source", "arrival_ms"],
        well_formed=is_wrapped | is_flat,
        claimed_user_id=get_field("userId"),
        study_id=get_field("studyId"),
        url=get_field("url"),
        ts_ms=event_time,
        visit_state=get_field("state"),
        bookmark_action=get_field("action"),
        relevant=get_field("relevant"),
        user_made=get_field("userMade"),
        key_code=get_field("keyCode"),
        query_text=get_field("query"),
        event_type=get_field("type"),
        event_source=get_field("source"),
    )
    return (
        typed.withColumn("user_id", F.coalesce(decode_key(), "claimed_user_id"))
        .withColumn("status", _validation_status())
        .drop("well_formed")
    )


def read_decoded(
    spark: SparkSession,
    location: str,
    topics: Mapping[str, str] = DEFAULT_TOPICS,
    strict: bool = False,
) -> DataFrame:
    """Read, deduplicate and decode activity messages. If `strict`, fail on any invalid message."""
    decoded = decode(
        deduplicate_messages(read_log(spark, location, topics.values())), topics
    )
    return require_valid(decoded) if strict else decoded


def _cast_variant_message(message: Column) -> Column:
    """Cast a variant-parsed message to the typed schema, nulling fields of the wrong type."""

    def cast_fields(struct: Column) -> Column:
        return (
            struct.withField("relevant", strict_json.as_boolean(struct["relevant"]))
            .withField("userMade", strict_json.as_boolean(struct["userMade"]))
            .withField("keyCode", strict_json.as_integer(struct["keyCode"], "int"))
        )

    payload = message["payload"]
    ts_ms = strict_json.as_integer(payload["localTimeStamp"], "bigint")
    return cast_fields(message).withField(
        "payload", cast_fields(payload).withField("localTimeStamp", ts_ms)
    )


def _validation_status() -> Column:
    required_field_checks = (
        reduce(and_, map(F.isnotnull, columns), F.col("source") == source)
        for source, columns in _REQUIRED_COLUMNS.items()
    )
    return (
        F.when(F.isnull("msg_value"), "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.isnull("user_id"), "no_user")
        .when(reduce(or_, required_field_checks), "ok")
        .otherwise("bad_field")
    )


def typed_schema(source: str) -> str:
    """Return the output schema of `select_typed_rows` as a DDL string."""
    columns = _TYPED_COLUMNS | SOURCE_SPECIFIC_COLUMNS[source]
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def select_typed_rows(decoded: DataFrame, source: str) -> DataFrame:
    """Return the valid messages for `source`, projected to that source's columns."""
    valid_messages = accepted(decoded).filter(F.col("source") == source)
    return valid_messages.selectExpr(*_TYPED_COLUMNS, *SOURCE_SPECIFIC_COLUMNS[source])


def decode_change_events(messages: DataFrame) -> DataFrame:
    """Extract visits from messages whose payload is a CDC insert event encoded as a JSON string."""
    payloads = strict_json.extract(
        strict_json.with_json_struct(messages, "body", "msg_value", "payload: variant"),
        messages.columns,
        payload=strict_json.as_string(F.col("body.payload")),
    ).filter("payload IS NOT NULL")
    document = F.col("event.fullDocument")
    visits = strict_json.extract(
        strict_json.with_json_struct(
            payloads, "event", "payload", _CHANGE_EVENT_SCHEMA
        ),
        ["msg_partition", "msg_offset"],
        operation=F.col("event.operationType"),
        user_id=F.coalesce(decode_key(), document["username"]),
        url=document["url"],
        visit_state=document["state"],
        ts_ms=strict_json.as_number(document["localTimestamp"], "bigint"),
    )
    return visits.filter("operation = 'insert'").drop("operation").dropna()
