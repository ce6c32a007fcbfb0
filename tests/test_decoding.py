"""Validation and decoding of raw messages. The damaged messages are made up for the tests."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seektrail.functions import strict_json
from seektrail.plans import ingestion
from seektrail.sources import activity_messages, log
from tests.builders import T0, message, write_log
from tests.compare import assert_same_rows, collect_tuples

VISIT = '"url": "/page/a", "state": "PageEnter"'
WRAPPED_VISIT = '{"payload": {%s, "localTimeStamp": 5}}' % VISIT

STATUS_CASES = [
    ("visits", WRAPPED_VISIT, "ok"),
    ("visits", f" \n{WRAPPED_VISIT}\r\n", "ok"),
    ("visits", '{%s, "localTimestamp": 1.7434E12, "extra": [{}]}' % VISIT, "ok"),
    ("visits", '{"payload": 1, "payload": {%s, "localTimeStamp": -5}}' % VISIT, "ok"),
    ("visits", '{%s, "localTimestamp": "x", "localTimestamp": 5}' % VISIT, "ok"),
    ("visits", None, "empty"),
    ("visits", "", "malformed"),
    ("visits", "null", "malformed"),
    ("visits", f"[{WRAPPED_VISIT}]", "malformed"),
    ("visits", WRAPPED_VISIT[:-1], "malformed"),
    ("visits", f"{WRAPPED_VISIT} x", "malformed"),
    ("visits", f"{WRAPPED_VISIT}]", "malformed"),
    ("visits", f"{WRAPPED_VISIT},{WRAPPED_VISIT}", "malformed"),
    ("visits", WRAPPED_VISIT.replace('"', "'"), "malformed"),
    ("visits", WRAPPED_VISIT.replace("5", "NaN"), "malformed"),
    ("visits", WRAPPED_VISIT.encode().replace(b"/a", b"/\xff"), "malformed"),
    ("visits", '{"payload": null, %s, "localTimestamp": 5}' % VISIT, "malformed"),
    ("visits", '{"payload": "{}"}', "malformed"),
    ("visits", '{"payload": {}, %s, "localTimestamp": 5}' % VISIT, "bad_field"),
    ("visits", WRAPPED_VISIT.replace("5", "5.0"), "bad_field"),
    ("visits", WRAPPED_VISIT.replace("5", "5e0"), "bad_field"),
    ("visits", WRAPPED_VISIT.replace("5", '"5"'), "bad_field"),
    ("visits", WRAPPED_VISIT.replace("5", str(2**63)), "bad_field"),
    ("visits", WRAPPED_VISIT.replace("Stamp", "stamp"), "bad_field"),
    ("visits", WRAPPED_VISIT.replace("url", "URL"), "bad_field"),
    ("visits", '{%s, "localTimeStamp": 5}' % VISIT, "bad_field"),
    ("visits", '{%s, "localTimestamp": 1e19}' % VISIT, "bad_field"),
    ("visits", '{%s, "localTimestamp": true}' % VISIT, "bad_field"),
    ("visits", '{%s, "localTimestamp": 5, "url": null}' % VISIT, "bad_field"),
    ("bookmarks", '{"url": "", "relevant": false, "userMade": true}', "ok"),
    ("bookmarks", '{"url": "", "relevant": "true", "userMade": true}', "bad_field"),
    ("bookmarks", '{"url": "", "relevant": true, "userMade": 1}', "bad_field"),
    ("keystrokes", '{"url": 7, "keyCode": -2147483648, "localTimestamp": 5}', "ok"),
    (
        "keystrokes",
        '{"url": 7, "keyCode": 2147483648, "localTimestamp": 5}',
        "bad_field",
    ),
    ("keystrokes", '{"url": 7, "keyCode": 8.0, "localTimestamp": 5}', "bad_field"),
    ("search_queries", '{"query": "", "localTimestamp": 5, "keyCode": "x"}', "ok"),
    ("app_events", '{"source": "web", "localTimestamp": 5}', "bad_field"),
]


def test_validation_assigns_first_matching_status(spark, tmp_path):
    messages = [
        message(topic, n, value) for n, (topic, value, _) in enumerate(STATUS_CASES)
    ]
    messages += [
        message("visits", 100, "{}", key=None),
        message("heartbeats", 101, "{"),
    ]
    data_dir = write_log(tmp_path / "input", messages * 2)
    validated_df = ingestion.validate_messages(spark, data_dir, str(tmp_path / "out"))

    expected = {n: status for n, (_, _, status) in enumerate(STATUS_CASES)} | {
        100: "no_user"
    }
    assert_same_rows(validated_df.select("msg_offset", "status"), expected.items())
    rejects = spark.read.parquet(
        str(tmp_path / "out" / "messages" / "verdict=rejected")
    )
    value_by_offset = {row["msg_offset"]: row["msg_value"] for row in messages}
    invalid = [
        (offset, value_by_offset[offset])
        for offset, status in expected.items()
        if status != "ok"
    ]
    assert_same_rows(rejects.select("msg_offset", "msg_value"), invalid)


def decode_keystroke(value: bytes) -> tuple:
    """Parse a keyed keystroke message into status, timestamp and key code using json.loads."""
    try:
        # int() rejects NaN and Infinity, which aren't valid JSON.
        body = json.loads(value.decode(), parse_constant=int)
    except ValueError:
        body = None
    fields = body.get("payload", body) if isinstance(body, dict) else None
    if not isinstance(fields, dict):
        return ("malformed",)
    is_flat = fields is body
    ts_ms = fields.get("localTimestamp" if is_flat else "localTimeStamp")
    key_code = fields.get("keyCode")
    has_valid_ts = (type(ts_ms) is int or is_flat and type(ts_ms) is float) and -(
        2**63
    ) <= ts_ms < 2**63
    if (
        has_valid_ts
        and type(key_code) is int
        and -(2**31) <= key_code < 2**31
        and fields.get("url") is not None
    ):
        return "ok", int(ts_ms), key_code
    return ("bad_field",)


def test_decoding_matches_python_parser_on_fuzzed_messages(spark, tmp_path):
    originals = [
        b'{"schema":[1,{"b":null}],"payload":{"url":"\\u00e9","keyCode":8,"localTimeStamp":17}}',
        b'{"url":"/session/search","keyCode":65,"x":[true],"localTimestamp":1.7434E12}',
    ]
    fragments = [bytes([byte]) for byte in b'{}[]",:\\ \n\x00\xff0-.e/']
    fragments += [
        b"",
        b"null",
        b"9" * 10,
        b'"payload":7,',
        b'"payload":null,',
        b'"keyCode":{},',
    ]
    rng, values = random.Random(0), []
    for _ in range(20_000):
        value = rng.choice(originals)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(value) + 1)
            value = (
                value[:pos]
                + rng.choice(fragments)
                + value[pos + rng.choice([0, 0, 1, 2]) :]
            )
        values.append(value)
    write_log(
        tmp_path, [message("keystrokes", n, value) for n, value in enumerate(values)]
    )

    decoded = activity_messages.read_decoded(
        spark, log.activity_log_path(str(tmp_path))
    )
    for value, *actual in collect_tuples(
        decoded.select("msg_value", "status", "ts_ms", "key_code")
    ):
        expected = decode_keystroke(value)
        assert tuple(actual[: len(expected)]) == expected, value


def test_strings_are_preserved_and_other_values_are_serialized_as_json(spark, tmp_path):
    long_text = " é́\t🔎\n" * 5000
    queries = [json.dumps(long_text), "12", "1.0", "true", '{"z":1,"a":[null]}']
    expected_texts = [long_text, *queries[1:]]
    templates = [
        '{"query": %s, "localTimestamp": -7.9}',
        '{"payload": {"query": %s, "localTimeStamp": -7}}',
    ]
    values = [template % text for template in templates for text in queries]
    write_log(
        tmp_path,
        [message("search_queries", n, value) for n, value in enumerate(values)],
    )
    queries_df = ingestion.ingest_queries(spark, str(tmp_path))
    assert_same_rows(
        queries_df.select("query_text", "ts_ms"),
        [(text, -7) for text in expected_texts * 2],
    )


def test_user_id_comes_from_message_key_unless_null(spark, tmp_path):
    value = {"userId": "inner", "url": "/page/a", "relevant": True, "userMade": True}
    keys = ["outer", "", b"a\xffb", None]
    arrival_us = T0 * 1000 + 999
    messages = [
        message("bookmarks", n, value, key, msg_ts=arrival_us)
        for n, key in enumerate(keys)
    ]
    bookmarks_df = ingestion.ingest_bookmarks(spark, write_log(tmp_path, messages))
    expected_users = ["outer", "", "a\ufffdb", "inner"]
    assert_same_rows(
        bookmarks_df.select("user_id", "ts_ms"), [(user, T0) for user in expected_users]
    )


def test_strict_read_error_identifies_invalid_message(spark, tmp_path):
    location = log.activity_log_path(
        write_log(tmp_path, [message("visits", 1, WRAPPED_VISIT)])
    )
    assert activity_messages.read_decoded(spark, location, strict=True).count() == 1
    write_log(tmp_path, [message("visits", 9, None, msg_partition=3)])
    with pytest.raises(
        PySparkException, match="topic visits, partition 3, offset 9: empty"
    ):
        activity_messages.read_decoded(spark, location, strict=True).count()


def test_only_complete_inserts_are_recovered(spark, tmp_path):
    def make_change_event(operation="insert", **overrides) -> dict:
        document = {
            "username": "inner",
            "url": "/page/é",
            "state": "x",
            "localTimestamp": 1.5e3,
        }
        event = {"operationType": operation, "fullDocument": document | overrides}
        return {"payload": json.dumps(event)}

    messages = [
        message("visits", 1, make_change_event()),
        message("visits", 2, make_change_event(), key=None),
        message("visits", 3, make_change_event(username=None), key=None),
        message("visits", 4, make_change_event("update")),
        message("visits", 5, make_change_event(localTimestamp="1500")),
        message("visits", 6, {"payload": json.loads(make_change_event()["payload"])}),
        message("visits", 7, {"payload": "{"}),
        message("bookmarks", 8, make_change_event()),
    ]
    recovered = ingestion.recover_change_events(
        spark, write_log(tmp_path, messages * 2)
    )
    visit = ("/page/é", "x", 1500)
    assert_same_rows(recovered, [(0, 1, "u", *visit), (0, 2, "inner", *visit)])


def test_kafka_records_are_mapped_to_log_schema(spark):
    records = spark.sql(
        "SELECT binary('k') AS key, binary('v') AS value, 't' AS topic, 1 AS partition,"
        " 2L AS offset, timestamp_millis(3) AS timestamp, 0 AS timestampType"
    )
    renamed = log.from_kafka(records)
    assert renamed.dtypes == spark.createDataFrame([], log.LOG_SCHEMA).dtypes
    assert collect_tuples(renamed.drop("msg_ts")) == [("t", 1, 2, b"k", b"v")]
    assert log.kafka_options("kafka://a:9092,b:9092", ["x", "y"]) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "x,y",
        "startingOffsets": "earliest",
    }


def test_variant_fallback_is_used_only_for_type_mismatches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        strict_json, "as_integer", lambda _, data_type: F.lit(-1).cast(data_type)
    )
    mistyped = WRAPPED_VISIT.replace('"url"', '"keyCode": "x", "url"')
    write_log(
        tmp_path, [message("visits", 1, WRAPPED_VISIT), message("visits", 2, mistyped)]
    )
    decoded = activity_messages.read_decoded(
        spark, log.activity_log_path(str(tmp_path))
    )
    assert_same_rows(decoded.select("msg_offset", "ts_ms"), [(1, 5), (2, -1)])


def test_removes_duplicates_within_offset_blocks(spark):
    offsets = [None, -(2**63), -1024, -1, 0, 1, 1023, 1024, 2**63 - 1]
    positions = [
        (topic, partition, n)
        for topic in "ab"
        for partition in (None, 0, 1)
        for n in offsets
    ]
    schema = "topic string, msg_partition int, msg_offset bigint"
    assert_same_rows(
        log.deduplicate_by_offset_block(spark.createDataFrame(positions * 3, schema)),
        positions,
    )
