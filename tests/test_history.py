"""Tests for the metric backfill and export, using a session with hand-computed results."""

import json
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from seektrail.operators.quirks import ALL_QUIRKS
from seektrail.plans import history, stores
from seektrail.sources.archive import SchemaMismatch
from tests.builders import enter, event, leave, mark, keystroke, query, write_archive
from tests.compare import assert_same_rows, run_sql_definition

SESSION_EVENTS = [
    event("ana", 0),
    enter("ana", 500, "/session/search"),
    keystroke("ana", 1000),
    keystroke("ana", 1200),
    keystroke("ana", 1500),
    query("ana", 2000, '"solar" power'),
    enter("ana", 3200, "/session/search-result?q=1"),
    enter("ana", 4000, "/page/a"),
    enter("ana", 5000, "/page/a"),
    mark("ana", 6000, "/page/a"),
    mark("ana", 6500, "/page/a"),
    leave("ana", 9000, "/page/a"),
    leave("ana", 9500, "/page/a"),
    leave("ana", 10_000, "/page/b"),
    mark("ana", 11_000, "/page/b", "Unbookmark"),
    keystroke("ana", 12_000),
    keystroke("ana", 12_400),
    query("ana", 12_400, "wind"),
    keystroke("ana", 13_000),
    keystroke("ana", 13_500, "/session/notes"),
    enter("ana", 14_000, "/page/b"),
    leave("ana", 16_500, "/page/b"),
    query("bo", 0, "l'eau"),
    mark("bo", 1000, "/page/a"),
    mark("bo", 2000, "/page/b"),
    mark("bo", 2500, "/page/c", relevant=False),
    enter("bo", 3000, "/page/a"),
    mark("bo", 4000, "/page/a", "Unbookmark"),
    mark("bo", 5000, "/page/b", "Unbookmark"),
    enter("cy", 0, "/session/search"),
    enter("di", 0, "/search?page=2"),
    enter(None, 0, "/page/a"),
    keystroke("ana", 0, ts_ms=None),
]


def test_backfill_produces_expected_metric_history(spark, tmp_path):
    data_dir = write_archive(tmp_path / "archive", SESSION_EVENTS)
    output_dir = str(tmp_path / "out")
    history.all_metrics(spark, data_dir, output_dir)
    rerun_df = history.all_metrics(spark, data_dir, output_dir)

    series = defaultdict(list)
    for row in rerun_df.orderBy("ts_ms").collect():
        series[row.user_id, row.study_id, row.metric_type].append(row.metric_value)
    assert series == {
        ("ana", "study-ana", "totalcover"): [1, 2],
        ("ana", "study-ana", "bmrelevant"): [1],
        ("ana", "study-ana", "precision"): [1, 0.5],
        ("ana", "study-ana", "writingtime"): [0.2, 0.5, 0.9],
        ("ana", "study-ana", "pagestay"): [5, 2.5],
        ("ana", "study-ana", "totalpagestay"): [5, 7.5],
        ("ana", "study-ana", "ifquotes"): [1, 0],
        ("ana", "study-ana", "challengestarted"): [1],
        ("ana", "study-ana", "firstquerytime"): [0.5, 1.5, 2.5],
        ("bo", "study-bo", "totalcover"): [1],
        ("bo", "study-bo", "bmrelevant"): [1, 2, 1, 0],
        ("bo", "study-bo", "precision"): [2, 1, 0],
        ("bo", "study-bo", "ifquotes"): [1],
        ("cy", None, "firstquerytime"): list(range(301)),
        ("di", "study-di", "totalcover"): [1],
    }
    rejects = spark.read.parquet(f"{output_dir}/rejects").select("source", "seq")
    assert_same_rows(rejects, [("visits", 32), ("keystrokes", 33)])
    assert (tmp_path / "out" / "history" / "metric_type=precision").is_dir()


def test_backfill_raises_on_schema_mismatch(spark, tmp_path):
    data_dir = write_archive(tmp_path, SESSION_EVENTS)
    pq.write_table(
        pa.table({"seq": ["1"]}), tmp_path / "bookmarks.parquet" / "part-0.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="bookmarks.seq should be bigint but is string"
    ):
        history.all_metrics(spark, data_dir)


def test_exported_messages_round_trip_to_metric_history(spark, messy_dir):
    first_ms_by_user = {
        row["user_id"]: row["first_ms"]
        for row in run_sql_definition(messy_dir, "first_seen_study")
    }
    parsed = []
    for topic, key, value, ts_ms, table, seq in history.write_metrics(
        spark, messy_dir
    ).collect():
        body = json.loads(value)
        assert body.keys() == {"userId", "value", "type", "metadata"}
        assert (body["userId"], body["type"]) == (key, topic)
        assert (body["metadata"] is not None) == (first_ms_by_user[key] <= ts_ms)
        study_id = body["metadata"] and body["metadata"]["studyId"]
        parsed.append((key, topic, body["value"], study_id, ts_ms, table, seq))
    assert_same_rows(
        parsed,
        [tuple(row.values()) for row in run_sql_definition(messy_dir, "all_metrics")],
    )


def test_export_applies_topic_overrides_and_quirks(spark, tmp_path):
    messages = history.write_metrics(
        spark,
        write_archive(tmp_path, SESSION_EVENTS),
        topics={"writingtime": "typed"},
        quirks=ALL_QUIRKS,
    )
    values, metadata = defaultdict(list), {}
    for message in messages.orderBy("ts_ms").collect():
        body = json.loads(message.msg_value)
        values[message.topic].append(body["value"])
        metadata[message.msg_key] = body["metadata"]
    assert values["typed"] == [200, 200.3, 200.7]
    assert (values["pagestay"], values["totalpagestay"]) == ([5, 7.5], [5, 2.5])
    assert metadata["ana"] == {"studyId": "study-ana"}
    assert metadata["bo"] == {"studyId": "bo"}
    assert metadata["cy"] is None


def test_snapshot_store_is_read_by_name_and_cannot_be_overwritten(spark, tmp_path):
    data_dir = write_archive(tmp_path / "archive", SESSION_EVENTS)
    snapshot_dir = str(tmp_path / "out")
    stores.metric_snapshot(spark, data_dir, snapshot_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        stores.metric_snapshot(spark, data_dir, snapshot_dir)
    entries = stores.read_store(spark, snapshot_dir, "precision_store")
    assert_same_rows(entries, [("ana", 0.5, None), ("bo", 0.0, None)])
    with pytest.raises(KeyError):
        stores.read_store(spark, snapshot_dir, "Precision_Store")
