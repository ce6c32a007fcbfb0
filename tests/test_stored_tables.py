"""Tests for keyed tables and the incremental metrics stored in them."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seektrail.definitions import load_definition
from seektrail.functions.clock import DAY_MS
from seektrail.operators import daily, totals
from seektrail.plans import incremental
from seektrail.session import session_settings
from seektrail.sources import files
from seektrail.sources.archive import read_activity
from seektrail.sources.keyed_table import PARTS_SETTING, KeyedTable
from seektrail.workspace import materialize
from tests.builders import enter, leave, mark, keystroke, query, write_archive
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples


def create_keyed_table(spark, table_dir: Path) -> KeyedTable:
    return KeyedTable(
        spark, str(table_dir), ["key"], "key string, value int", merge_after=2
    )


def upsert(table: KeyedTable, batch_id: int, values_sql: str, **options) -> None:
    updates_df = table.spark.sql(
        f"SELECT col1 AS key, int(col2) AS value FROM VALUES {values_sql}"
    )
    table.upsert(updates_df, batch_id, keep=F.isnotnull("value"), **options)


def test_batches_support_upsert_delete_compaction_and_retry(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    assert table.read().isEmpty()
    with session_settings(spark, {PARTS_SETTING: "1"}):
        upsert(table, 0, "('a', 1), ('b', 2)")
    upsert(table, 1, "('a', NULL), ('c', 3)")
    upsert(table, 2, "('b', 99), ('lost', 99)")
    upsert(table, 2, "('b', 4)")
    assert_same_rows(table.read(before=2), [("a", None), ("b", 2), ("c", 3)])
    upsert(table, 3, "('c', 5)")
    assert {batch_dir.name for batch_dir in tmp_path.iterdir()} == {
        "batch_id=2",
        "batch_id=3",
    }

    (tmp_path / "batch_id=4" / "_merged-0").mkdir(parents=True)
    assert_same_rows(table.read(), [("b", 4), ("c", 5)])
    assert_same_rows(table.read(matching=spark.sql("SELECT 'c' AS key")), [("c", 5)])


def test_single_key_reads_and_rewrites_only_its_partition(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    table.upsert(spark.range(8000).selectExpr("string(id) AS key", "0 AS value"), 0)
    upsert(table, 1, "('7', 1)")
    upsert(table, 2, "('7', 2)")
    matched_df = table.read(matching=spark.sql("SELECT '7' AS key"))
    assert collect_tuples(matched_df) == [("7", 2)]
    assert spark.read.parquet(*matched_df.inputFiles()).count() < 1200
    assert 800 < spark.read.parquet(f"{tmp_path}/batch_id=2").count() < 1200
    assert table.read().count() == 8000


def test_compaction_after_restart_preserves_files_from_previous_run(
    spark, tmp_path, monkeypatch
):
    table = create_keyed_table(spark, tmp_path)
    upsert(table, 0, "('a', 1), ('b', 2)")
    upsert(table, 1, "('a', NULL)", purge=True)
    monkeypatch.setattr(files, "_claimed", set())
    upsert(table, 1, "('a', NULL)", purge=True)
    upsert(table, 2, "('b', 3)", purge=True)
    upsert(table, 3, "('c', 4)")
    assert_same_rows(table.read(), [("b", 3), ("c", 4)])
    assert spark.read.parquet(f"{tmp_path}/batch_id=0").count() == 2


def test_incremental_load_does_not_read_records_from_other_days(spark, tmp_path):
    initial_records = [
        enter("u", 0, "/page/a"),
        mark("u", 1, "/page/a"),
        keystroke("u", 5),
    ]
    initial_records += [
        enter("u", 2 * DAY_MS, "/page/a"),
        leave("u", 2 * DAY_MS + 1000, "/page/a"),
    ]
    middle_day_records = [
        keystroke("u", DAY_MS + 5),
        mark("u", DAY_MS, "/page/a", "Unbookmark"),
    ]
    store_dir = tmp_path / "store"
    incremental.apply_load(
        spark, write_archive(tmp_path / "1", initial_records), str(store_dir)
    )
    for file in (store_dir / "records").rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    metrics_df = incremental.apply_load(
        spark, write_archive(tmp_path / "2", middle_day_records), str(store_dir)
    )
    assert dict(collect_tuples(metrics_df.drop("user_id"))) == {
        "totalcover": 1,
        "bmrelevant": 0,
        "precision": 0,
        "writingtime": 86_400,
        "totalpagestay": 172_801,
    }


def test_daily_summaries_produce_same_metrics_as_raw_records(
    spark, tmp_path, messy_records
):
    rng = random.Random(0)
    multi_day_records = [
        row | {"ts_ms": rng.randrange(400) * DAY_MS // 4} for row in messy_records
    ]
    data_dir = write_archive(tmp_path, multi_day_records)
    values_df = daily.compute_final_values(
        materialize(daily.summarise(read_activity(spark, data_dir)))
    )
    assert_matches_sql(
        totals.final_metrics(values_df), data_dir, load_definition("final_metrics")
    )


def test_loads_split_by_arrival_time_match_full_recompute(spark, messy_dir):
    merged_df = incremental.incremental_metrics_merge(spark, messy_dir)
    assert_matches_sql(merged_df, messy_dir, load_definition("final_metrics"))


def test_late_record_deletes_metric_when_failed_load_is_retried(
    spark, tmp_path, monkeypatch
):
    store_dir = str(tmp_path / "store")
    on_time_records = [keystroke("u", 0), keystroke("u", 900), enter("v", 0, "/page/a")]
    first_load_dir = write_archive(tmp_path / "1", on_time_records)
    second_load_dir = write_archive(tmp_path / "2", [query("u", 400, "late")])
    incremental.apply_load(spark, first_load_dir, store_dir)
    initial_metrics = [("u", "writingtime", 0.9), ("v", "totalcover", 1.0)]
    store = incremental.IncrementalMetrics(spark, store_dir)

    original_upsert = KeyedTable.upsert

    def upsert_and_fail(*args, **options):
        original_upsert(*args, **options)
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        incremental.apply_load(spark, second_load_dir, store_dir)
    assert_same_rows(store.current(), initial_metrics)

    for load_dir in (second_load_dir, first_load_dir, second_load_dir):
        assert_same_rows(
            incremental.apply_load(spark, load_dir, store_dir), initial_metrics[1:]
        )
    assert_same_rows(store.applied_loads(), [(first_load_dir, 0), (second_load_dir, 1)])
    changed_users_df = spark.read.parquet(f"{store_dir}/metrics/batch_id=1").select(
        "user_id"
    )
    assert collect_tuples(changed_users_df) == [("u",)]
