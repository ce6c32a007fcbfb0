"""Scalability tests: skew handling, scan pruning and shared scratch storage."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seektrail import workspace
from seektrail.analysis import similarity
from seektrail.operators import ordered, totals, writing
from seektrail.operators.combine import lookup, join_many_to_many
from seektrail.operators.medians import compute_exact_medians
from seektrail.operators.ordered import RunningAggregate
from seektrail.plans import metrics, stores
from seektrail.session import session_settings
from seektrail.sources import activity_messages, files, log
from seektrail.sources.archive import read_activity
from tests.compare import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return rows with timestamps around the Unix epoch, 90% of which belong to one user."""
    return spark.range(0, 20_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, string(id % 70), 'shared') AS user_id",
        "bigint(hash(id) % 5000) * 1000 AS at_ms",
        "struct(id) AS origin",
        "id AS ts_ms",
        "pmod(hash(id, 1), 100) AS amount",
    )


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("slice_ms", [1, 60_000, 2**62])
def test_sliced_operators_match_native_window_functions(spark, skewed, slice_ms):
    user_window = Window.partitionBy("user_id").orderBy(*ordered.ORDER_COLUMNS)
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "ts_ms",
        F.sum("amount").over(user_window),
        F.min("amount").over(preceding_window),
        F.lag("ts_ms").over(user_window),
        F.lead("ts_ms").over(user_window),
    )
    aggs = {
        "sum": RunningAggregate(F.sum, skewed.amount),
        "min": RunningAggregate(F.min, skewed.amount, inclusive=False),
    }
    with session_settings(spark, {ordered.SLICE_SETTING: str(slice_ms)}):
        sliced_df = ordered.running(skewed, ["user_id"], aggs)
        sliced_df = ordered.with_previous(sliced_df, ["user_id"], "ts_ms")
        sliced_df = ordered.with_next(sliced_df, ["user_id"], "ts_ms")
    assert_same_rows(
        sliced_df.select("ts_ms", *aggs, "previous.ts_ms", "next.ts_ms"),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ordered.running(
            df, ["user_id"], {"sum": RunningAggregate(F.sum, F.col("amount"))}
        ),
        lambda df: ordered.with_previous(df, ["user_id"], "amount"),
        lambda df: ordered.spans(df, ["user_id"], F.col("amount") < 50),
        lambda df: ordered.as_of(df, df.filter("amount < 5"), ["user_id"], "mark"),
    ],
    ids=["running", "with_previous", "spans", "as_of"],
)
def test_hot_key_is_distributed_across_tasks_even_with_identical_timestamps(
    spark, skewed, operator
):
    def run_operator(df: DataFrame, settings: dict[str, str]) -> tuple[Counter, float]:
        no_coalesce_settings = {
            "spark.sql.adaptive.coalescePartitions.enabled": "false"
        }
        with session_settings(spark, no_coalesce_settings | settings):
            rows = operator(df).withColumn("task", F.spark_partition_id()).collect()
        max_partition_rows = max(Counter(row.task for row in rows).values())
        return Counter(row[:-1] for row in rows), max_partition_rows / len(rows)

    assert run_operator(skewed, {})[1] < 0.3

    constant_time_df = skewed.withColumn("at_ms", F.col("at_ms") * 0)
    expected, time_sliced_max_share = run_operator(constant_time_df, {})
    result, row_sliced_max_share = run_operator(
        constant_time_df, {ordered.SLICE_ROWS_SETTING: "200"}
    )
    assert result == expected
    assert row_sliced_max_share < 0.3 < time_sliced_max_share


def test_oversized_slices_of_large_table_are_split_by_default(
    spark, skewed, monkeypatch
):
    constant_time_df = workspace.materialize(
        skewed.withColumn("at_ms", F.col("at_ms") * 0)
    )

    def get_max_slice_rows() -> int:
        counts_df = (
            ordered.with_slice(constant_time_df, ["user_id"])
            .groupBy("user_id", ordered.SLICE_COLUMN)
            .count()
        )
        return counts_df.agg(F.max("count")).first()[0]

    monkeypatch.setattr(ordered, "_DEFAULT_SLICE_ROWS", 200)
    assert get_max_slice_rows() == 18_000
    monkeypatch.setattr(ordered, "_ONE_TASK_BYTES", 10_000)
    assert get_max_slice_rows() < 2000
    with session_settings(spark, {ordered.SLICE_ROWS_SETTING: "0"}):
        assert get_max_slice_rows() == 18_000


def test_split_slice_ids_remain_time_ordered_bigints(spark, skewed):
    timestamp_expr = f"CASE ts_ms % 3 WHEN 0 THEN {2**63 - 1} - ts_ms WHEN 1 THEN ts_ms - {2**63 - 1} END"
    extreme_time_df = skewed.filter("user_id = 'shared'").withColumn(
        "at_ms", F.zeroifnull(F.expr(timestamp_expr))
    )
    with session_settings(
        spark, {ordered.SLICE_SETTING: "1", ordered.SLICE_ROWS_SETTING: "200"}
    ):
        sliced_df = ordered.with_slice(extreme_time_df, ["user_id"])
    assert dict(sliced_df.dtypes)[ordered.SLICE_COLUMN] == "bigint"
    slice_ids = collect_tuples(
        sliced_df.orderBy(*ordered.ORDER_COLUMNS).select(ordered.SLICE_COLUMN)
    )
    assert slice_ids == sorted(slice_ids) and max(Counter(slice_ids).values()) < 2000


def test_input_size_estimate_sums_tables_and_skips_unknown_sizes(spark, skewed):
    materialized_df = workspace.materialize(skewed)
    joined_df = materialized_df.join(
        materialized_df.union(files.create_empty_df(spark, materialized_df.schema)),
        "user_id",
    )
    assert (
        files.estimate_input_bytes(joined_df)
        == 2 * files.estimate_input_bytes(materialized_df)
        > 0
    )


def test_lookup_uses_skew_join_between_two_aggregations(spark, skewed, capsys):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    means_df = skewed.groupBy("user_id").agg(F.avg("amount").alias("mean"))
    grouped_by_user = lookup(skewed, means_df, ["user_id"]).groupBy("user_id")
    with session_settings(spark, skew_join_settings):
        assert "skew=true" in get_final_plan(
            grouped_by_user.agg(F.expr("sum(abs(amount - mean))")), capsys
        )


def test_many_to_many_join_distributes_hot_key_and_preserves_all_pairs(skewed):
    left_df = skewed.filter("ts_ms < 400").selectExpr("user_id", "ts_ms AS a")
    right_df = skewed.filter("ts_ms < 50").selectExpr("user_id", "ts_ms AS b")
    joined_df = join_many_to_many(left_df, right_df, ["user_id"], block_size=5)
    rows = collect_tuples(joined_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in rows], collect_tuples(left_df.join(right_df, "user_id"))
    )
    assert max(Counter(row[-1] for row in rows).values()) < 0.3 * len(rows)


def test_medians_are_exact(skewed):
    values_df = skewed.selectExpr(
        "user_id", "IF(amount < 30, 0, at_ms * amount / 7) AS value"
    )
    expected_df = values_df.groupBy("user_id").agg(F.median("value"))
    assert_same_rows(
        compute_exact_medians(values_df, ["user_id"], "value", "median"),
        collect_tuples(expected_df),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(metrics.search_precision(spark, small_dir), capsys)
    assert plan.count("FileScan") == 2
    assert "StringContains(url,page)" in plan
    assert "ReadSchema: struct<user_id:string,url:string,ts_ms:bigint>" in plan


@pytest.mark.parametrize(
    ("operator", "scans"),
    [(writing.writing_time, 3), (totals.increments, 6), (stores.store_entries, 11)],
)
def test_each_metric_scans_its_tables_once(spark, small_dir, capsys, operator, scans):
    operator(read_activity(spark, small_dir)).explain()
    assert capsys.readouterr().out.count("FileScan") == scans


@pytest.mark.parametrize("sets", [1000, 2000])
def test_frequent_pages_do_not_generate_similarity_candidates(spark, sets):
    elements_df = spark.range(sets).selectExpr(
        "id AS set_id",
        "6 AS size",
        "explode(array('a', 'b', 'c', 'own' || id, 'x' || (id DIV 2), 'y' || (id DIV 2))) AS url",
    )
    assert similarity._find_candidate_pairs(elements_df, 0.7).count() == sets // 2


def test_filters_on_decoded_fields_do_not_reparse_json(spark, small_dir, capsys):
    decoded_df = activity_messages.read_decoded(spark, log.activity_log_path(small_dir))
    filtered_df = log.accepted(decoded_df).filter("contains(url, 'page')")
    parse_counts = [
        get_final_plan(df, capsys).count("from_json")
        for df in (decoded_df, filtered_df)
    ]
    assert parse_counts[0] == parse_counts[1] > 0


def test_cleanup_deletes_only_paths_written_by_current_run(spark, tmp_path):
    materialized_df = workspace.materialize(spark.range(3))
    written_path = materialized_df.inputFiles()[0]
    workspace.release_materialized(materialized_df)
    assert not files.exists(spark, written_path)

    files.delete_claimed_path(spark, files.claim_path(spark, str(tmp_path)))
    assert tmp_path.exists()


def test_scratch_dir_requires_and_uses_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.scratch_dir(cluster_session, "step")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.scratch_dir(cluster_session, "step").startswith(
        "hdfs:///shared/seektrail-app/step-"
    )
