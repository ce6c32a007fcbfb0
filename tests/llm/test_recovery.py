"""Tests that results are unchanged when a task fails after producing output and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from seektrail.llm import jobs
from seektrail.llm.storage import create_file
from seektrail.session import session_settings
from tests.compare import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    "job",
    [
        jobs.toxicity_scores,
        jobs.exact_copies,
        jobs.source_mix,
        jobs.token_stream,
        jobs.packed_pieces,
        jobs.repeated_passages,
        jobs.nearest_vectors,
        jobs.near_copies,
        jobs.filter_orders,
        jobs.vector_clusters,
    ],
)
def test_job_output_is_unchanged_after_task_retries(
    spark, small_dir, tmp_path, monkeypatch, job
):
    original_map_in_arrow = DataFrame.mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "lost").touch()
                raise OSError("a failure made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    expected = collect_tuples(job(spark, small_dir))
    monkeypatch.setattr(DataFrame, "mapInArrow", map_and_fail_once)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(job(spark, small_dir), expected)
    assert (tmp_path / "lost").exists()


def test_failed_write_leaves_no_partial_file_and_preserves_existing_file(tmp_path):
    with create_file(tmp_path.as_uri(), "shard") as sink:
        sink.write(b"whole")
    with pytest.raises(ValueError), create_file(tmp_path.as_uri(), "shard") as sink:
        sink.write(b"half")
        raise ValueError("a failure made up for the test")
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "shard": b"whole"
    }
