"""Tests that writes to a few partitions use concurrent file writers instead of sorting."""

import pytest

from seektrail.plans import history
from seektrail.sources import files

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("job", [history.write_metrics, history.all_metrics])
def test_metric_writes_use_concurrent_writers_instead_of_sorting(
    spark, small_dir, monkeypatch, job
):
    writer_limits = []

    def replace_table_spy(df, *args):
        writer_limits.append(int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        return files.replace_table(df, *args)

    monkeypatch.setattr(history, "replace_table", replace_table_spy)
    partition_dirs = {
        path.rpartition("/")[0] for path in job(spark, small_dir).inputFiles()
    }
    assert min(writer_limits) > len(partition_dirs) == 9
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_overlapping_contexts_restore_session_config_after_last_exit(spark):
    first_context = files.few_folders(spark)
    second_context = files.few_folders(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 0
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
