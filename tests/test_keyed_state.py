"""Tests that keys bucketed into the same state row keep independent state and timers."""

import pytest

from seektrail.functions.clock import HOUR_MS, Expiry
from seektrail.session import session_settings
from seektrail.sources import log
from seektrail.streaming.live_metrics import MetricsJob
from seektrail.vocabulary import TOTAL_COVER
from tests.builders import as_messages, enter, write_log
from tests.compare import assert_same_rows

STATE_BUCKETS_KEY = "spark.seektrail.stateBuckets"


def test_keys_in_same_bucket_expire_independently(spark, tmp_path):
    old_visits = [enter("u", n, f"/page/old-{n}") for n in range(40)]
    new_visits = [enter("u", 30 * HOUR_MS + n, f"/page/new-{n}") for n in range(40)]
    messages = as_messages(
        [*old_visits, *new_visits, enter("u", 50 * HOUR_MS, "/page/last")]
    )
    job_options = {"metrics": [TOTAL_COVER], "expiry": Expiry(40 * HOUR_MS, HOUR_MS)}

    def make_job() -> MetricsJob:
        source = log.activity_log_path(str(tmp_path))
        return MetricsJob(spark, source, str(tmp_path / "out"), **job_options)

    with session_settings(spark, {STATE_BUCKETS_KEY: "2"}):
        for batch in (messages[:-1], messages[-1:]):
            write_log(tmp_path, batch)
            finished_job = make_job().catch_up()
            assert (
                finished_job.stages[0].query.lastProgress.stateOperators[0].numRowsTotal
                == 2
            )
    seen_pages_df = finished_job.state().store("seen_pages").select("url")
    assert_same_rows(
        seen_pages_df, [*((row["url"],) for row in new_visits), ("/page/last",)]
    )
    with pytest.raises(ValueError, match="other state buckets"):
        make_job().catch_up()
