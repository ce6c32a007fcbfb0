"""Tests for the command-line interface."""

import pytest

from seektrail.cli import main
from seektrail.definitions import load_definition
from seektrail.sources import log
from seektrail.streaming.published import MetricTableJob
from tests.builders import as_messages, enter, write_archive, write_log
from tests.compare import assert_matches_sql


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "Count the distinct pages that each user visited." in capsys.readouterr().out


def test_run_saves_result(spark, small_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    main(["run", "search_precision", small_dir, "--save", result_dir])
    assert_matches_sql(
        spark.read.parquet(result_dir), small_dir, load_definition("search_precision")
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "total_cover", "in", "--output", "out"],
        ["live", "in", "out", "--topic", "vists=x"],
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


@pytest.mark.usefixtures("spark")
def test_load_prints_current_metrics(tmp_path, capsys):
    load_dir = write_archive(tmp_path / "load", [enter("ana", 0, "/page/a")])
    main(["load", load_dir, str(tmp_path / "store")])
    assert "ana|totalcover|1.0" in capsys.readouterr().out.replace(" ", "")


def test_stream_runs_named_job(spark, small_dir, tmp_path):
    locations = [log.metric_log_path(small_dir), str(tmp_path)]
    main(["stream", "metric-table", *locations, "--once"])
    stored_df = MetricTableJob(spark, *locations).result()
    assert_matches_sql(
        stored_df, small_dir, load_definition("metric_table_upsert_stream")
    )


@pytest.mark.usefixtures("spark")
def test_live_state_can_be_read_back(tmp_path, capsys, caplog):
    visits = [
        enter("ana", 0, "/page/a"),
        enter("ana", 1, "/page/b"),
        enter("bo", 2, "/page/c"),
    ]
    write_log(tmp_path, [msg | {"topic": "lab.visits"} for msg in as_messages(visits)])
    locations = [log.activity_log_path(str(tmp_path)), str(tmp_path / "out")]
    main(
        [
            "live",
            *locations,
            "--once",
            "--metrics",
            "totalcover",
            "--topic",
            "visits=lab.visits",
        ]
    )
    assert "'rows': 3," in caplog.text

    state_dir = str(tmp_path / "out" / "state")
    main(["state", state_dir, "--user", "ana"])
    assert "ana|totalcover|2.0|study-ana" in capsys.readouterr().out.replace(" ", "")
    main(["state", state_dir, "--store", "seen_pages", "--user", "bo"])
    stdout = capsys.readouterr().out
    assert "/page/c" in stdout and "/page/a" not in stdout
