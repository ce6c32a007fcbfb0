"""Tests that queries for a user's windows read a single bucket of the stored table."""

from pathlib import PurePath

import pytest

from seektrail.cli import main
from seektrail.plans import stores
from tests.builders import write_requests
from tests.compare import assert_same_rows, run_sql_definition


@pytest.fixture(scope="module")
def windows_dir(spark, small_dir, tmp_path_factory) -> str:
    table_dir = str(tmp_path_factory.mktemp("windows"))
    windows_df = stores.user_window_table(spark, small_dir, table_dir, buckets=16)
    assert len(get_bucket_partitions(windows_df)) > 8
    return table_dir


@pytest.fixture(scope="module")
def shared_windows(small_dir) -> list[tuple]:
    windows = sorted(
        tuple(row.values()) for row in run_sql_definition(small_dir, "cover_per_minute")
    )
    return [window for window in windows if window[0] == "kiosk-shared"]


def get_bucket_partitions(df) -> set[str]:
    dir_names = {PurePath(path).parent.name for path in df.inputFiles()}
    return {name for name in dir_names if name.startswith("bucket=")}


def test_one_request_reads_one_bucket(spark, windows_dir, shared_windows, capsys):
    expected = shared_windows[1:-1]
    table = stores.user_windows(spark, windows_dir)
    result_df = table.between("kiosk-shared", expected[0][1], expected[-1][1])
    assert_same_rows(result_df, expected)
    assert len(get_bucket_partitions(result_df)) == 1
    result_df.explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters")[2].splitlines()[0]
    )
    assert (
        "EqualTo(user_id,kiosk-shared)" in pushed_filters
        and "LessThanOrEqual(window_start" in pushed_filters
    )


def test_batch_requests_do_not_require_raw_visits(
    spark, windows_dir, shared_windows, tmp_path
):
    _, start_ms, _, new_pages = shared_windows[0]
    base_request = {
        "store_name": stores.WINDOW_STORE,
        "from_ms": start_ms,
        "to_ms": start_ms,
    }
    reversed_range_request = base_request | {
        "request_id": 2,
        "lookup_key": "another",
        "to_ms": 0,
    }
    write_requests(
        tmp_path,
        [
            base_request | {"request_id": 1, "lookup_key": "kiosk-shared"},
            reversed_range_request,
        ],
    )
    result_df = stores.user_window_range(spark, str(tmp_path), windows_dir)
    assert_same_rows(result_df, [(1, start_ms, f"kiosk-shared@{start_ms}", new_pages)])
    assert len(get_bucket_partitions(result_df)) == 1


def test_reading_missing_table_or_overwriting_existing_table_raises(
    spark, small_dir, windows_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        stores.user_windows(spark, str(tmp_path)).between("u", 0, 1)
    with pytest.raises(FileExistsError):
        stores.user_window_table(spark, small_dir, windows_dir, buckets=4)


def test_cli_prints_windows_in_requested_range(windows_dir, shared_windows, capsys):
    first_start, second_start = (str(window[1]) for window in shared_windows[:2])
    main(
        [
            "windows",
            windows_dir,
            "kiosk-shared",
            "--from-ms",
            second_start,
            "--to-ms",
            second_start,
        ]
    )
    stdout = capsys.readouterr().out
    assert second_start in stdout and first_start not in stdout
