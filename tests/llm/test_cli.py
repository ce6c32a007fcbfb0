"""Tests for the corpus jobs' command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from seektrail.definitions import load_definition
from seektrail.llm.cli import main
from tests.compare import assert_matches_sql


def test_writes_report_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "report")
    argv = ["exact_copies", small_dir, "--output", output_path]
    main(argv)
    assert_matches_sql(
        spark.read.parquet(output_path), small_dir, load_definition("exact_copies")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert (
        "near_copies        Group the documents that share 85%"
        in capsys.readouterr().out
    )
