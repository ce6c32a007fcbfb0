"""Tests for the legacy quirk that records a user's first typing gap in milliseconds."""

from pyspark.sql import functions as F

from seektrail.operators.quirks import ALL_QUIRKS
from seektrail.vocabulary import TOTAL_COVER, WRITING_TIME
from seektrail.workspace import materialize
from tests.compare import assert_same_rows


def test_scales_first_gap_without_shuffling_other_rows(spark, capsys):
    rows = [
        ("new", TOTAL_COVER, 1.0, 1, 1),
        ("new", WRITING_TIME, 200.0, 5, 2),
        ("new", WRITING_TIME, 300.0, 5, 3),
        ("new", WRITING_TIME, 400.0, 10**6, 4),
        ("known", WRITING_TIME, 7000.0, 1, 0),
        ("known", WRITING_TIME, 500.0, 9, 5),
    ]
    schema = (
        "user_id string, metric_type string, amount double, at_ms bigint, origin bigint"
    )
    increments_df = spark.createDataFrame(rows, schema)
    adjusted_df = ALL_QUIRKS.on_increments(
        increments_df, None, F.col("origin") > 0, materialize
    )
    adjusted_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(
        adjusted_df, [rows[0], ("new", WRITING_TIME, 200_000.0, 5, 2), *rows[2:]]
    )
