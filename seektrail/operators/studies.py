"""Study assignment. A user is permanently assigned to the study in their first record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seektrail.operators.combine import lookup
from seektrail.operators.ordered import ORDER_COLUMNS, first_per_key
from seektrail.vocabulary import PAGE_MARKER, VISITS


def filter_study_records(activity: DataFrame) -> DataFrame:
    """Return the records that can determine a user's study: all except visits to non-page URLs."""
    eligible = activity.filter(
        (F.col("source") != VISITS) | F.col("url").contains(PAGE_MARKER)
    )
    return eligible.selectExpr("user_id", *ORDER_COLUMNS, "study_id", "source")


def get_first_studies(activity: DataFrame) -> DataFrame:
    """Return each user's first eligible record, even if its study is null."""
    return first_per_key(filter_study_records(activity), ["user_id"])


def get_study_members(activity: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``study_id`` for users with a non-null study."""
    return (
        get_first_studies(activity)
        .filter("study_id IS NOT NULL")
        .select("user_id", "study_id")
    )


def with_study(df: DataFrame, studies: DataFrame, clock: str = "at_ms") -> DataFrame:
    """Add the study from `get_first_studies` that was known as of each row's `clock` column.

    ``user_known`` distinguishes a user who had no record yet from one whose study is null.
    """
    study_lookup = studies.selectExpr("user_id", "study_id", "at_ms AS _first_ms")
    is_known = F.coalesce(F.col("_first_ms") <= F.col(clock), F.lit(False))
    return (
        lookup(df, study_lookup, ["user_id"])
        .withColumns(
            {"study_id": F.when(is_known, F.col("study_id")), "user_known": is_known}
        )
        .drop("_first_ms")
    )
