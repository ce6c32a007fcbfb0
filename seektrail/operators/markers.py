"""Stateless metrics computed from a single record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.functions.text import has_quote
from seektrail.vocabulary import APP_EVENTS, CHALLENGE_START_EVENTS, QUERIES


def flag_quoted_queries(activity: DataFrame) -> DataFrame:
    """Return queries with non-null text; ``quoted`` is 1.0 if it has a quote character, else 0.0."""
    queries = activity.filter(F.col("source") == QUERIES).filter(
        "query_text IS NOT NULL"
    )
    return queries.withColumn("quoted", has_quote(F.col("query_text")).cast("double"))


def is_challenge_start(event_types: Sequence[str] = CHALLENGE_START_EVENTS) -> Column:
    """Return a predicate that matches challenge start events."""
    return (F.col("source") == APP_EVENTS) & F.col("event_type").isin(*event_types)


def filter_challenge_starts(
    activity: DataFrame, event_types: Sequence[str] = CHALLENGE_START_EVENTS
) -> DataFrame:
    """Return all challenge start events, including duplicates."""
    return activity.filter(is_challenge_start(event_types))
