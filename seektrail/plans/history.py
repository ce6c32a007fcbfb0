"""Backfill jobs that rebuild the full history of metric updates from the archive."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators import markers, studies, totals, waits
from seektrail.operators.combine import union_by_name
from seektrail.operators.quirks import Quirks
from seektrail.session import run_concurrently
from seektrail.sources import archive, metric_messages
from seektrail.sources.files import few_folders, replace_table
from seektrail.sources.log import POSITION, metric_log_path
from seektrail.sources.metric_messages import METRIC_COLUMNS
from seektrail.vocabulary import (
    BOOKMARKS,
    CHALLENGE_STARTED,
    FIRST_QUERY_TIME,
    IF_QUOTES,
    KEYSTROKES,
    PAGE_STAY,
    QUERIES,
    TOTAL_PAGE_STAY,
    VISITS,
)
from seektrail.workspace import materialize, scratch_dir


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full update history of the five running metrics."""
    activity = archive.read_activity(
        spark, data_dir, VISITS, BOOKMARKS, KEYSTROKES, QUERIES
    )
    updates = totals.compute_running_values(materialize(totals.increments(activity)))
    return totals.as_metrics(updates).selectExpr(
        "user_id",
        "metric_type",
        "metric_value",
        "at_ms AS ts_ms",
        *archive.provenance_exprs(),
    )


def build_labelled_updates(activity: DataFrame, quirks: Quirks = Quirks()) -> DataFrame:
    """Build all updates of the nine metrics, labelled with the study known as of each update."""
    increments = materialize(totals.increments(activity))
    page_stays = increments.filter(F.col("metric_type") == TOTAL_PAGE_STAY)
    ticks = waits.generate_ticks(waits.clocks(waits.get_search_navigations(activity)))
    updates = union_by_name(
        totals.compute_running_values(quirks.on_increments(increments)),
        totals.measure(page_stays, PAGE_STAY, "amount"),
        totals.measure(ticks, FIRST_QUERY_TIME, "waited_ms"),
        totals.measure(markers.flag_quoted_queries(activity), IF_QUOTES, "quoted"),
        totals.measure(markers.filter_challenge_starts(activity), CHALLENGE_STARTED),
    )
    first_studies = studies.get_first_studies(quirks.on_activity(activity))
    return quirks.on_metrics(
        studies.with_study(totals.as_metrics(updates), first_studies)
    )


def all_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quirks: Quirks = Quirks(),
) -> DataFrame:
    """Write the history of all nine metrics, partitioned by metric type, and return it.

    Records with a null user ID or timestamp go to ``rejects``. A rerun overwrites both tables.
    """
    archive.check_schemas(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "history")
    records = archive.read_records(spark, data_dir)
    rejects = records.filter(f"NOT ({archive.VALID_RECORD_FILTER})").drop(
        "at_ms", "origin"
    )

    def write_history() -> DataFrame:
        updates = build_labelled_updates(
            records.filter(archive.VALID_RECORD_FILTER), quirks
        )
        history = updates.selectExpr(
            *METRIC_COLUMNS, "at_ms AS ts_ms", *archive.provenance_exprs()
        )
        return replace_table(history, f"{output_dir}/history", "metric_type")

    write_rejects = partial(replace_table, rejects, f"{output_dir}/rejects", "source")
    with few_folders(spark):
        return run_concurrently(spark, [write_history, write_rejects])[0]


def write_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: Mapping[str, str] | None = None,
    quirks: Quirks = Quirks(),
) -> DataFrame:
    """Export the history as JSON messages, partitioned by topic, and return the written table.

    `topics` overrides the topic name per metric type. A rerun overwrites the export.
    """
    output_dir = output_dir or scratch_dir(spark, "export")
    updates = build_labelled_updates(archive.read_activity(spark, data_dir), quirks)
    provenance_columns = map(F.expr, ("at_ms AS ts_ms", *archive.provenance_exprs()))
    messages = metric_messages.encode(updates, topics or {}, *provenance_columns)
    with few_folders(spark):
        return replace_table(messages, f"{output_dir}/topics", "topic")


def enrich_with_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each published metric with the study known in the archive as of its arrival time.

    The metric's original study is preserved as ``published_study_id``.
    """
    decoded = metric_messages.read_decoded(spark, metric_log_path(data_dir))
    published = metric_messages.typed_rows(decoded)
    enriched = studies.with_study(
        published.withColumnRenamed("study_id", "published_study_id"),
        studies.get_first_studies(archive.read_activity(spark, data_dir)),
        clock="arrival_ms",
    )
    metric_columns = ("user_id", "metric_type", "metric_value", "arrival_ms")
    return enriched.select(*POSITION, *metric_columns, "published_study_id", "study_id")


def metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final value of each user's running metrics, labelled with the study ID."""
    activity = archive.read_activity(spark, data_dir)
    values = totals.compute_final_values(activity, studies.get_study_members(activity))
    return totals.final_metrics(values, "study_id").select(*METRIC_COLUMNS)
