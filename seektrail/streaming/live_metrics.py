"""The live application, which streams five raw activity topics into nine metric topics."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import Expiry
from seektrail.operators.quirks import ALL_QUIRKS, Quirks
from seektrail.sources import files, log, metric_messages
from seektrail.sources.archive import read_requests
from seektrail.streaming.clocks import ClockStage
from seektrail.streaming.job import ActivityJob
from seektrail.streaming.live_state import CLOCKS_FOLDER, TOTALS_FOLDER, LiveState
from seektrail.streaming.stage import Stage
from seektrail.streaming.user_totals import TotalsStage
from seektrail.vocabulary import (
    CHALLENGE_STARTED,
    FIRST_QUERY_TIME,
    IF_QUOTES,
    METRICS,
    PAGE_STAY,
    PRECISION,
    RELEVANT_BOOKMARKS,
    TOTAL_COVER,
    TOTAL_PAGE_STAY,
    WRITING_TIME,
)

_PUBLISHED_SCHEMA = (
    "topic string, msg_key string, msg_value string, emit_ms bigint,"
    " cause struct<topic: string, msg_partition: int, msg_offset: bigint>"
)


@dataclass(kw_only=True)
class MetricsJob(ActivityJob):
    """Publish every metric update as JSON keyed by user, with one directory or topic per type.

    Attributes:
        metrics: The metric types to publish. Only the state that they need is kept.
        metric_topics: Topic name overrides, keyed by metric type.
        brokers: An additional ``kafka://`` sink, with at-least-once delivery.
        expiry: Policy for evicting idle totals and old keys. Disabled by default.
        quirks: Deviations from the metric definitions for legacy consumers. Disabled by default.
    """

    metrics: Collection[str] = METRICS
    metric_topics: Mapping[str, str] = field(default_factory=dict)
    brokers: str | None = None
    expiry: Expiry | None = None
    quirks: Quirks = Quirks()

    def __post_init__(self) -> None:
        if not self.metrics or not set(self.metrics) <= set(METRICS):
            raise ValueError(f"metrics must be some of {', '.join(METRICS)}")
        if len({self.metric_topics.get(name, name) for name in METRICS}) < len(METRICS):
            raise ValueError("each metric needs a topic of its own")
        super().__post_init__()

    def state(self) -> LiveState:
        """Return a snapshot of the job's state stores."""
        return LiveState(self.spark, self.state_dir)

    def published(self) -> DataFrame:
        """Return the published messages with their emit time and source log position."""
        return files.read_table(
            self.spark, f"{self.output_dir}/topics", _PUBLISHED_SCHEMA
        )

    def result(self) -> DataFrame:
        body = F.from_json("msg_value", metric_messages.MESSAGE_SCHEMA)
        return (
            self.published()
            .withColumn("body", body)
            .selectExpr(
                "msg_key AS user_id",
                "topic AS metric_type",
                "body.value AS metric_value",
                "body.metadata.studyId AS study_id",
                "emit_ms",
                "cause.*",
            )
        )

    def _rules(self) -> dict:
        return {
            "metrics": sorted(self.metrics),
            "expiry": self.expiry,
            "quirks": self.quirks,
        }

    def _stages(self) -> list[Stage]:
        settings = self.metrics, self.expiry, self.quirks
        return metric_stages(self.spark, self.state_dir, self._publish, *settings)

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        metrics_df = self.quirks.on_metrics(updates_df)
        is_tick = F.col("metric_type") == FIRST_QUERY_TIME
        emit_ms = F.when(is_tick, F.col("at_ms")).otherwise(log.arrival_ms())
        enriched_df = metrics_df.withColumns(
            {"emit_ms": emit_ms, "cause": F.col("origin")}
        )
        messages_df = metric_messages.encode(
            enriched_df, self.metric_topics, "emit_ms", "cause", "at_ms"
        )
        topics_dir = f"{self.output_dir}/topics"
        with files.few_folders(messages_df.sparkSession):
            files.append_batch(messages_df.drop("at_ms"), topics_dir, batch_id, "topic")
        if self.brokers:
            log.send_to_kafka(messages_df, self.brokers, ("at_ms", "cause"))


def metric_stages(
    spark: SparkSession,
    state_dir: str,
    publish: Callable[[DataFrame, int], None],
    metrics: Collection[str] = METRICS,
    expiry: Expiry | None = None,
    quirks: Quirks = Quirks(),
) -> list[Stage]:
    """Build the stages required for `metrics`. Each has its own batch IDs and metric types."""
    stages = []
    if set(metrics) - {FIRST_QUERY_TIME}:
        stage_dir = f"{state_dir}/{TOTALS_FOLDER}"
        stages.append(TotalsStage(spark, stage_dir, publish, metrics, expiry, quirks))
    if FIRST_QUERY_TIME in metrics:
        stages.append(
            ClockStage(spark, f"{state_dir}/{CLOCKS_FOLDER}", publish, quirks)
        )
    return stages


def current_values(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the latest unexpired value per user and metric from a running or stopped job's state."""
    return LiveState(spark, state_dir).current_values()


def live_state_lookup_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Process the available raw log, then answer lookup requests from the job's state."""
    job = MetricsJob(spark, log.activity_log_path(data_dir), **options).catch_up()
    return job.state().answer(read_requests(spark, data_dir))


def _replay_activity_log(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return (
        MetricsJob(spark, log.activity_log_path(data_dir), **options).finish().result()
    )


def all_metrics_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish every update of all nine metrics from the raw activity log."""
    return _replay_activity_log(spark, data_dir, **options)


def all_metrics_expiring_stream(
    spark: SparkSession, data_dir: str, expiry: Expiry = Expiry(), **options
) -> DataFrame:
    """Publish the nine metrics, periodically evicting idle totals and old keys from state."""
    return _replay_activity_log(spark, data_dir, expiry=expiry, **options)


def all_metrics_legacy_stream(
    spark: SparkSession, data_dir: str, quirks: Quirks = ALL_QUIRKS, **options
) -> DataFrame:
    """Publish the nine metrics with the three quirks that legacy consumers depend on."""
    return _replay_activity_log(spark, data_dir, quirks=quirks, **options)


def all_metrics_wall_clock_stream(
    spark: SparkSession, data_dir: str, expiry: Expiry = Expiry(), **options
) -> DataFrame:
    """Publish the nine metrics, advancing ticks and state eviction to the current wall-clock time.

    To resume the job, call this again with the same directories, or use `MetricsJob.start`.
    """
    job = MetricsJob(
        spark,
        log.activity_log_path(data_dir),
        expiry=expiry,
        wall_clock=True,
        **options,
    )
    return job.catch_up().result()


def total_cover_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each user's count of distinct pages whenever it grows."""
    return _replay_activity_log(spark, data_dir, metrics=[TOTAL_COVER], **options)


def relevant_bookmarks_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Publish each user's number of bookmarked relevant pages whenever it changes."""
    return _replay_activity_log(
        spark, data_dir, metrics=[RELEVANT_BOOKMARKS], **options
    )


def search_precision_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each user's bookmarks per page visited whenever either count changes."""
    return _replay_activity_log(spark, data_dir, metrics=[PRECISION], **options)


def writing_time_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each user's cumulative time spent typing queries."""
    return _replay_activity_log(spark, data_dir, metrics=[WRITING_TIME], **options)


def page_stay_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the duration of each completed page visit and the user's running total."""
    return _replay_activity_log(
        spark, data_dir, metrics=[PAGE_STAY, TOTAL_PAGE_STAY], **options
    )


def if_quotes_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish whether each submitted query contains a quote character."""
    return _replay_activity_log(spark, data_dir, metrics=[IF_QUOTES], **options)


def first_query_time_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Periodically publish the time elapsed since the search page opened, until results appear."""
    return _replay_activity_log(spark, data_dir, metrics=[FIRST_QUERY_TIME], **options)


def challenge_started_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Publish a marker whenever a user starts a search challenge."""
    return _replay_activity_log(spark, data_dir, metrics=[CHALLENGE_STARTED], **options)
