"""Streaming jobs that consume the published metric topics."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seektrail.functions.clock import Expiry
from seektrail.operators.combine import union_by_name
from seektrail.operators.ordered import last_per_key
from seektrail.sources import files, log, metric_messages
from seektrail.sources.keyed_table import KeyedTable
from seektrail.sources.metric_messages import METRIC_COLUMNS
from seektrail.streaming import keyed_state
from seektrail.streaming.job import LogJob, StreamJob
from seektrail.streaming.keyed_state import UpdateResult
from seektrail.streaming.stage import Stage, Step
from seektrail.vocabulary import METRICS, WATCHED_TOPICS
from seektrail.workspace import cached

_METRIC_KEYS = ["user_id", "metric_type"]
_REMOVAL_SCHEMA = (
    "user_id string, metric_type string, expired_ms bigint, last_update_ms bigint"
)
_TABLE_SCHEMA = (
    "user_id string, metric_type string, metric_value double, study_id string, at_ms bigint,"
    " origin struct<msg_ts: timestamp, topic: string, msg_partition: int, msg_offset: bigint>"
)


@dataclass(kw_only=True)
class MetricTableJob(StreamJob):
    """Maintain a table of the latest published value per user and metric.

    Messages may arrive out of order: each row stores the log position of its message and is only
    replaced by a message with a later position.

    Attributes:
        topics: The topics to read. Defaults to all topics for a file source, or the nine metric
            topics for Kafka.
    """

    topics: Collection[str] = ()

    def result(self) -> DataFrame:
        return (
            self._table(self.spark)
            .read()
            .selectExpr(*METRIC_COLUMNS, "at_ms AS updated_ms")
        )

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of raw messages. Replaying the last batch is idempotent."""
        table = self._table(messages.sparkSession)
        with cached(metric_messages.decode(messages)) as decoded:
            files.append_batch(
                log.rejected(decoded).distinct(), self._quarantine_dir, batch_id
            )
            updates = log.accepted(decoded).select(
                *METRIC_COLUMNS,
                F.unix_millis("msg_ts").alias("at_ms"),
                F.struct("msg_ts", *log.POSITION).alias("origin"),
            )
            existing = table.read(
                before=batch_id, matching=updates.select(*_METRIC_KEYS)
            )
            table.upsert(
                last_per_key(union_by_name(updates, existing), _METRIC_KEYS), batch_id
            )

    def _writer(self) -> DataStreamWriter:
        topics = self.topics or (METRICS if log.is_kafka(self.source) else ())
        messages = log.stream_log(self.spark, self.source, topics, self.batch_size)
        return messages.writeStream.foreachBatch(self.process_batch)

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(
            spark, f"{self.output_dir}/metrics", _METRIC_KEYS, _TABLE_SCHEMA
        )


@dataclass(kw_only=True)
class MetricExpiryJob(LogJob):
    """Report the sweep at which each user's metric expires.

    Spark keeps each metric's last update in state, and a timer evicts it at its expiry sweep.
    """

    topics: Collection[str] = WATCHED_TOPICS
    expiry: Expiry = Expiry()

    def result(self) -> DataFrame:
        return files.read_table(
            self.spark, f"{self.output_dir}/removals", _REMOVAL_SCHEMA
        )

    def _topics(self) -> Collection[str]:
        return self.topics

    def _decode(self, messages: DataFrame) -> DataFrame:
        return metric_messages.decode(messages)

    def _rules(self) -> dict:
        return {"expiry": self.expiry}

    def _stages(self) -> list[Stage]:
        dirs = f"{self.state_dir}/last_updates", f"{self.output_dir}/removals"
        return [_MetricExpiryStage(self.spark, *dirs, self.expiry)]


@dataclass
class _MetricExpiryStage(Stage):
    COLUMNS = _REMOVAL_SCHEMA

    removals_dir: str
    expiry: Expiry

    def _summarise(self, step: Step, updates: DataFrame) -> DataFrame:
        """Aggregate each user's updates into at most one interval per metric and expiry sweep."""
        deadline = self.expiry.deadline(F.col("at_ms")).alias("expired_ms")
        intervals = updates.groupBy(*_METRIC_KEYS, deadline).agg(
            F.min("at_ms").alias("first_ms"),
            F.max(F.unix_millis("msg_ts")).alias("last_update_ms"),
        )
        interval_list = F.collect_list(
            F.struct("expired_ms", "first_ms", "last_update_ms")
        )
        per_metric = intervals.groupBy(*_METRIC_KEYS).agg(
            F.sort_array(interval_list).alias("spells")
        )
        return keyed_state.pack_summaries(per_metric, _METRIC_KEYS)

    def _update(self, stream: DataFrame) -> DataFrame:
        return keyed_state.with_state(stream, _update_expiry_state, self.COLUMNS)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        files.append_batch(
            batch_df.filter("user_id IS NOT NULL"), self.removals_dir, batch_id
        )

    def _needs_clock(self, step: Step) -> bool:
        return True


def _update_expiry_state(summary: dict, last: dict, now_ms: int) -> UpdateResult:
    """Evict and emit each update interval that expired by the next update or by `now_ms`."""
    expired = []
    for interval in summary.get("spells", ()):
        if last and last["expired_ms"] <= interval["first_ms"]:
            expired.append(last)
        last = interval
    if last["expired_ms"] <= now_ms:
        return UpdateResult([*expired, last], {})
    return UpdateResult(expired, last, last["expired_ms"])


def metric_table_upsert_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Build the table of every user's current values from the published metric topics."""
    return (
        MetricTableJob(spark, log.metric_log_path(data_dir), **options)
        .catch_up()
        .result()
    )


def metric_expiry_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row for each time a sweep expires a user's published metric."""
    return (
        MetricExpiryJob(spark, log.metric_log_path(data_dir), **options)
        .finish()
        .result()
    )
