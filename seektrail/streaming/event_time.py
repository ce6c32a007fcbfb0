"""Compute the nine metrics in event-time order, regardless of arrival order."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seektrail.functions.clock import BEGINNING_MS, END_MS, MINUTE_MS
from seektrail.session import run_concurrently
from seektrail.sources import archive, files, log
from seektrail.sources.keyed_table import KeyedTable
from seektrail.sources.metric_messages import METRIC_COLUMNS
from seektrail.sources.timed_table import TimePartitionedTable
from seektrail.streaming.job import StagedJob
from seektrail.streaming.live_metrics import metric_stages
from seektrail.streaming.stage import FINAL_BATCH_ID, Stage
from seektrail.vocabulary import SOURCES

_HISTORY_SCHEMA = (
    "user_id string, metric_type string, metric_value double, study_id string, ts_ms bigint,"
    " source_table string, seq bigint"
)


@dataclass(kw_only=True)
class EventTimeJob(StagedJob):
    """Stream the five archive tables in `source` into a history that matches the backfill output.

    Records are buffered until the watermark passes them, so published rows are never revised.
    The slowest table determines the watermark, even while it is idle.

    Attributes:
        max_delay_ms: Allowed lateness relative to the client timestamp. Records that exceed it are
            written to the ``late`` directory and excluded from the metrics.
    """

    max_delay_ms: int = 10 * MINUTE_MS

    def result(self) -> DataFrame:
        return files.read_table(
            self.spark, f"{self.output_dir}/history", _HISTORY_SCHEMA
        )

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of records. Replaying the latest batch is idempotent."""
        batch_df = files.write_staging_table(
            self.spark, batch_df, f"{self._staging_dir}/arrived"
        )
        row_count, feed_count = batch_df.agg(
            F.count("*"), F.count_distinct("feed")
        ).first()
        if not row_count:
            return
        self._refuse_if_complete(batch_id)
        batch_df = batch_df.drop("feed")
        arrival_ms = F.unix_millis("msg_ts")
        arrivals_df = batch_df.select("source", arrival_ms.alias("newest_ms"))
        by_source = arrivals_df.union(self._reached().read(batch_id)).groupBy("source")
        self._reached().upsert(
            by_source.agg(F.max("newest_ms").alias("newest_ms")), batch_id
        )
        since_ms = self._settled_before(batch_id)
        until_ms = self._settled_before(batch_id + 1)

        is_late = F.col("ts_ms") < F.greatest(
            arrival_ms - self.max_delay_ms, F.lit(since_ms)
        )
        late_df = batch_df.filter(is_late).drop("at_ms")
        on_time_df = batch_df.filter(~is_late)
        is_ready = F.col("at_ms") < until_ms
        buffer = self._waiting()
        if self._is_last(batch_id):
            files.touch(self.spark, self._last_marker(batch_id))
        if files.exists(self.spark, self._last_marker(batch_id)):
            is_ready, until_ms = F.lit(True), END_MS
        writes = [
            partial(files.append_batch, late_df, f"{self.output_dir}/late", batch_id),
            partial(buffer.append, on_time_df.filter(~is_ready), batch_id),
            partial(buffer.discard_before, since_ms),
        ]
        run_concurrently(self.spark, writes)
        pending_df = log.with_record_origin(
            on_time_df.union(buffer.read(since_ms, range(batch_id)))
        )
        self._pass_on(
            batch_id,
            pending_df.filter(is_ready),
            until_ms,
            self._step_count(row_count, feed_count),
        )

    def _rules(self) -> dict:
        return {"delay": self.max_delay_ms}

    def _stages(self) -> list[Stage]:
        return metric_stages(self.spark, self.state_dir, self._append)

    def _reached(self) -> KeyedTable:
        """Return the state table that tracks the latest arrival time per source table."""
        schema = "source string, newest_ms bigint"
        return KeyedTable(self.spark, f"{self.state_dir}/reached", ["source"], schema)

    def _settled_before(self, batch_id: int) -> int:
        """Return the event-time watermark derived from the batches before `batch_id`."""
        arrivals = [row.newest_ms for row in self._reached().read(batch_id).collect()]
        return (
            min(arrivals) - self.max_delay_ms
            if len(arrivals) == len(SOURCES)
            else BEGINNING_MS
        )

    def _waiting(self) -> TimePartitionedTable:
        schema = self._records().drop("feed").schema
        return TimePartitionedTable(
            self.spark, f"{self.state_dir}/waiting", schema, "at_ms"
        )

    def _writer(self) -> DataStreamWriter:
        return self._records().writeStream.foreachBatch(self.process_batch)

    def _records(self) -> DataFrame:
        streams = {
            source: files.stream_parquet(
                self.spark,
                archive.table_path(self.source, source),
                archive.table_schema(source),
                whole=True,
            )
            for source in SOURCES
        }
        return (
            archive.union_archive_tables(streams, "feed")
            .filter(archive.VALID_RECORD_FILTER)
            .drop("origin")
        )

    def _last_marker(self, batch_id: int | str) -> str:
        """Return the marker path that makes a replay of the final flush emit the same rows."""
        return f"{self.state_dir}/last-batch-{batch_id}"

    def _last_rows(self) -> DataFrame | None:
        if files.exists(self.spark, self._last_marker("*")):
            return None
        since_ms = self._settled_before(FINAL_BATCH_ID)
        return log.with_record_origin(
            self._waiting().read(since_ms, range(FINAL_BATCH_ID))
        )

    def _append(self, updates_df: DataFrame, batch_id: int) -> None:
        lineage_exprs = "origin.topic AS source_table", "origin.msg_offset AS seq"
        history_df = updates_df.selectExpr(
            *METRIC_COLUMNS, "at_ms AS ts_ms", *lineage_exprs
        )
        with files.few_folders(history_df.sparkSession):
            files.append_batch(
                history_df, f"{self.output_dir}/history", batch_id, "metric_type"
            )


def all_metrics_event_time_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Stream the archive tables into an event-time history of all nine metrics."""
    return EventTimeJob(spark, data_dir, **options).finish().result()
