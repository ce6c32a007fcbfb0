"""Continuous ingestion of the raw activity log into typed tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seektrail.functions.clock import utc_date
from seektrail.operators.combine import union_by_name
from seektrail.session import run_concurrently
from seektrail.sources import activity_messages, files, log
from seektrail.streaming.job import StreamJob
from seektrail.workspace import cached


@dataclass(kw_only=True)
class LandingJob(StreamJob):
    """Write each message once to its typed table or the quarantine, partitioned by arrival date.

    Messages and their duplicates may arrive in any order and with any delay. Deduplication needs no
    separate state: duplicates share the original's arrival time, so each batch is checked against
    only the overlapping time range of the landed tables.
    """

    topics: Mapping[str, str] = field(
        default_factory=activity_messages.DEFAULT_TOPICS.copy
    )

    def table(self, source: str, date_glob: str = "*") -> DataFrame:
        """Read one activity type's table, limited to the arrival dates that match `date_glob`."""
        path = f"{self.output_dir}/{source}"
        return self._read(path, activity_messages.typed_schema(source), date_glob)

    def result(self) -> DataFrame:
        return (
            self._landed()
            .groupBy("topic", "arrival_date")
            .agg(
                F.count("user_id").alias("accepted"),
                F.count("status").alias("rejected"),
                F.count_distinct("user_id").alias("users"),
            )
        )

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of raw messages. Replaying the latest batch is idempotent."""
        new_df = log.deduplicate_messages(batch_df)
        if batch_id > 0:
            new_df = new_df.join(
                self._overlap(batch_df, batch_id), list(log.POSITION), "left_anti"
            )

        def append_by_date(df: DataFrame, arrival_expr: str, path: str) -> None:
            dated_df = df.withColumn("arrival_date", utc_date(F.expr(arrival_expr)))
            rebalanced_df = dated_df.hint("rebalance", "arrival_date")
            files.append_batch(rebalanced_df, path, batch_id, "arrival_date")

        with cached(activity_messages.decode(new_df, self.topics)) as decoded_df:
            append_by_date(
                log.rejected(decoded_df), "unix_millis(msg_ts)", self._quarantine_dir
            )
            tables = {
                f"{self.output_dir}/{source}": activity_messages.select_typed_rows(
                    decoded_df, source
                )
                for source in self.topics
            }
            writes = (
                partial(append_by_date, df, "arrival_ms", path)
                for path, df in tables.items()
            )
            run_concurrently(batch_df.sparkSession, writes)

    def _writer(self) -> DataStreamWriter:
        messages_df = log.stream_log(
            self.spark, self.source, self.topics.values(), self.batch_size
        )
        return messages_df.writeStream.foreachBatch(self.process_batch)

    def _read(self, path: str, schema: str, date_glob: str) -> DataFrame:
        full_schema = f"{schema}, arrival_date date, batch_id int"
        return files.read_table(
            self.spark, path, full_schema, f"arrival_date={date_glob}"
        )

    def _landed(self, date_glob: str = "*") -> DataFrame:
        rejected_df = self._read(self._quarantine_dir, log.REJECT_SCHEMA, date_glob)
        typed_dfs = (
            self.table(source, date_glob).withColumn("topic", F.lit(topic))
            for source, topic in self.topics.items()
        )
        return union_by_name(
            rejected_df.withColumn("arrival_ms", F.unix_millis("msg_ts")), *typed_dfs
        )

    def _overlap(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the log positions written by earlier batches in this batch's arrival range."""
        arrival_ms = F.unix_millis("msg_ts")
        dates_agg = F.collect_set(utc_date(arrival_ms).cast("string"))
        min_ms, max_ms, dates = batch_df.agg(
            F.min(arrival_ms), F.max(arrival_ms), dates_agg
        ).first()
        return (
            self._landed("{" + ",".join(dates) + "}")
            .filter(
                (F.col("batch_id") < batch_id)
                & F.col("arrival_ms").between(min_ms, max_ms)
            )
            .select(*log.POSITION)
        )


def ingest_activity_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Ingest the raw log into five typed tables and a quarantine, and return daily counts."""
    return (
        LandingJob(spark, log.activity_log_path(data_dir), **options)
        .catch_up()
        .result()
    )
