"""Base classes that define the lifecycle of all streaming jobs."""

import math
import time
import zlib
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections import deque
from collections.abc import Collection, Mapping
from contextlib import ExitStack
from dataclasses import KW_ONLY, dataclass, field
from functools import partial
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seektrail.functions.clock import BEGINNING_MS, END_MS
from seektrail.operators.combine import union_by_name
from seektrail.session import run_concurrently
from seektrail.sources import activity_messages, files, log
from seektrail.sources.timed_table import TimePartitionedTable
from seektrail.streaming.stage import (
    FINAL_BATCH_ID,
    Stage,
    Step,
    get_state_bucket_count,
)
from seektrail.workspace import scratch_dir

# Split a large backlog into steps even without a batch size, so that progress is checkpointed.
_MAX_ROWS_PER_STEP = 1_000_000_000
# Number of equal-width buckets over a batch's time range. Steps start on bucket boundaries.
_HISTOGRAM_BUCKETS = 1 << 14
_DELIVERED_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, arrival_ms bigint"
)


@dataclass
class StreamJob(ABC):
    """A streaming job that can be stopped at any time and resumed from `state_dir`.

    Attributes:
        source: Input location.
        output_dir: Output directory. Defaults to a new directory in the shared workspace.
        state_dir: Checkpoint and state directory. Defaults to ``state`` under `output_dir`.
        batch_size: Maximum number of files or Kafka offsets per micro-batch.
    """

    spark: SparkSession
    source: str
    output_dir: str | None = None
    state_dir: str | None = None
    _: KW_ONLY
    batch_size: int | None = None
    query: StreamingQuery | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        self.output_dir = self.output_dir or scratch_dir(
            self.spark, type(self).__name__
        )
        self.state_dir = self.state_dir or f"{self.output_dir}/state"
        self._quarantine_dir = f"{self.output_dir}/quarantine"
        self._finished_marker = f"{self.state_dir}/finished"
        self._finishing = False
        # Track row counts separately: Spark's numInputRows counts a row once per scan of its batch.
        self._batch_rows: deque[tuple[int, int]] = deque(maxlen=100)

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Run the streaming query in the background until `stop` is called."""
        return self._start(processingTime=interval)

    def stop(self) -> None:
        """Wait for the current micro-batch to complete, then stop the query."""
        initial_progress = self.query.lastProgress
        while self.query.isActive and self.query.status["isTriggerActive"]:
            progress = self.query.lastProgress
            if progress and (
                not initial_progress or progress.timestamp != initial_progress.timestamp
            ):
                break
            time.sleep(0.05)
        self.query.stop()

    def catch_up(self) -> Self:
        """Process all currently available input, then stop."""
        self._start(availableNow=True).awaitTermination()
        return self

    def finish(self) -> Self:
        """Mark the input as complete, process what remains and flush pending output.

        The flushed output assumes that no more data arrives, so any further input is an error.
        """
        if files.exists(self.spark, self._finished_marker):
            return self.catch_up()
        self._finishing = True
        try:
            self._drain()
        finally:
            self._finishing = False
        files.touch(self.spark, self._finished_marker)
        return self

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def quarantined(self) -> DataFrame:
        """Return the quarantined messages with their raw bytes and rejection reason."""
        return files.read_table(self.spark, self._quarantine_dir, log.REJECT_SCHEMA)

    def throughput(self) -> list[dict]:
        """Return the input row count, duration and rate of this run's recent micro-batches."""
        row_counts, batches = dict(self._batch_rows), []
        for progress in self.query.recentProgress if self.query else ():
            if progress.numInputRows:
                row_count = row_counts.get(progress.batchId, progress.numInputRows)
                seconds = max(progress.durationMs["triggerExecution"], 1) / 1000
                stats = {
                    "rows": row_count,
                    "seconds": seconds,
                    "rows_per_second": row_count / seconds,
                }
                batches.append({"batch_id": progress.batchId, **stats})
        return batches

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the streaming plan and its sink."""

    def _drain(self) -> None:
        """Process the remaining input once it is complete. Implementations must be idempotent."""
        self.catch_up()

    def _start(self, **trigger) -> StreamingQuery:
        writer = self._writer().option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )
        self.query = writer.trigger(**trigger).start()
        return self.query


@dataclass
class StagedJob(StreamJob):
    """A job whose own query only ingests the input and forwards it, in order, to `stages`.

    The query reads all available input, so files and partitions may arrive in any order.
    `batch_size` controls how many time-based steps that input is split into: one for each batch of
    that size. `state_dir` must be on a file system that supports atomic directory renames.
    """

    def __post_init__(self) -> None:
        super().__post_init__()
        self._staging_dir = scratch_dir(self.spark, "staging")
        self._ran_out = False
        self._planned_earlier: set[int] = set()
        self.stages = self._stages()

    def stop(self) -> None:
        super().stop()
        self._stop_stages()

    def catch_up(self) -> Self:
        try:
            super().catch_up()
        finally:
            self._stop_stages()
        for stage in self.stages:
            stage.tidy()
        return self

    @abstractmethod
    def _stages(self) -> list[Stage]:
        """Build the stages that process each step."""

    def _rules(self) -> dict:
        """Return the settings that determine state compatibility, keyed by name."""
        return {}

    def _last_rows(self) -> DataFrame | None:
        """Return any rows that are still buffered at the end of the input."""
        return None

    def _prepare(self) -> None:
        """Reject state built with different settings, which would silently corrupt the results."""
        config = self._rules()
        marker_prefix = (
            f"{self.state_dir}/rules-{zlib.crc32(repr(config).encode()):08x}"
        )
        marker = f"{marker_prefix}-{get_state_bucket_count(self.spark)}"
        if not files.exists(self.spark, marker):
            if files.exists(self.spark, f"{marker_prefix}*"):
                raise ValueError(f"{self.state_dir} was built with other state buckets")
            if files.exists(self.spark, f"{self.state_dir}/{{checkpoint,rules-*}}"):
                setting_names = (
                    " or ".join(", ".join(config).rsplit(", ", 1)) or "rules"
                )
                raise ValueError(
                    f"{self.state_dir} was built with other {setting_names}"
                )
            files.touch(self.spark, marker)

    def _start(self, **trigger) -> StreamingQuery:
        self._prepare()
        offset_files = files.glob(
            self.spark, f"{self.state_dir}/checkpoint/offsets/[0-9]*"
        )
        self._planned_earlier = {int(path.rpartition("/")[2]) for path in offset_files}
        return super()._start(**trigger)

    def _is_last(self, batch_id: int) -> bool:
        """Return whether this is the final batch. Advancing it to `END_MS` saves an extra step.

        A batch planned by a previous run doesn't qualify, as more input may have arrived since.
        """
        return self._finishing and batch_id not in self._planned_earlier

    def _refuse_if_complete(self, batch_id: int) -> None:
        last_step = max(stage.last_step() for stage in self.stages)
        if last_step.until_ms == END_MS and last_step.batch_id != batch_id:
            raise RuntimeError(
                f"new input for {self.state_dir}, which was declared complete"
            )

    def _step_count(self, row_count: int, feed_count: int) -> int:
        if not self.batch_size:
            return math.ceil(row_count / _MAX_ROWS_PER_STEP)
        return math.ceil(
            (row_count if log.is_kafka(self.source) else feed_count) / self.batch_size
        )

    def _pass_on(
        self, batch_id: int, df: DataFrame | None, until_ms: int, num_steps: int
    ) -> None:
        """Forward the batch's rows, if any, to the stages and advance the clock to `until_ms`.

        Splitting is deterministic, so on replay each stage can skip the steps it already processed.
        """
        split_points = _compute_split_points(df, num_steps) if num_steps > 1 else []
        if split_points:
            part = F.size(
                F.filter(F.lit(split_points), lambda point: point <= F.col("at_ms"))
            )
            steps_dir = f"{self._staging_dir}/steps"
            df = files.replace_table(df.withColumn("_part", part), steps_dir, "_part")
        since_ms = min(stage.last_step() for stage in self.stages).until_ms
        for part, end_ms in enumerate([*split_points, until_ms]):
            step = Step(
                batch_id, part, since_ms, max(since_ms, end_ms), idle=df is None
            )
            self._feed(step, df.filter(F.col("_part") == part) if split_points else df)
            since_ms = step.until_ms

    def _feed(self, step: Step, df: DataFrame | None) -> None:
        """Run the step on all stages concurrently, clamping late rows to the step's start time."""
        if df is not None:
            df = df.withColumn("at_ms", F.greatest("at_ms", F.lit(step.since_ms)))
        tasks = [partial(stage.feed, step, df) for stage in self.stages]
        try:
            self._ran_out = (
                all(run_concurrently(self.spark, tasks)) and step.until_ms == END_MS
            )
        except BaseException:
            self._stop_stages()
            raise

    def _drain(self) -> None:
        self._ran_out = False
        self.catch_up()
        if not self._ran_out:
            # Use a new step even if a previous run reached this point, as timers may still be due.
            last_step = min(stage.last_step() for stage in self.stages)
            part = last_step.part + 1 if last_step.batch_id == FINAL_BATCH_ID else 0
            while not self._ran_out:
                df = None if part else self._last_rows()
                self._feed(
                    Step(FINAL_BATCH_ID, part, last_step.until_ms, END_MS, df is None),
                    df,
                )
                part += 1
            self._stop_stages()

    def _stop_stages(self) -> None:
        """Stop every stage, even if one of them reports a failed step."""
        with ExitStack() as stack:
            for stage in self.stages:
                stack.callback(stage.stop)


def _compute_split_points(df: DataFrame, num_parts: int) -> list[int]:
    """Return the ``at_ms`` values that split `df` into at most `num_parts` similar-sized parts."""
    min_ms, max_ms = df.agg(F.min("at_ms"), F.max("at_ms")).first()
    if min_ms == max_ms:
        return []
    bucket = F.expr(f"at_ms div {(max_ms - min_ms) // _HISTOGRAM_BUCKETS + 1}")
    histogram = df.groupBy(bucket).agg(F.min("at_ms"), F.count("*")).collect()
    _, bucket_starts, counts = zip(*sorted(histogram))
    *offsets, total = accumulate(counts, initial=0)
    indices = {
        bisect_left(offsets, total * part / num_parts) for part in range(1, num_parts)
    }
    return sorted(
        {bucket_starts[min(index, len(bucket_starts) - 1)] for index in indices}
    )


@dataclass(kw_only=True)
class LogJob(StagedJob):
    """A job that processes a log's valid messages exactly once, in arrival order.

    Results don't depend on how the log is split into files, and deduplication has no time limit.
    Late messages are never dropped: a message appended after newer ones have already been
    processed is processed next.

    Attributes:
        strict: Fail on an invalid message instead of quarantining it.
        wall_clock: Drive timers from the server's clock once the job has caught up. Otherwise the
            latest message timestamp drives them, which makes replays reproducible.
    """

    strict: bool = False
    wall_clock: bool = False

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of raw messages. Replaying the latest batch is idempotent."""
        arrival_ms = F.unix_millis("msg_ts")
        row_count, feed_count, min_ms, max_ms = batch_df.agg(
            F.count("feed"),
            F.count_distinct("feed") if self.batch_size else F.lit(1),
            F.min(F.when(F.isnotnull("feed"), arrival_ms)),
            F.coalesce(F.max(arrival_ms), F.lit(BEGINNING_MS)),
        ).first()
        self._batch_rows.append((batch_id, row_count))
        accepted_df = None
        if row_count:
            self._refuse_if_complete(batch_id)
            messages_df = batch_df.filter("feed IS NOT NULL").drop("feed")
            accepted_df = self._accept(messages_df, batch_id, min_ms, max_ms)
        until_ms = END_MS if self._is_last(batch_id) else max_ms
        self._pass_on(
            batch_id, accepted_df, until_ms, self._step_count(row_count, feed_count)
        )

    @abstractmethod
    def _topics(self) -> Collection[str]:
        """Return the topics that the job reads."""

    @abstractmethod
    def _decode(self, messages_df: DataFrame) -> DataFrame:
        """Add the typed fields and a ``status`` column to raw messages."""

    def _start(self, **trigger) -> StreamingQuery:
        for stage in self.stages:
            stage.prompt_timers = not (self.wall_clock and "processingTime" in trigger)
        return super()._start(**trigger)

    def _writer(self) -> DataStreamWriter:
        messages_df = log.stream_log(
            self.spark, self.source, self._topics(), whole=True
        )
        if self.wall_clock:
            # Heartbeat rows have a null ``feed`` and only advance the clock.
            reader = self.spark.readStream.format("rate-micro-batch").option(
                "rowsPerBatch", 1
            )
            heartbeat_df = (
                reader.option("numPartitions", 1).load().selectExpr("now() AS msg_ts")
            )
            messages_df = union_by_name(messages_df, heartbeat_df)
        return messages_df.writeStream.foreachBatch(self.process_batch)

    def _accept(
        self, messages_df: DataFrame, batch_id: int, min_ms: int, max_ms: int
    ) -> DataFrame:
        """Deduplicate and decode messages, quarantine the invalid ones and return the rest."""
        path = f"{self.state_dir}/delivered"
        delivered = TimePartitionedTable(
            self.spark, path, _DELIVERED_SCHEMA, "arrival_ms"
        )
        # Duplicates share the original's arrival time, so only this time range needs checking.
        seen_df = delivered.read(min_ms, range(batch_id)).filter(
            F.col("arrival_ms") <= max_ms
        )
        new_df = log.deduplicate_by_offset_block(messages_df).join(
            seen_df, list(log.POSITION), "left_anti"
        )
        decoded_df = log.drop_valid_payloads(self._decode(new_df))
        decoded_df = files.write_staging_table(
            self.spark, decoded_df, f"{self._staging_dir}/messages"
        )
        if self.strict:
            log.require_valid(decoded_df).count()
        offsets_df = decoded_df.selectExpr(
            *log.POSITION, "unix_millis(msg_ts) AS arrival_ms"
        )
        rejected_df = log.rejected(decoded_df)
        write_rejected = partial(
            files.append_batch, rejected_df, self._quarantine_dir, batch_id
        )
        run_concurrently(
            self.spark,
            [partial(delivered.append, offsets_df, batch_id), write_rejected],
        )
        return log.with_arrival_order(log.accepted(decoded_df))


@dataclass(kw_only=True)
class ActivityJob(LogJob):
    """A job that decodes the raw activity topics into an activity DataFrame.

    Attributes:
        topics: Mapping from activity type to input topic.
    """

    topics: Mapping[str, str] = field(
        default_factory=activity_messages.DEFAULT_TOPICS.copy
    )

    def _topics(self) -> Collection[str]:
        return self.topics.values()

    def _decode(self, messages_df: DataFrame) -> DataFrame:
        return activity_messages.decode(messages_df, self.topics)
