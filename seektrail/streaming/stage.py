"""A stateful streaming query that processes time steps in order.

Spark sends all rows for a key to one task, which does not scale to hot keys such as shared logins.
A stage therefore first resolves whatever needs no state within the step, using the same sliced
operators as the batch jobs. Only a per-key summary reaches the stateful operator.
"""

import threading
import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seektrail.functions.clock import BEGINNING_MS
from seektrail.operators.combine import union_by_name
from seektrail.session import session_settings
from seektrail.sources import files
from seektrail.sources.keyed_table import KeyedTable
from seektrail.workspace import scratch_dir

# Batch ids of the steps before the first ingestion micro-batch and after the last one.
SEED_BATCH_ID = -1
FINAL_BATCH_ID = 2**31 - 1

BUCKETS_SETTING = "spark.seektrail.stateBuckets"
_DEFAULT_BUCKETS = 4096

# Keep state on disk and checkpoint only each batch's changes, unless the session overrides this.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
}
_TIMER_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_settings_lock = threading.Lock()


class Step(NamedTuple):
    """One `part` of an ingestion batch, advancing the clock from `since_ms` to `until_ms`.

    Earlier steps finalized everything before `since_ms`, and no later row will take effect before
    `until_ms`. An `idle` step has no rows.
    """

    batch_id: int = SEED_BATCH_ID - 1
    part: int = 0
    since_ms: int = BEGINNING_MS
    until_ms: int = BEGINNING_MS
    idle: bool = False


@dataclass
class Stage(ABC):
    """A streaming query with its checkpoint and input in `folder`. Each step is one micro-batch.

    The input has the `COLUMNS` from `_summarise`, ``key`` and ``summary`` for `keyed_state`, and
    the step's ``until_ms``. An extra heartbeat row, with only an empty ``key``, advances the clock.

    Attributes:
        prompt_timers: Run a no-data micro-batch after each step to fire due timers. Otherwise they
            fire with the next step, which halves the work if steps arrive continuously. An idle
            step then also runs while ingestion prepares the next one.
    """

    COLUMNS: ClassVar[str]
    OUTPUT_MODE: ClassVar[str] = "append"

    spark: SparkSession
    folder: str
    prompt_timers: bool = field(default=True, init=False)
    query: StreamingQuery | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        self._staging_dir = scratch_dir(self.spark, "staging")
        self._step_running = False

    def feed(self, step: Step, df: DataFrame | None) -> bool:
        """Submit a step and wait for it to commit. Return whether the step was new.

        Without `prompt_timers`, waiting for an idle step is deferred to the next call. The step is
        already persisted, so a restart completes it.
        """
        if not (self.query and self.query.isActive):
            self._await_step()
            self._start()
        last_step = self.last_step()
        if (step.batch_id, step.part) <= (last_step.batch_id, last_step.part):
            return False
        step_dir = files.claim_path(self.spark, self._step_folder(step))
        if step.idle and not self._needs_clock(step):
            self._await_step()
            files.touch(self.spark, f"{step_dir}/_idle")
        else:
            self._submit(step, df, step_dir)
        if self.prompt_timers or not step.idle:
            self._await_step()
        files.delete_claimed_path(self.spark, self._step_folder(last_step))
        return True

    def last_step(self) -> Step:
        """Return the most recently submitted step."""
        names = (
            path.rpartition("/")[2]
            for path in files.glob(self.spark, self._step_folder("*"))
        )
        return max((Step(*map(int, name.split("_"))) for name in names), default=Step())

    def stop(self) -> None:
        """Wait for any running step, then stop the query. The next step restarts it."""
        if self.query:
            try:
                self._await_step()
            finally:
                self.query.stop()

    def tidy(self) -> None:
        """Clean up data retained only for replaying the last micro-batch."""

    @abstractmethod
    def _summarise(self, step: Step, df: DataFrame) -> DataFrame:
        """Pre-aggregate a step's rows into the query's input."""

    @abstractmethod
    def _update(self, stream: DataFrame) -> DataFrame:
        """Build the stateful query plan."""

    @abstractmethod
    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of the plan's output. Must be idempotent."""

    def _needs_clock(self, step: Step) -> bool:
        """Return whether an idle step must advance the clock because work may be due."""
        return False

    def _submit(self, step: Step, df: DataFrame | None, step_dir: str) -> None:
        """Write a step's input, and publish it to the query once the previous step commits."""
        if not step.idle:
            # A summary may read tables that the previous step is still writing.
            self._await_step()
        temp_dir = f"{self.folder}/unfinished/{uuid.uuid4().hex}"
        self._input(step, df).write.parquet(temp_dir)
        self._await_step()
        files.rename(self.spark, temp_dir, step_dir)
        self._step_running = True

    def _await_step(self) -> None:
        """Wait for any running step to commit, and raise its error if it failed."""
        if self._step_running:
            self._step_running = False
            self.query.processAllAvailable()

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for repeated reads. The next batch reuses the directory."""
        return files.write_staging_table(self.spark, df, f"{self._staging_dir}/{name}")

    def _step_input(self, step: Step) -> DataFrame:
        """Read the current step's input as a batch, for work that need not wait for state."""
        return self.spark.read.schema(self._schema()).parquet(self._step_folder(step))

    def _schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.COLUMNS}, key string, summary string, until_ms bigint"
        )

    def _input(self, step: Step, df: DataFrame | None) -> DataFrame:
        heartbeat = self.spark.sql("SELECT '' AS key")
        input_df = (
            heartbeat
            if step.idle
            else union_by_name(self._summarise(step, df), heartbeat).to(self._schema())
        )
        return input_df.withColumn("until_ms", F.lit(step.until_ms).cast("bigint"))

    def _step_folder(self, step: Step | str) -> str:
        name = (
            step
            if isinstance(step, str)
            else "_".join(str(int(value)) for value in step)
        )
        return f"{self.folder}/steps/{name}"

    def _start(self) -> None:
        """Start the query and complete any step that a previous run left unfinished."""
        steps = files.stream_parquet(
            self.spark, self._step_folder("*"), self._schema(), whole=True
        )
        writer = self._update(steps.drop("feed")).writeStream.outputMode(
            self.OUTPUT_MODE
        )
        writer.foreachBatch(self._write).option(
            "checkpointLocation", _checkpoint_path(self.folder)
        )
        with _settings_lock:
            settings = {
                name: self.spark.conf.get(name, v)
                for name, v in _DEFAULT_SETTINGS.items()
            }
            with session_settings(
                self.spark, settings | {_TIMER_BATCHES: str(self.prompt_timers)}
            ):
                self.query = writer.start()
        self.query.processAllAvailable()


@dataclass
class TableStage(Stage):
    """A stage that upserts the new and changed rows from its plan into `table`."""

    OUTPUT_MODE = "update"

    table: KeyedTable

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._stage("rows", batch_df), batch_id)


def get_state_bucket_count(spark: SparkSession) -> int:
    """Return the number of state rows that `keyed_state` buckets its keys into."""
    return int(spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))


def get_last_committed_batch_id(spark: SparkSession, stage_dir: str) -> int:
    """Return the last committed micro-batch id for the stage at `stage_dir`, or -1 if none."""
    commits = files.glob(spark, f"{_checkpoint_path(stage_dir)}/commits/[0-9]*")
    return max((int(path.rpartition("/")[2]) for path in commits), default=-1)


def read_committed_state(
    spark: SparkSession, stage_dir: str, operator_name: str
) -> DataFrame | None:
    """Read the committed ``key`` and ``value`` state rows of the named operator.

    Return None if the stage has no commits or no such operator.
    """
    batch_id = get_last_committed_batch_id(spark, stage_dir)
    if batch_id < 0:
        return None
    # The reader needs the state store coordinator, which starts with the streaming query manager.
    _ = spark.streams
    operators = spark.read.format("state-metadata").load(_checkpoint_path(stage_dir))
    operator = operators.filter(F.col("operatorName") == operator_name).first()
    if not operator:
        return None
    reader = spark.read.format("statestore").options(
        batchId=batch_id, operatorId=operator.operatorId
    )
    return reader.load(_checkpoint_path(stage_dir))


def _checkpoint_path(stage_dir: str) -> str:
    return f"{stage_dir}/checkpoint"
