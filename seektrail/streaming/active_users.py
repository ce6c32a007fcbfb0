"""Active user counts per study over sliding windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import MINUTE_MS, floor_to
from seektrail.operators.combine import union_by_name
from seektrail.sources import log
from seektrail.sources.keyed_table import KeyedTable
from seektrail.streaming.job import ActivityJob
from seektrail.streaming.stage import Stage, Step, TableStage
from seektrail.vocabulary import QUERIES

_WINDOW_KEYS = ["window_start_ms", "study_id"]
_SCHEMA = "study_id string, window_start_ms bigint, users bigint, messages bigint, queries bigint"


@dataclass(kw_only=True)
class ActiveUsersJob(ActivityJob):
    """Maintain a table of user, message and query counts per study and arrival-time window.

    A window starts every `slide_ms` and spans `slides` slide intervals. Windows never close, so
    late messages are always counted in the windows they belong to.
    """

    slide_ms: int = MINUTE_MS
    slides: int = 5

    def result(self) -> DataFrame:
        return self._table().read()

    def _rules(self) -> dict:
        return {"windows": (self.slide_ms, self.slides)}

    def _stages(self) -> list[Stage]:
        stage_dir = f"{self.state_dir}/windows"
        return [
            _ActiveUsersStage(
                self.spark, stage_dir, self._table(), self.slide_ms, self.slides
            )
        ]

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output_dir}/windows", _WINDOW_KEYS, _SCHEMA
        )


@dataclass
class _ActiveUsersStage(TableStage):
    COLUMNS = "window_start_ms bigint, study_id string, user_id string, messages bigint, queries bigint"

    slide_ms: int
    slides: int

    def _summarise(self, step: Step, activity: DataFrame) -> DataFrame:
        slot = floor_to(F.col("arrival_ms"), self.slide_ms).alias("slot_ms")
        query_count = F.count_if(F.col("source") == QUERIES).alias("queries")
        lookback_ms = (self.slides - 1) * self.slide_ms
        start = F.expr(
            f"explode(sequence(slot_ms - {lookback_ms}, slot_ms, {self.slide_ms}))"
        )
        return (
            activity.filter("study_id IS NOT NULL")
            .groupBy("study_id", "user_id", slot)
            .agg(F.count("*").alias("messages"), query_count)
            .withColumn("window_start_ms", start)
        )

    def _update(self, stream: DataFrame) -> DataFrame:
        activity = stream.filter("user_id IS NOT NULL")
        new_users = activity.select(*_WINDOW_KEYS, "user_id").dropDuplicates()
        sums = (F.sum(name).alias(name) for name in ("users", "messages", "queries"))
        return (
            union_by_name(activity, new_users.withColumn("users", F.lit(1)))
            .groupBy(*_WINDOW_KEYS)
            .agg(*sums)
        )


def active_users_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count active users per study in five-minute windows that slide every minute."""
    return (
        ActiveUsersJob(spark, log.activity_log_path(data_dir), **options)
        .catch_up()
        .result()
    )
