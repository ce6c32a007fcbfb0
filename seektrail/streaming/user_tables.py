"""Per-user tables maintained incrementally from the raw activity log."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import MINUTE_MS, floor_to
from seektrail.operators import pages, studies, totals
from seektrail.operators.combine import union_by_name
from seektrail.operators.pages import USER_PAGE_KEYS
from seektrail.sources import files, log
from seektrail.sources.archive import read_activity
from seektrail.sources.keyed_table import KeyedTable
from seektrail.streaming.job import ActivityJob
from seektrail.streaming.page_state import CHANGE_COLUMNS, PageState
from seektrail.streaming.stage import SEED_BATCH_ID, Stage, Step, TableStage
from seektrail.vocabulary import BOOKMARKS, RELEVANT_BOOKMARKS, TOTAL_COVER, VISITS

_PAGE_STATE = PageState((TOTAL_COVER, RELEVANT_BOOKMARKS))


@dataclass(kw_only=True)
class FirstSeenStudyJob(ActivityJob):
    """Maintain a table that permanently maps each user to the study in their first message."""

    def result(self) -> DataFrame:
        return self._table().read()

    def _stages(self) -> list[Stage]:
        return [_NewUsersStage(self.spark, f"{self.state_dir}/users", self._table())]

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output_dir}/studies",
            ["user_id"],
            _NewUsersStage.COLUMNS,
        )


class _NewUsersStage(TableStage):
    COLUMNS = "user_id string, study_id string, arrival_ms bigint, topic string"

    def _summarise(self, step: Step, activity: DataFrame) -> DataFrame:
        arrival = log.arrival_ms().alias("arrival_ms")
        return studies.get_first_studies(activity).select("*", arrival, "origin.topic")

    def _update(self, stream: DataFrame) -> DataFrame:
        return stream.filter("user_id IS NOT NULL").dropDuplicates(["user_id"])


@dataclass(kw_only=True)
class CoverWindowsJob(ActivityJob):
    """Maintain a table of each user's new page count per tumbling window of arrival time."""

    topics: Mapping[str, str] = field(default_factory=lambda: {VISITS: VISITS})
    window_ms: int = MINUTE_MS

    def result(self) -> DataFrame:
        return self._table().read()

    def _rules(self) -> dict:
        return {"windows": self.window_ms}

    def _stages(self) -> list[Stage]:
        return [
            _NewPagesStage(
                self.spark, f"{self.state_dir}/pages", self._table(), self.window_ms
            )
        ]

    def _table(self) -> KeyedTable:
        schema = "user_id string, window_start_ms bigint, window_end_ms bigint, new_pages bigint"
        keys = ["window_start_ms", "user_id"]
        return KeyedTable(self.spark, f"{self.output_dir}/windows", keys, schema)


@dataclass
class _NewPagesStage(TableStage):
    COLUMNS = "user_id string, url string, window_start_ms bigint"

    window_ms: int

    def _summarise(self, step: Step, activity: DataFrame) -> DataFrame:
        window_start = floor_to(F.min("arrival_ms"), self.window_ms).alias(
            "window_start_ms"
        )
        return pages.page_visits(activity).groupBy(*USER_PAGE_KEYS).agg(window_start)

    def _update(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("user_id IS NOT NULL")
            .dropDuplicates(list(USER_PAGE_KEYS))
            .groupBy("user_id", "window_start_ms")
            .agg(F.count("*").alias("new_pages"))
            .withColumn("window_end_ms", F.col("window_start_ms") + self.window_ms)
        )


@dataclass(kw_only=True)
class WarmStartJob(ActivityJob):
    """Maintain each user's cover, bookmarks and precision, bootstrapped from the archive.

    Attributes:
        archive_dir: The archive directory. It is read once, before the first message, and its
            records are ordered before all log messages.
    """

    archive_dir: str
    topics: Mapping[str, str] = field(
        default_factory=lambda: {VISITS: VISITS, BOOKMARKS: BOOKMARKS}
    )

    def result(self) -> DataFrame:
        return self._table().read()

    def _stages(self) -> list[Stage]:
        return [_CountsStage(self.spark, f"{self.state_dir}/pages", self._table())]

    def _prepare(self) -> None:
        super()._prepare()
        marker = f"{self.state_dir}/seeded"
        if not files.exists(self.spark, marker):
            archived = read_activity(self.spark, self.archive_dir, VISITS, BOOKMARKS)
            self._feed(Step(SEED_BATCH_ID), log.with_record_origin(archived))
            files.touch(self.spark, marker)

    def _table(self) -> KeyedTable:
        schema = "user_id string, total_cover bigint, relevant_bookmarks bigint, search_precision double"
        return KeyedTable(self.spark, f"{self.output_dir}/values", ["user_id"], schema)


@dataclass
class _CountsStage(Stage):
    COLUMNS = CHANGE_COLUMNS

    table: KeyedTable

    def _summarise(self, step: Step, activity: DataFrame) -> DataFrame:
        return _PAGE_STATE.summarise(activity)

    def _update(self, stream: DataFrame) -> DataFrame:
        return _PAGE_STATE.changes(stream)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        value_cols = {
            metric: totals.VALUE_COLUMNS[metric] for metric in _PAGE_STATE.switches
        }
        amounts = {
            n: F.expr(f"IF(metric_type = '{m}', amount, NULL)")
            for m, n in value_cols.items()
        }
        changes = batch_df.filter("user_id IS NOT NULL").withColumn(
            "amount", F.expr("bigint(amount)")
        )
        deltas = self._stage(
            "rows", changes.withColumns(amounts).select("user_id", *amounts)
        )
        existing = self.table.read(before=batch_id, matching=deltas.select("user_id"))
        sums = (F.sum(name).alias(name) for name in value_cols.values())
        counts = union_by_name(deltas, existing).groupBy("user_id").agg(*sums)
        self.table.upsert(totals.with_precision(counts), batch_id)


def first_seen_study_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the table of each user's first-seen study from the raw log."""
    return (
        FirstSeenStudyJob(spark, log.activity_log_path(data_dir), **options)
        .catch_up()
        .result()
    )


def cover_per_minute_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the table of each user's new pages per minute from the raw visit topic."""
    return (
        CoverWindowsJob(spark, log.activity_log_path(data_dir), **options)
        .catch_up()
        .result()
    )


def warm_start_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Bootstrap cover and bookmarks from the archive, then update them from the raw log."""
    job = WarmStartJob(
        spark, log.activity_log_path(data_dir), archive_dir=data_dir, **options
    )
    return job.catch_up().result()
