"""Supervisor alerts for stalled challenge attempts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import MINUTE_MS, floor_to
from seektrail.operators import markers, studies
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.totals import measure
from seektrail.sources import files, log
from seektrail.streaming import keyed_state
from seektrail.streaming.job import ActivityJob
from seektrail.streaming.keyed_state import UpdateResult
from seektrail.streaming.page_state import CHANGE_COLUMNS, PageState, apply_moves
from seektrail.streaming.stage import Stage, Step
from seektrail.vocabulary import (
    CHALLENGE_STARTED,
    IF_QUOTES,
    RELEVANT_BOOKMARKS,
    TOTAL_COVER,
)

_ALERT_SCHEMA = (
    "user_id string, start_ms bigint, alert_ms bigint, study_id string, queries bigint,"
    " new_pages bigint"
)
# Maps each per-attempt counter to the metric whose updates increment it.
_COUNT_METRICS = {
    "starts": CHALLENGE_STARTED,
    "queries": IF_QUOTES,
    "new_pages": TOTAL_COVER,
    "bookmarks": RELEVANT_BOOKMARKS,
}
_PAGE_STATE = PageState((TOTAL_COVER, RELEVANT_BOOKMARKS))


@dataclass(kw_only=True)
class StalledChallengesJob(ActivityJob):
    """Publish an alert for each attempt that has no relevant bookmark after `patience_ms`.

    Alerts are timer-driven, so they also fire for inactive users. A new start before the timeout
    replaces the attempt, and a bookmark counts even if it is later removed. Each alert includes
    the attempt's query and new page counts, and is never updated.
    """

    patience_ms: int = 5 * MINUTE_MS

    def __post_init__(self) -> None:
        if self.patience_ms <= 0:
            raise ValueError("an alert needs a positive time to wait")
        super().__post_init__()

    def result(self) -> DataFrame:
        return files.read_table(self.spark, f"{self.output_dir}/alerts", _ALERT_SCHEMA)

    def _rules(self) -> dict:
        return {"patience": self.patience_ms}

    def _stages(self) -> list[Stage]:
        alerts_dir = f"{self.output_dir}/alerts"
        attempts = _AttemptsStage(
            self.spark, f"{self.state_dir}/attempts", alerts_dir, self.patience_ms
        )
        return [_ProgressStage(self.spark, f"{self.state_dir}/pages", attempts)]


@dataclass
class _ProgressStage(Stage):
    """Detects new pages and bookmarks, and forwards them with challenge starts and queries."""

    COLUMNS = f"{CHANGE_COLUMNS}, study_id string"

    attempts: Stage

    def stop(self) -> None:
        super().stop()
        self.attempts.stop()

    def _summarise(self, step: Step, activity: DataFrame) -> DataFrame:
        first_records = studies.get_first_studies(activity)
        user_studies = first_records.selectExpr(
            "user_id", "struct(at_ms, study_id) AS study"
        )
        return union_by_name(
            _PAGE_STATE.summarise(activity),
            keyed_state.pack_summaries(user_studies, ["user_id"]),
            measure(markers.flag_quoted_queries(activity), IF_QUOTES),
            measure(markers.filter_challenge_starts(activity), CHALLENGE_STARTED),
        )

    def _update(self, stream: DataFrame) -> DataFrame:
        return _PAGE_STATE.changes(stream, _update_progress_state, self.COLUMNS)

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        self.attempts.feed(self.last_step(), self._stage("rows", rows))

    def _needs_clock(self, step: Step) -> bool:
        return True


def _update_progress_state(summary: dict, state: dict, now_ms: int) -> UpdateResult:
    """Update the page's flags for a key with a URL, or the user's study for a key without one."""
    if "study" not in summary:
        return apply_moves(summary, state, now_ms)
    first_study = state or summary["study"]
    return UpdateResult([first_study], first_study)


@dataclass
class _AttemptsStage(Stage):
    """Tracks attempts, keyed by user and the period in which they start.

    A period lasts `patience_ms`, so a key needs only the per-millisecond counts of its own period
    and the next. This bounds the input per key and reduces skew from shared logins.
    """

    COLUMNS = _ALERT_SCHEMA

    alerts_dir: str
    patience_ms: int

    def _summarise(self, step: Step, rows: DataFrame) -> DataFrame:
        counts = (
            F.count_if(F.col("metric_type") == m).alias(name)
            for name, m in _COUNT_METRICS.items()
        )
        counts_per_ms = (
            rows.filter("amount > 0").groupBy("user_id", "at_ms").agg(*counts)
        )
        period = floor_to(F.col("at_ms"), self.patience_ms)
        sorted_counts = F.sort_array(F.collect_list(F.struct("at_ms", *_COUNT_METRICS)))
        per_period = (
            counts_per_ms.withColumn(
                "period_ms", F.explode(F.array(period, period - self.patience_ms))
            )
            .groupBy("user_id", "period_ms")
            .agg(sorted_counts.alias("instants"))
            .withColumn("end_ms", F.col("period_ms") + self.patience_ms)
        )
        # Skip periods that are fully within the step and have no start: they can't have an attempt.
        has_start = F.expr(
            "exists(instants, at -> at.starts > 0 AND at.at_ms < end_ms)"
        )
        within_step = (F.col("period_ms") > step.since_ms) & (
            F.col("end_ms") <= step.until_ms
        )
        user_studies = rows.filter("metric_type IS NULL").select("user_id", "study_id")
        enriched = lookup(
            per_period.filter(has_start | ~within_step), user_studies, ["user_id"]
        )
        return keyed_state.pack_summaries(enriched, ["user_id", "period_ms"])

    def _update(self, stream: DataFrame) -> DataFrame:
        update_fn = partial(watch_attempts, patience_ms=self.patience_ms)
        return keyed_state.with_state(stream, update_fn, self.COLUMNS)

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        files.append_batch(
            rows.filter("user_id IS NOT NULL"), self.alerts_dir, batch_id
        )

    def _needs_clock(self, step: Step) -> bool:
        return True


def watch_attempts(
    summary: dict, state: dict, now_ms: int, patience_ms: int
) -> UpdateResult:
    """Add a period's per-millisecond counts to its latest attempt, and emit any alerts due.

    The state holds that ``attempt`` and the counts for the current millisecond (``instant``). These
    count towards a start with the same timestamp, even if it arrives in a later step.
    """
    attempt, counts, expired = state.get("attempt"), state.get("instant"), []
    for delta in summary.get("instants", ()):
        at_ms = delta["at_ms"]
        if attempt and attempt["alert_ms"] <= at_ms:
            expired, attempt = [*expired, attempt], None
        counts = (
            _add_counts(counts, delta) if counts and counts["at_ms"] == at_ms else delta
        )
        if counts["starts"]:
            interval = {"start_ms": at_ms, "alert_ms": at_ms + patience_ms}
            new_attempt = counts | interval | {"study_id": summary.get("study_id")}
            attempt = new_attempt if at_ms < summary["end_ms"] else None
        elif attempt:
            attempt = _add_counts(attempt, delta)
    if attempt and attempt["alert_ms"] <= now_ms:
        expired, attempt = [*expired, attempt], None

    new_state = {
        "attempt": attempt,
        "instant": counts and counts["at_ms"] >= now_ms and counts,
    }
    return UpdateResult(
        [candidate for candidate in expired if not candidate["bookmarks"]],
        {name: value for name, value in new_state.items() if value},
        attempt["alert_ms"] if attempt else now_ms + 1,
    )


def _add_counts(counts: dict, delta: dict) -> dict:
    return counts | {name: counts[name] + delta[name] for name in _COUNT_METRICS}


def stalled_challenge_alerts_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Alert whenever a user is five minutes into a challenge without a relevant bookmark."""
    return (
        StalledChallengesJob(spark, log.activity_log_path(data_dir), **options)
        .finish()
        .result()
    )
