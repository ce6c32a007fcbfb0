"""Wait-time clocks that emit ticks from when a user opens the search page until results appear.

A clock that starts and stops within one step needs no state. For other clocks, Spark stores the
start time, the user's study and a timer for the next tick. An idle step therefore reads no tables
and writes only its ticks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators import studies, waits
from seektrail.operators.combine import lookup, full_outer_join, union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS
from seektrail.operators.quirks import Quirks
from seektrail.operators.totals import as_metrics
from seektrail.operators.waits import MAX_WAIT_MS, TICK_MS
from seektrail.sources.log import ORIGIN_TYPE
from seektrail.streaming import keyed_state
from seektrail.streaming.keyed_state import UpdateResult
from seektrail.streaming.stage import Stage, Step
from seektrail.vocabulary import FIRST_QUERY_TIME

# The half-open interval [`at_ms`, `next.at_ms`) of a clock that started at `ts_ms`.
_INTERVAL_SCHEMA = (
    f"at_ms bigint, origin {ORIGIN_TYPE}, ts_ms bigint, next struct<at_ms: bigint>"
)
_STUDY_FIELD = "study struct<at_ms: bigint, study_id: string>"


@dataclass
class ClockStage(Stage):
    """Converts ticks to labelled metrics and passes them to `publish` with the micro-batch ID."""

    COLUMNS = f"user_id string, {_INTERVAL_SCHEMA}, {_STUDY_FIELD}"

    publish: Callable[[DataFrame, int], None]
    quirks: Quirks = Quirks()

    def _summarise(self, step: Step, activity: DataFrame) -> DataFrame:
        navigations = waits.get_search_navigations(activity)
        stop_event = F.when(F.isnotnull("next"), F.struct("next.at_ms"))
        clocks = self._stage(
            "clocks", waits.clocks(navigations).withColumn("next", stop_event)
        )
        first_tick, last_tick = waits.tick_range()
        completed = clocks.filter(F.isnotnull("next") & (first_tick <= last_tick))
        running = clocks.filter("next IS NULL")
        first_records = studies.get_first_studies(self.quirks.on_activity(activity))
        per_user = full_outer_join(
            ["user_id"],
            first_records.selectExpr("user_id", "struct(at_ms, study_id) AS study"),
            navigations.groupBy("user_id").agg(F.min("at_ms").alias("stop_ms")),
            completed.select(
                "user_id", F.struct(*ORDER_COLUMNS, "ts_ms", "next").alias("ticked")
            ),
            running.select("user_id", F.struct(*ORDER_COLUMNS, "ts_ms").alias("clock")),
        )
        return union_by_name(
            completed, keyed_state.pack_summaries(per_user, ["user_id"])
        )

    def _update(self, stream: DataFrame) -> DataFrame:
        return keyed_state.with_state(stream, run_clock, self.COLUMNS)

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        if self.last_step().idle:
            ticks = waits.generate_ticks_without_shuffle(
                rows.filter("at_ms IS NOT NULL"), keep=["study"]
            )
        else:
            rows = self._stage("rows", rows.filter("user_id IS NOT NULL"))
            if rows.isEmpty():
                return
            user_studies = rows.filter("at_ms IS NULL").selectExpr(
                "user_id", "study AS known"
            )
            enriched = lookup(
                rows.filter("at_ms IS NOT NULL"), user_studies, ["user_id"]
            )
            intervals = enriched.withColumn("study", F.coalesce("study", "known"))
            ticks = waits.generate_ticks(intervals, keep=["study"])
        self.publish(_as_metrics(ticks), batch_id)

    def _needs_clock(self, step: Step) -> bool:
        return True


def run_clock(summary: dict, state: dict, now_ms: int) -> UpdateResult:
    """Emit intervals up to `now_ms` for a user's clocks that cross a step boundary.

    The state holds the user's ``study``, the running ``clock``, and the last interval with a tick
    (``ticked``). If the step has its own completed intervals, an extra row supplies their study.
    """
    study = state.get("study") or summary.get("study")
    clock = state.get("clock")
    stopped = []
    if "stop_ms" in summary:
        stopped = _get_tick_interval(clock, summary["stop_ms"])
        clock = summary.get("clock")
    completed = [summary["ticked"]] if "ticked" in summary else []
    running = _get_tick_interval(clock, now_ms)
    *_, last_interval = state.get("ticked"), *stopped, *completed, *running

    clock = clock and clock | {"at_ms": max(clock["at_ms"], now_ms)}
    due_ms = _next_tick(clock)
    new_state = {
        "study": study,
        "ticked": last_interval,
        "clock": None if due_ms is None else clock,
    }
    rows = [*stopped, *running, *({} for _ in completed)]
    return UpdateResult(
        [row | {"study": study} for row in rows],
        {name: value for name, value in new_state.items() if value},
        None if due_ms is None else due_ms + 1,
    )


def running_clocks(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read the user and start time of each running clock from the state in `stage_dir`."""
    state = keyed_state.read_state(
        spark, stage_dir, "user_id string", "clock struct<ts_ms: bigint>"
    )
    return state.filter("clock IS NOT NULL").select("user_id", "clock.ts_ms")


def read_latest_ticks(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read each user's latest tick from the state in `stage_dir`."""
    state_schema = f"ticked struct<{_INTERVAL_SCHEMA}>, {_STUDY_FIELD}"
    state = keyed_state.read_state(spark, stage_dir, "user_id string", state_schema)
    intervals = state.filter("ticked IS NOT NULL").select(
        "user_id", "study", "ticked.*"
    )
    _, last_tick = waits.tick_range()
    return _as_metrics(
        intervals.withColumns(
            {"at_ms": last_tick, "waited_ms": last_tick - F.col("ts_ms")}
        )
    )


def _next_tick(clock: dict | None) -> int | None:
    if not clock:
        return None
    tick_ms = -(-max(clock["at_ms"], clock["ts_ms"]) // TICK_MS) * TICK_MS
    return tick_ms if tick_ms <= clock["ts_ms"] + MAX_WAIT_MS else None


def _get_tick_interval(clock: dict | None, until_ms: int) -> list[dict]:
    """Return the clock's interval up to `until_ms` in a list, or an empty list if it has no tick."""
    tick_ms = _next_tick(clock)
    return (
        []
        if tick_ms is None or tick_ms >= until_ms
        else [clock | {"next": {"at_ms": until_ms}}]
    )


def _as_metrics(ticks: DataFrame) -> DataFrame:
    is_user_known = F.coalesce(F.col("study.at_ms") <= F.col("at_ms"), F.lit(False))
    return as_metrics(
        ticks.select(
            "user_id",
            F.lit(FIRST_QUERY_TIME).alias("metric_type"),
            F.col("waited_ms").cast("double").alias("amount"),
            *ORDER_COLUMNS,
            F.when(is_user_known, F.col("study.study_id")).alias("study_id"),
            is_user_known.alias("user_known"),
        )
    )
