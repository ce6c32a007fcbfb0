"""Incremental computation of all metrics except the clock-driven one, one step at a time.

Spark's state store holds the state for each user and URL and emits increments, which the sliced
operators of the batch jobs add to each user's current values. Those values are stored in a table
because other jobs read them: one row per user and metric type, with one upsert per micro-batch.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import Expiry
from seektrail.operators import markers, studies, totals, writing
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.expiry import resets, filter_unexpired_gaps
from seektrail.operators.ordered import ORDER_COLUMNS, last_per_key
from seektrail.operators.quirks import Quirks
from seektrail.operators.totals import measure
from seektrail.session import run_concurrently
from seektrail.sources.keyed_table import KeyedTable, discard_superseded
from seektrail.sources.log import ORIGIN_TYPE
from seektrail.streaming.page_state import CHANGE_COLUMNS, VISIT, PageState
from seektrail.streaming.stage import Stage, Step, get_last_committed_batch_id
from seektrail.vocabulary import (
    CHALLENGE_STARTED,
    IF_QUOTES,
    METRICS,
    PAGE_STAY,
    PRECISION,
    RELEVANT_BOOKMARKS,
    TOTAL_COVER,
    TOTAL_PAGE_STAY,
    TOTALS,
    WRITING_TIME,
)

# Values of ``metric_type`` in addition to the metrics and `VISIT`.
STUDY = "study"
KEYSTROKE = "keystroke"
BOUNDARY = "boundary"

_DEPENDENT_METRICS = {
    TOTAL_COVER: {TOTAL_COVER, PRECISION},
    RELEVANT_BOOKMARKS: {RELEVANT_BOOKMARKS, PRECISION},
    VISIT: {PAGE_STAY, TOTAL_PAGE_STAY},
}
_STATEFUL_ROW_FILTER = "key IS NOT NULL OR url IS NOT NULL"
_MEASUREMENT_COLUMNS = ("user_id", "metric_type", "amount", *ORDER_COLUMNS)
_TYPING_EVENT_COLUMNS = ("user_id", *ORDER_COLUMNS, "ts_ms", "boundary_ms")
# A stored origin starts with its micro-batch ID so that it sorts before rows from later batches.
_STORED_FIELDS = (
    f"at_ms bigint, origin struct<batch_id: int, cause: {ORIGIN_TYPE}>, ts_ms bigint,"
    " expires_ms bigint"
)


def values_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of the latest row per user and metric type (the earliest for `STUDY`)."""
    schema = f"user_id string, metric_type string, amount double, study_id string, {_STORED_FIELDS}"
    return KeyedTable(spark, f"{base_dir}/values", ("user_id", "metric_type"), schema)


def typing_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of each user's boundaries and latest keystroke (null ``boundary_ms``)."""
    schema = f"user_id string, boundary_ms bigint, {_STORED_FIELDS}"
    return KeyedTable(spark, f"{base_dir}/typing", ("user_id", "boundary_ms"), schema)


@dataclass
class TotalsStage(Stage):
    """Passes updates to `metrics`, labelled by study, to `publish` with their micro-batch ID.

    Attributes:
        expiry: The policy for expiring idle totals and old keys. By default, nothing expires.
        quirks: The quirks to apply to the studies and the totals.
    """

    COLUMNS = f"{CHANGE_COLUMNS}, ts_ms bigint, study_id string"

    publish: Callable[[DataFrame, int], None]
    metrics: Collection[str] = METRICS
    expiry: Expiry | None = None
    quirks: Quirks = Quirks()

    def __post_init__(self) -> None:
        super().__post_init__()
        self._values = values_table(self.spark, self.folder)
        self._typing = typing_table(self.spark, self.folder)
        enabled_types = [
            name
            for name, metrics in _DEPENDENT_METRICS.items()
            if metrics & set(self.metrics)
        ]
        self._pages = PageState(enabled_types, self.expiry)

    def tidy(self) -> None:
        for table in (self._values, self._typing):
            discard_superseded(
                self.spark,
                table.path,
                get_last_committed_batch_id(self.spark, self.folder) + 1,
            )

    def _summarise(self, step: Step, activity: DataFrame) -> DataFrame:
        first_studies = studies.get_first_studies(self.quirks.on_activity(activity))
        summaries = [first_studies.withColumn("metric_type", F.lit(STUDY))]
        if self._pages.switches:
            summaries.append(
                self._pages.summarise(activity, partial(self._stage, "span_ends"))
            )
        if WRITING_TIME in self.metrics:
            summaries.append(_with_metric_type(writing.get_typing_events(activity)))
        if IF_QUOTES in self.metrics:
            summaries.append(
                measure(markers.flag_quoted_queries(activity), IF_QUOTES, "quoted")
            )
        if CHALLENGE_STARTED in self.metrics:
            summaries.append(
                measure(markers.filter_challenge_starts(activity), CHALLENGE_STARTED)
            )
        return union_by_name(*summaries)

    def _update(self, stream: DataFrame) -> DataFrame:
        return self._pages.changes(stream.filter(_STATEFUL_ROW_FILTER))

    def _needs_clock(self, step: Step) -> bool:
        return (
            bool(self.expiry)
            and self.expiry.sweeps_between(step.since_ms, step.until_ms) > 0
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        materialize_changes = cache(partial(self._stage, "changes", batch_df))
        # A timer-only batch does not even contain the row that advances the clock.
        if self.expiry and materialize_changes().isEmpty():
            return
        step = self.last_step()
        stateless_rows = _with_batch_origin(
            self._step_input(step).filter(f"NOT ({_STATEFUL_ROW_FILTER})"), batch_id
        )
        # Entries expire only at a sweep, which rewrites the tables, so they hold no expired rows.
        users = (
            None
            if self._needs_clock(step)
            else _filter_by_metric_type(stateless_rows, STUDY).select("user_id")
        )
        stored = self._values.read(batch_id, users)
        stored = self._stage("stored", stored) if batch_id else stored

        typing_actions = [
            partial(
                self._typing_gaps,
                _select_typing_events(stateless_rows),
                stored,
                batch_id,
                step,
            )
        ]
        actions = [
            materialize_changes,
            *(typing_actions if WRITING_TIME in self.metrics else []),
        ]
        changes, *typing_results = run_concurrently(self.spark, actions)
        new_rows = union_by_name(
            stateless_rows,
            _with_batch_origin(changes, batch_id),
            *(gaps for gaps, _ in typing_results),
        )
        self._commit(
            new_rows, [events for _, events in typing_results], stored, batch_id, step
        )

    def _commit(
        self,
        new_rows: DataFrame,
        typing_dfs: list[DataFrame],
        stored: DataFrame,
        batch_id: int,
        step: Step,
    ) -> None:
        """Publish the metric updates from `new_rows` and upsert the state for the next batch."""
        page_stays = measure(
            _filter_by_metric_type(new_rows, VISIT).filter("amount > 0"),
            TOTAL_PAGE_STAY,
            "amount",
        )
        increments = union_by_name(
            _filter_by_metric_type(new_rows, *TOTALS).select(*_MEASUREMENT_COLUMNS),
            page_stays,
        )
        measurements = union_by_name(
            self._running_values(increments, stored, batch_id),
            measure(page_stays, PAGE_STAY, "amount"),
            _filter_by_metric_type(new_rows, IF_QUOTES, CHALLENGE_STARTED).select(
                *_MEASUREMENT_COLUMNS
            ),
        )
        new_users = _filter_by_metric_type(new_rows, STUDY).join(
            _filter_by_metric_type(stored, STUDY), "user_id", "left_anti"
        )
        user_studies = union_by_name(
            new_users, _filter_by_metric_type(stored, STUDY)
        ).select("user_id", "study_id", "at_ms")
        # Once Spark knows how small the studies table is, it joins without shuffling the updates.
        actions = [
            partial(self._stage, "updates", measurements),
            partial(self._stage, "studies", user_studies),
        ]
        measurements, user_studies = run_concurrently(self.spark, actions)
        labelled = studies.with_study(
            _filter_by_metric_type(measurements, *self.metrics), user_studies
        )
        updates = labelled.withColumn("origin", F.col("origin.cause"))
        current_values = studies.with_study(
            last_per_key(measurements, self._values.keys), user_studies
        )
        entries = union_by_name(
            current_values, _filter_by_metric_type(new_rows, VISIT), new_users
        )

        def upsert(table: KeyedTable, *dfs: DataFrame) -> None:
            latest = last_per_key(
                union_by_name(*dfs).select(*table.schema.names), table.keys
            )
            is_unexpired = F.expr(f"expires_ms IS NULL OR expires_ms > {step.until_ms}")
            table.upsert(latest, batch_id, is_unexpired, purge=self._needs_clock(step))

        entries_with_expiry = entries.withColumn("expires_ms", self._deadline())
        writes = [
            partial(self.publish, totals.as_metrics(updates), batch_id),
            partial(
                upsert,
                self._values,
                entries_with_expiry,
                *map(_with_metric_type, typing_dfs),
            ),
            *(partial(upsert, self._typing, events) for events in typing_dfs),
        ]
        run_concurrently(self.spark, writes)

    def _running_values(
        self, increments: DataFrame, stored: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the running totals and precision after each increment."""
        combined = increments.unionByName(
            _filter_by_metric_type(stored, *TOTALS).select(*_MEASUREMENT_COLUMNS)
        )
        materialize = partial(self._stage, "first_gaps")
        combined = self.quirks.on_increments(
            combined, self.expiry, _is_from_batch(batch_id), materialize
        )
        return totals.compute_running_values(combined, self.expiry).filter(
            _is_from_batch(batch_id)
        )

    def _typing_gaps(
        self, trail: DataFrame, stored: DataFrame, batch_id: int, step: Step
    ) -> tuple[DataFrame, DataFrame]:
        """Return the gaps that count as writing time, and the typing events to store or expire."""
        previous_events = self._earlier_typing(
            trail, _select_typing_events(stored), batch_id
        )
        scan = partial(
            self._stage,
            "typing",
            writing.scan_arrivals(union_by_name(trail, previous_events)),
        )
        latest = last_per_key(trail, self._typing.keys).select(*_TYPING_EVENT_COLUMNS)
        scanned, trail = run_concurrently(
            self.spark, [scan, partial(self._stage, "trail", latest)]
        )
        gaps = writing.compute_arrival_gaps(scanned)
        if self.expiry:
            stored_totals = _filter_by_metric_type(stored, WRITING_TIME).selectExpr(
                "user_id", *ORDER_COLUMNS, "amount AS gap_ms"
            )
            gaps = filter_unexpired_gaps(
                union_by_name(self._stage("gaps", gaps), stored_totals), self.expiry
            )
        else:
            gaps = gaps.filter("cut_at_ms IS NULL")
        counted_gaps = self._stage(
            "counted_gaps", measure(gaps, WRITING_TIME, "gap_ms")
        )
        if self._needs_clock(step):
            trail = self._after_sweeps(trail, counted_gaps, batch_id, step)
        else:
            trail = trail.withColumn("expires_ms", F.lit(None).cast("bigint"))
        return counted_gaps.filter(_is_from_batch(batch_id)), trail

    def _earlier_typing(
        self, trail: DataFrame, latest_events: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the last stored keystroke and relevant boundaries of users with new keystrokes.

        A client's clock may move backwards, so the table retains every boundary. Of the boundaries
        timestamped before all of a user's new keystrokes, only the last to arrive can affect the
        result. The others are therefore read only for users with a keystroke timestamped at or
        before their last boundary.
        """
        keystrokes = trail.filter("boundary_ms IS NULL")
        typing_users = keystrokes.groupBy("user_id").agg(
            F.min("ts_ms").alias("lowest_ms")
        )
        precedes_keystrokes = F.col("boundary_ms") < F.col("lowest_ms")
        out_of_order_users = (
            lookup(latest_events, typing_users, ["user_id"], "inner")
            .filter(~precedes_keystrokes)
            .select("user_id")
        )
        stored = union_by_name(
            latest_events,
            self._typing.read(batch_id, out_of_order_users).select(
                *_TYPING_EVENT_COLUMNS
            ),
        )
        candidates = lookup(stored, typing_users, ["user_id"], "inner").withColumns(
            {
                "below": precedes_keystrokes,
                "above_ms": F.when(~precedes_keystrokes, F.col("boundary_ms")),
            }
        )
        return last_per_key(candidates, ["user_id", "below", "above_ms"]).select(
            *_TYPING_EVENT_COLUMNS
        )

    def _after_sweeps(
        self, trail: DataFrame, counted_gaps: DataFrame, batch_id: int, step: Step
    ) -> DataFrame:
        """Set ``expires_ms`` on the keystrokes and boundaries of users whose total just expired."""
        latest_resets = (
            resets(counted_gaps, self.expiry)
            .filter(F.col("at_ms") <= step.until_ms)
            .groupBy("user_id")
            .agg(F.max("at_ms").alias("expires_ms"))
        )
        all_events = trail.union(
            self._typing.read(batch_id, latest_resets.select("user_id")).select(
                *_TYPING_EVENT_COLUMNS
            )
        )
        expires_ms = F.expr("IF(at_ms < expires_ms, expires_ms, NULL)")
        return lookup(all_events, latest_resets, ["user_id"]).withColumn(
            "expires_ms", expires_ms
        )

    def _deadline(self) -> Column:
        """Return an entry's expiry time, or null if it never expires."""
        if not self.expiry:
            return F.lit(None).cast("bigint")
        can_expire = F.col("metric_type").isin(*TOTALS, PRECISION, VISIT)
        return F.when(can_expire, self.expiry.deadline(F.col("at_ms")))


def _filter_by_metric_type(df: DataFrame, *metric_types: str) -> DataFrame:
    return df.filter(F.col("metric_type").isin(*metric_types))


def _with_metric_type(trail: DataFrame) -> DataFrame:
    metric_type = F.when(F.isnull("boundary_ms"), KEYSTROKE).otherwise(BOUNDARY)
    return trail.withColumn("metric_type", metric_type)


def _select_typing_events(df: DataFrame) -> DataFrame:
    boundary_ms = F.when(F.col("metric_type") == BOUNDARY, F.col("ts_ms"))
    return (
        _filter_by_metric_type(df, KEYSTROKE, BOUNDARY)
        .withColumn("boundary_ms", boundary_ms)
        .select(*_TYPING_EVENT_COLUMNS)
    )


def _with_batch_origin(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(
        "origin", F.expr(f"struct({batch_id} AS batch_id, origin AS cause)")
    )


def _is_from_batch(batch_id: int) -> Column:
    return F.col("origin.batch_id") == batch_id
