"""Streaming state per user and url: whether the page was seen, is bookmarked, or is open.

All three are boolean flags. An open or close event counts only if it changes the flag. Within a
step, events between two close events can be resolved without state, so only the first and last few
events per key and sweep period reach Spark's state store, regardless of volume.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import Expiry, elapsed_ms
from seektrail.operators import bookmarks, pages
from seektrail.operators.combine import union_by_name
from seektrail.operators.ordered import (
    ORDER_COLUMNS,
    first_per_key,
    build_span_segments,
)
from seektrail.operators.pages import USER_PAGE_KEYS
from seektrail.sources.log import ORIGIN_TYPE
from seektrail.streaming import keyed_state
from seektrail.streaming.keyed_state import UpdateResult, UpdateFunction
from seektrail.streaming.stage import read_committed_state
from seektrail.vocabulary import PAGE_ENTER, PAGE_EXIT, RELEVANT_BOOKMARKS, TOTAL_COVER

# A closed visit of any duration. The other two flags are named after the metric they feed.
VISIT = "visit"

CHANGE_COLUMNS = (
    "user_id string, url string, metric_type string, amount double, at_ms bigint,"
    f" origin {ORIGIN_TYPE}"
)

_FLAG_KEYS = (*USER_PAGE_KEYS, "metric_type", "sweep_ms")
_KEY_COLUMNS = "user_id string, url string"


def apply_moves(summary: dict, held: dict, now_ms: int) -> UpdateResult:
    """Apply one key's events. `held` maps each active flag to its start and expiry times."""
    changes = []
    for event in summary.get("moves", ()):
        held, flag = _drop_expired(held, event["at_ms"]), event["metric_type"]
        if event["opens"] and flag not in held:
            held[flag] = {
                name: event[name] for name in ("ts_ms", "expires_ms") if name in event
            }
            if flag != VISIT:
                changes.append(event | {"amount": 1})
        elif not event["opens"] and flag in held:
            duration_ms = event["ts_ms"] - held.pop(flag)["ts_ms"]
            changes.append(
                event | {"amount": float(duration_ms) if flag == VISIT else -1}
            )
    held = _drop_expired(held, now_ms)
    deadlines = (
        entry["expires_ms"] for entry in held.values() if "expires_ms" in entry
    )
    return UpdateResult(changes, held, min(deadlines, default=None))


@dataclass(frozen=True)
class PageState:
    """Stage building blocks that track the flags listed in `switches`.

    Timers evict keys at the sweeps defined by `expiry`. Without expiry a page stays seen forever,
    so that flag uses Spark's built-in deduplication and avoids running Python.
    """

    switches: Collection[str]
    expiry: Expiry | None = None

    def summarise(
        self,
        activity: DataFrame,
        materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the changes resolved within a step, plus summaries of events that need state.

        Both derive from the same paired events, which `materialize` can store to avoid recomputing.
        """
        visits = pages.page_visits(activity)
        visit_state = F.col("visit_state")
        passthrough, toggles, unresolved = [], [], []
        if TOTAL_COVER in self.switches:
            first_visits = first_per_key(
                self._moves(TOTAL_COVER, visits, F.lit(True)), _FLAG_KEYS
            )
            (unresolved if self.expiry else passthrough).append(
                first_visits.withColumn("amount", F.lit(1.0))
            )
        if RELEVANT_BOOKMARKS in self.switches:
            bookmark_toggles = bookmarks.get_toggles(activity)
            toggles.append(
                self._moves(RELEVANT_BOOKMARKS, bookmark_toggles, F.col("opens"))
            )
        if VISIT in self.switches:
            visit_toggles = visits.filter(visit_state.isin(PAGE_ENTER, PAGE_EXIT))
            toggles.append(self._moves(VISIT, visit_toggles, visit_state == PAGE_ENTER))
        if toggles:
            endpoints = materialize(_get_span_endpoints(union_by_name(*toggles)))
            passthrough.append(
                endpoints.filter("settled AND amount IS NOT NULL").drop("url")
            )
            unresolved.append(endpoints.filter("NOT settled"))
        return union_by_name(
            *passthrough,
            *([self._summaries(union_by_name(*unresolved))] if unresolved else []),
        )

    def changes(
        self,
        stream: DataFrame,
        update_fn: UpdateFunction = apply_moves,
        columns: str = CHANGE_COLUMNS,
    ) -> DataFrame:
        """Resolve the output of `summarise` against state. Other rows must have a null ``url``.

        ``amount`` is 1 for a new page, 1 or -1 for a bookmark, and a closed visit's duration in ms.
        """
        dedup_flags = set() if self.expiry else {TOTAL_COVER} & set(self.switches)
        other_rows = stream.filter("url IS NULL")
        if set(self.switches) - dedup_flags:
            other_rows = keyed_state.with_state(
                other_rows, update_fn, columns, timers=bool(self.expiry)
            )
        new_pages = stream.filter("url IS NOT NULL").dropDuplicates(
            list(USER_PAGE_KEYS)
        )
        return union_by_name(other_rows, new_pages) if dedup_flags else other_rows

    def _moves(self, flag: str, df: DataFrame, opens: Column) -> DataFrame:
        can_expire = self.expiry and flag != VISIT
        sweep = (
            self.expiry.last_sweep(F.col("at_ms"))
            if can_expire
            else F.lit(None).cast("bigint")
        )
        event_columns = {"metric_type": F.lit(flag), "sweep_ms": sweep, "opens": opens}
        return df.withColumns(event_columns).select(
            *_FLAG_KEYS, *ORDER_COLUMNS, "ts_ms", "opens"
        )

    def _summaries(self, events: DataFrame) -> DataFrame:
        fields = [*ORDER_COLUMNS, "metric_type", "opens", "ts_ms"]
        if self.expiry:
            deadline = F.when(
                F.isnotnull("sweep_ms"), self.expiry.deadline(F.col("at_ms"))
            )
            fields.append(deadline.alias("expires_ms"))
        sorted_events = F.sort_array(F.collect_list(F.struct(*fields))).alias("moves")
        return keyed_state.pack_summaries(
            events.groupBy(*USER_PAGE_KEYS).agg(sorted_events), USER_PAGE_KEYS
        )


def read_active_flags(spark: SparkSession, stage_dir: str, flag: str) -> DataFrame:
    """Read each user and url for which `flag` is active in the stage at `stage_dir`.

    ``ts_ms`` and ``expires_ms`` are the start and expiry times. Both are null for seen pages that
    never expire.
    """
    state_schema = f"{flag} struct<ts_ms: bigint, expires_ms: bigint>"
    state_df = keyed_state.read_state(spark, stage_dir, _KEY_COLUMNS, state_schema)
    active_df = state_df.filter(F.isnotnull(flag)).select(*USER_PAGE_KEYS, f"{flag}.*")
    seen_df = (
        read_committed_state(spark, stage_dir, "dedupe")
        if flag == TOTAL_COVER
        else None
    )
    return (
        active_df
        if seen_df is None
        else union_by_name(active_df, seen_df.select("key.*"))
    )


def _get_span_endpoints(toggles: DataFrame) -> DataFrame:
    """Return the events that start or end a span segment, with their ``amount`` if ``settled``."""
    is_visit = F.col("metric_type") == VISIT
    close_amount = F.when(
        is_visit, elapsed_ms("opened.ts_ms", "closed.ts_ms")
    ).otherwise(-1)
    amount = F.when(~F.col("opens"), close_amount).when(~is_visit, 1)
    return (
        build_span_segments(toggles, _FLAG_KEYS, F.col("opens"))
        .filter("NOT settled OR opened IS NOT NULL")
        .selectExpr("*", "stack(2, opened, true, closed, false) AS (move, opens)")
        .filter("move IS NOT NULL")
        .select(*_FLAG_KEYS, "move.*", "opens", "settled", amount.alias("amount"))
    )


def _drop_expired(held: dict, now_ms: int) -> dict:
    return {
        flag: entry
        for flag, entry in held.items()
        if entry.get("expires_ms", now_ms + 1) > now_ms
    }
