"""Sessionization of user activity, and attribution of opened pages to queries."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import HOUR_MS, floor_to
from seektrail.operators import pages
from seektrail.operators.combine import union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, as_of
from seektrail.sources import files, log
from seektrail.streaming import keyed_state
from seektrail.streaming.job import ActivityJob
from seektrail.streaming.keyed_state import UpdateResult
from seektrail.streaming.stage import Stage, Step
from seektrail.vocabulary import QUERIES, VISITS

_SESSION_SCHEMA = "user_id string, start_ms bigint, end_ms bigint, messages bigint, queries bigint, pages bigint"
_ATTRIBUTION_SCHEMA = (
    "msg_partition int, msg_offset bigint, user_id string, url string, arrival_ms bigint,"
    " query_text string, since_query_ms bigint"
)
# Close to the maximum value of a Spark timestamp.
_LAST_TIMESTAMP_MS = 9 * 10**15


@dataclass(kw_only=True)
class SessionsJob(ActivityJob):
    """Group each user's messages into sessions, and write each session once it has ended.

    Attributes:
        idle_ms: The maximum inactivity gap within a session.
        page_buckets: The number of session windows that a session's distinct pages are hashed
            across, since a shared login's session may never end. They all open and close together.
    """

    idle_ms: int = HOUR_MS
    page_buckets: int = 16

    def result(self) -> DataFrame:
        return files.read_table(
            self.spark, f"{self.output_dir}/sessions", _SESSION_SCHEMA
        )

    def _rules(self) -> dict:
        return {"idle time": self.idle_ms, "page buckets": self.page_buckets}

    def _stages(self) -> list[Stage]:
        dirs = f"{self.state_dir}/sessions", f"{self.output_dir}/sessions"
        return [_SessionsStage(self.spark, *dirs, self.idle_ms, self.page_buckets)]


@dataclass
class _SessionsStage(Stage):
    COLUMNS = "user_id string, bucket bigint, at_ms bigint, messages bigint, queries bigint, url string"

    sessions_dir: str
    idle_ms: int
    buckets: int

    def _summarise(self, step: Step, activity: DataFrame) -> DataFrame:
        """Pre-aggregate activity per user and time slot.

        A slot is too short to contain a session-ending gap, so its first and last event times
        are enough to represent it.
        """
        slotted = activity.withColumn("slot", floor_to(F.col("at_ms"), self.idle_ms))
        slots = slotted.groupBy("user_id", "slot").agg(
            F.array_distinct(F.array(F.min("at_ms"), F.max("at_ms"))).alias("ends"),
            F.count("*").alias("messages"),
            F.count_if(F.col("source") == QUERIES).alias("queries"),
        )
        first_row_counts = {
            n: F.expr(f"IF(end + bucket = 0, {n}, 0)") for n in ("messages", "queries")
        }
        endpoints = slots.selectExpr(
            "*",
            "posexplode(ends) AS (end, at_ms)",
            f"explode(sequence(0L, {self.buckets - 1})) AS bucket",
        ).withColumns(first_row_counts)
        visits = pages.page_visits(slotted).groupBy("user_id", "slot", "url")
        bucket = F.pmod(F.xxhash64("url"), self.buckets).alias("bucket")
        return union_by_name(
            endpoints, visits.agg(F.min("at_ms").alias("at_ms"), bucket)
        )

    def _update(self, stream: DataFrame) -> DataFrame:
        event_time = F.timestamp_millis(
            F.coalesce("at_ms", F.least("until_ms", F.lit(_LAST_TIMESTAMP_MS)))
        )
        session = F.session_window("at", f"{self.idle_ms} milliseconds")
        return (
            stream.withColumn("at", event_time)
            .withWatermark("at", "1 millisecond")
            .groupBy("user_id", "bucket", session)
            .agg(
                F.min("at_ms").alias("start_ms"),
                F.max("at_ms").alias("end_ms"),
                F.sum("messages").alias("messages"),
                F.sum("queries").alias("queries"),
                F.size(F.collect_set("url")).alias("pages"),
            )
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        sums = (F.sum(name).alias(name) for name in ("messages", "queries", "pages"))
        by_session = batch_df.filter("user_id IS NOT NULL").groupBy(
            "user_id", "start_ms", "end_ms"
        )
        files.append_batch(by_session.agg(*sums), self.sessions_dir, batch_id)

    def _needs_clock(self, step: Step) -> bool:
        return True


@dataclass(kw_only=True)
class AttributionJob(ActivityJob):
    """Attribute each opened page to the user's most recent preceding query.

    This is an as-of join. An interval join of the two streams would first pair every page with
    every query of the past hour.

    Attributes:
        reach_ms: The attribution window. A page must arrive less than this long after the query.
    """

    topics: Mapping[str, str] = field(
        default_factory=lambda: {VISITS: VISITS, QUERIES: QUERIES}
    )
    reach_ms: int = HOUR_MS

    def result(self) -> DataFrame:
        return files.read_table(
            self.spark, f"{self.output_dir}/opens", _ATTRIBUTION_SCHEMA
        )

    def _stages(self) -> list[Stage]:
        dirs = f"{self.state_dir}/queries", f"{self.output_dir}/opens"
        return [_AttributionStage(self.spark, *dirs, self.reach_ms)]


@dataclass
class _AttributionStage(Stage):
    """Join page opens (rows with a ``url``) to queries (rows without one)."""

    COLUMNS = (
        f"user_id string, at_ms bigint, origin {log.ORIGIN_TYPE}, query_text string, url string,"
        " arrival_ms bigint"
    )

    opens_dir: str
    reach_ms: int

    def _summarise(self, step: Step, activity: DataFrame) -> DataFrame:
        query_cols = (*ORDER_COLUMNS, "query_text")
        page_cols = (*ORDER_COLUMNS, "url", "arrival_ms")
        queries = activity.filter(F.col("source") == QUERIES).select(
            "user_id", *query_cols
        )
        events = union_by_name(
            queries, pages.filter_page_enters(activity).select("user_id", *page_cols)
        )
        # A query in the same millisecond still matches, and it may arrive in the next step.
        is_pending = F.coalesce(F.col("arrival_ms") >= step.until_ms, F.lit(False))
        per_user = events.groupBy("user_id").agg(
            F.max(F.when(F.isnull("url"), F.struct(*query_cols))).alias("query"),
            F.collect_list(F.when(is_pending, F.struct(*page_cols))).alias("waiting"),
        )
        return union_by_name(
            events.filter(~is_pending),
            keyed_state.pack_summaries(per_user, ["user_id"]),
        )

    def _update(self, stream: DataFrame) -> DataFrame:
        update_fn = partial(_update_attribution_state, reach_ms=self.reach_ms)
        return keyed_state.with_state(stream, update_fn, self.COLUMNS)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._stage("rows", batch_df.filter("user_id IS NOT NULL"))
        page_opens = batch_df.filter("url IS NOT NULL").select(
            "origin.msg_partition",
            "origin.msg_offset",
            "user_id",
            "url",
            "arrival_ms",
            "at_ms",
        )
        if page_opens.isEmpty():
            return
        queries = batch_df.filter("url IS NULL").select(
            "user_id", *ORDER_COLUMNS, "query_text"
        )
        query_age_ms = F.col("at_ms") - F.col("query.at_ms")
        attribution_cols = {
            "query_text": F.when(
                query_age_ms < self.reach_ms, F.col("query.query_text")
            ),
            "since_query_ms": F.when(query_age_ms < self.reach_ms, query_age_ms),
        }
        attributed = as_of(page_opens, queries, ["user_id"], "query").withColumns(
            attribution_cols
        )
        files.append_batch(attributed.drop("at_ms", "query"), self.opens_dir, batch_id)

    def _needs_clock(self, step: Step) -> bool:
        return True


def _update_attribution_state(
    summary: dict, state: dict, now_ms: int, reach_ms: int
) -> UpdateResult:
    """Emit a user's latest query from earlier steps, and buffered page opens before `now_ms`."""
    page_opens = [*state.get("waiting", ()), *summary.get("waiting", ())]
    rows = [page for page in page_opens if page["at_ms"] < now_ms]
    rows += [state["query"]] if state.get("query") else []
    query = summary.get("query") or state.get("query")
    if pending := [page for page in page_opens if page["at_ms"] >= now_ms]:
        return UpdateResult(rows, {"query": query, "waiting": pending}, now_ms + 1)
    if query and query["at_ms"] + reach_ms > now_ms:
        return UpdateResult(rows, {"query": query}, query["at_ms"] + reach_ms)
    return UpdateResult(rows, {})


def search_sessions_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the raw log into sessions that end after an hour of inactivity."""
    return (
        SessionsJob(spark, log.activity_log_path(data_dir), **options).finish().result()
    )


def query_attribution_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Attribute each page opened in the raw log to the query that led to it."""
    return (
        AttributionJob(spark, log.activity_log_path(data_dir), **options)
        .finish()
        .result()
    )
