"""Spark-managed keyed state and timers, for stages that aggregate a step to one summary per key.

Summaries, state and output are passed to and from Python as JSON. Converting each key's row to a
pandas DataFrame with one column per field would take several times longer than all other work.

Spark adds milliseconds of overhead per group sent to Python, while an update takes microseconds.
Keys are therefore hashed into a fixed number of buckets, each with one state row and one timeout,
set to the earliest timer among its keys. ``spark.seektrail.stateBuckets`` sets the bucket count;
allow one bucket for every few thousand keys.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seektrail.functions.clock import END_MS
from seektrail.operators.combine import union_by_name
from seektrail.sources import files
from seektrail.streaming.stage import read_committed_state, get_state_bucket_count

# Sentinel watermark for the end of the input: the year 2255, near the maximum pandas timestamp.
_HORIZON_MS = 9_000_000_000_000
# Schema of a bucket's state row. Each key's state stays serialized until that key is updated.
_ENTRIES_TYPE = "map<string, struct<state: string, timer_ms: bigint>>"

_encode_compact_json = json.JSONEncoder(separators=(",", ":")).encode


class UpdateResult(NamedTuple):
    """The `rows` to emit, the new `state` (removed if empty) and an optional timer, `wake_ms`."""

    rows: list[dict]
    state: dict
    wake_ms: int | None = None


UpdateFunction = Callable[[dict, dict, int], UpdateResult]


def pack_summaries(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Serialize rows to JSON for `with_state`, omitting null fields. Expects one row per key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    key, summary = (F.to_json(F.struct(*cols)) for cols in (key_cols, value_cols))
    return df.select(key.alias("key"), summary.alias("summary"))


def with_state(
    df: DataFrame, update_fn: UpdateFunction, output_schema: str, timers: bool = True
) -> DataFrame:
    """Replace the `pack_summaries` rows in a stage's input with the rows that `update_fn` emits.

    `update_fn` receives a key's summary, its state and the current clock time. The summary is empty
    when a timer triggers the call, and the state is empty if the key has none. Emitted rows are
    merged with the key fields and parsed with `output_schema`. All other input rows pass through.
    """

    def update_bucket(
        _: tuple, pdfs: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator:
        watermark_ms = group_state.getCurrentWatermarkMs() if timers else 0
        entries = json.loads(group_state.get[0]) if group_state.exists else {}

        def apply_updates(
            calls: Iterable[tuple[str, dict, int]],
        ) -> Iterator[pd.DataFrame]:
            rows = []
            for key, summary, now_ms in calls:
                state = json.loads(entries.pop(key)["state"]) if key in entries else {}
                result = update_fn(summary, state, now_ms)
                if result.state:
                    entries[key] = _build_state_entry(result, watermark_ms)
                if result.rows:
                    key_fields = json.loads(key)
                    rows += [json.dumps(row | key_fields) for row in result.rows]
            if rows:
                yield pd.DataFrame({"row": rows})

        for pdf in () if group_state.hasTimedOut else pdfs:
            inputs = zip(pdf["key"], pdf["call"])
            yield from apply_updates(
                (key, *json.loads(call)) for key, call in inputs if key
            )
        due_keys = [
            key
            for key, entry in entries.items()
            if entry.get("timer_ms", END_MS) < watermark_ms
        ]
        clock_ms = END_MS if watermark_ms == _HORIZON_MS else watermark_ms
        yield from apply_updates((key, {}, clock_ms) for key in due_keys)
        _save_group_state(group_state, entries)

    call = F.concat(
        F.lit("["), "summary", F.lit(","), F.col("until_ms").cast("string"), F.lit("]")
    )
    bucket = F.pmod(F.xxhash64("key"), get_state_bucket_count(df.sparkSession)).alias(
        "bucket"
    )
    calls_df = df.where("key IS NOT NULL").select(
        bucket, "key", call.alias("call"), "until_ms"
    )
    if timers:
        # Rows carry the step's end time, so none is late and the watermark advances to that time.
        clamped_ms = f"least(greatest(until_ms, 0), {_HORIZON_MS - 1})"
        clock = F.timestamp_millis(
            F.expr(f"IF(until_ms = {END_MS}, {_HORIZON_MS}, {clamped_ms}) + 1")
        )
        calls_df = calls_df.withColumn("clock", clock).withWatermark(
            "clock", "1 millisecond"
        )
    timeout = (
        GroupStateTimeout.EventTimeTimeout if timers else GroupStateTimeout.NoTimeout
    )
    buckets = calls_df.drop("until_ms").groupBy("bucket")
    emitted_df = buckets.applyInPandasWithState(
        update_bucket, "row string", "state string", "append", timeout
    )
    passthrough_df = df.where("summary IS NULL").drop("key", "summary", "until_ms")
    return union_by_name(
        passthrough_df,
        emitted_df.select(F.inline(F.array(F.from_json("row", output_schema)))),
    )


def _build_state_entry(result: UpdateResult, watermark_ms: int) -> dict:
    entry = {"state": _encode_compact_json(result.state)}
    if result.wake_ms is not None:
        # A timer fires once the watermark has passed it, and can't be set behind the watermark.
        entry["timer_ms"] = max(min(result.wake_ms, _HORIZON_MS) - 1, watermark_ms, 1)
    return entry


def _save_group_state(group_state: GroupState, entries: dict[str, dict]) -> None:
    if not entries:
        group_state.remove()
        return
    group_state.update((_encode_compact_json(entries),))
    if timers := [
        entry["timer_ms"] for entry in entries.values() if "timer_ms" in entry
    ]:
        group_state.setTimeoutTimestamp(min(timers))


def read_state(
    spark: SparkSession, stage_dir: str, key_schema: str, state_schema: str
) -> DataFrame:
    """Read the keys and state of the stage in `stage_dir` as of its last commit."""
    state_df = read_committed_state(spark, stage_dir, "applyInPandasWithState")
    if state_df is None:
        return files.create_empty_df(spark, f"{key_schema}, {state_schema}")
    entries_df = state_df.select(
        F.explode(F.from_json("value.groupState.state", _ENTRIES_TYPE))
    )
    key = F.from_json("key", key_schema)
    state = F.from_json("value.state", state_schema)
    return entries_df.select(key.alias("key"), state.alias("state")).select(
        "key.*", "state.*"
    )
