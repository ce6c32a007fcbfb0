"""Small input tables. All users, pages, queries and damaged messages are made up for the tests."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from seektrail.plans.stores import NUMBER_STORES, STUDY_STORE, WINDOW_STORE
from seektrail.sources.archive import (
    SOURCE_SPECIFIC_COLUMNS,
    REQUEST_SCHEMA,
    table_path,
    table_schema,
)
from seektrail.sources.log import LOG_SCHEMA
from seektrail.vocabulary import METRICS, SOURCES

# A timestamp in March 2025 that coincides with a five-hourly expiry sweep.
T0 = 1_742_760_000_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_JSON_NAMES = {
    "user_id": "userId",
    "study_id": "studyId",
    "url": "url",
    "visit_state": "state",
    "bookmark_action": "action",
    "relevant": "relevant",
    "user_made": "userMade",
    "key_code": "keyCode",
    "query_text": "query",
    "event_type": "type",
    "event_source": "source",
}


def record(source: str, user: str, ms: int, url: str, **source_fields) -> dict:
    """Build a record `ms` after T0 with no arrival delay. ``msg_ts`` is in microseconds."""
    common_fields = {
        "user_id": user,
        "study_id": f"study-{user}",
        "url": url,
        "ts_ms": T0 + ms,
    }
    return {
        "source": source,
        **common_fields,
        "msg_ts": (T0 + ms) * 1000,
        **source_fields,
    }


def enter(user: str, ms: int, url: str, **changes) -> dict:
    return record("visits", user, ms, url, visit_state="PageEnter") | changes


def leave(user: str, ms: int, url: str, **changes) -> dict:
    return record("visits", user, ms, url, visit_state="PageExit") | changes


def mark(user: str, ms: int, url: str, action: str = "Bookmark", **changes) -> dict:
    flags = {"relevant": True, "user_made": True}
    return record("bookmarks", user, ms, url, bookmark_action=action, **flags) | changes


def keystroke(user: str, ms: int, url: str = "/session/search", **changes) -> dict:
    return record("keystrokes", user, ms, url, key_code=65) | changes


def query(user: str, ms: int, text: str, **changes) -> dict:
    return (
        record("search_queries", user, ms, "/session/search", query_text=text) | changes
    )


def event(user: str, ms: int, kind: str = "ChallengeStarted", **changes) -> dict:
    return (
        record("app_events", user, ms, "/", event_type=kind, event_source="web")
        | changes
    )


def assign_seq(records: list[dict]) -> list[dict]:
    """Return the records with ``seq`` defaulting to their 1-based position in the list."""
    return [{"seq": seq} | row for seq, row in enumerate(records, 1)]


def split_into_chunks(rows: list, num_chunks: int) -> list[list]:
    """Split the rows into consecutive chunks of roughly equal size."""
    bounds = [len(rows) * i // num_chunks for i in range(num_chunks + 1)]
    return [rows[start:end] for start, end in pairwise(bounds)]


def _add_file(data_dir: Path, table: str, rows: list[dict], schema: str) -> None:
    columns = (column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)
    # The streaming file source orders files by modification time, so each must be distinct.
    os.utime(path, (T0 // 1000 + file_index, T0 // 1000 + file_index))


def write_archive(data_dir: Path, records: list[dict]) -> str:
    """Append one file to each of the five archive tables."""
    records = assign_seq(records)
    for source in SOURCES:
        rows = [row for row in records if row["source"] == source]
        _add_file(data_dir, source, rows, table_schema(source))
    return str(data_dir)


def write_log(
    data_dir: Path, messages: list[dict], table: str = "activity_messages"
) -> str:
    """Append one file to a message log."""
    _add_file(data_dir, table, messages, LOG_SCHEMA)
    return str(data_dir)


def write_requests(data_dir: Path, requests: list[dict]) -> None:
    _add_file(data_dir, "state_requests", requests, REQUEST_SCHEMA)


def message(
    topic: str, offset: int, value, key: str | bytes | None = "u", **changes
) -> dict:
    """Build a log row, serializing a dict value as JSON and encoding strings as UTF-8."""
    if isinstance(value, dict):
        value = json.dumps(value)
    key, value = (
        part.encode() if isinstance(part, str) else part for part in (key, value)
    )
    metadata = {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_ts": T0 * 1000,
    }
    return metadata | {"msg_key": key, "msg_value": value} | changes


def as_messages(records: list[dict]) -> list[dict]:
    """Convert records to log messages in arrival order, including flat and duplicate messages."""
    messages = []
    for offset, row in enumerate(records, 1):
        columns = (
            "user_id",
            "study_id",
            "url",
            *SOURCE_SPECIFIC_COLUMNS[row["source"]],
        )
        fields = {_JSON_NAMES[column]: row[column] for column in columns}
        if offset % 7:
            value = {"payload": fields | {"localTimeStamp": row["ts_ms"]}}
        else:
            value = fields | {"localTimestamp": row["ts_ms"]}
        msg = message(
            row["source"], offset, value, row["user_id"], msg_ts=row["msg_ts"]
        )
        messages += [msg | {"msg_partition": row.get("partition", 0)}] * (
            1 + (offset % 5 == 0)
        )
    sort_columns = ("msg_ts", "topic", "msg_partition", "msg_offset")
    return sorted(messages, key=lambda msg: [msg[column] for column in sort_columns])


_USERS = ["shared"] * 8 + ["ana", "Ana", "bo,b-1", "zoë", "", None]
_PAGES = [
    "/page/a",
    "/page/b",
    "/page/c",
    "/page/é,1",
    "/page/A",
    "/session/search-result?page=2",
]
_OTHER_URLS = ["/session/search", "/session/search-result?q=x", "/Page/a", "/", None]
_WORDS = ["solar", "Wind", "wind", '"tide', "l'eau", "“sun”", "\t", "café", "🔎"]

# Inter-arrival times in milliseconds and their weights: many ties, plus gaps near the wait,
# session and sweep thresholds.
_STEPS_MS = [0, 1, 250, 1000, 20_000, 60_000, 300_000, 3_600_000, 3_600_001, 14_400_000]
_STEP_WEIGHTS = [25, 5, 25, 25, 10, 6, 2, 0.5, 0.5, 0.5]
# Client clock skews and their weights.
_ERRORS_MS = [
    0,
    -250,
    -1000,
    -30_000,
    1000,
    45_000,
    -600_000,
    -600_001,
    7_200_000,
    -9_000_000,
]
_ERROR_WEIGHTS = [50, 15, 10, 5, 5, 5, 1, 1, 2, 2]


def generate_messy_records(seed: int, size: int = 1500) -> list[dict]:
    """Generate random activity records in arrival order, about half of them from one user."""
    rng = random.Random(seed)
    choice = rng.choice
    records, now_ms = [], 0
    for _ in range(size):
        now_ms += rng.choices(_STEPS_MS, _STEP_WEIGHTS)[0]
        user = choice(_USERS)
        action = choice(["Bookmark"] * 5 + ["Unbookmark"] * 3 + ["Moved", None])
        flags = {
            flag: choice([True] * 8 + [False, None])
            for flag in ("relevant", "user_made")
        }
        state = choice(["PageEnter", "PageExit"] * 5 + ["PageBlur", None])
        text = choice([" ".join(rng.choices(_WORDS, k=rng.randrange(4)))] * 9 + [None])
        event_type = choice(
            ["ChallengeStarted", "FirstChallengeStarted", "challengestarted", "x", None]
        )
        candidates = [
            enter(user, now_ms, choice(_PAGES * 2 + _OTHER_URLS), visit_state=state),
            mark(user, now_ms, choice([*_PAGES, None]), action, **flags),
            keystroke(
                user,
                now_ms,
                choice(["/session/search"] * 9 + _OTHER_URLS),
                key_code=choice([8, 65]),
            ),
            query(user, now_ms, text),
            event(user, now_ms, event_type),
        ]
        row = rng.choices(candidates, [26, 14, 50, 6, 4])[0]
        row |= {
            "study_id": choice(["s1", "s1", "s2", "", None]),
            "partition": rng.randrange(2),
        }
        row["msg_ts"] += choice([0, 0, 500])
        if row["source"] != "bookmarks":
            clock_skew_ms = rng.choices(_ERRORS_MS, _ERROR_WEIGHTS)[0]
            row["ts_ms"] = row["ts_ms"] + clock_skew_ms if rng.random() < 0.98 else None
        records += [row] * rng.choices([1, 2], [20, 1])[0]
    return assign_seq(sorted(records, key=lambda row: row["msg_ts"]))


def generate_messy_metric_messages(seed: int, size: int = 400) -> list[dict]:
    """Generate random metric messages in arrival order, many of them on sweep boundaries."""
    rng = random.Random(seed)
    arrival_times_ms = sorted(
        rng.randrange(200) * 3_600_000 + rng.choice([-1, 0, 1]) for _ in range(size)
    )
    messages = []
    for offset, ms in enumerate(arrival_times_ms):
        topic = rng.choice(METRICS)
        user = rng.choice(_USERS)
        value = {
            "userId": user,
            "value": rng.choice([0, 1.5, offset, offset, None, "n/a"]),
            "type": rng.choice([topic] * 9 + [None]),
            "metadata": rng.choice([{"studyId": "s1"}, {"studyId": None}, None]),
        }
        body = rng.choice([value] * 18 + [None, '{"userId":'])
        msg = message(
            topic, offset, body, rng.choice([user, None]), msg_ts=(T0 + ms) * 1000
        )
        messages += [msg] * rng.choice([1, 1, 2])
    return messages


def generate_messy_requests(
    seed: int, records: list[dict], size: int = 400
) -> list[dict]:
    """Generate random state requests for the records' users, at or near the record timestamps."""
    rng = random.Random(seed)
    timestamps = [row["ts_ms"] for row in records if row["ts_ms"] is not None]
    minute_starts = [ts - ts % 60_000 for ts in timestamps]
    requests = []
    for request_id in range(size):
        store = rng.choice(
            [*NUMBER_STORES, STUDY_STORE, "unheard_of", *[WINDOW_STORE] * 4]
        )
        start = rng.choice(minute_starts)
        ranges = [
            (start, start + length) for length in (0, 59_999, 60_000, 9_000_000, -1)
        ]
        ranges += [
            (start + 1, 2**63 - 1),
            (-(2**63), 2**63 - 1),
            (start, None),
            (None, None),
        ]
        from_ms, to_ms = rng.choice(
            ranges if store == WINDOW_STORE else ranges[-2:] + ranges[-1:]
        )
        requests.append(
            {
                "request_id": request_id,
                "requested_at": (rng.choice(timestamps) + rng.choice([-1, 0, 0]))
                * 1000,
                "store_name": store,
                "lookup_key": rng.choice([*_USERS, "ana ", "nobody"]),
                "from_ms": from_ms,
                "to_ms": to_ms,
            }
        )
    return requests
