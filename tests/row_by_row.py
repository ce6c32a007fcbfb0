"""Row-by-row reference implementation of the live metrics, used to verify the streaming jobs."""

from collections import defaultdict
from dataclasses import dataclass, field

from seektrail.functions.clock import Expiry
from tests.compare import run_sql_definition

_UNIT_DIVISORS = {
    "writingtime": 1000,
    "pagestay": 1000,
    "totalpagestay": 1000,
    "firstquerytime": 1000,
}


@dataclass
class _UserState:
    expiry: Expiry | None
    first_gap_in_ms: bool
    published: list = field(default_factory=list)
    studies: list = field(default_factory=list)
    # Running totals and deduplication keys, each mapped to (value, last update time in ms).
    entries: dict = field(default_factory=dict)
    boundaries: list = field(default_factory=list)
    entered: dict = field(default_factory=dict)
    last_press: int | None = None
    waiting: dict | None = None
    ticked_until: int = 0

    def take(self, row: dict) -> None:
        self.tick(row["arrival_ms"])
        self.sweep(row["arrival_ms"])
        if row["topic"] != "visits" or row["is_page"]:
            self.studies.append(row["study_id"])
        getattr(self, row["topic"])(row)

    def publish(
        self, metric: str, raw_value: float, row: dict, emit_ms: int | None = None
    ) -> None:
        study_id = self.studies[0] if self.studies else None
        value = raw_value / _UNIT_DIVISORS.get(metric, 1)
        position = (row["topic"], row["msg_partition"], row["msg_offset"])
        timestamp_ms = emit_ms or row["arrival_ms"]
        self.published.append(
            (row["user_id"], metric, value, study_id, timestamp_ms, *position)
        )

    def add(self, metric: str, delta: int, row: dict) -> None:
        total = self.entries.get(metric, (0,))[0] + delta
        self.entries[metric] = (total, row["arrival_ms"])
        self.publish(metric, total, row)
        inputs = ("bmrelevant", "totalcover")
        if metric in inputs and all(name in self.entries for name in inputs):
            self.publish(
                "precision",
                self.entries[inputs[0]][0] / self.entries[inputs[1]][0],
                row,
            )

    def tick(self, until_ms: float) -> None:
        if self.waiting:
            start_ms = self.waiting["ts_ms"]
            for tick_ms in range(start_ms + -start_ms % 1000, start_ms + 300_001, 1000):
                if self.ticked_until <= tick_ms < until_ms:
                    self.publish(
                        "firstquerytime", tick_ms - start_ms, self.waiting, tick_ms
                    )
        self.ticked_until = until_ms

    def sweep(self, now_ms: int) -> None:
        if self.expiry:
            cutoff_ms = now_ms - now_ms % self.expiry.period_ms - self.expiry.max_age_ms
            for key in [
                key for key, (_, updated) in self.entries.items() if updated < cutoff_ms
            ]:
                del self.entries[key]
                if key == "writingtime":
                    self.boundaries, self.last_press = [], None

    def visits(self, row: dict) -> None:
        url = row["url"]
        is_page_enter = row["visit_state"] == "PageEnter"
        if is_page_enter and (url == "/session/search" or "search-result" in url):
            self.waiting = row if url == "/session/search" else None
        if not row["is_page"]:
            return
        self.boundaries.append(row["ts_ms"])
        if ("seen", url) not in self.entries:
            self.entries["seen", url] = (None, row["arrival_ms"])
            self.add("totalcover", 1, row)
        if is_page_enter:
            self.entered.setdefault(url, row["ts_ms"])
        elif row["visit_state"] == "PageExit":
            dwell_ms = row["ts_ms"] - self.entered.pop(url, row["ts_ms"])
            if dwell_ms > 0:
                self.publish("pagestay", dwell_ms, row)
                self.add("totalpagestay", dwell_ms, row)

    def bookmarks(self, row: dict) -> None:
        key = ("marked", row["url"])
        expected_action = "Unbookmark" if key in self.entries else "Bookmark"
        if (
            row["relevant"]
            and row["user_made"]
            and row["bookmark_action"] == expected_action
        ):
            if not self.entries.pop(key, None):
                self.entries[key] = (None, row["arrival_ms"])
            self.add("bmrelevant", 1 if key in self.entries else -1, row)

    def keystrokes(self, row: dict) -> None:
        if "search" not in row["url"]:
            return
        prev_ms, now_ms = self.last_press, row["ts_ms"]
        self.last_press = now_ms
        earlier = [boundary for boundary in self.boundaries if boundary < now_ms]
        if (
            prev_ms is not None
            and prev_ms < now_ms
            and (not earlier or earlier[-1] < prev_ms)
        ):
            scale_first_gap = self.first_gap_in_ms and "writingtime" not in self.entries
            self.add(
                "writingtime",
                (now_ms - prev_ms) * (1000 if scale_first_gap else 1),
                row,
            )

    def search_queries(self, row: dict) -> None:
        self.boundaries.append(row["ts_ms"])
        self.publish("ifquotes", bool(set("\"'") & set(row["query_text"])), row)

    def app_events(self, row: dict) -> None:
        if row["event_type"] in ("ChallengeStarted", "FirstChallengeStarted"):
            self.publish("challengestarted", 1, row)


def compute_live_updates(
    data_dir: str, expiry: Expiry | None = None, first_gap_in_ms: bool = False
) -> list[tuple]:
    """Return the metric updates the live application emits for the activity log in `data_dir`."""
    user_states = defaultdict(lambda: _UserState(expiry, first_gap_in_ms))
    for row in sorted(
        run_sql_definition(data_dir, "arrivals"), key=lambda row: row["place"]
    ):
        user_states[row["user_id"]].take(row)
    for state in user_states.values():
        state.tick(float("inf"))
    return [update for state in user_states.values() for update in state.published]
