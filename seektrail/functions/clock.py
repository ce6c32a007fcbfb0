"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Sentinel lower and upper timestamp bounds, with headroom to avoid arithmetic overflow.
BEGINNING_MS = -(2**62)
END_MS = 2**62


def floor_to(timestamp_ms: Column, step_ms: int | Column) -> Column:
    """Round the timestamp down to a multiple of `step_ms`."""
    return F.try_subtract(timestamp_ms, F.pmod(timestamp_ms, F.lit(step_ms)))


def ceil_to(timestamp_ms: Column, step_ms: int) -> Column:
    """Round the timestamp up to a multiple of `step_ms`."""
    return floor_to(F.try_add(timestamp_ms, F.lit(step_ms - 1)), step_ms)


def elapsed_ms(start_col: str, end_col: str) -> Column:
    """Return elapsed milliseconds as a double, so extreme client timestamps cannot overflow."""
    return F.expr(
        f"coalesce(double(try_subtract({end_col}, {start_col})), double({end_col}) - {start_col})"
    )


def elapsed_ms_long(start_col: str, end_col: str) -> Column:
    """Like `elapsed_ms`, but return a long that saturates instead of overflowing."""
    limit_sql = f"IF({end_col} > {start_col}, {2**63 - 1}L, {-(2**63)}L)"
    diff_sql = f"try_subtract({end_col}, {start_col})"
    return F.expr(
        f"IF({start_col} IS NULL OR {end_col} IS NULL, NULL, coalesce({diff_sql}, {limit_sql}))"
    )


def clamp_to_long(value: Column) -> Column:
    """Clamp an integer of any size to the signed 64-bit range and cast it to long."""
    return F.greatest(F.least(value, F.lit(2**63 - 1)), F.lit(-(2**63))).cast("bigint")


def utc_date(timestamp_ms: Column) -> Column:
    """Return the UTC calendar date of the timestamp."""
    return F.date_from_unix_date(F.floor(timestamp_ms / DAY_MS).cast("int"))


@dataclass(frozen=True)
class Expiry:
    """TTL policy: a sweep at each multiple of `period_ms` evicts state older than `max_age_ms`."""

    max_age_ms: int = HOUR_MS
    period_ms: int = 5 * HOUR_MS

    def __post_init__(self) -> None:
        if self.max_age_ms < 0 or self.period_ms <= 0:
            raise ValueError(
                "expiry needs a positive period and an age of at least zero"
            )

    def last_sweep(self, timestamp_ms: Column) -> Column:
        """Return the time of the latest sweep at or before the timestamp."""
        return floor_to(timestamp_ms, self.period_ms)

    def sweeps_between(self, start_ms: int, end_ms: int) -> int:
        """Count the sweeps from `start_ms` (exclusive) to `end_ms` (inclusive)."""
        return end_ms // self.period_ms - start_ms // self.period_ms

    def deadline(self, written_ms: Column) -> Column:
        """Return the eviction time of an entry written at `written_ms`, or null on overflow."""
        last_retaining_sweep_ms = self.last_sweep(
            F.try_add(written_ms, F.lit(self.max_age_ms))
        )
        return F.try_add(last_retaining_sweep_ms, F.lit(self.period_ms))
