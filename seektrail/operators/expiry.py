"""State expiry by periodic sweeps, applied to deduplication keys, totals and typing gaps.

Whether a row is accepted depends on what the last sweep evicted, which in turn depends on the rows
accepted before it. No state is evicted between sweeps, so each key's rows are first aggregated to
one summary per sweep period, and only those summaries are folded in order. The number of summaries
scales with the time range, not with the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seektrail.functions.clock import BEGINNING_MS, Expiry
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, with_previous
from seektrail.operators.pages import USER_PAGE_KEYS


def deduplicate_visits(visits: DataFrame, expiry: Expiry) -> DataFrame:
    """Deduplicate visits by user and URL until the key expires. Duplicates don't extend its TTL."""
    sweep = expiry.last_sweep(F.col("at_ms")).alias("sweep_ms")
    first = F.min(F.struct(*ORDER_COLUMNS, F.lit(True).alias("opens")))
    periods = visits.groupBy(*USER_PAGE_KEYS, sweep).agg(
        first.alias("first"), first.alias("last")
    )
    return _resolve_first_changes(periods, expiry).drop("opens")


def filter_effective_toggles(toggles: DataFrame, expiry: Expiry) -> DataFrame:
    """Return state-changing bookmark toggles, accounting for the expiry of active bookmarks."""
    period_keys = (*USER_PAGE_KEYS, "sweep_ms")
    period_toggles = toggles.withColumn("sweep_ms", expiry.last_sweep(F.col("at_ms")))
    changes = with_previous(period_toggles, period_keys, "opens").filter(
        "NOT opens <=> previous.opens"
    )
    row = F.struct(*ORDER_COLUMNS, "opens")
    periods = changes.groupBy(*period_keys).agg(
        F.min(row).alias("first"), F.max(row).alias("last")
    )
    accepted = union_by_name(
        changes.filter("previous IS NOT NULL"), _resolve_first_changes(periods, expiry)
    )
    return accepted.selectExpr(
        *USER_PAGE_KEYS, *ORDER_COLUMNS, "IF(opens, 1, -1) AS delta"
    )


def _resolve_first_changes(periods: DataFrame, expiry: Expiry) -> DataFrame:
    """Return each period's first change if accepted. No other change depends on earlier periods."""

    def update_state(state: Column, period: Column) -> Column:
        first, last = period["first"], period["last"]
        is_active = state["held_until"] > first["at_ms"]
        is_accepted = first["opens"] != is_active
        expires_at = (
            F.when(~last["opens"], BEGINNING_MS)
            .when(is_accepted | (last != first), expiry.deadline(last["at_ms"]))
            .otherwise(state["held_until"])
        )
        accepted_flags = F.array_append(state["verdicts"], is_accepted)
        return F.struct(
            expires_at.alias("held_until"), accepted_flags.alias("verdicts")
        )

    initial_state = F.struct(
        F.lit(BEGINNING_MS).alias("held_until"),
        F.array().cast("array<boolean>").alias("verdicts"),
    )
    return (
        periods.groupBy(*USER_PAGE_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("periods"))
        .withColumn(
            "accepted", F.aggregate("periods", initial_state, update_state)["verdicts"]
        )
        .selectExpr(*USER_PAGE_KEYS, "inline(arrays_zip(periods, accepted))")
        .filter("accepted")
        .selectExpr(*USER_PAGE_KEYS, "periods.first.*")
    )


def resets(increments: DataFrame, expiry: Expiry) -> DataFrame:
    """Return an offsetting increment that resets a total to zero each time it expires.

    A reset has no ``origin``, so it sorts before other increments with the same timestamp.
    """
    counter_keys = ("user_id", "metric_type")
    periods = increments.groupBy(
        *counter_keys, expiry.last_sweep(F.col("at_ms")).alias("sweep_ms")
    ).agg(
        F.sum("amount").alias("amount"),
        expiry.deadline(F.max("at_ms")).alias("deadline_ms"),
    )
    sweep_window = Window.partitionBy(*counter_keys).orderBy("sweep_ms")
    return (
        periods.withColumn(
            "reborn", F.lag("deadline_ms").over(sweep_window) <= F.col("sweep_ms")
        )
        .withColumn("life", F.count_if("reborn").over(sweep_window))
        .groupBy(*counter_keys, "life")
        .agg((-F.sum("amount")).alias("amount"), F.max("deadline_ms").alias("at_ms"))
        .drop("life")
    )


def filter_unexpired_gaps(gaps: DataFrame, expiry: Expiry) -> DataFrame:
    """Filter typing gaps, given that evicting a total also evicts its keystrokes and boundaries.

    A gap is kept if the user's total was last evicted no later than ``previous_at_ms``, so the
    previous keystroke is still in state, and later than ``cut_at_ms``, so the boundary that would
    interrupt the gap has been evicted. A null in either column skips that condition.
    """
    sweep_cols = ("sweep_ms", "previous_sweep_ms", "cut_sweep_ms")
    timestamps = (
        F.col("at_ms"),
        F.coalesce("previous_at_ms", "at_ms"),
        F.coalesce("cut_at_ms", F.lit(BEGINNING_MS - 1)),
    )
    gaps_with_sweeps = gaps.withColumns(
        dict(zip(sweep_cols, map(expiry.last_sweep, timestamps)))
    )

    def update_state(state: Column, group: Column) -> Column:
        is_expired = state["deadline_ms"] <= group["sweep_ms"]
        evicted_at = F.when(is_expired, state["deadline_ms"]).otherwise(
            state["forgotten_ms"]
        )
        is_accepted = (group["cut_sweep_ms"] < evicted_at) & (
            evicted_at <= group["previous_sweep_ms"]
        )
        deadline = F.greatest(
            state["deadline_ms"], F.when(is_accepted, group["deadline_ms"])
        )
        return F.struct(
            evicted_at.alias("forgotten_ms"),
            deadline.alias("deadline_ms"),
            F.array_append(state["verdicts"], is_accepted).alias("verdicts"),
        )

    initial_state = F.struct(
        F.lit(BEGINNING_MS).alias("forgotten_ms"),
        F.lit(BEGINNING_MS).alias("deadline_ms"),
        F.array().cast("array<boolean>").alias("verdicts"),
    )
    accepted_groups = (
        gaps_with_sweeps.groupBy("user_id", *sweep_cols)
        .agg(expiry.deadline(F.max("at_ms")).alias("deadline_ms"))
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*sweep_cols, "deadline_ms"))).alias(
                "groups"
            )
        )
        .withColumn(
            "counts", F.aggregate("groups", initial_state, update_state)["verdicts"]
        )
        .selectExpr("user_id", "inline(arrays_zip(groups, counts))")
        .filter("counts")
        .selectExpr("user_id", "groups.*")
    )
    return lookup(
        gaps_with_sweeps, accepted_groups, ["user_id", *sweep_cols], "left_semi"
    ).drop(*sweep_cols)
