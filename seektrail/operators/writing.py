"""Time spent typing queries.

The gap between two keystrokes on a search page counts as typing unless a *boundary*, a submitted
query or a page visit, lies between them. Inactivity alone never ends a typing session.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seektrail.functions.clock import (
    HOUR_MS,
    SECOND_MS,
    elapsed_ms,
    floor_to,
    elapsed_ms_long,
)
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.ordered import (
    ORDER_COLUMNS,
    SLICE_COLUMN,
    RunningAggregate,
    with_slice,
    running,
    time_slice,
    with_previous,
)
from seektrail.operators.pages import page_visits
from seektrail.vocabulary import KEYSTROKES, QUERIES, SEARCH_MARKER

# A boundary sorts after keystrokes with the same timestamp, so it ends the session after them.
_TYPING_EVENT_ORDER = ("at_ms", "is_boundary", "origin")


def filter_search_keystrokes(
    activity: DataFrame, marker: str = SEARCH_MARKER
) -> DataFrame:
    """Return the keystrokes whose URL contains the search marker."""
    return activity.filter(
        (F.col("source") == KEYSTROKES) & F.col("url").contains(marker)
    )


def boundaries(activity: DataFrame) -> DataFrame:
    """Return the queries and page visits, each of which ends a typing session."""
    return activity.filter(F.col("source") == QUERIES).union(page_visits(activity))


def group_boundaries_by_hour(activity: DataFrame) -> DataFrame:
    """Collect boundary timestamps into one ascending array per user and hour."""
    hour = floor_to(F.col("ts_ms"), HOUR_MS).alias("hour_ms")
    times = F.sort_array(F.collect_list("ts_ms")).alias("boundary_times")
    return boundaries(activity).groupBy("user_id", hour).agg(times)


def get_typing_events(activity: DataFrame, *columns: str) -> DataFrame:
    """Union search keystrokes and boundaries. ``boundary_ms`` is null for keystrokes."""
    common_columns = ("user_id", *ORDER_COLUMNS, "ts_ms", *columns)
    return union_by_name(
        filter_search_keystrokes(activity).selectExpr(*common_columns),
        boundaries(activity).selectExpr(*common_columns, "ts_ms AS boundary_ms"),
    )


def keystroke_gaps(activity: DataFrame, *columns: str) -> DataFrame:
    """Return each search keystroke with `columns` and the typing time it adds, in client time.

    ``previous_ms`` is the timestamp of the previous keystroke and ``boundary_ms`` that of the
    latest strictly earlier boundary. ``gap_ms`` is 0 for the first keystroke of a typing session.
    """
    is_boundary = F.col("boundary_ms").isNotNull()
    events = get_typing_events(activity, *columns).withColumn(
        "is_boundary", is_boundary
    )
    aggregates = {
        "previous_ms": RunningAggregate(
            F.max, F.when(~is_boundary, F.col("ts_ms")), inclusive=False
        ),
        "boundary_ms": RunningAggregate(F.max, F.col("boundary_ms"), inclusive=False),
    }
    is_session_start = F.expr("previous_ms IS NULL OR boundary_ms >= previous_ms")
    gap = F.when(is_session_start, 0).otherwise(elapsed_ms_long("previous_ms", "ts_ms"))
    scanned = running(events, ["user_id"], aggregates, order=_TYPING_EVENT_ORDER)
    return (
        scanned.filter("NOT is_boundary").drop("is_boundary").withColumn("gap_ms", gap)
    )


def counted_gaps(activity: DataFrame) -> DataFrame:
    """Return the keystrokes with a positive ``gap_ms``, and their ``previous_at_ms``.

    Gaps are defined as in `keystroke_gaps`. Each such keystroke directly follows another in the
    typing events, so a single pass over the activity is enough.
    """
    events = get_typing_events(activity).withColumn(
        "is_boundary", F.isnotnull("boundary_ms")
    )
    return (
        with_previous(
            events, ["user_id"], "at_ms", "is_boundary", order=_TYPING_EVENT_ORDER
        )
        .filter(
            "NOT is_boundary AND NOT previous.is_boundary AND previous.at_ms < at_ms"
        )
        .selectExpr("user_id", *ORDER_COLUMNS, "previous.at_ms AS previous_at_ms")
        .withColumn("gap_ms", elapsed_ms_long("previous_at_ms", "at_ms"))
    )


def summarise_typing(activity: DataFrame, *keys: str) -> DataFrame:
    """Summarise typing per user, or per user and time interval identified by `keys`.

    See `merge_typing_summaries` for the summary columns.
    """
    events = get_typing_events(activity, *keys).withColumn(
        "is_boundary", F.isnotnull("boundary_ms")
    )
    event_summaries = with_slice(events, ["user_id"], _TYPING_EVENT_ORDER).selectExpr(
        "user_id",
        *keys,
        SLICE_COLUMN,
        "double(NULL) AS typed_ms",
        *(
            f"IF(is_boundary, NULL, at_ms) AS {prefix}_keystroke_ms"
            for prefix in ("first", "last")
        ),
        *(f"boundary_ms AS {prefix}_boundary_ms" for prefix in ("first", "last")),
    )
    return merge_typing_summaries(
        merge_typing_summaries(event_summaries, SLICE_COLUMN, "user_id", *keys),
        "user_id",
        *keys,
    )


def merge_typing_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge the typing summaries of consecutive time intervals into one per key.

    A summary holds the timestamps of its first and last keystroke and boundary. ``typed_ms`` is
    the sum of the gaps that count as typing, or null if there are none.
    """
    start = F.least("first_keystroke_ms", "first_boundary_ms")
    end = F.greatest("last_keystroke_ms", "last_boundary_ms")
    starts_with_boundary = ~start.eqNullSafe(F.col("first_keystroke_ms"))
    ends_with_boundary = end.eqNullSafe(F.col("last_boundary_ms"))
    window = Window.partitionBy(*keys).orderBy(
        start, starts_with_boundary, end, ends_with_boundary
    )
    gap_from_previous = F.when(
        ~starts_with_boundary, elapsed_ms("typing_since_ms", "first_keystroke_ms")
    )
    typed_ms = F.sum(F.zeroifnull("typed_ms") + F.zeroifnull(gap_from_previous))
    return (
        summaries.withColumn(
            "typing_since_ms", F.lag(F.when(~ends_with_boundary, end)).over(window)
        )
        .groupBy(*keys)
        .agg(
            F.nullifzero(typed_ms).alias("typed_ms"),
            *(
                F.min(name).alias(name)
                for name in ("first_keystroke_ms", "first_boundary_ms")
            ),
            *(
                F.max(name).alias(name)
                for name in ("last_keystroke_ms", "last_boundary_ms")
            ),
        )
    )


def writing_time(activity: DataFrame) -> DataFrame:
    """Return the total typing time in seconds for each user with at least one counted gap."""
    summaries = summarise_typing(activity).filter("typed_ms IS NOT NULL")
    return summaries.select(
        "user_id", (F.col("typed_ms") / SECOND_MS).alias("writing_time_s")
    )


def scan_arrivals(events: DataFrame) -> DataFrame:
    """Prepare the output of `get_typing_events` for `compute_arrival_gaps`.

    Events may arrive out of client-time order. Each row gets the number of boundaries that arrived
    before it and the last of them. A keystroke is kept only if its client time is later than that
    of the previous keystroke to arrive, whose timestamps are stored in the ``gap`` struct.
    """
    is_boundary = F.col("boundary_ms").isNotNull()
    event = F.struct(*ORDER_COLUMNS, "ts_ms")
    aggregates = {
        "previous": RunningAggregate(
            F.max, F.when(~is_boundary, event), inclusive=False
        ),
        "last_boundary": RunningAggregate(
            F.max, F.when(is_boundary, event), inclusive=False
        ),
        "boundaries_before": RunningAggregate(
            F.sum, is_boundary.cast("bigint"), inclusive=False
        ),
    }
    return (
        running(events, ["user_id"], aggregates)
        .filter("boundary_ms IS NOT NULL OR previous.ts_ms < ts_ms")
        .selectExpr(
            "user_id",
            "ts_ms",
            "at_ms",
            "coalesce(boundaries_before, 0) AS boundaries_before",
            "struct(last_boundary.ts_ms, last_boundary.at_ms) AS boundary",
            "IF(boundary_ms IS NULL, struct(origin, previous.ts_ms, previous.at_ms), NULL) AS gap",
        )
    )


def compute_arrival_gaps(scanned: DataFrame) -> DataFrame:
    """Compute positive typing gaps from the output of `scan_arrivals`, which is read repeatedly.

    Each gap is measured from the previous keystroke to arrive, at ``previous_at_ms``. Of the
    boundaries already received with an earlier client time, only the last to arrive is checked. If
    its client time is at or after the previous keystroke's, it interrupts the gap and
    ``cut_at_ms`` holds its arrival time. A gap counts as typing if ``cut_at_ms`` is null.
    """
    keystrokes = scanned.filter("gap IS NOT NULL")
    is_late = F.expr("coalesce(boundary.ts_ms >= ts_ms, false)")
    resolved = union_by_name(
        keystrokes.filter(~is_late),
        _search_boundaries(keystrokes.filter(is_late), scanned.filter("gap IS NULL")),
    )
    return resolved.withColumn("gap_ms", elapsed_ms("gap.ts_ms", "ts_ms")).selectExpr(
        "user_id",
        "at_ms",
        "gap.origin",
        "gap_ms",
        "gap.at_ms AS previous_at_ms",
        "IF(boundary.ts_ms >= gap.ts_ms, boundary.at_ms, NULL) AS cut_at_ms",
    )


def _search_boundaries(keystrokes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the boundary that applies to each late-arriving keystroke.

    A keystroke is late if it arrived after a boundary with the same or a later client time.

    A user's boundaries are numbered by arrival and grouped into aligned blocks of 1, 2, 4, ...
    As in a Fenwick tree, the first n decompose into one block per set bit of n. All boundaries in
    such a block arrived before the keystroke, so a running maximum in client-time order finds the
    last to arrive with an earlier client time. This replicates each row a logarithmic number of
    times, whereas a range join would compare every pair.
    """

    def explode_levels(df: DataFrame, count_column: str) -> DataFrame:
        levels = F.expr(f"explode(sequence(0, length(bin({count_column})) - 1))")
        block = F.expr("shiftright(boundaries_before, level)")
        return df.withColumn("level", levels).withColumn("block", block)

    max_boundary_counts = keystrokes.groupBy("user_id").agg(
        F.max("boundaries_before").alias("reach")
    )
    boundary_blocks = (
        explode_levels(
            lookup(candidates, max_boundary_counts, ["user_id"], "inner"), "reach"
        )
        .filter("block % 2 = 0 AND shiftleft(block + 1, level) <= reach")
        .selectExpr(
            "user_id",
            "level",
            "block",
            "ts_ms",
            "struct(boundaries_before, ts_ms, at_ms) AS offer",
        )
    )
    probes = (
        explode_levels(keystrokes, "boundaries_before")
        .filter("block % 2 = 1")
        .selectExpr("user_id", "level", "block - 1 AS block", "ts_ms", "at_ms", "gap")
    )
    block_matches = running(
        union_by_name(probes, boundary_blocks),
        ["user_id", "level", "block"],
        {"best": RunningAggregate(F.max, F.col("offer"))},
        order=("ts_ms", "offer"),
        slices=time_slice(boundary_blocks, "ts_ms"),
    )
    return (
        block_matches.filter("gap IS NOT NULL")
        .groupBy("user_id", "ts_ms", "at_ms", "gap")
        .agg(F.max("best").dropFields("boundaries_before").alias("boundary"))
    )
