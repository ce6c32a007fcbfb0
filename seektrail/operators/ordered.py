"""Order-dependent operators that stay parallel under heavy key skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and a shared login can account for
a third of a table. These operators partition each key's rows into time slices, process each slice
separately, and exchange at most two rows per slice. A task therefore sees either one slice of a key
or that key's slice summaries, whose number scales with the time range, not with the data volume.
The results match those of a plain window.

A stuck clock or a burst of resent records can skew even a single slice. Such slices are split into
parts of about ``spark.seektrail.sliceRows`` rows, at the cost of an extra pass over the keys. By
default that pass runs whenever the input is too large to sort in one task; 0 disables it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seektrail.functions.clock import MINUTE_MS
from seektrail.operators.combine import union_by_name
from seektrail.sources.files import estimate_input_bytes

SLICE_SETTING = "spark.seektrail.sliceMs"
SLICE_ROWS_SETTING = "spark.seektrail.sliceRows"
ORDER_COLUMNS = ("at_ms", "origin")
SLICE_COLUMN = "_slice"

# Caps the broadcast size. Fewer split points give larger slices but do not change the result.
_MAX_CUTS = 2**15 - 1
# Leaves room in a long for the part index. Slice numbers beyond this limit are clamped to it.
_MAX_SLICE = 2**63 // (_MAX_CUTS + 1) - 1
_DEFAULT_SLICE_ROWS = 5_000_000
_ONE_TASK_BYTES = 512 << 20


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate. `combine` must also merge partial results, as sum, min and max do."""

    combine: Callable[[str], Column]
    value: Column
    inclusive: bool = True


def time_slice(rows: DataFrame, clock: str = "at_ms") -> Column:
    """Return the slice number of a millisecond column; ``spark.seektrail.sliceMs`` is the width."""
    width = int(rows.sparkSession.conf.get(SLICE_SETTING, str(MINUTE_MS)))
    return F.expr(f"{clock} div {width}")


def with_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ORDER_COLUMNS,
    slices: Column | None = None,
) -> DataFrame:
    """Add `SLICE_COLUMN`, which partitions each key's rows into contiguous ranges of `order`."""
    sliced = rows.withColumn(
        SLICE_COLUMN, time_slice(rows) if slices is None else slices
    )
    target_rows = _get_target_slice_rows(rows)
    return (
        _split_skewed_slices(sliced, keys, order, target_rows)
        if target_rows
        else sliced
    )


def _get_target_slice_rows(rows: DataFrame) -> int:
    """Return the target row count for splitting skewed slices, or 0 to skip splitting."""
    if setting := rows.sparkSession.conf.get(SLICE_ROWS_SETTING, None):
        return int(setting)
    return _DEFAULT_SLICE_ROWS if estimate_input_bytes(rows) > _ONE_TASK_BYTES else 0


def _split_skewed_slices(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], target_rows: int
) -> DataFrame:
    """Sample one in `target_rows` rows by hash, and split slices with over two samples at each one.

    Numeric slice IDs stay numeric, because Spark sorts and groups numbers much faster than structs.
    """
    split_slice_id = F.struct(SLICE_COLUMN, "_part")
    if dict(sliced.dtypes)[SLICE_COLUMN] == "bigint":
        clamped_slice = F.expr(
            f"least(greatest({SLICE_COLUMN}, {-_MAX_SLICE}), {_MAX_SLICE})"
        )
        sliced = sliced.withColumn(SLICE_COLUMN, clamped_slice)
        split_slice_id = F.col(SLICE_COLUMN) * (_MAX_CUTS + 1) + F.col("_part")
    keyed = sliced.withColumns(
        {"_group": F.xxhash64(SLICE_COLUMN, *keys), "_place": F.struct(*order)}
    )
    split_points = (
        keyed.filter(F.xxhash64("_place") % target_rows == 0)
        .withColumn("_picked", F.count("*").over(Window.partitionBy("_group")))
        .filter("_picked > 2")
        .orderBy(F.xxhash64("_place"), "_group", "_place")
        .limit(_MAX_CUTS)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )
    # Binary search, unrolled so that generated code reads the split points without copying them.
    partitioned = keyed.join(F.broadcast(split_points), "_group", "left").withColumn(
        "_part", F.lit(0)
    )
    for bit in reversed(range(_MAX_CUTS.bit_length())):
        probe_index = f"_part + {2**bit}"
        step_expr = (
            f"IF(try_element_at(_cuts, {probe_index}) <= _place, {probe_index}, _part)"
        )
        partitioned = partitioned.withColumn("_part", F.expr(step_expr))
    return partitioned.withColumn(SLICE_COLUMN, split_slice_id).selectExpr(
        *sliced.columns
    )


def first_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row per key. Partial aggregation drops duplicates before the shuffle."""
    return _extreme_per_key(rows, keys, F.min)


def last_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last row per key. Partial aggregation drops duplicates before the shuffle."""
    return _extreme_per_key(rows, keys, F.max)


def _extreme_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *ORDER_COLUMNS)]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*ORDER_COLUMNS, *value_cols)).alias("_row")
    )
    return aggregated.selectExpr(*keys, "_row.*")


def running(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    order: Sequence[str] = ORDER_COLUMNS,
    slices: Column | None = None,
) -> DataFrame:
    """Add one running aggregate per entry of `aggregates`, over each key's rows in `order`.

    `slices` must be non-decreasing along `order`; it defaults to slices of ``at_ms``. Each slice is
    seeded with an extra row holding the aggregate of all earlier slices. This scans `rows` twice,
    so materialize them first if they are expensive to compute.
    """
    values = {name: agg.value for name, agg in aggregates.items()}
    sliced = with_slice(rows, keys, order, slices).withColumns(
        {"_real": F.lit(True), **values}
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.groupBy(SLICE_COLUMN, *keys)
        .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.combine(name).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_real", F.lit(False))
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy("_real", *order)
    running_cols = {
        name: agg.combine(name).over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.inclusive else -1
            )
        )
        for name, agg in aggregates.items()
    }
    seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
    return seeded.withColumns(running_cols).filter("_real").drop(SLICE_COLUMN, "_real")


def as_of(
    rows: DataFrame, marks: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """As-of join each row to its key's latest row in `marks` at or before its ``at_ms``.

    The match is added as struct `output_col`, which holds ``at_ms`` followed by the other non-key
    columns of `marks`; these break ties in that order. The struct is null if there is no match.
    """
    value_cols = [column for column in marks.columns if column not in (*keys, "at_ms")]
    mark_structs = marks.select(
        *keys, "at_ms", F.struct("at_ms", *value_cols).alias(output_col)
    )
    # Marks have a null _turn, so they sort first at each timestamp. Order among rows is irrelevant.
    unioned = union_by_name(
        rows.withColumn("_turn", F.xxhash64(*rows.columns)), mark_structs
    )
    matched = running(
        unioned,
        keys,
        {output_col: RunningAggregate(F.max, F.col(output_col))},
        ("at_ms", "_turn", output_col),
    )
    return matched.filter("_turn IS NOT NULL").drop("_turn")


def with_rank(
    rows: DataFrame, keys: Sequence[str], order_col: str, tiebreak_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` per key. A hash of `tiebreak_col` orders ties and slices them."""
    return running(
        rows.withColumn("_lot", F.xxhash64(tiebreak_col)),
        keys,
        {"rank": RunningAggregate(F.sum, F.lit(1))},
        order=(order_col, "_lot", tiebreak_col),
        slices=F.struct(order_col, F.shiftright("_lot", 58).alias("part")),
    ).drop("_lot")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    *columns: str,
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Add struct ``previous`` with `columns` of the key's preceding row, or null for the first."""
    return _with_adjacent_row(rows, keys, "previous", F.lag(F.struct(*columns)), order)


def with_next(rows: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Add struct ``next`` with `columns` of the key's following row, or null for the last."""
    return _with_adjacent_row(
        rows, keys, "next", F.lead(F.struct(*columns)), ORDER_COLUMNS
    )


def _with_adjacent_row(
    rows: DataFrame,
    keys: Sequence[str],
    output_col: str,
    offset_expr: Column,
    order: Sequence[str],
) -> DataFrame:
    # The first pass resolves interior rows. The first and last row of each slice move to the key's
    # null slice, where a second pass finds their neighbours across slice boundaries.
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(*order)
    is_interior = (
        F.lag("at_ms").over(slice_window).isNotNull()
        & F.lead("at_ms").over(slice_window).isNotNull()
    )
    return (
        with_slice(rows, keys, order)
        .withColumns(
            {
                output_col: offset_expr.over(slice_window),
                SLICE_COLUMN: F.when(is_interior, F.col(SLICE_COLUMN)),
            }
        )
        .withColumn(output_col, F.coalesce(output_col, offset_expr.over(slice_window)))
        .drop(SLICE_COLUMN)
    )


def spans(rows: DataFrame, keys: Sequence[str], opens: Column) -> DataFrame:
    """Pair open events (`opens` is true) with close events (`opens` is false) to form spans.

    Events that don't change the open or closed state are ignored. The result has the keys and the
    structs ``opened`` and ``closed``, each with ``at_ms``, ``origin`` and ``ts_ms``. ``closed``
    is null for a span that is still open.
    """
    return (
        build_span_segments(rows, keys, opens)
        .filter("opened IS NOT NULL")
        .drop("settled")
    )


def build_span_segments(
    rows: DataFrame, keys: Sequence[str], opens: Column
) -> DataFrame:
    """Build spans as in `spans`, plus a row with null ``opened`` for each unmatched close event.

    A segment is ``settled`` if it follows a close event and is itself closed, so events before or
    after `rows` cannot change it. Each key has at most two unsettled segments.
    """
    preceding_window = (
        Window.partitionBy(SLICE_COLUMN, *keys)
        .orderBy(F.coalesce("closed", "opened"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def merge_segments(segments: DataFrame) -> DataFrame:
        numbered = segments.withColumn(
            "_closings", F.count("closed").over(preceding_window)
        )
        return numbered.groupBy(SLICE_COLUMN, *keys, "_closings").agg(
            F.min("opened").alias("opened"), F.min("closed").alias("closed")
        )

    event = F.struct(*ORDER_COLUMNS, "ts_ms")
    segments = with_slice(rows, keys).select(
        *keys,
        SLICE_COLUMN,
        F.when(opens, event).alias("opened"),
        F.when(~opens, event).alias("closed"),
    )
    # A segment between two close events is final. A slice's first and last segments may cross the
    # slice boundary, so they move to the key's null slice and are merged there.
    final_slice = F.expr(
        f"CASE WHEN _closings > 0 AND closed IS NOT NULL THEN {SLICE_COLUMN} END"
    )
    merged = merge_segments(
        merge_segments(segments).withColumn(SLICE_COLUMN, final_slice)
    )
    is_settled = F.isnotnull(SLICE_COLUMN) | F.expr(
        "_closings > 0 AND closed IS NOT NULL"
    )
    return merged.withColumn("settled", is_settled).drop(SLICE_COLUMN, "_closings")
