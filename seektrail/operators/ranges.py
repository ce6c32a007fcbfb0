"""Binned point-in-interval range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seektrail.operators.combine import lookup, join_many_to_many


def range_join(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Join ranges to points on `keys` where `time_column` lies in [``from_ms``, ``to_ms``].

    Joining on the key alone would compare all of a hot key's ranges with all of its points.
    Instead, each range uses the smallest power of 16 above its length as its bin size, so it
    overlaps at most two bins. Each point is replicated once per bin size that its key uses.
    """
    length = F.col("to_ms").cast("double") - F.col("from_ms")
    bin_bits = F.least(4 * F.ceil(F.log2(length + 1) / 4), F.lit(63)).cast("int")
    sized_ranges = ranges.filter("from_ms <= to_ms").withColumn("_bits", bin_bits)
    bins = F.expr(
        "explode(sequence(shiftright(from_ms, _bits), shiftright(to_ms, _bits)))"
    )
    replicated_points = lookup(
        points, sized_ranges.select(*keys, "_bits").distinct(), keys, "inner"
    )
    candidates = join_many_to_many(
        sized_ranges.withColumn("_cell", bins),
        replicated_points.withColumn(
            "_cell", F.expr(f"shiftright({time_column}, _bits)")
        ),
        [*keys, "_bits", "_cell"],
    )
    return candidates.filter(f"{time_column} BETWEEN from_ms AND to_ms").drop(
        "_bits", "_cell"
    )
