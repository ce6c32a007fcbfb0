"""Exact medians that never gather a group's values in one task, as ``median`` does."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seektrail.operators.combine import lookup

# Buckets are about 0.1% of their values wide, so all doubles fit in 1.5 million of them.
_BUCKETS_PER_UNIT = 1024


def compute_exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    middle: Callable[[str], Column] = F.avg,
) -> DataFrame:
    """Per key, the median of a column without nulls; `middle` combines the two of an even count.

    A histogram on a logarithmic scale finds the buckets that hold the middle, and only the
    distinct values in those are ranked.
    """
    # The join would add a null check to one of the two uses of the counts, which could then no
    # longer share their shuffle.
    scaled = F.floor(F.asinh(column) * _BUCKETS_PER_UNIT)
    bucket = F.coalesce(scaled, F.lit(-(2**63))).alias("bucket")
    counted = rows.groupBy(*keys, bucket, F.col(column).alias("value")).count()

    group = Window.partitionBy(*keys)
    size = F.sum("count").over(group)
    below = F.sum("count").over(group.orderBy("bucket")) - F.col("count")
    middle_buckets = (
        counted.groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {"low": F.ceil(size / 2) - below, "high": F.floor(size / 2) + 1 - below}
        )
        .filter("high >= 1 AND low <= count")
        .drop("count")
    )
    through = F.sum("count").over(Window.partitionBy(*keys, "bucket").orderBy("value"))
    return (
        lookup(counted, middle_buckets, [*keys, "bucket"], "inner")
        .withColumn("through", through)
        .filter("high > through - count AND low <= through AND value IS NOT NULL")
        .groupBy(*keys)
        .agg(middle("value").alias(name))
    )
