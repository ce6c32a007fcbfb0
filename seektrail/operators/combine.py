"""Skew-tolerant join and union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must have one row per key."""
    unioned = union_by_name(*dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split a hot key.

    Spark splits a skewed partition only if both sides come straight from a shuffle and no later
    step relies on the join's partitioning. An aggregation on the same key, before or after the
    join, silently disables that optimization. Adding a hash of the key to the join keys gives the
    join its own partitioning. A side that turns out to be small is still broadcast.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_size: int = 1000
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides.

    Such a key can be too small for AQE to split and still produce a huge result. Its left rows are
    salted into blocks, and its right rows are replicated once per block.
    """
    block_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_size).alias("_blocks")
    )
    salt = F.pmod(F.xxhash64(*left.columns), "_blocks")
    all_salts = F.expr("explode(sequence(0, _blocks - 1))")
    salted = lookup(left, block_counts, keys, "inner").withColumn("_block", salt)
    replicated = lookup(right, block_counts, keys, "inner").withColumn(
        "_block", all_salts
    )
    join_keys = [*keys, "_block"]
    return (
        spread(salted, *join_keys)
        .join(spread(replicated, *join_keys), join_keys)
        .drop("_block", "_blocks")
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition data that is small but expensive to expand across all shuffle partitions.

    AQE only sees the current size and would otherwise coalesce it into a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
