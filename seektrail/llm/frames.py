"""DataFrame helpers shared by the corpus operators."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seektrail.operators.combine import spread
from seektrail.session import session_settings
from seektrail.sources.files import create_empty_df, write_table
from seektrail.workspace import materialize

ROW_KEY = ["id", "variant"]

_BATCH_BYTES = 2 << 20
_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "parquet.block.size": str(32 << 20),
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b""))


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced so it decodes safely, treating null as empty."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key(*content_cols: Column) -> list[Column]:
    """Return the non-null `ROW_KEY` columns used to join results back to their documents.

    ``id`` sorts a null ``doc_id`` last. ``variant`` distinguishes rows that share an id but differ
    in their text or in `content_cols`.
    """
    max_id = F.lit(np.iinfo(np.int64).max)
    variant = F.xxhash64(F.isnull("doc_id"), text_bytes(), *content_cols)
    return [F.coalesce(doc_id(), max_id).alias("id"), variant.alias("variant")]


def deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    """Return one row per `ROW_KEY`, partitioned for a join on that key."""
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("id"))
    return df.withColumn("twin", row_number).where("twin = 1").drop("twin")


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns not in `excluded`, quoting names to handle special characters."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name not in excluded
    ]


def store(df: DataFrame, path: str | None = None, *partition_by: str) -> DataFrame:
    """Write `df` as a new compressed table, or `materialize` it, and return the stored data."""
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        return write_table(df, path, *partition_by) if path else materialize(df)


def create_lookup_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a broadcast lookup table from `rows`. The caller must bound the row count."""
    struct_type = StructType.fromDDL(schema)
    columns = [list(column) for column in zip(*rows)]
    if not columns:
        return create_empty_df(spark, struct_type)
    return F.broadcast(
        spark.createDataFrame(pa.table(columns, schema=to_arrow_schema(struct_type)))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(
    df: DataFrame, order_by: list[str], weight_col: str | None = None
) -> DataFrame:
    """Add ``before``: the sum of `weight_col` over preceding rows, or their count if it is omitted.

    Rows are range-partitioned on the full `order_by` key, so a skewed value in its first column can
    span partitions. Only one total per partition is collected to the driver.
    """
    spark = df.sparkSession

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        subtotal = 0
        for batch in batches:
            weights = (
                batch[weight_col].to_numpy()
                if weight_col
                else np.ones(len(batch), np.int64)
            )
            prefix_sums = subtotal + np.cumsum(weights, dtype=np.int64) - weights
            subtotal += int(weights.sum())
            partition_ids = np.full(len(batch), partition_id, np.int32)
            yield pa.record_batch(
                [*batch.columns, prefix_sums, partition_ids], col_names
            )

    schema = StructType(list(df.schema)).add("before", "long").add("range", "integer")
    col_names = schema.names
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_sums_df = store(sorted_df.mapInArrow(add_prefix_sums, schema))
    totals = sorted(
        local_sums_df.groupBy("range").agg(F.sum(weight_col or F.lit(1))).collect()
    )
    offsets = accumulate((total for _, total in totals), initial=0)
    offsets_df = create_lookup_table(
        spark, zip((pid for pid, _ in totals), offsets), "range int, base long"
    )
    result_df = local_sums_df.join(offsets_df, "range").withColumn(
        "before", F.expr("base + before")
    )
    return result_df.drop("range", "base")


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition, buffering the tuples it yields into batches of a few MB."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    in_turn: bool = False,
) -> DataFrame:
    """Apply `func` to batches of complete groups, avoiding a separate call per small group.

    `key_col` must be a non-null integer column, and the caller must bound the group size. Groups
    are hash-partitioned by key, or round-robin with `in_turn` to spread consecutive keys evenly.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key_col].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield from func(batch.slice(0, last_group_start))
            pending = [batch.slice(last_group_start)]
        for batch in pending:
            yield from func(batch)

    n_partitions = shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(key_col, F.lit(n_partitions)).cast("int")
    shuffled_df = (
        df.repartitionById(n_partitions, partition_id)
        if in_turn
        else spread(df, key_col)
    )
    return shuffled_df.sortWithinPartitions(key_col).mapInArrow(map_partition, schema)


def group_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values in `keys`."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if stop > start)
