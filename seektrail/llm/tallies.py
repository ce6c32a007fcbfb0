"""Exact sum-by-key aggregation for far more rows than documents, such as one row per word.

Each task pre-aggregates its rows and emits them as one compressed payload per key bucket. This
takes a fraction of the time and disk space of a row-level shuffle. All columns must be integers.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seektrail.llm.frames import group_slices, shuffle_partitions
from seektrail.llm.texts import chain

PACKED_SCHEMA = "bucket int, parcel binary"
# Number of rows a task aggregates at a time, and therefore a good distinct key count per bucket.
BUCKET_ROWS = 1 << 18


def key_hashes(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each row's `keys`. Requires at least two key columns."""
    return reduce(chain, (table[key].to_numpy().astype(np.uint64) for key in keys))


def pack_by_bucket(
    tables: Iterable[pa.Table], keys: Sequence[str], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's rows and serialize them into `PACKED_SCHEMA` batches.

    Equal keys map to the same bucket in every task.
    """
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for buffered in _buffer_tables(tables):
        table = _sum_by_key(buffered, keys)
        row_buckets = (key_hashes(table, keys) % np.uint64(num_buckets)).astype(
            np.int64
        )
        # Sorting by the first key improves compression.
        order = np.argsort(row_buckets << 32 | table[keys[0]].to_numpy() & 0xFFFFFFFF)
        table = table.take(order)
        row_buckets = row_buckets[order]
        bucket_ids, payloads = [], []
        for bucket_slice in group_slices(row_buckets):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table[bucket_slice])
            bucket_ids.append(row_buckets[bucket_slice.start])
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            [pa.array(bucket_ids, pa.int32()), payloads], ["bucket", "parcel"]
        )


def map_bucket_sums(
    packed: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.Table]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's buckets, with non-key columns summed by key."""

    def aggregate_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group in groupby(rows, itemgetter(0)):
            sums = []
            for buffered in _buffer_tables(
                pa.ipc.open_stream(payload).read_all() for _, payload in group
            ):
                sums = [_sum_by_key(sums + buffered, keys)]
            yield from sums

    num_partitions = shuffle_partitions(packed.sparkSession)
    partitioned = packed.repartitionById(
        num_partitions, packed["bucket"] % num_partitions
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        lambda batches: func(aggregate_buckets(batches)), schema
    )


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[list[pa.Table]]:
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += len(table)
        if num_rows >= BUCKET_ROWS:
            yield buffer
            buffer, num_rows = [], 0
    if num_rows:
        yield buffer


def _sum_by_key(tables: list[pa.Table], keys: Sequence[str]) -> pa.Table:
    table = pa.concat_tables(tables).combine_chunks()
    value_cols = [name for name in table.column_names if name not in keys]
    sums = table.group_by(list(keys), use_threads=False).aggregate(
        [(n, "sum") for n in value_cols]
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_cols})
