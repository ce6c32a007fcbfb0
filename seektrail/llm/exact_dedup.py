"""Exact deduplication that shuffles only candidate duplicates.

Text hashes are partitioned into buckets (the ``slice`` column), each with its own Bloom filter and
task. The first pass over a bucket inserts its hashes and records which bits were set twice. A
duplicate hash has all of its bits set twice, so the second pass marks every other row as unique,
letting it skip the shuffle. A false positive costs one shuffled row and doesn't affect the result.

The bucket count grows with the row count, so filters are never merged, broadcast or saturated.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seektrail.llm.frames import (
    doc_id,
    group_slices,
    map_groups,
    store,
    text_bytes,
    row_as_struct,
)
from seektrail.llm.storage import create_file, open_file, qualify_path, read_batches
from seektrail.llm.texts import Texts, chain
from seektrail.operators.combine import lookup, union_by_name
from seektrail.sources.files import claim_path, delete_claimed_path, glob
from seektrail.workspace import release_materialized, scratch_dir

MAX_FILTER_BYTES = 1 << 26

# This Bloom filter size gives a false positive rate of about 1 in 1,700.
_BYTES_PER_ROW = 2
_NUM_BLOOM_HASHES = 8
_KEY_BYTES = 8
_MIN_BUCKETS = 8
# Sentinel bucket for known duplicates, which skip the Bloom filter.
_NO_BUCKET = -1
_ROWS_PER_SPLIT = 1 << 20


def mark_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. Each group
    keeps the row with the largest ``doc_id``. Null ids sort lowest, and exactly one row is kept on
    a tie. Other columns are ignored, and empty input produces an empty result.

    The Bloom filters use two bytes per row, up to `max_filter_bytes` per bucket.
    """
    flagged_df = _flag_duplicate_candidates(docs, doc_id(), max_filter_bytes)
    keyed_df = flagged_df.selectExpr(
        "doc_id", "sha256", "IF(may_repeat, sha256, NULL) AS suspect"
    )
    return _resolve_duplicates(keyed_df).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(sha256)) AS text_sha256"
    )


def drop_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that `mark_exact_copies` keeps, with all their columns.

    To avoid shuffling unique texts, candidate keys are written for each input file split, and the
    split is then rescanned. Input that isn't read directly from Parquet is materialised first.
    """
    docs, origin = _with_split_id(docs)
    flagged_df = _flag_duplicate_candidates(docs, origin, max_filter_bytes)
    candidates_dir = _write_candidate_keys(flagged_df)
    release_materialized(flagged_df)
    keyed_df = docs.select(
        row_as_struct(),
        doc_id(),
        _digest_if_candidate(candidates_dir, origin).alias("suspect"),
    )
    return _resolve_duplicates(keyed_df).filter("kept").select("row.*")


def _flag_duplicate_candidates(
    docs: DataFrame, label: Column, max_filter_bytes: int
) -> DataFrame:
    """Return a materialised table of each row's `label`, ``sha256`` and ``may_repeat`` flag."""
    spark = docs.sparkSession
    sha256_udf = F.arrow_udf(_lowercase_sha256, "binary")
    hashes_df = store(docs.select(label, sha256_udf(text_bytes()).alias("sha256")))
    total_bytes = _BYTES_PER_ROW * max(hashes_df.count(), 1)
    num_buckets = max(math.ceil(total_bytes / max_filter_bytes), _MIN_BUCKETS)
    buckets_dir = claim_path(spark, scratch_dir(spark, "hash-slices"))
    bucketed_df = store(
        _assign_hash_buckets(hashes_df.coalesce(num_buckets), num_buckets),
        buckets_dir,
        "slice",
    )
    release_materialized(hashes_df)
    bucket_uris = [
        qualify_path(spark, path) for path in glob(spark, f"{buckets_dir}/slice=[0-9]*")
    ]

    def probe_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket_index in batch["id"].to_pylist():
                yield from _bloom_filter_bucket(
                    bucket_uris[bucket_index], math.ceil(total_bytes / num_buckets)
                )

    known_duplicates_df = bucketed_df.filter(F.col("slice") == _NO_BUCKET).drop("slice")
    tasks_df = spark.range(len(bucket_uris), numPartitions=max(len(bucket_uris), 1))
    flagged_df = store(
        union_by_name(
            tasks_df.mapInArrow(probe_buckets, known_duplicates_df.schema),
            known_duplicates_df,
        )
    )
    delete_claimed_path(spark, buckets_dir)
    return flagged_df


def _assign_hash_buckets(hashes_df: DataFrame, slices: int) -> DataFrame:
    """Add each row's bucket as ``slice``, and flag duplicates within a batch as ``may_repeat``.

    Each batch sends only one row per hash to a bucket, so very frequent texts don't cause skew.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch["sha256"])
            _, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            is_duplicate = np.ones(len(keys), bool)
            bucket_ids = np.full(len(keys), _NO_BUCKET, np.int32)
            is_duplicate[first_indices], bucket_ids[first_indices] = counts > 1, keys[
                first_indices
            ] % np.uint64(slices)
            yield pa.record_batch(
                [*batch.columns, is_duplicate, bucket_ids], schema.names
            )

    schema = (
        StructType(list(hashes_df.schema))
        .add("may_repeat", "boolean")
        .add("slice", "integer")
    )
    return hashes_df.mapInArrow(assign_buckets, schema)


def _bloom_filter_bucket(uri: str, size: int) -> Iterator[pa.RecordBatch]:
    """Flag candidates in the bucket at `uri` using a two-pass Bloom filter of `size` bytes."""
    seen_once, seen_twice = np.zeros((2, size), np.uint8)
    for batch in read_batches(uri):
        positions, counts = np.unique(
            _bloom_bit_positions(batch["sha256"], size), return_counts=True
        )
        _set_bits(seen_twice, positions[(counts > 1) | _get_bits(seen_once, positions)])
        _set_bits(seen_once, positions)
    for batch in read_batches(uri):
        *columns, is_known_duplicate = batch.columns
        is_candidate = pa.array(
            _get_bits(seen_twice, _bloom_bit_positions(batch["sha256"], size)).all(
                axis=1
            )
        )
        yield pa.record_batch(
            [*columns, pc.or_(is_known_duplicate, is_candidate)], batch.schema.names
        )


def _resolve_duplicates(rows: DataFrame) -> DataFrame:
    """Mark which `rows` to keep. ``suspect`` holds the hash for candidates and is otherwise null."""
    unique_df = rows.filter("suspect IS NULL").selectExpr(
        *rows.columns, "doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    rank = F.struct("doc_id", F.monotonically_increasing_id().alias("tie"))
    candidates_df = store(rows.filter("suspect IS NOT NULL").withColumn("rank", rank))
    groups_df = candidates_df.groupBy("suspect").agg(
        F.max("rank").alias("best"), F.count("*").alias("group_size")
    )
    resolved_df = lookup(candidates_df, groups_df, ["suspect"], "inner").selectExpr(
        *rows.columns,
        "best.doc_id AS keep_id",
        "group_size",
        "rank.tie = best.tie AS kept",
    )
    return unique_df.unionByName(resolved_df)


def _with_split_id(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Parquet-backed version of `docs` and a column identifying each row's file split."""

    def derive_split_id(df: DataFrame) -> tuple[DataFrame, Column]:
        file_metadata = df.metadataColumn("_metadata")
        split_index = F.floor(file_metadata["row_index"] / _ROWS_PER_SPLIT)
        origin = F.xxhash64(file_metadata["file_path"], split_index).alias("origin")
        # Force analysis: other file formats have no row index, which only raises on select.
        df.select(origin)
        return df, origin

    try:
        return derive_split_id(docs)
    except AnalysisException:
        return derive_split_id(store(docs))


def _write_candidate_keys(flagged_df: DataFrame) -> str:
    """Write one file of candidate keys per ``origin``, even if empty, and return the directory."""
    candidates_dir = qualify_path(
        flagged_df.sparkSession, scratch_dir(flagged_df.sparkSession, "suspects")
    )

    def write_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        split_ids = batch["origin"].to_numpy()
        for split_rows in group_slices(split_ids):
            with create_file(candidates_dir, str(split_ids[split_rows.start])) as sink:
                sink.write(_keys(batch["key"][split_rows]).tobytes())
            yield batch.select(["origin"]).slice(split_rows.start, 1)

    key = F.when(F.col("may_repeat"), F.substring("sha256", 1, _KEY_BYTES)).alias("key")
    map_groups(
        flagged_df.select("origin", key).distinct(), "origin", write_keys, "origin long"
    ).count()
    return candidates_dir


def _digest_if_candidate(candidates_dir: str, origin: Column) -> Column:
    """Return the text's SHA-256 if its key is a candidate in split `origin`, otherwise null."""

    @F.arrow_udf("binary")
    def hash_candidates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(maxsize=2)
        def load_candidate_keys(split_id: int) -> np.ndarray:
            with open_file(f"{candidates_dir}/{split_id}") as source:
                return np.frombuffer(source.read(), "<u8")

        for texts, split_id_array in batches:
            digests = _lowercase_sha256(texts)
            split_ids = split_id_array.to_numpy()
            keys = _keys(digests)
            is_candidate = np.zeros(len(digests), bool)
            for split_id in np.unique(split_ids).tolist():
                in_split = split_ids == split_id
                is_candidate[in_split] = np.isin(
                    keys[in_split], load_candidate_keys(split_id)
                )
            yield pc.if_else(is_candidate, digests, None)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it when filtering on its result.
    return hash_candidates.asNondeterministic()(text_bytes(), origin)


def _lowercase_sha256(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text.as_py().lower()).digest() for text in texts], pa.binary()
    )


def _keys(digests: pa.Array) -> np.ndarray:
    """Return the leading bytes of each non-null digest as an integer key."""
    return Texts.of(pc.binary_slice(digests, 0, _KEY_BYTES)).data.view("<u8")


def _bloom_bit_positions(digests: pa.Array, size: int) -> np.ndarray:
    hashes = chain(
        _keys(digests)[:, None], np.arange(_NUM_BLOOM_HASHES, dtype=np.uint64)
    )
    return (hashes % np.uint64(8 * size)).astype(np.int64)


def _get_bits(bitmap: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bitmap[positions >> 3] >> (positions & 7) & 1).astype(bool)


def _set_bits(bitmap: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, positions >> 3, (1 << (positions & 7)).astype(np.uint8))
