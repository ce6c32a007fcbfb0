"""Exact substring deduplication using longest-previous-factor (LPF) arrays in suffix order.

A *window* is the first `min_bytes` bytes of a suffix. It duplicates an earlier window if its LPF
reaches that length. A suffix array over the whole corpus would be many times the corpus size, so
suffixes are partitioned into small buckets such that equal windows always share a bucket:

1. Each window selects an *anchor*, its minimum-hash substring (minimizer). Consecutive windows with
   the same anchor form a *segment*, and a window's *column* encodes the anchor's offset within it.
2. Identical segments are deduplicated, keeping their count and first position. An anchor that is
   unique in the corpus rules out any match, so most segments never have their bytes shuffled.
3. A skewed anchor, with too many distinct segments, is split by column using longer anchors.
4. Suffix and LPF arrays are built from the raw bytes for each column of a bucket.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seektrail.llm.frames import (
    ROW_KEY,
    doc_id,
    map_groups,
    map_to_rows,
    deduplicate_by_row_key,
    row_key,
    store,
    text_bytes,
)
from seektrail.llm.suffix_order import longest_previous_factors, suffix_arrays
from seektrail.llm.texts import Texts, load_uint64_windows, is_space, span_hashes
from seektrail.operators.combine import lookup, union_by_name
from seektrail.workspace import release_materialized

_ANCHOR_BYTES = 64
_POSITION_BITS = 16
_BLOCK_WINDOWS = 1 << 15
_WORD_CODE = np.dtype("<u4")

_SEGMENT_SCHEMA = "anchor long, digest binary, column int, windows int, id long, variant long, start int"
_BUCKETED_SCHEMA = (
    "start int, windows int, column int, anchor long, id long, variant long, copies long,"
    " bucket_size long"
)
_CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, stop: int>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    bucket_rows: int = 512,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs earlier.

    Occurrences are ordered by ``doc_id`` (nulls last) and then by offset; matches may overlap but
    never cross documents. If `keep_first` is false, the first occurrence is removed as well.
    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes for each
    row. The kept bytes may begin or end inside a multi-byte character.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Identical rows
    are duplicates of each other, but none counts as earlier. Other columns are ignored, and empty
    input produces empty output. `bucket_rows` limits how many segments are sorted together and
    does not affect the result.
    """
    if not 8 <= min_bytes <= _BLOCK_WINDOWS:
        raise ValueError(f"min_bytes must be from 8 to {_BLOCK_WINDOWS}")
    anchor_bytes = min(_ANCHOR_BYTES, max(8, 1 << (min_bytes.bit_length() - 2)))
    num_columns = min_bytes - anchor_bytes + 1
    texts = docs.select(doc_id(), *row_key(), text_bytes().alias("text"))

    find_segments = partial(
        _find_segments, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    raw_segments = (
        texts.drop("doc_id")
        .mapInArrow(find_segments, _SEGMENT_SCHEMA)
        .withColumn("copies", F.lit(1))
    )
    segments = _with_bucket_size(
        _deduplicate_segments(raw_segments, "digest").drop("digest")
    )
    is_unique = F.expr("bucket_size = 1 AND copies = 1")
    candidates = _with_bytes(segments.filter(~is_unique), texts, min_bytes)
    buckets = _split_skewed_buckets(candidates, num_columns, min_bytes, bucket_rows)

    find_retained = partial(
        _find_retained_windows, min_bytes=min_bytes, keep_first=keep_first
    )
    retained = map_groups(
        buckets,
        "anchor",
        find_retained,
        "id long, variant long, start int, windows int",
    )
    retained_runs = (
        union_by_name(retained, segments.filter(is_unique).select(*retained.columns))
        .groupBy(*ROW_KEY)
        .agg(F.array_sort(F.collect_list(F.struct("start", "windows"))).alias("new"))
    )
    return map_to_rows(
        lookup(texts, retained_runs, ROW_KEY),
        partial(_remove_duplicate_spans, min_bytes=min_bytes),
        _CLEANED_SCHEMA,
    )


def count_repeated_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Count the words covered by a sequence of `min_words` words that also occurs elsewhere.

    Runs `remove_duplicate_substrings` on a 32-bit hash per word, so matching is independent of word
    length and whitespace. Two distinct words collide with a probability of one in four billion.
    Returns ``doc_id`` and ``n_repeated_words`` for each row with a match. Null and blank texts have
    no matches, identical rows match each other, other columns are ignored, and empty input produces
    empty output.
    """

    @F.arrow_udf("binary")
    def hash_words(column: pa.Array) -> pa.Array:
        encoded_texts = []
        for texts in Texts.of(column).portions():
            starts, ends = texts.runs(~is_space(texts.data))
            hashes = span_hashes(texts.data, starts, ends).astype(_WORD_CODE)
            boundaries = np.cumsum(texts.per_text(starts))[:-1]
            encoded_texts += [
                text_hashes.tobytes() for text_hashes in np.split(hashes, boundaries)
            ]
        return pa.array(encoded_texts, pa.binary())

    hash_size = _WORD_CODE.itemsize
    encoded = store(docs.select(doc_id(), hash_words(text_bytes()).alias("text")))
    deduplicated = remove_duplicate_substrings(
        encoded, min_words * hash_size, keep_first=False
    )
    # A span may extend into an adjacent word's hash by chance, so count only complete hashes.
    span_words_expr = (
        f"span.stop DIV {hash_size} - (span.start + {hash_size - 1}) DIV {hash_size}"
    )
    count_expr = f"aggregate(spans, 0L, (words, span) -> words + {span_words_expr}) AS n_repeated_words"
    word_counts = store(
        deduplicated.filter("size(spans) > 0").selectExpr("doc_id", count_expr)
    )
    release_materialized(encoded)
    return word_counts


def _find_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    num_columns = min_bytes - anchor_bytes + 1
    for batch in batches:
        row_offset = 0
        for texts in Texts.of(batch["text"]).portions(1 << 22):
            run_starts, anchor_offsets, anchors = _anchor_runs(
                texts.data, min_bytes, anchor_bytes
            )
            # Split runs at text boundaries and drop windows that extend past the end of a text.
            starts = np.union1d(run_starts, texts.offsets[:-1])
            text_idx = np.searchsorted(texts.offsets[:-1], starts, "right") - 1
            stops = np.append(starts[1:], len(texts.data))
            stops = np.minimum(stops, texts.offsets[text_idx + 1] - min_bytes + 1)
            starts, text_idx, stops = (
                values[stops > starts] for values in (starts, text_idx, stops)
            )
            run_idx, data = np.searchsorted(
                run_starts, starts, "right"
            ) - 1, memoryview(texts.data)
            spans = zip(starts.tolist(), (stops + min_bytes - 1).tolist())
            digests = [xxhash.xxh3_128_digest(data[start:end]) for start, end in spans]
            yield pa.record_batch(
                {
                    "anchor": anchors[run_idx],
                    "digest": pa.array(digests, pa.binary()),
                    "column": (
                        num_columns - 1 - (anchor_offsets[run_idx] - starts)
                    ).astype(np.int32),
                    "windows": (stops - starts).astype(np.int32),
                    **{
                        name: batch[name].take(row_offset + text_idx)
                        for name in ROW_KEY
                    },
                    "start": (starts - texts.offsets[text_idx]).astype(np.int32),
                }
            )
            row_offset += texts.size


def _anchor_runs(data: np.ndarray, min_bytes: int, anchor_bytes: int) -> np.ndarray:
    """Return a 3-row array with each window run's start offset, anchor offset and anchor hash."""
    num_columns = min_bytes - anchor_bytes + 1
    runs = [np.empty((3, 0), np.int64)]
    for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_WINDOWS):
        keys = _substring_hashes(
            data[block_start : block_start + _BLOCK_WINDOWS + min_bytes - 1],
            anchor_bytes,
        )
        # Store the position in the low bits so hash ties resolve to the leftmost position.
        keys = keys >> _POSITION_BITS << _POSITION_BITS | np.arange(len(keys))
        width = 1
        while step := min(width, num_columns - width):
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        anchors, positions = np.divmod(keys[starts], 1 << _POSITION_BITS)
        runs.append(np.array([block_start + starts, block_start + positions, anchors]))
    all_runs = np.hstack(runs)
    return all_runs[:, np.diff(all_runs[1], prepend=-1) != 0]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position; `length` must be 8 times a power of two."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    hashes = load_uint64_windows(data)[: len(data) - 7] * multiplier
    width = 8
    while width < length:
        left = hashes[:-width]
        hashes = ((left ^ (left >> 29)) * multiplier) + hashes[width:]
        width *= 2
    return hashes.view(np.int64)


def _deduplicate_segments(segments: DataFrame, content_col: str) -> DataFrame:
    """Deduplicate segments, keeping the first position and the total number of ``copies``."""
    return (
        segments.groupBy("anchor", content_col, "column", "windows")
        .agg(
            F.min(F.struct(*ROW_KEY, "start")).alias("first"),
            F.sum("copies").alias("copies"),
        )
        .select("anchor", content_col, "column", "windows", "first.*", "copies")
    )


def _with_bucket_size(segments: DataFrame) -> DataFrame:
    segments = store(segments)
    bucket_sizes = segments.groupBy("anchor").agg(F.count("*").alias("bucket_size"))
    with_sizes = lookup(segments, bucket_sizes.filter("bucket_size > 1"), ["anchor"])
    with_sizes = store(with_sizes.fillna(1, "bucket_size"))
    release_materialized(segments)
    return with_sizes


def _with_bytes(segments: DataFrame, texts: DataFrame, min_bytes: int) -> DataFrame:
    """Add a ``bytes`` column with the text covered by each segment's windows."""

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for text, doc_segments in zip(
                batch["text"], _tuple_lists(batch["segments"])
            ):
                content = text.as_py()
                for start, num_windows, *rest in doc_segments:
                    yield start, num_windows, *rest, content[
                        start : start + num_windows + min_bytes - 1
                    ]

    segment_struct = F.struct(*StructType.fromDDL(_BUCKETED_SCHEMA).names)
    segments_by_doc = segments.groupBy(*ROW_KEY).agg(
        F.collect_list(segment_struct).alias("segments")
    )
    joined = (
        deduplicate_by_row_key(texts)
        .join(segments_by_doc, ROW_KEY)
        .select("text", "segments")
    )
    return store(
        map_to_rows(joined, extract_bytes, f"{_BUCKETED_SCHEMA}, bytes binary")
    )


def _tuple_lists(column: pa.Array) -> Iterator[list[tuple]]:
    """Convert each list of integer structs to a list of tuples, treating null as empty."""
    tuples = zip(*(field.to_numpy().tolist() for field in column.flatten().flatten()))
    counts = column.value_lengths().fill_null(0).to_pylist()
    return (list(islice(tuples, count)) for count in counts)


def _split_skewed_buckets(
    segments: DataFrame, num_columns: int, min_bytes: int, bucket_rows: int
) -> DataFrame:
    """Split skewed buckets into column bands, each anchored on the bytes all its windows share.

    A single-column band is anchored on the whole window, so segments with the same anchor are
    identical and deduplicate to one row.
    """
    unskewed_parts = []
    while num_columns > 1:
        skewed = segments.filter(F.col("bucket_size") > bucket_rows)
        if skewed.isEmpty():
            break
        unskewed_parts.append(segments.filter(F.col("bucket_size") <= bucket_rows))
        num_columns = math.ceil(num_columns / 8)
        bands_expr = f"sequence(column - column % {num_columns}, column + windows - 1, {num_columns})"
        banded = skewed.selectExpr("*", f"explode({bands_expr}) AS band").selectExpr(
            "*",
            "greatest(band - column, 0) AS skipped",
            f"least(band + {num_columns} - column, windows) AS reached",
        )
        anchor_expr = f"substring(bytes, band + {num_columns} - column, {min_bytes - num_columns + 1})"
        split_segments = banded.selectExpr(
            f"xxhash64({anchor_expr}, anchor, band) AS anchor",
            f"substring(bytes, skipped + 1, reached - skipped + {min_bytes - 1}) AS bytes",
            "column + skipped - band AS column",
            "reached - skipped AS windows",
            *ROW_KEY,
            "start + skipped AS start",
            "copies",
        )
        segments = _with_bucket_size(_deduplicate_segments(split_segments, "bytes"))
    return union_by_name(*unskewed_parts, segments).drop("bucket_size")


def _find_retained_windows(
    batch: pa.RecordBatch, min_bytes: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows to retain. `batch` must contain complete buckets."""
    ids, variants, starts, start_cols, window_counts, copies = (
        batch[name].to_numpy()
        for name in (*ROW_KEY, "start", "column", "windows", "copies")
    )
    stop_cols = start_cols + window_counts
    num_columns = int(stop_cols.max())
    byte_ends = stop_cols + min_bytes - 1
    matrix = np.zeros((len(batch), num_columns + min_bytes - 1), np.uint8)
    col_idx = np.arange(matrix.shape[1], dtype=np.int32)
    matrix[(start_cols[:, None] <= col_idx) & (col_idx < byte_ends[:, None])] = (
        Texts.of(batch["bytes"]).data
    )
    rank = np.argsort(np.lexsort((starts - start_cols, variants, ids)))

    is_retained = np.zeros((num_columns + 2, len(batch)), bool)
    for column, order, lcp in suffix_arrays(
        matrix, start_cols, byte_ends, num_columns - 1
    ):
        is_duplicate = longest_previous_factors(rank[order], lcp, min_bytes) > 0
        if not keep_first:
            has_later_match = longest_previous_factors(-rank[order], lcp, min_bytes) > 0
            is_duplicate |= has_later_match | (copies[order] > 1)
        is_retained[column + 1, order] = ~is_duplicate & (column < stop_cols[order])

    segment_idx, boundaries = np.nonzero((is_retained[1:] != is_retained[:-1]).T)
    segment_idx = segment_idx[::2]
    run_starts = boundaries[::2]
    run_stops = boundaries[1::2]
    yield pa.record_batch(
        {
            "id": ids[segment_idx],
            "variant": variants[segment_idx],
            "start": (
                starts[segment_idx] - start_cols[segment_idx] + run_starts
            ).astype(np.int32),
            "windows": (run_stops - run_starts).astype(np.int32),
        }
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[tuple]:
    """Remove the bytes covered by any window outside a text's retained runs (column ``new``)."""
    for batch in batches:
        document_ids = batch["doc_id"].to_pylist()
        texts = (text.as_py() for text in batch["text"])
        for document_id, text, retained_runs in zip(
            document_ids, texts, _tuple_lists(batch["new"])
        ):
            spans = _removed_spans(retained_runs, len(text), min_bytes)
            boundaries = [0, *(offset for span in spans for offset in span), len(text)]
            retained_bytes = b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
            yield document_id, len(text), spans, retained_bytes


def _removed_spans(
    retained_runs: list[tuple[int, int]], text_length: int, min_bytes: int
) -> list[tuple[int, int]]:
    spans, next_window = [], 0
    for start, num_windows in (*retained_runs, (text_length - min_bytes + 1, 0)):
        if next_window < start:
            should_merge = spans and next_window <= spans[-1][1]
            spans.append(
                (spans.pop()[0] if should_merge else next_window, start + min_bytes - 1)
            )
        next_window = start + num_windows
    return spans
