"""Approximate nearest neighbours by Euclidean distance, along shifted Hilbert curves.

Each curve projects the vectors to a few random dimensions, applies a random shift and sorts them by
Hilbert key. A query's candidates are the rows in a window around its position on each curve. The
windows are merged, and each candidate is reranked once by its exact distance.

Only positions are stored per curve. The vectors are partitioned into *blocks* along the first
curve, and the queries into batches (the ``party`` column). Each query batch is joined to the blocks
that overlap its windows, so candidate pairs are never shuffled.

The required window size depends on the data: small if the vectors lie near a low-dimensional
manifold, and a large part of the curve if they are uniformly distributed. `CurveIndex.window_for`
therefore calibrates it against brute force on a sample of the queries.

Vectors are DataFrames of ``vec_id`` and ``embedding``. Null vectors, zero vectors, vectors with a
null or non-finite component and rows without an id are excluded. Short vectors are zero-padded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seektrail.llm.frames import group_slices, map_groups, running_total, store
from seektrail.llm.training import sigmoid
from seektrail.operators.combine import lookup, join_many_to_many, union_by_name
from seektrail.workspace import release_materialized

NUM_CURVES = 16

_AXES, _BITS = 9, 7
_BLOCK_ROWS = 1024
_QUERY_BATCH_SIZE = 128
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            upper_half = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - upper_half)
            axes[0] ^= swap_bits | low_mask * upper_half
            axis ^= swap_bits
    gray = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def _to_padded_matrix(column: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with at least `min_width` columns."""
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class Curves:
    """Per-curve random shifts and projections of centred vectors onto unit-variance axes."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, seed: int) -> "Curves":
        """Generate `count` random curves and scale them to `sample`."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        axes = np.linalg.qr(rng.normal(size=(count, len(centre), _AXES))).Q
        std = ((sample - centre) @ axes).std(axis=1, keepdims=True)
        return cls(centre, axes / np.where(std > 0, std, 1), rng.random((count, _AXES)))

    def keys(self, column: pa.Array) -> np.ndarray:
        """Return each vector's Hilbert key on each curve."""
        centred = (
            _to_padded_matrix(column, len(self.centre))[:, : len(self.centre)]
            - self.centre
        )
        keys = []
        for projection, shift in zip(self.projections, self.shifts):
            # This sigmoid approximates the normal CDF, so grid cells fill evenly.
            point = (sigmoid(1.7 * np.nan_to_num(centred @ projection)) + shift) / 2
            keys.append(hilbert_keys(point * (1 << _BITS), _BITS))
        return np.column_stack(keys)


def build_candidate_mask(
    query_positions: np.ndarray, row_positions: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the query-row pairs at most `window` positions apart on any curve."""
    mask = np.zeros((len(query_positions), len(row_positions)), bool)
    rank_dtype = np.min_scalar_type(len(row_positions))
    for query_pos, row_pos in zip(query_positions.T, row_positions.T):
        sorted_pos = np.sort(row_pos)
        bounds = row_pos, query_pos - window, query_pos + window + 1
        rank, start, stop = (
            sorted_pos.searchsorted(bound).astype(rank_dtype) for bound in bounds
        )
        mask |= (start[:, None] <= rank) & (rank < stop[:, None])
    return mask


def _masked_dot_products(
    points: np.ndarray, rows: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the dot product of each pair in `mask`, and negative infinity for the others."""
    if mask.all():
        return points @ rows.T
    products = np.full(mask.shape, -np.inf)
    for point, output_row, indices in zip(points, products, map(np.flatnonzero, mask)):
        output_row[indices] = rows.take(indices, axis=0) @ point
    return products


def _find_k_nearest(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
    candidates: np.ndarray | bool = True,
) -> pa.RecordBatch:
    """Return each query's `k` nearest ids among its `candidates`, excluding its own id.

    Candidates are prefiltered using dot products, then ranked by exact distance.
    """
    sq_norms, results = (rows**2).sum(axis=1), []
    candidates = np.broadcast_to(candidates, (len(queries), len(rows)))
    kth = min(k + len(row_ids) - len(np.unique(row_ids)), len(row_ids) - 1)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        points, ids, mask = queries[batch], query_ids[batch], candidates[batch]
        approx = sq_norms - 2 * _masked_dot_products(points, rows, mask)
        tolerance = 1e-9 * (sq_norms.max() + (points**2).sum(axis=1))
        cutoffs = np.partition(approx, kth)[:, kth] + tolerance
        query, row = np.nonzero(
            mask & ~(approx > cutoffs[:, None]) & (ids[:, None] != row_ids)
        )
        sq_distances = sum((x[query] - y[row]) ** 2 for x, y in zip(points.T, rows.T))
        pairs = {
            "query_id": ids[query],
            "vec_id": row_ids[row],
            "score": np.sqrt(sq_distances),
        }
        results.append(_local_top_k([pa.record_batch(pairs)], k))
    return pa.concat_batches(results)


def _local_top_k(batches: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Deduplicate one task's pairs and keep the top `k` per query, ahead of `_rank_top_k`."""
    pairs = pa.concat_batches(batches)
    query_ids, vec_ids, scores = (column.to_numpy() for column in pairs.columns)
    order = np.lexsort((scores, vec_ids, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((scores[order], query_ids[order]))]
    rank = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return pairs.take(order[rank < k])


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    best = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    order = F.xxhash64("vec_id"), F.xxhash64("embedding")
    return vectors.orderBy(*order).limit(size).select("vec_id", "embedding").toArrow()


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a few `queries` in one brute-force scan of the valid vectors."""
    ids = queries["vec_id"].to_numpy()
    embeddings = queries["embedding"].combine_chunks()
    width = _to_padded_matrix(embeddings).shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(ids) else ():
            rows = _to_padded_matrix(batch["embedding"], width)
            points = _to_padded_matrix(embeddings, rows.shape[1])
            yield _find_k_nearest(points, ids, rows, batch["vec_id"].to_numpy(), k)

    return _rank_top_k(
        filter_valid_vectors(vectors).mapInArrow(search, _NEIGHBOUR_SCHEMA), k
    )


class CurveIndex:
    """An index of `vectors` and `queries`, sorted together along several Hilbert curves.

    The curves are fitted on a sample of at most `fit_rows` vectors. They are range-partitioned by
    key and id, so even a vector repeated in a third of the rows causes no skew. More `curves` allow
    smaller windows and fewer distance computations, but each adds one key per vector to sort.

    Attributes:
        points: One materialized row per vector and query, with its curve positions in ``places``.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        curves: int = NUM_CURVES,
        fit_rows: int = 4096,
        seed: int = 0,
    ):
        combined = union_by_name(
            filter_valid_vectors(vectors).withColumn("indexed", F.lit(1)),
            filter_valid_vectors(queries).withColumn("indexed", F.lit(0)),
        )
        points = store(combined.withColumn("point", F.monotonically_increasing_id()))
        sampled = _sample_vectors(points.filter("indexed = 1"), fit_rows)[
            "embedding"
        ].combine_chunks()
        sample_matrix = (
            _to_padded_matrix(sampled, _AXES) if len(sampled) else np.zeros((1, _AXES))
        )
        fitted = Curves.fit(sample_matrix, curves, seed)

        @F.arrow_udf("array<long>")
        def encode(column: pa.Array) -> pa.Array:
            offsets = np.arange(len(column) + 1, dtype=np.int32) * curves
            return pa.ListArray.from_arrays(offsets, fitted.keys(column).ravel())

        keyed = store(
            points.select(
                "point", "vec_id", "indexed", encode("embedding").alias("keys")
            )
        )
        entries = keyed.selectExpr(
            "point", "vec_id", "indexed", "posexplode(keys) AS (curve, key)"
        )
        # A query sorts before rows with the same key, next to the small ids that win tie-breaks.
        ranked = running_total(
            entries, ["curve", "key", "indexed", "vec_id"], "indexed"
        )
        # Positions are cumulative across curves, so sorting them puts them in curve order.
        positions = ranked.groupBy("point").agg(
            F.sort_array(F.collect_list("before")).alias("places")
        )
        self.points = store(points.join(positions, "point"))
        release_materialized(points, keyed)

    def window_for(self, k: int, recall: float = 0.96, trial_queries: int = 256) -> int:
        """Return the smallest window that reaches `recall` on a sample of up to `trial_queries`.

        The window is always large enough to hold `k` other rows.
        """
        rows = self.points.filter("indexed = 1")
        queries = self.points.filter("indexed = 0")
        ground_truth = exact_neighbours(
            rows, _sample_vectors(queries, trial_queries), k
        )
        gap = F.array_min(F.zip_with("places", "own", lambda x, y: F.abs(x - y)))
        gaps = (
            rows.join(F.broadcast(ground_truth), "vec_id")
            .join(queries.selectExpr("vec_id AS query_id", "places AS own"), "query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min(gap).alias("gap"))
        )
        sorted_gaps = sorted(row.gap for row in gaps.collect()) or [0]
        return max(sorted_gaps[math.ceil(recall * len(sorted_gaps)) - 1], k + 1)

    def search(self, k: int, window: int, block_rows: int = _BLOCK_ROWS) -> DataFrame:
        """Return each query's `k` nearest rows within `window` positions of it on any curve.

        A tile holds one block and one query batch of at most `block_rows` rows each, regardless of
        duplicate vectors. `block_rows` does not affect the result.
        """
        block = F.expr(f"places[0] DIV {block_rows}")
        batch_id = F.expr(f"before DIV {block_rows}")
        rows = self.points.filter("indexed = 1").withColumn("block", block)
        numbered = running_total(self.points.filter("indexed = 0"), ["places", "point"])
        queries = numbered.withColumn("party", batch_id)
        tiles = store(_match_queries_to_blocks(queries, rows, window))
        tile_rows = union_by_name(
            join_many_to_many(tiles, queries, ["party"]),
            lookup(rows, tiles, ["block"], "inner"),
        ).selectExpr(
            "xxhash64(party, block) AS tile", "vec_id", "indexed", "embedding", "places"
        )

        def rerank(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            results = []
            for tile in group_slices(batch["tile"].to_numpy()):
                points = _to_padded_matrix(batch["embedding"][tile])
                ids = batch["vec_id"][tile].to_numpy()
                positions = (
                    batch["places"][tile].flatten().to_numpy().reshape(len(ids), -1)
                )
                indexed = batch["indexed"][tile].to_numpy() == 1
                if indexed.any() and not indexed.all():
                    mask = build_candidate_mask(
                        positions[~indexed], positions[indexed], window
                    )
                    results.append(
                        _find_k_nearest(
                            points[~indexed],
                            ids[~indexed],
                            points[indexed],
                            ids[indexed],
                            k,
                            mask,
                        )
                    )
            if results:
                yield _local_top_k(results, k)

        return _rank_top_k(map_groups(tile_rows, "tile", rerank, _NEIGHBOUR_SCHEMA), k)


def _match_queries_to_blocks(
    queries: DataFrame, rows: DataFrame, window: int
) -> DataFrame:
    """Pair each query batch (``party``) once with each ``block`` that may overlap its windows.

    The join key buckets each curve by the full window length, so a window spans at most two buckets.
    """
    length = 2 * window + 1
    explode_positions = "posexplode(places) AS (curve, place)"
    blocks = rows.selectExpr("block", explode_positions)
    blocks = blocks.selectExpr(
        "block", "curve", f"place DIV {length} AS stretch"
    ).distinct()
    bounds = (
        f"greatest(place - {window}, 0) DIV {length}, (place + {window}) DIV {length}"
    )
    probes = queries.selectExpr("party", explode_positions)
    probes = probes.selectExpr(
        "party", "curve", f"explode(sequence({bounds})) AS stretch"
    ).distinct()
    return (
        lookup(probes, blocks, ["curve", "stretch"], "inner")
        .select("party", "block")
        .distinct()
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, curves: int = NUM_CURVES
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours.

    The result has columns ``query_id``, ``rank``, ``vec_id`` and ``score``. All `curves` are
    searched regardless of input size; only the window is calibrated. ``score`` is the exact
    distance in double precision, and ties go to the smaller id. A query never matches its own id,
    and gets fewer than `k` rows if there are too few other ids. Duplicate ids count once, at their
    minimum distance. Other columns are ignored, and empty input gives empty output.
    """
    index = CurveIndex(vectors, queries, curves)
    return index.search(k, index.window_for(k))
