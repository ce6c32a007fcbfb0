"""Near-duplicate detection with bottom-k sketches.

One hash function maps a document's shingles to integers, and its sketch keeps the k smallest.
An inverted index on these hashes finds overlapping documents, the sketch of a pair's union
estimates its Jaccard similarity, and the pairs that pass are verified on their full shingle sets.

Only connected components are needed, so the pairs in a posting list are never materialized:

- Documents with identical shingle sets are deduplicated into one *node*.
- Prefix filtering indexes a node only under its rarest hashes: enough that two sketches which could
  pass the estimate share one. Hashes that are common to a whole language are therefore never used.
- Each node is first compared with one *leader*, the most typical node in its posting lists. Those
  that match it form a *group* that needs no further internal comparison. The rest are grouped by
  how many of their shingles no other candidate has, which prunes pairs that only share a template.
- A node is then compared with each larger group that shares a posting list with it. Comparisons
  run in *tiles* of bounded size, each of which emits at most a spanning forest.
- Pages assembled from boilerplate produce long posting lists without matching each other. These
  skewed groups are split again, by their members' rarest shingles with size and position filters.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seektrail.llm.frames import (
    ROW_KEY,
    doc_id,
    group_slices,
    map_groups,
    deduplicate_by_row_key,
    row_key,
    store,
    text_bytes,
    row_as_struct,
)
from seektrail.llm.texts import (
    Texts,
    ascii_lower,
    chain,
    is_space,
    owners,
    places,
    span_hashes,
)
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.graph import connected_components
from seektrail.session import session_settings
from seektrail.workspace import release_materialized

_BLOCK_SHINGLES_PER_NODE = 500
# Cost of shuffling a node to one more posting list, measured in comparisons.
_TILE_ASSIGNMENT_COST = 8
# Cap the shingles credited to a posting list at about a sentence, so long templates still rank last.
_MAX_CREDIT = 16
# Disable AQE broadcast joins. They save no shuffle, as both sides have already been shuffled, but
# each of the dozens of joins here would run an extra job and leave a hash table in driver memory.
_JOIN_SETTINGS = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


@dataclass(frozen=True)
class Similarity:
    """Match documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle. A pair exactly at the threshold fails the estimate
    with probability at most `miss_rate`; more similar pairs are far less likely to fail.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-7

    @property
    def least_estimate(self) -> float:
        """The minimum estimate a pair must reach, from the binomial tail at the threshold."""
        size = self.sketch_size
        prob = self.percent / 100
        tail = 0.0
        for shared in range(size + 1):
            tail += (
                math.comb(size, shared) * prob**shared * (1 - prob) ** (size - shared)
            )
            if tail > self.miss_rate:
                break
        return max(shared, 1) / size - 1e-9

    def sketch(self, texts: Texts) -> pa.StructArray:
        """Return each text's ``n_shingles``, 128-bit shingle set ``digest`` and ``sketch``."""
        starts, ends = texts.runs(~is_space(texts.data))
        words = span_hashes(ascii_lower(texts.data), starts, ends)
        counts = texts.per_text(starts)
        remaining = np.repeat(counts, counts) - places(counts)
        shingles = words
        for shift in range(1, self.shingle_words):
            shingles = chain(shingles, np.roll(words, -shift) * (remaining > shift))
        offsets = np.cumsum(counts) - counts
        stops = offsets + np.maximum(counts - self.shingle_words + 1, counts > 0)

        sizes, digests, sketches = [], [], []
        for start, stop in zip(offsets.tolist(), stops.tolist()):
            hashes = np.sort(shingles[start:stop].view(np.int64))
            hashes = np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            sizes.append(len(hashes))
            digests.append(xxhash.xxh3_128_digest(hashes))
            sketches.append(hashes[: self.sketch_size])
        fields = [sizes, digests, pa.array(sketches, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "sketch"])

    def estimates(
        self, sketches: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Estimate each pair's similarity as the fraction of shared hashes in its union's sketch.

        That sketch covers the range where both are complete: up to the smaller of their maximums.
        """
        max_hash = np.iinfo(np.int64).max
        cutoffs = np.array(
            [s[-1] if len(s) == self.sketch_size else max_hash for s in sketches]
        )

        def count_in_range(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
            return np.array(
                [sketches[row].searchsorted(cutoffs[others], "right") for row in rows]
            )

        overlap = _intersection_sizes(sketches, left, right)
        return overlap / (
            count_in_range(left, right) + count_in_range(right, left).T - overlap
        )

    def are_linked(
        self, texts: Sequence[bytes], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the threshold, using exact, unhashed shingles."""
        vocab: dict[tuple[bytes, ...], int] = {}
        sets = []
        for text in texts:
            words = text.lower().split()
            shingles = set(
                zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
            )
            unseen = shingles.difference(vocab)
            vocab.update(zip(unseen, range(len(vocab), len(vocab) + len(unseen))))
            sets.append(np.fromiter(map(vocab.get, shingles), np.int64, len(shingles)))
        sizes = np.array(list(map(len, sets)))
        overlap = _intersection_sizes(sets, left, right)
        return 100 * overlap >= self.percent * (
            sizes[left, None] + sizes[right] - overlap
        )


def _intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes as a product of incidence matrices. Not valid for self-pairs."""
    values = np.concatenate(sets)
    row = owners(np.array(list(map(len, sets))))
    order = np.argsort(values)
    values, row = values[order], row[order]
    is_repeat = np.append(False, values[1:] == values[:-1])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    row = row[is_shared]
    column = np.cumsum(~is_repeat[is_shared]) - 1

    overlap = np.zeros((len(left), len(right)), np.int64)
    width = max((1 << 19) // len(sets), 1)
    for chunk in group_slices(column // width):
        columns = column[chunk] % width
        incidence = np.zeros((len(sets), columns[-1] + 1), np.float32)
        incidence[row[chunk], columns] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def mark_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_nodes: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and the row with that id
    is kept. A null text, or one without words, matches nothing. Rows that share an id are separate
    documents, null ids count only when a component has no other id, and identical rows get
    identical results. Other columns are ignored, and empty input gives empty output. `block_nodes`
    controls the tile size and does not affect the result.
    """
    with session_settings(docs.sparkSession, _JOIN_SETTINGS):
        return _mark_components(docs, similarity, block_nodes).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_nodes: int = 256
) -> DataFrame:
    """The rows that `mark_near_copies` keeps, with all their columns; a repeated row only once."""
    with session_settings(docs.sparkSession, _JOIN_SETTINGS):
        retained = _mark_components(docs, similarity, block_nodes).filter("kept")
    distinct_docs = deduplicate_by_row_key(docs.select(row_as_struct(), *row_key()))
    return distinct_docs.join(retained, ROW_KEY, "left_semi").select("row.*")


def _sketch(similarity: Similarity) -> Column:
    @F.arrow_udf("n_shingles long, digest binary, sketch array<long>")
    def sketch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(similarity.sketch, Texts.of(column).portions()))
        )

    return sketch("text").alias("set")


def _mark_components(
    docs: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    texts = docs.select(doc_id(), *row_key(), text_bytes().alias("text"))
    sketches = store(
        texts.select("*", _sketch(similarity)).select("doc_id", *ROW_KEY, "set.*")
    )
    representative = F.min(F.struct(*ROW_KEY, "doc_id", "n_shingles", "sketch")).alias(
        "first"
    )
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative)
        .select(F.monotonically_increasing_id().alias("node"), "digest", "first.*")
    )
    prefixes = _select_prefix_values(nodes, similarity)
    candidates = _with_texts(_with_leaders(prefixes).join(nodes, "node"), texts)
    edges = _find_verified_edges(candidates, similarity, block_nodes)
    release_materialized(prefixes, candidates)

    members = store(connected_components(edges).join(nodes.drop("sketch"), "node"))
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("reached"))
    root_ids = lookup(members, min_ids, ["component"], "inner").select(
        "digest", "reached"
    )
    own_ids = nodes.selectExpr("digest", "doc_id AS reached")
    labels = (
        union_by_name(own_ids, root_ids)
        .groupBy("digest")
        .agg(F.min("reached").alias("reached"))
    )
    marked = lookup(sketches, labels, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(reached, doc_id) AS component_id",
        "doc_id <=> coalesce(reached, doc_id) AS kept",
        *ROW_KEY,
    )
    marked = store(marked)
    release_materialized(sketches, nodes, edges, members)
    return marked


def _select_prefix_values(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``values`` to index each ``node`` under, and its count of ``unique`` hashes.

    A pair that passes the estimate shares at least `min_overlap` hashes of either sketch, so it
    still shares one after the `min_overlap - 1` most frequent are dropped.
    """
    postings = nodes.selectExpr(
        "node", "size(sketch) AS size", "explode(sketch) AS value"
    )
    lengths = (
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    min_overlap = F.ceil(F.col("size") * similarity.least_estimate).cast("int")
    prefix_length = F.size("shared") - min_overlap + 1
    return store(
        lookup(postings, lengths, ["value"], "inner")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("length", "value"))).alias("shared"))
        .filter(prefix_length > 0)
        .select(
            "node",
            F.slice("shared.value", 1, prefix_length).alias("values"),
            (F.col("size") - F.size("shared")).alias("unique"),
        )
    )


def _with_leaders(prefixes: DataFrame) -> DataFrame:
    """Add each node's ``leader``: the node with the fewest unique hashes in its posting lists."""
    postings = prefixes.selectExpr(
        "node", "struct(unique, node) AS rank", "explode(values) AS value"
    )
    heads = postings.groupBy("value").agg(
        F.min("rank").alias("head"), F.count("*").alias("length")
    )
    return (
        lookup(postings, heads.filter("length > 1"), ["value"], "inner")
        .groupBy("node")
        .agg(
            F.min("head")["node"].alias("leader"),
            F.collect_list("value").alias("values"),
        )
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    weight = F.greatest(F.col("n_shingles") / _BLOCK_SHINGLES_PER_NODE, F.lit(1))
    joined = deduplicate_by_row_key(texts.drop("doc_id")).join(candidates, ROW_KEY)
    columns = [
        "node",
        "leader",
        "values",
        F.ceil(weight).alias("weight"),
        "sketch",
        "text",
    ]
    return store(joined.select(*columns))


def _find_verified_edges(
    candidates: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Materialize enough verified edges (``src``, ``dst``) to preserve the connected components."""
    followers = candidates.filter("node != leader").selectExpr(
        "node", "weight", "leader AS group"
    )
    blocks = _assign_blocks(followers, block_nodes).withColumn(
        "tile", _tile_id("block")
    )
    tiles = blocks.selectExpr(
        "tile", "stack(2, group, true, node, false) AS (node, hosts)"
    )
    leader_edges = store(_compare(tiles.distinct(), candidates, similarity))

    confirmed = leader_edges.selectExpr("dst AS node", "true AS confirmed")
    connected = "(node = leader OR confirmed IS NOT NULL)"
    flag_exprs = (
        f"{connected} AS connected",
        f"NOT {connected} AND loose IS TRUE AS loose",
    )
    nodes = store(
        candidates.join(confirmed, "node", "left")
        .join(_classify_by_unique_shingles(candidates, similarity), "node", "left")
        .filter("unlinkable IS NOT TRUE")
        .selectExpr("node", "weight", "values", "leader", *flag_exprs)
    )
    split = _split_skewed_groups(nodes, candidates, similarity, block_nodes)
    group = "struct(leader, connected, loose, entries IS NOT NULL AS split) AS group"
    grouped = nodes.join(split.drop("weight"), "node", "left")
    members = store(
        _assign_blocks(
            grouped.selectExpr("node", "weight", "values", group), block_nodes
        )
    )
    probes = store(_find_cross_group_candidates(members))
    entries = split.selectExpr("node", "weight", "inline(entries)")
    front_entries = store(_assign_blocks(entries.filter("front"), block_nodes))
    tile_plans = [
        _assign_intra_group_tiles(
            members.filter("NOT (group.connected OR group.loose OR group.split)")
        ),
        _assign_cross_group_tiles(members, probes, block_nodes),
        _assign_intra_group_tiles(front_entries),
        _assign_cross_group_tiles(
            front_entries, entries.filter("NOT front"), block_nodes
        ),
    ]
    # Materialize separately: in one plan with the comparison, all stages would be live at once.
    tiles = [store(plan) for plan in tile_plans]
    edges = store(
        union_by_name(
            leader_edges, _compare(union_by_name(*tiles), candidates, similarity)
        )
    )
    release_materialized(
        leader_edges, nodes, split, members, probes, front_entries, *tiles
    )
    return edges


def _explode_shingles(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Explode the full sets into one row of ``node``, ``n_shingles`` and ``value`` per shingle."""
    full_sets = candidates.select(
        "node", _sketch(replace(similarity, sketch_size=sys.maxsize))
    )
    # Candidate sets are never empty. A plain explode would check for that by evaluating the UDF
    # again, in a second Python worker per task, which then holds its memory during later jobs.
    return full_sets.selectExpr(
        "node", "set.n_shingles", "explode_outer(set.sketch) AS value"
    )


def _classify_by_unique_shingles(
    candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Classify each ``node`` by how many of its shingles occur in no other candidate.

    With enough of them it is ``unlinkable``. With about half as many it is ``loose``: it can only
    match a smaller set, so two loose nodes never match.
    """
    percent = similarity.percent
    slack = f"n_shingles * {100 - similarity.percent}"
    return (
        _explode_shingles(candidates, similarity)
        .groupBy("value")
        .agg(
            F.count("*").alias("owners"),
            *(F.min(c).alias(c) for c in ("node", "n_shingles")),
        )
        .filter("owners = 1")
        .groupBy("node", "n_shingles")
        .count()
        .selectExpr(
            "node",
            f"count * 100 > {slack} AS unlinkable",
            f"count * {100 + percent} > {slack} AS loose",
        )
    )


def _split_skewed_groups(
    nodes: DataFrame, candidates: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Materialize the nodes to compare with each other only through prefix index ``entries``.

    A posting list's ``crowd`` is the total size of the unconnected groups in it, and a node's is
    the maximum over its lists. If that exceeds the block size, the node is reindexed, unless that
    would not reduce its comparisons. Every edge is found either way.
    """
    unmatched = nodes.filter("NOT connected")
    value = F.explode("values").alias("value")
    group_sizes = unmatched.groupBy("leader").agg(F.count("*").alias("size"))
    hot_keys = (
        lookup(
            unmatched.select("leader", value).distinct(),
            group_sizes,
            ["leader"],
            "inner",
        )
        .groupBy("value")
        .agg(F.sum("size").alias("crowd"))
        .filter(F.col("crowd") > block_nodes)
    )
    hot_postings = lookup(
        unmatched.select("node", "weight", value), hot_keys, ["value"], "inner"
    )
    skewed_nodes = store(
        hot_postings.groupBy("node", "weight").agg(F.max("crowd").alias("crowd"))
    )

    entries = _build_prefix_index(
        candidates.join(skewed_nodes, "node", "left_semi"), similarity
    )
    lengths = entries.groupBy("group").agg(
        F.count("*").alias("length"), F.count_if("front").alias("fronts")
    )
    node_costs = (
        lookup(entries, lengths.filter("length > 1"), ["group"], "inner")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("group", "front")).alias("entries"),
            F.sum(F.expr("IF(front, length, fronts)") + _TILE_ASSIGNMENT_COST).alias(
                "cost"
            ),
        )
    )
    split = store(
        skewed_nodes.join(node_costs, "node", "left")
        .filter("coalesce(cost, 0) < crowd")
        .selectExpr("node", "weight", "coalesce(entries, array()) AS entries")
    )
    release_materialized(skewed_nodes, entries)
    return split


def _build_prefix_index(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize a prefix index that assigns each ``node`` to posting lists (``group``).

    Shingles that occur in the same nodes form one list, and lists are ordered by their cost per
    shingle, which is the same for all their nodes. A pair's overlap is bounded by what either node
    has ``left`` from their first common list on, which gives the ``largest`` set that an entry can
    match. An entry is flagged ``front`` if its node can be the smaller of the two. Matching nodes
    always share a list in which at least one of them has that flag.
    """
    percent = similarity.percent
    postings = _explode_shingles(candidates, similarity)
    list_aggs = F.count("*").alias("length"), F.bit_xor(F.xxhash64("node")).alias(
        "group"
    )
    posting_lists = postings.groupBy("value").agg(*list_aggs).filter("length > 1")
    cost = (F.col("length") + _TILE_ASSIGNMENT_COST) / F.least(
        "count", F.lit(_MAX_CREDIT)
    )
    cost_window = Window.partitionBy("node").orderBy(cost.desc(), F.desc("group"))
    prefixes = store(
        lookup(postings, posting_lists, ["value"], "inner")
        .groupBy("node", "n_shingles", "length", "group")
        .count()
        .withColumn("left", F.sum("count").over(cost_window))
        .filter(f"100 * left >= {percent} * n_shingles")
        .withColumn(
            "largest", F.expr(f"{100 + percent} * left DIV {percent} - n_shingles")
        )
        .selectExpr(
            "group", "node", "n_shingles", "largest", "largest >= n_shingles AS front"
        )
    )
    min_sizes = (
        prefixes.filter("front")
        .groupBy("group")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    eligible = lookup(prefixes, min_sizes, ["group"], "inner").filter(
        "largest >= smallest"
    )
    entries = store(eligible.select("group", "node", "front"))
    release_materialized(prefixes)
    return entries


def _assign_blocks(members: DataFrame, block_nodes: int) -> DataFrame:
    """Hash-partition each ``group`` into ``blocks`` of similar ``weight``, adding ``block``."""
    totals = members.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    return (
        lookup(members, totals, ["group"], "inner")
        .withColumn("blocks", F.ceil(F.col("group_weight") / block_nodes))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    )


def _find_cross_group_candidates(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with each larger ``group`` that shares a posting list and may match it."""
    postings = members.withColumn("value", F.explode("values"))
    target_groups = postings.selectExpr(
        "value", "struct(group_weight, group) AS host"
    ).distinct()
    return (
        lookup(postings, target_groups, ["value"], "inner")
        .filter("host > struct(group_weight, group)")
        .filter(
            "NOT (host.group.loose AND group.loose OR host.group.split AND group.split)"
        )
        .select("node", "weight", "host.group")
        .distinct()
    )


def _tile_id(number: str) -> Column:
    """Build tile ids that are consecutive within a ``group``, to spread them evenly over tasks."""
    return F.expr(f"shiftright(xxhash64(group), 1) + {number}").alias("tile")


def _assign_intra_group_tiles(members: DataFrame) -> DataFrame:
    """Assign a tile to each unordered pair of blocks in a group, including self-pairs."""
    low = "least(block, other)"
    high = "greatest(block, other)"
    is_left = F.expr("IF(block = other, NULL, block < other)").alias("hosts")
    return (
        members.filter("group_weight > weight")
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .select(_tile_id(f"{high} * ({high} + 1) DIV 2 + {low}"), "node", is_left)
    )


def _assign_cross_group_tiles(
    members: DataFrame, probes: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign a tile to each combination of a group's member blocks and probe blocks."""
    probe_blocks = _assign_blocks(probes, block_nodes)
    column_counts = probe_blocks.selectExpr("group", "blocks AS columns").distinct()
    row_counts = members.selectExpr("group", "blocks AS rows").distinct()
    left = lookup(members, column_counts, ["group"], "inner").selectExpr(
        "*",
        "block AS row",
        "explode(sequence(0, columns - 1)) AS column",
        "true AS hosts",
    )
    right = lookup(
        probe_blocks.withColumnRenamed("blocks", "columns"),
        row_counts,
        ["group"],
        "inner",
    )
    right = right.selectExpr(
        "*",
        "explode(sequence(0, rows - 1)) AS row",
        "block AS column",
        "false AS hosts",
    )
    tile_columns = _tile_id("-1 - row * columns - column"), "node", "hosts"
    return union_by_name(left.select(*tile_columns), right.select(*tile_columns))


def _compare(
    seats: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare every left-side ``node`` with every right-side one in each ``tile`` of `seats`.

    ``hosts`` is true for the left side, false for the right and null for both. Sketches are
    compared first, so texts are only joined in for nodes that have a likely match.
    """

    def filter_by_estimate(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sketches = batch["sketch"].to_numpy(zero_copy_only=False)
        nodes = batch["node"].to_numpy()
        mask = np.zeros(len(batch), bool)
        for tile, left, right in _iter_tiles(batch):
            passed = similarity.estimates(sketches[tile], left, right) >= min_estimate
            passed &= nodes[tile][left, None] != nodes[tile][right]
            mask[tile][
                np.append(left[passed.any(axis=1)], right[passed.any(axis=0)])
            ] = True
        yield batch.select(["tile", "node", "hosts"]).filter(mask)

    def verify(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nodes = batch["node"].to_numpy()
        edges = [np.empty((2, 0), np.int64)]
        for tile, left, right in _iter_tiles(batch):
            adjacency = similarity.are_linked(
                batch["text"][tile].to_pylist(), left, right
            )
            edges.append(nodes[tile][_spanning_forest(adjacency, left, right)])
        yield pa.record_batch(list(np.hstack(edges)), ["src", "dst"])

    min_estimate = similarity.least_estimate
    sketches = lookup(seats, candidates.select("node", "sketch"), ["node"], "inner")
    tile_schema = "tile long, node long, hosts boolean"
    likely_matches = map_groups(
        sketches, "tile", filter_by_estimate, tile_schema, in_turn=True
    )
    texts = lookup(likely_matches, candidates.select("node", "text"), ["node"], "inner")
    return map_groups(texts, "tile", verify, "src long, dst long", in_turn=True).filter(
        "src != dst"
    )


def _iter_tiles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice and tile-relative left and right indices of each tile with both sides."""
    is_left = batch["hosts"].fill_null(True).to_numpy(zero_copy_only=False)
    is_right = ~batch["hosts"].fill_null(False).to_numpy(zero_copy_only=False)
    for tile in group_slices(batch["tile"].to_numpy()):
        left = np.flatnonzero(is_left[tile])
        right = np.flatnonzero(is_right[tile])
        if len(left) and len(right):
            yield tile, left, right


def _spanning_forest(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a spanning forest of the `adjacency` matrix as a 2 x n array of edge endpoints."""
    labels = np.arange(max(left[-1], right[-1]) + 1)
    forest = []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        source, neighbors = left[row], right[adjacency[row]]
        neighbors = neighbors[labels[neighbors] != labels[source]]
        if len(neighbors):
            merged_labels, first_indices = np.unique(
                labels[neighbors], return_index=True
            )
            forest.extend((source, neighbor) for neighbor in neighbors[first_indices])
            labels[np.isin(labels, merged_labels)] = labels[source]
    return np.array(forest, np.int64).reshape(-1, 2).T
