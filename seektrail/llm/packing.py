"""Pack documents into training sequences with shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The plan is built from the length histogram, so its size depends only on the sequence length. Each
piece (a chunk of a document) is assigned a slot by its rank among pieces of the same length.
"""

import heapq
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.llm.frames import (
    doc_id,
    map_to_rows,
    running_total,
    create_lookup_table,
    store,
    valid_text,
    row_as_struct,
)
from seektrail.llm.sharding import ShardPlan
from seektrail.llm.tokens import TOKEN_DTYPE, broadcast_encoder

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_SLOT_SCHEMA = "length long, first long, stop long, repeats long, first_sequence long, first_offset long"


class Pattern(NamedTuple):
    """A layout shared by `packs` sequences that each hold `used` tokens.

    `pieces` lists its (length, repeats) pairs, longest first.
    """

    used: int
    pieces: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, packs: int) -> "Pattern":
        """Return a pattern for `packs` of these sequences with one more piece appended.

        `length` must not exceed the length of any existing piece.
        """
        *head, (last, repeats) = self.pieces
        pieces = (
            (*head, (last, repeats + 1))
            if last == length
            else (*self.pieces, (length, 1))
        )
        return Pattern(self.used + length, pieces, packs)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the least-filled sequences that have room.

    Pieces that fit nowhere go into as few new sequences as possible. Each length adds at most two
    patterns.
    """
    patterns: list[Pattern] = []
    for length, unassigned in sorted(histogram.items(), reverse=True):
        while unassigned and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(unassigned, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, assigned))
            if assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - assigned)
                )
            unassigned -= assigned
        full_packs, remainder = divmod(unassigned, capacity // length)
        for repeats, packs in ((capacity // length, full_packs), (remainder, 1)):
            if repeats and packs:
                heapq.heappush(
                    patterns, Pattern(length * repeats, ((length, repeats),), packs)
                )
    return sorted(patterns, reverse=True)


def encode_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id` and split into pieces of `capacity` ids plus a remainder.

    A piece has ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``. A document that fits
    in one sequence is not split, and a null or empty text yields only `end_id`. Every row is
    encoded, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    eos = np.array(end_id, TOKEN_DTYPE).tobytes()
    stride = capacity * TOKEN_DTYPE.itemsize

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder().encode(batch["text"])
            ):
                token_bytes = ids.tobytes() + eos
                n_tokens = len(ids) + 1
                for start in range(0, n_tokens, capacity):
                    offset = start * TOKEN_DTYPE.itemsize
                    length = min(capacity, n_tokens - start)
                    yield document_id, start, length, token_bytes[
                        offset : offset + stride
                    ], n_tokens

    return map_to_rows(
        docs.select(doc_id(), valid_text()), encode_and_split, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int, seed: int | None = None) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, overwriting those columns.

    Every ``length`` must be between 1 and `capacity`. Sequences are numbered from 0 and filled
    from offset 0 without gaps. Duplicate rows each get their own slot, and equal lengths are ranked
    by a hash of the row, so the result is deterministic. Empty input gives no sequences.

    Sequences with the same pattern get consecutive ids. With a `seed`, the ids are randomly
    permuted so that they can be used as the training order.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        row_as_struct(), F.col("length").cast("long")
    )
    is_hashable = not re.search("map<|variant", rows.schema.simpleString())
    hash_input = F.col("row") if is_hashable else F.to_json("row")
    tiebreakers = {
        "draw": F.xxhash64(hash_input),
        "piece": F.monotonically_increasing_id(),
    }
    rows = store(rows.withColumns(tiebreakers))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    # At most 2 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    patterns = plan_patterns(histogram, capacity)
    slots = _slots(patterns, histogram)
    assignments = (
        running_total(rows.drop("row"), ["length", "draw", "piece"])
        .join(create_lookup_table(pieces.sparkSession, slots, _SLOT_SCHEMA), "length")
        .filter("first <= before AND before < stop")
        .selectExpr(
            "piece",
            "first_sequence + (before - first) DIV repeats AS sequence_id",
            "first_offset + (before - first) % repeats * length AS offset",
        )
    )
    if seed is not None:
        shard_plan = ShardPlan(
            sum(pattern.packs for pattern in patterns), shards=1, seed=seed
        )
        assignments = assignments.withColumn(
            "sequence_id", _lookup_slot(shard_plan, "sequence_id")
        )
    return rows.join(assignments, "piece").select("row.*", "sequence_id", "offset")


def _lookup_slot(shard_plan: ShardPlan, id_column: str) -> Column:
    @F.arrow_udf("long")
    def locate_slots(ids: pa.Array) -> pa.Array:
        return pa.array(shard_plan.locate(ids.to_numpy())[1])

    return locate_slots(id_column)


def _slots(patterns: list[Pattern], histogram: Mapping[int, int]) -> Iterator[tuple]:
    """Yield the rank range assigned to each length of each pattern, ranking shortest first."""
    next_rank, cumulative_count = {}, 0
    for length in sorted(histogram):
        next_rank[length] = cumulative_count
        cumulative_count += histogram[length]
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.pieces:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.packs
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.packs


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and piece ``lengths`` for the attention mask.

    Sequences are padded to `capacity`, unless their length is already a power of two. `packed` is
    the output of `pack_pieces`, which has no nulls in the columns read here. Its other columns are
    ignored, and empty input gives no sequences.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    size = (
        F.when(F.bit_count("used") == 1, F.col("used")).otherwise(capacity)
        * TOKEN_DTYPE.itemsize
    )
    padded = F.rpad(
        token_bytes, size.cast("int"), F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )
