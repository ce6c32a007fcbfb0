"""Tests for the sharding permutation, its inverse, and shard write/read round trips."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seektrail.llm import jobs
from seektrail.llm.sharding import ShardPlan, read_shards, write_shards
from seektrail.session import session_settings
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, encode_utf8

ROWS = [
    *((3 * i, "one text" if i % 3 else f"text {i}") for i in range(500)),
    *EDGE_CASE_ROWS,
    *[(9006, "a crowd of identical rows")] * 200,
    *((9007, None), (9007, "")),
    (9008, "A very long text. " * 100_000),
]


def compute_shuffled_position(index: int, num_rows: int, seed: int) -> int:
    """Permute one row index with a pure-Python reference implementation of the Feistel cipher."""

    def mix(a: int, b: int) -> int:
        value = (a * 0x9E3779B97F4A7C15 + b) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    bits = max(4, (num_rows - 1).bit_length())
    low_modulus = 2 ** (bits // 2)
    high_modulus = 2 ** (bits - bits // 2)
    while True:
        high, low = divmod(index, low_modulus)
        for round_number in range(1, 13, 2):
            low ^= mix(high, mix(seed, round_number)) % low_modulus
            high ^= mix(low, mix(seed, round_number + 1)) % high_modulus
        index = high * low_modulus + low
        if index < num_rows:
            return index


@settings(deadline=None)
@given(st.integers(0, 1100), st.integers(1, 20), st.integers(-(2**63), 2**63))
def test_slot_assignment_is_unique_and_invertible(num_rows, num_shards, seed):
    plan = ShardPlan(num_rows, num_shards, seed)
    shard_ids, slots = plan.locate(np.arange(num_rows))
    for shard in range(num_shards):
        assert sorted(slots[shard_ids == shard]) == list(range(plan.size(shard)))
        assert plan.size(shard) in (num_rows // num_shards, -(-num_rows // num_shards))
        row_numbers = plan.row_numbers(shard, slots[shard_ids == shard])
        assert row_numbers.tolist() == np.flatnonzero(shard_ids == shard).tolist()


def test_locate_scales_to_trillions_of_rows():
    plan = ShardPlan(5 * 10**12 + 1, 4096, seed=7)
    row_numbers = [0, 1, 5 * 10**12]
    for row_number, shard, slot in zip(row_numbers, *plan.locate(row_numbers)):
        assert (slot, shard) == divmod(
            compute_shuffled_position(row_number, plan.rows, 7), 4096
        )
        assert plan.row_numbers(shard, [slot]) == row_number
    for out_of_range in (-1, plan.rows):
        with pytest.raises(IndexError):
            plan.locate([out_of_range])


def test_shuffle_is_uncorrelated_with_input_order():
    row_numbers = np.arange(80_001)
    shards, slots = ShardPlan(len(row_numbers), 16).locate(row_numbers)
    assert abs(np.corrcoef(row_numbers, slots)[0, 1]) < 0.02
    adjacent_pair_counts = np.bincount(16 * shards[:-1] + shards[1:])
    assert ((adjacent_pair_counts - 312.5) ** 2 / 312.5).sum() < 330
    assert (
        ShardPlan(len(row_numbers), 16, seed=1).locate(row_numbers)[0] == shards
    ).mean() < 0.07


def test_shards_round_trip_regardless_of_input_partitioning(spark, tmp_path):
    docs = documents(spark, ROWS).withColumn(
        "tags", F.create_map(F.lit("id"), "doc_id")
    )
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    plan = write_shards(docs, first_path, shards=3, seed=5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(docs.repartition(7), second_path, shards=3, seed=5)
    stored = read_shards(spark, first_path)
    assert plan == ShardPlan(len(ROWS), 3, 5)
    assert_same_rows(stored.select("document.*"), collect_tuples(docs))
    assert_same_rows(read_shards(spark, second_path), collect_tuples(stored))

    actual = sorted(
        collect_tuples(stored.select("row_number", "slot", "shard", "document.doc_id"))
    )
    ids = sorted(
        (doc_id for doc_id, _ in ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
    positions = (
        divmod(compute_shuffled_position(n, len(ids), 5), 3) for n in range(len(ids))
    )
    assert actual == [(n, *position, ids[n]) for n, position in enumerate(positions)]

    files = sorted(Path(first_path, "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(plan.size(1)))
    resumed = read_shards(spark, first_path, shard=1, from_slot=200).select(
        "shard", "slot"
    )
    assert_same_rows(resumed, [(1, slot) for slot in slots[200:]])


def test_shuffled_shards_job_matches_reference(spark, small_dir):
    docs = jobs.read(spark, small_dir, "documents").orderBy("doc_id").collect()
    expected = []
    for row_number, row in enumerate(docs):
        slot, shard = divmod(compute_shuffled_position(row_number, len(docs), 0), 16)
        text = encode_utf8(row.text)
        expected.append(
            (row.doc_id, len(text) + 1, zlib.crc32(text), "rows", shard, slot, None)
        )
    assert_same_rows(jobs.shuffled_shards(spark, small_dir), expected)
    shard_sizes = Counter(row[4] for row in expected).values()
    assert len(shard_sizes) == 16 and max(shard_sizes) - min(shard_sizes) <= 1
