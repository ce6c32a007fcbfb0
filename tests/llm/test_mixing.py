"""Tests for source mixing: target sizes, recursive shard allocation and the mixed output."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seektrail.llm import jobs, mixing
from seektrail.llm.frames import columns_except, row_key
from seektrail.llm.mixing import (
    Mixture,
    compute_capped_targets,
    cycling_weights,
    permute,
    allocate_shard_draws,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, encode_utf8

_rng = random.Random(1)
SOURCES = ["hot"] * 8 + ["B", "a", "é", "￿", "🙂", "", None]
ROWS = [
    *(
        (doc_id, generate_text(_rng, _rng.randint(1, 80)), _rng.choice(SOURCES))
        for doc_id in range(900)
    ),
    *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS),
    (1000, "word " * 20_000, "hot"),
    (1001, None, "no words"),
]


def redistribute_capped_shares(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            (
                3 * size
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source, size in enumerate(sizes)
        ]
        over_cap = {
            source for source, size in enumerate(sizes) if targets[source] > 3 * size
        }
        if not over_cap:
            return targets
        capped |= over_cap


@given(st.lists(st.integers(0, 20).map(lambda size: size**3), max_size=12))
def test_capped_targets_match_iterative_redistribution(sizes):
    weights = cycling_weights(sizes)
    assert compute_capped_targets(sizes, weights, 3) == pytest.approx(
        redistribute_capped_shares(sizes, weights)
    )


@given(st.lists(st.integers(0, 300), min_size=1, max_size=6), st.integers(1, 20))
def test_shard_draws_are_disjoint_and_sum_to_quotas(quotas, shards):
    allocated = np.zeros(len(quotas), np.int64)
    for shard in range(shards):
        offsets, counts = allocate_shard_draws(np.array(quotas), shards, shard, seed=0)
        assert (offsets == allocated).all() and abs(
            counts.sum() - sum(quotas) / shards
        ) < 1
        allocated += counts
    assert allocated.tolist() == quotas


def test_shard_draws_follow_hypergeometric_distribution():
    draw_counts = [
        allocate_shard_draws(np.array([200, 600]), 8, 5, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(draw_counts) == pytest.approx(25, abs=0.3)
    assert np.var(draw_counts) == pytest.approx(100 * 0.25 * 0.75 * 700 / 799, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 5, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert (permuted == np.arange(size)).sum() <= 5


def simulate_mixing(
    sizes_by_source: list[list[int]], targets: list[int], block_words: int, shards: int
) -> list[list]:
    """Return each document's copies as (shard, word count), given ordered sizes per source."""
    block_counts = np.array(
        [-(-sum(doc_sizes) // block_words) for doc_sizes in sizes_by_source]
    )
    draws = [[] for _ in sizes_by_source]
    for source, (doc_sizes, remaining) in enumerate(zip(sizes_by_source, targets)):
        while remaining:
            draw_args = np.array([source]), np.array([len(draws[source])])
            (block,), sampled = (
                mixing.map_draws_to_blocks(*draw_args, block_counts, seed=0),
                [],
            )
            for doc_index, size in enumerate(doc_sizes):
                if sum(doc_sizes[:doc_index]) // block_words == block and min(
                    size, remaining
                ):
                    sampled.append((doc_index, min(size, remaining)))
                    remaining -= min(size, remaining)
            draws[source].append(sampled)

    copies = [[[] for _ in doc_sizes] for doc_sizes in sizes_by_source]
    total_draws = sum(map(len, draws))

    def assign_shards(node_draws: list[list], low: int, high: int) -> None:
        if high - low == 1:
            for source, blocks in enumerate(node_draws):
                for doc_index, word_count in (
                    copy for block in blocks for copy in block
                ):
                    copies[source][doc_index].append((low, word_count))
            return
        middle = (low + high) // 2
        rng = np.random.default_rng([0, low, high])
        left_total = total_draws * middle // shards - total_draws * low // shards
        left_counts = rng.multivariate_hypergeometric(
            list(map(len, node_draws)), left_total
        )
        assign_shards(
            [blocks[:count] for blocks, count in zip(node_draws, left_counts)],
            low,
            middle,
        )
        assign_shards(
            [blocks[count:] for blocks, count in zip(node_draws, left_counts)],
            middle,
            high,
        )

    assign_shards(draws, 0, shards)
    return copies


def test_each_epoch_draws_all_blocks_in_a_different_order():
    blocks = mixing.map_draws_to_blocks(
        np.ones(150, int), np.arange(150), np.array([7, 50]), seed=0
    )
    epochs = blocks.reshape(3, 50).tolist()
    assert all(sorted(epoch) == list(range(50)) != epoch for epoch in epochs)
    assert epochs[0] != epochs[1] != epochs[2]


def test_usage_matches_reference_simulation(spark):
    docs_df = documents(spark, ROWS)
    sort_key = F.xxhash64(
        F.lit(0), *row_key(F.to_json(F.struct(*columns_except(docs_df, "text"))))
    )
    docs_by_source = defaultdict(list)
    for doc_id, text, source in collect_tuples(
        docs_df.orderBy(sort_key).select("doc_id", "text", "source")
    ):
        docs_by_source[source].append((doc_id, len(encode_utf8(text).split())))
    source_names = sorted(docs_by_source, key=lambda name: (name is None, name))
    sizes_by_source = [
        [size for _, size in docs_by_source[name]] for name in source_names
    ]
    targets = redistribute_capped_shares(
        list(map(sum, sizes_by_source)), cycling_weights(source_names)
    )

    expected = []
    simulated = simulate_mixing(
        sizes_by_source, list(map(round, targets)), block_words=100, shards=7
    )
    for name, doc_sizes, target, copies in zip(
        source_names, sizes_by_source, targets, simulated
    ):
        assert sum(
            word_count for doc_copies in copies for _, word_count in doc_copies
        ) == round(target)
        for (doc_id, size), doc_copies in zip(docs_by_source[name], copies):
            sampled_words = sum(word_count for _, word_count in doc_copies)
            shards = [shard for shard, _ in doc_copies]
            assert len(doc_copies) <= 3 and (
                not size or abs(len(doc_copies) - target / sum(doc_sizes)) < 1
            )
            expected.append(
                (
                    doc_id,
                    size,
                    sum(doc_sizes),
                    float(target),
                    sampled_words,
                    name,
                    shards,
                )
            )
    mixture = Mixture(docs_df, cycling_weights, block_words=100, min_shards=7)
    assert_same_rows(mixture.usage(), expected)


def test_shard_contents_match_usage_counts(spark):
    docs_df = documents(spark, ROWS)
    mixture = Mixture(docs_df, cycling_weights, shard_words=9000, block_words=100)
    usage = mixture.usage().collect()
    shards_df = mixture.shards()
    assert shards_df.select("document.*").dtypes == docs_df.dtypes
    copies = collect_tuples(
        shards_df.select("shard", "document.doc_id", "document.text")
    )
    assert Counter(copy[:2] for copy in copies) == Counter(
        (shard, row.doc_id) for row in usage for shard in row.shards
    )
    word_counts = Counter(
        doc_id for _, doc_id, text in copies for _ in encode_utf8(text).split()
    )
    assert word_counts == Counter(row.doc_id for row in usage for _ in range(row.taken))
    assert {shard for shard, *_ in copies} == set(
        range(-(-sum(word_counts.values()) // 9000))
    )
    originals = {row[:2] for row in ROWS}
    truncated = [copy[1:] for copy in copies if copy[1:] not in originals]
    assert 0 < len(truncated) <= len({row.source for row in usage})
    assert all(
        any(
            doc_id == original_id and full_text.startswith(text)
            for original_id, full_text in originals
        )
        for doc_id, text in truncated
    )

    whole_docs = mixture.shards(whole_documents=True).select("document.*").collect()
    assert {row[:2] for row in whole_docs} <= originals
    for source, target in {(row.source, row.target) for row in usage}:
        sampled_words = sum(
            len(encode_utf8(row.text).split())
            for row in whole_docs
            if row.source == source
        )
        assert (
            abs(sampled_words - round(target))
            <= max(r.size for r in usage if r.source == source) / 2
        )

    repartitioned = Mixture(
        docs_df.repartition(7), cycling_weights, shard_words=9000, block_words=100
    )
    assert (
        collect_tuples(
            repartitioned.shards().select("shard", "document.doc_id", "document.text")
        )
        == copies
    )


def test_all_sources_meet_targets_regardless_of_size(spark, small_dir):
    source_totals = collect_tuples(
        jobs.source_mix(spark, small_dir).groupBy("source", "target").sum("taken")
    )
    assert len(source_totals) > 10 and all(
        abs(word_count - target) <= 0.5 for _, target, word_count in source_totals
    )


def test_exceeding_max_blocks_raises_instead_of_resizing(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BLOCKS", 5)
    with pytest.raises(ValueError, match="raise block_words"):
        Mixture(documents(spark, EDGE_CASE_ROWS), cycling_weights, block_words=1)
