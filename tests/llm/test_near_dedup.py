"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seektrail.llm import jobs, near_dedup
from seektrail.llm.frames import store
from seektrail.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    mark_near_duplicates,
)
from seektrail.llm.texts import Texts
from seektrail.session import session_settings
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, encode_utf8, words


def shingle_set(text, width):
    tokens = encode_utf8(text).lower().split()
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force(rows, width, threshold_percent):
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        min_doc_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"w{rng.getrandbits(40)}"
    return edited


def generate_corpus():
    rng = random.Random(2)
    template = words(rng, 150)
    passage = words(rng, 100)
    long_doc = words(rng, 30_000)
    texts = [
        *(apply_random_edits(rng, template, rng.randint(0, 6)) for _ in range(120)),
        *(passage + words(rng, rng.randint(0, 60)) for _ in range(60)),
        *(words(rng, rng.randint(1, 7), vocabulary=4) for _ in range(40)),
        *([f"n{i}" for i in range(size)] for size in (19, 22, 26)),
        *(
            long_doc,
            apply_random_edits(rng, long_doc, 200),
            ["É"],
            ["é"],
            ["Two", "WORDS"],
            ["two\n\twords"],
        ),
        words(rng, 120),
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    return [
        *zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_nodes"), [(3, 85, 16), (5, 80, 512)]
)
def test_components_match_brute_force(spark, width, percent, block_nodes):
    rows = generate_corpus()
    marked_df = mark_near_duplicates(
        documents(spark, rows), Similarity(width, percent), block_nodes
    )
    assert_same_rows(marked_df, brute_force(rows, width, percent))


@pytest.fixture
def seated(monkeypatch) -> list[int]:
    """Record the number of tile assignment rows passed to each `_compare` call."""
    counts, original_compare = [], near_dedup._compare

    def compare_spy(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    return counts


def test_documents_sharing_only_a_template_skip_pairwise_comparison(spark, seated):
    template = " ".join(f"t{i}" for i in range(200))
    rows = [
        (n, template + "".join(f" {n}-{i}" for i in range(20 + n % 40)))
        for n in range(3000)
    ]
    marked_df = mark_near_duplicates(
        documents(spark, rows), Similarity(3, 85), block_nodes=64
    )
    assert marked_df.filter("kept").count() == len(rows)
    assert sum(seated) < 2 * len(rows)


def test_large_duplicate_group_needs_one_comparison_per_member(spark, seated):
    rng = random.Random(3)
    template = words(rng, 300)
    group = [
        (doc_id, " ".join(apply_random_edits(rng, template, 1)))
        for doc_id in range(3000)
    ]
    docs_df = documents(spark, [*group, *EDGE_CASE_ROWS])
    deduplicated_df = drop_near_duplicates(docs_df, block_nodes=64)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), {group[0], *EDGE_CASE_ROWS}
    )
    assert sum(seated) < 1.2 * len(group)


def generate_pages(count, min_sentences, max_sentences):
    """Generate pages from a shared template followed by a sample of 40 boilerplate sentences.

    Every tenth page is a randomly edited copy of an earlier page.
    """
    rng = random.Random(4)
    template = words(rng, 150)
    boilerplate = [words(rng, 15) for _ in range(40)]
    pages = []
    for i in range(count):
        page = template + sum(
            rng.sample(boilerplate, rng.randint(min_sentences, max_sentences)), []
        )
        if i % 10 == 9:
            page = apply_random_edits(rng, rng.choice(pages), rng.randint(0, 7))
            page = page[
                : len(page) - rng.randint(0, 10 * (max_sentences - min_sentences))
            ]
        pages.append(page)
    return list(enumerate(map(" ".join, pages)))


@pytest.mark.parametrize(
    ("fewest", "most", "largest_share"), [(8, 8, 0.35), (6, 10, 0.6)]
)
def test_prunes_candidate_pairs_for_boilerplate_pages(
    spark, monkeypatch, fewest, most, largest_share
):
    pair_counts = []
    original_compare = near_dedup._compare

    def compare_spy(assignments_df, *args):
        assignments_df = store(assignments_df)
        pair_count_expr = F.expr(
            "count_if(hosts IS NOT FALSE) * count_if(hosts IS NOT TRUE)"
        )
        pair_counts.extend(
            count
            for _, count in assignments_df.groupBy("tile")
            .agg(pair_count_expr)
            .collect()
        )
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rows = generate_pages(1000, fewest, most)
    marked_df = mark_near_duplicates(
        documents(spark, rows), Similarity(3, 85), block_nodes=64
    )
    assert_same_rows(marked_df, brute_force(rows, 3, 85))
    assert marked_df.filter("NOT kept").count() > 20
    assert sum(pair_counts) < largest_share * math.comb(len(rows), 2)


def test_consecutive_tiles_cover_each_intra_group_pair_once(spark):
    nodes_df = spark.range(60).selectExpr("id AS node", "1 AS weight", "7 AS group")
    assignments = collect_tuples(
        near_dedup._assign_intra_group_tiles(near_dedup._assign_blocks(nodes_df, 15))
    )
    tiles = sorted({tile for tile, _, _ in assignments})
    assert tiles == list(range(tiles[0], tiles[0] + 10))
    candidate_pairs = [
        (node, other_node)
        for (tile, node, side), (other_tile, other_node, other_side) in combinations(
            sorted(assignments), 2
        )
        if tile == other_tile and (side is None or side != other_side)
    ]
    assert sorted(candidate_pairs) == list(combinations(range(60), 2))


def test_union_sketch_estimates_jaccard_similarity():
    texts = [
        " ".join(map(str, range(start, start + 3000))) for start in (0, 0, 1000, 5000)
    ]
    similarity = Similarity(shingle_words=1)
    sketches = similarity.sketch(Texts.of(pa.array(texts))).field("sketch")
    values = sketches.to_numpy(zero_copy_only=False)
    estimates = similarity.estimates(values, np.array([0]), np.array([1, 2, 3]))
    assert [len(sketch) for sketch in values] == [128] * 4
    assert estimates.tolist() == [[1, pytest.approx(0.5, abs=0.12), 0]]


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    rows = collect_tuples(
        jobs.read(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(jobs.near_copies(spark, small_dir), brute_force(rows, 3, 85))


def test_explode_shingles_uses_one_python_worker_per_task(spark):
    texts_df = spark.createDataFrame(
        [(1, b"a b c d"), (2, b"a")], "node long, text binary"
    )
    shingles_df = near_dedup._explode_shingles(store(texts_df), Similarity(3, 85))
    assert_same_rows(shingles_df.select("node", "n_shingles"), [(1, 2), (1, 2), (2, 1)])
    assert (
        shingles_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_steps_limit_shuffles_and_disable_adaptive_broadcast(
    spark, monkeypatch, capsys
):
    aqe_broadcast_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    exchange_counts = []
    thresholds = set()

    def store_spy(df):
        df.explain()
        exchange_counts.append(capsys.readouterr().out.count("Exchange "))
        thresholds.add(spark.conf.get(aqe_broadcast_key, None))
        return store(df)

    monkeypatch.setattr(near_dedup, "store", store_spy)
    rows = generate_pages(60, 6, 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        marked_df = mark_near_duplicates(documents(spark, rows), Similarity(3, 85))
    assert_same_rows(marked_df, brute_force(rows, 3, 85))
    assert max(exchange_counts) <= 16
    assert thresholds == {"-1"}
    assert spark.conf.get(aqe_broadcast_key, None) is None
