"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seektrail.definitions import load_definition
from seektrail.llm import exact_dedup, jobs
from seektrail.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from seektrail.llm.frames import store
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, encode_utf8

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, "Hot Text" if doc_id % 3 else f"text {doc_id % 200}")
        for doc_id in range(900)
    ),
    (1000, "hOT tEXT"),
    (1001, "É"),
    (1002, "é"),
    (1003, "x" * 2_000_000 + "a"),
    (1004, "X" * 2_000_000 + "A"),
    (1005, "x" * 2_000_000 + "b"),
    (None, "é"),
]


def brute_force(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256(encode_utf8(text).lower()).hexdigest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, digest


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 400, 40])
def test_marked_duplicates_match_brute_force_across_bucket_counts(
    spark, max_filter_bytes
):
    marked = mark_exact_copies(documents(spark, ROWS), max_filter_bytes)
    assert_same_rows(marked, brute_force(ROWS))


@pytest.mark.parametrize(
    ("max_filter_bytes", "file_format"),
    [(1 << 20, None), (400, "parquet"), (100, "orc")],
)
def test_deduplication_keeps_one_row_per_text_and_preserves_schema(
    spark, tmp_path, max_filter_bytes, file_format
):
    docs = documents(spark, ROWS).withColumns(
        {"origin": F.lit(1), "_metadata": F.lit(2)}
    )
    if file_format:
        docs.write.save(f"{tmp_path}/docs", file_format)
        docs = spark.read.load(f"{tmp_path}/docs", file_format)
    deduplicated = drop_exact_copies(docs, max_filter_bytes)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(row[0], "extra") for row in brute_force(ROWS) if row[3]]
    assert_same_rows(deduplicated.select("doc_id", "kept"), expected)


@pytest.mark.parametrize(
    ("operator", "max_filter_bytes"),
    [
        (mark_exact_copies, 1 << 20),
        (mark_exact_copies, 2000),
        (drop_exact_copies, 4000),
    ],
)
def test_unique_rows_are_not_shuffled(
    spark, tmp_path, monkeypatch, operator, max_filter_bytes
):
    captured = defaultdict(list)

    def spy_on(name, capture):
        original = getattr(exact_dedup, name)

        def wrapper(df, *args):
            captured[name].append(capture(df))
            return original(df, *args)

        monkeypatch.setattr(exact_dedup, name, wrapper)

    spy_on("lookup", lambda df: df.count())
    spy_on("map_groups", lambda df: df.filter("key IS NOT NULL").count())
    spy_on("store", lambda df: df._jdf.queryExecution().executedPlan().toString())
    docs = documents(spark, [(n, f"text {n % 19_990}") for n in range(20_000)])
    result = operator(store(docs, f"{tmp_path}/docs"), max_filter_bytes)
    assert result.count() == (20_000 if operator is mark_exact_copies else 19_990)
    assert 20 <= captured["lookup"][0] <= 40 and sum(captured["map_groups"]) <= 40
    assert not any("Exchange" in plan for plan in captured["store"])


def test_hot_key_does_not_skew_hash_buckets(spark):
    digest_expr = "unhex(sha2(string(IF(id % 3 = 0, 0, id)), 256)) AS sha256"
    bucketed = exact_dedup._assign_hash_buckets(
        spark.range(24_000).selectExpr(digest_expr), 8
    )
    bucket_sizes = dict(bucketed.groupBy("slice").count().collect())
    assert max(bucket_sizes[bucket] for bucket in range(8)) < 2200


def test_job_matches_sql_definition(spark, small_dir):
    assert_matches_sql(
        jobs.exact_copies(spark, small_dir), small_dir, load_definition("exact_copies")
    )
