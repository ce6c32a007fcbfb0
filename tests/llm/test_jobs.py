"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seektrail.llm import jobs
from seektrail.llm.frames import running_total, store
from seektrail.llm.tokens import tokenizer_file
from seektrail.llm.training import sample_labelled_docs
from tests.compare import assert_same_rows, collect_tuples
from tests.llm import test_exact_dedup, test_near_dedup
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels

COLUMNS = {
    jobs.archived_pages: "page_id payload_bytes payload_digest record_type refers_to",
    jobs.toxicity_scores: "doc_id held_out score predicted log_ratio",
    jobs.quality_scores: "doc_id held_out score predicted good_share",
    jobs.exact_copies: "doc_id keep_id group_size kept text_sha256",
    jobs.source_mix: "doc_id size source_size target taken source shards",
    jobs.token_stream: "doc_id start n_tokens ids_crc32",
    jobs.packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    jobs.repeated_passages: (
        "doc_id n_bytes n_removed n_spans kept_sha256 n_repeated_words has_repeats"
    ),
    jobs.nearest_vectors: "query_id rank vec_id score",
    jobs.near_copies: "doc_id n_shingles component_id kept",
    jobs.filter_orders: (
        "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley"
        " filter"
    ),
    jobs.shuffled_shards: "doc_id size text_crc32 law shard slot grown_shard",
    jobs.vector_clusters: "vec_id cluster distance cluster_inertia inertia centroid_sha256",
    corpus_pipeline.run: "doc_id start length ids_crc32 doc_tokens ids sequence_id offset",
}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("job", COLUMNS)
def test_empty_tables_produce_no_rows(spark, small_dir, tmp_path, job):
    for table in ("documents", "labels", "pages", "embeddings"):
        empty_table = pq.read_schema(f"{small_dir}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    result_df = job(spark, str(tmp_path))
    assert result_df.columns == COLUMNS[job].split() and result_df.collect() == []


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [(jobs.toxicity_scores, "toxic", 0.95), (jobs.quality_scores, "quality", 0.98)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, job, label, accuracy
):
    label_rows = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    held_out_labels = {
        row["doc_id"]: row[label] for row in label_rows if is_held_out(row["doc_id"])
    }
    scored_rows = job(spark, medium_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    assert sum(
        row.predicted == held_out_labels.get(row.doc_id) for row in scored_rows
    ) >= accuracy * len(held_out_labels)

    flipped_rows = [
        row | {label: row[label] ^ (row["doc_id"] in held_out_labels)}
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_rows), tmp_path / "labels.parquet")
    texts_df = jobs.read(spark, medium_dir, "documents").select("doc_id", "text")
    texts_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(job(spark, str(tmp_path)), map(tuple, scored_rows))


def test_training_sample_is_bounded_and_weighted_by_class_frequency(spark):
    docs_df = documents(spark, [(doc_id, "ten bytes.") for doc_id in range(1000)])
    labels_df = labels(spark, [(doc_id, int(doc_id < 20)) for doc_id in range(1000)])
    sample_df = sample_labelled_docs(
        docs_df, labels_df, F.length("text"), max_size=305, max_documents=100
    )
    class_totals_df = sample_df.groupBy("label").agg(F.count("*"), F.sum("weight"))
    assert_same_rows(class_totals_df, [(0, 30, 49.0), (1, 20, 1.0)])


def test_running_total_spans_range_partitions(spark):
    df = spark.range(1000).selectExpr("id >= 900 AS rare", "id")
    totals_df = running_total(df, ["rare", "id"], "id").select("id", "before")
    assert_same_rows(totals_df, [(n, n * (n - 1) // 2) for n in range(1000)])


def test_token_stream_matches_tokenizer_output(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    start = 0
    for row in jobs.read(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row.text).ids, 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(jobs.token_stream(spark, small_dir), expected)


def test_packed_pieces_match_tokenizer_output(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for row in jobs.read(spark, small_dir, "documents").collect():
        ids = np.array([*tokenizer.encode(row.text).ids, 1], "<u4")
        pieces = (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
        expected += [
            (row.doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces
        ]
    assert_same_rows(
        jobs.packed_pieces(spark, small_dir).drop("sequence_id", "offset"), expected
    )


@pytest.mark.parametrize(
    ("name", "missing"),
    [
        ("quality", [9001, 9002, 9003]),
        ("exact_dedup", [9001, 9005]),
        ("near_dedup", [9005]),
        ("mixing", [9001, 9002, 9003]),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, small_dir, name, missing
):
    rows = [*EDGE_CASE_ROWS, (9006, "A very long text. " * 100_000)]
    docs_df = documents(spark, rows)
    result_df = store(dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir))
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    output_counts = Counter(
        doc_id for (doc_id,) in collect_tuples(result_df.select("doc_id"))
    )
    assert Counter(doc_id for doc_id, _ in rows) - output_counts == Counter(missing)


def test_each_stage_processes_previous_stage_output(spark, small_dir, monkeypatch):
    docs_df = jobs.read(spark, small_dir, "documents")
    input_dtypes = docs_df.dtypes
    stage_rows = {"input": collect_tuples(docs_df.select("doc_id", "text"))}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, small_dir))
        assert docs_df.dtypes == input_dtypes
        stage_rows[name] = collect_tuples(docs_df.select("doc_id", "text"))
    ids = {name: {doc_id for doc_id, _ in rows} for name, rows in stage_rows.items()}

    accepted_rows = (
        jobs.quality_scores(spark, small_dir).filter("predicted = 1").collect()
    )
    expected_exact = test_exact_dedup.brute_force(stage_rows["quality"])
    expected_near = test_near_dedup.brute_force(stage_rows["exact_dedup"], 5, 80)
    assert ids["input"] > ids["quality"] == {row.doc_id for row in accepted_rows}
    assert (
        ids["quality"]
        > ids["exact_dedup"]
        == {row[0] for row in expected_exact if row[3]}
    )
    assert (
        ids["exact_dedup"]
        > ids["near_dedup"]
        == {row[0] for row in expected_near if row[3]}
    )
    assert set(stage_rows["mixing"]) < set(stage_rows["near_dedup"])
    assert set(Counter(stage_rows["mixing"]).values()) == {1, 2, 3}

    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_counts = Counter()
    for doc_id, text in stage_rows["mixing"]:
        token_counts[doc_id] += len(tokenizer.encode(text).ids) + 1
    packed_df = corpus_pipeline.run(spark, small_dir)
    assert_same_rows(packed_df.groupBy("doc_id").sum("length"), token_counts.items())

    monkeypatch.setattr(corpus_pipeline, "run", lambda *_: packed_df)
    sequence_ids, _, lengths = zip(
        *collect_tuples(corpus_pipeline.build_training_sequences(spark, small_dir))
    )
    sequence_lengths = list(map(sum, lengths))
    assert (
        list(sequence_ids) == list(range(len(sequence_ids)))
        and sum(sequence_lengths) == token_counts.total()
    )
    assert sequence_lengths != sorted(sequence_lengths, reverse=True)
