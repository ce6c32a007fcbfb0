"""Jobs that run each corpus operator on a directory of tables and return a compact report.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Reports use
digests in place of large outputs such as texts and token ids; call the operators to get those.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.llm.clustering import cluster_vectors
from seektrail.llm.exact_dedup import mark_exact_copies
from seektrail.llm.filter_audit import audit_filters, basic_filters
from seektrail.llm.frames import text_bytes
from seektrail.llm.mixing import Mixture, cycling_weights
from seektrail.llm.near_dedup import Similarity, mark_near_duplicates
from seektrail.llm.neighbours import nearest_neighbours
from seektrail.llm.packing import encode_pieces, pack_pieces
from seektrail.llm.quality import KEEP_THRESHOLD, fit_quality, score_quality
from seektrail.llm.sharding import read_shards, write_shards
from seektrail.llm.substring_dedup import (
    remove_duplicate_substrings,
    count_repeated_words,
)
from seektrail.llm.token_files import read_token_files, write_token_files
from seektrail.llm.tokens import TOKEN_DTYPE, tokenizer_file
from seektrail.llm.toxicity import fit_toxicity, score_toxicity
from seektrail.llm.training import held_out
from seektrail.llm.warc import header_field
from seektrail.llm.web_archive import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    archive_pages,
    read_archive,
)
from seektrail.operators.combine import lookup
from seektrail.workspace import scratch_dir

SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and `label_col` as ``label``, excluding held-out rows."""
    labels_df = read(spark, data_dir, "labels").filter(~held_out())
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a WARC record, then read the records back and return their metadata."""
    path = scratch_dir(spark, "web-archive")
    archive_pages(read(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        header_field(PAGE_ID).cast("long").alias("page_id"),
        F.octet_length("content").cast("long").alias("payload_bytes"),
        F.substring_index(header_field("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        header_field("WARC-Type").alias("record_type"),
        header_field(REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
    )


def _classify_scores(df: DataFrame, threshold: float, evidence_col: str) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, evidence_col
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using models trained without the held-out labels."""
    docs_df = read(spark, data_dir, "documents")
    model = fit_toxicity(docs_df, training_labels(spark, data_dir, "toxic"))
    return _classify_scores(score_toxicity(docs_df, model), 0.5, "log_ratio")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the held-out labels."""
    docs_df = read(spark, data_dir, "documents")
    model = fit_quality(docs_df, training_labels(spark, data_dir, "quality"))
    return _classify_scores(score_quality(docs_df, model), KEEP_THRESHOLD, "good_share")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document among its exact duplicates."""
    return mark_exact_copies(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cycling weights 1, 2, 3, and count the words sampled per document."""
    return Mixture(
        read(spark, data_dir, "documents"), cycling_weights, min_shards=16
    ).usage()


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    path = scratch_dir(spark, "tokens")
    write_token_files(
        read(spark, data_dir, "documents"), path, tokenizer_file(), end_id=0
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id",
        "start",
        f"octet_length(ids) DIV {TOKEN_DTYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def sequence_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with ``ids`` and their checksum."""
    pieces_df = encode_pieces(
        docs_df, tokenizer_file(), end_id=1, capacity=SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return one row per piece."""
    pieces_df = sequence_pieces(read(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, and also flag repeats of over 50 words."""
    docs_df = read(spark, data_dir, "documents")
    max_repeated = F.max("n_repeated_words").alias("n_repeated_words")
    repeats_df = (
        count_repeated_words(docs_df, min_words=51).groupBy("doc_id").agg(max_repeated)
    )
    removals_df = remove_duplicate_substrings(
        docs_df, min_bytes=400, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    report_df = lookup(removals_df, repeats_df, ["doc_id"]).fillna(
        0, "n_repeated_words"
    )
    return report_df.withColumn(
        "has_repeats", F.expr("n_removed > 0 OR n_repeated_words > 0")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors_df = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=10)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 85% of their three-word shingles, directly or in a chain."""
    return mark_near_duplicates(read(spark, data_dir, "documents"), Similarity(3, 85))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that five filters remove per source, in each of their 120 orderings."""
    labels_df = read(spark, data_dir, "labels")
    flags_df = labels_df.selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit_filters(
        read(spark, data_dir, "documents"), basic_filters(), "E", flags_df
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row count, then read back and summarize each row."""
    path = scratch_dir(spark, "shards")
    write_shards(read(spark, data_dir, "documents"), path, shards=16)
    text = text_bytes("document.text")
    return read_shards(spark, path).select(
        "document.doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 64-dimensional embeddings into eight clusters, and return the assignments."""
    vectors_df = read(spark, data_dir, "embeddings")
    clustering = cluster_vectors(
        vectors_df, clusters=8, dimensions=64, iterations=10, seed=3
    )
    return clustering.assignments.join(clustering.clusters(), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
