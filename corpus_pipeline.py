"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input schema, including extra columns with any name. Texts are never
truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from seektrail.llm.exact_dedup import drop_exact_copies
from seektrail.llm.frames import store
from seektrail.llm.jobs import SEQUENCE_TOKENS, read, sequence_pieces, training_labels
from seektrail.llm.mixing import Mixture, cycling_weights
from seektrail.llm.near_dedup import Similarity, drop_near_duplicates
from seektrail.llm.packing import assemble_sequences, pack_pieces
from seektrail.llm.quality import drop_low_quality, fit_quality
from seektrail.workspace import release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels in `sf_dir`.

    Null and blank texts are dropped. The prediction depends only on the text, so duplicate rows
    are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, fit_quality(docs, training_labels(spark, sf_dir, "quality"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case.

    Keeps the row with the largest ``doc_id`` (a single row on ties). Null text is treated as empty.
    """
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 80% similarity of five-word shingles.

    Keeps the smallest ``doc_id`` and collapses duplicate rows. Texts with no words aren't clustered.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2, 3, one row per copy.

    Null is treated as a distinct source, duplicate rows count separately, and blank texts are
    dropped.
    """
    return (
        Mixture(docs, cycling_weights).shards(whole_documents=True).select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mixture and pack its pieces into 2,048-token sequences.

    Each piece holds its token ``ids``. Duplicate rows are all packed, and a null text encodes to
    just the end token. Packing sorts by length, so the sequences are shuffled to make any
    contiguous range a sample of the mixture.
    """
    return pack_pieces(sequence_pieces(docs), SEQUENCE_TOKENS, seed=0)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing and reading back each stage's output."""
    docs = read(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def build_training_sequences(
    spark: SparkSession, sf_dir: str, pad_id: int = 1
) -> DataFrame:
    """Run the pipeline and return one padded row per sequence, in training order."""
    return assemble_sequences(run(spark, sf_dir), SEQUENCE_TOKENS, pad_id).orderBy(
        "sequence_id"
    )
