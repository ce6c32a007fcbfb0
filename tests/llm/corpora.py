"""Builders for small test corpora. All texts, labels and pages are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id variant size label weight score kept keep_id rank slice text_sha256 before range draw "
    "start length ids offset shard target taken node digest sketch set address header a.b "
    "part mask first labels input place base slot row_number document point lot cluster distance"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (None, "a row without an id"),
    (9004, "one id, two texts"),
    (9004, "another text for that id"),
    (9005, "a repeated row"),
    (9005, "a repeated row"),
    (-7, "Ünï\x00cödé 🙂 text\r\n"),
]


def words(rng: random.Random, num_words: int, vocabulary: int = 3000) -> list[str]:
    """Generate synthetic words with a heavily skewed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return [
        "".join("bdgklmnpst"[int(d)] + "aeiou"[int(d) % 5] for d in str(n))
        for n in word_ids
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic sentences with `num_words` words in total."""
    remaining_words = words(rng, num_words)
    sentences = []
    while remaining_words:
        length = rng.randint(5, 15)
        sentences.append(" ".join(remaining_words[:length]).capitalize() + ".")
        remaining_words = remaining_words[length:]
    return " ".join(sentences)


def frame(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with operator columns."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in column_types
    )
    return spark.createDataFrame(table).select("*", *extra_columns).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from rows of ``doc_id``, ``text`` and, optionally, ``source``."""
    return frame(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id`` and ``label``."""
    return frame(spark, rows, doc_id=pa.int64(), label=pa.int32())


def encode_utf8(text: str | None) -> bytes:
    """Encode text as UTF-8, treating null as an empty string."""
    return (text or "").encode()


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
