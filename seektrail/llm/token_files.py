"""Read and write token ids as seekable Zstandard files, with random access by document.

A dataset is a directory containing the data files in ``shards`` and a Parquet ``manifest``, which
is written last. Shards store documents in ascending ``doc_id`` order, one frame each (see
`seekable`), as little-endian unsigned integers: 16-bit if the vocabulary fits, otherwise 32-bit.
"""

from collections.abc import Collection, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from seektrail.llm.frames import (
    doc_id,
    map_to_rows,
    row_key,
    running_total,
    shuffle_partitions,
    store,
    valid_text,
)
from seektrail.llm.seekable import SeekableReader, SeekableWriter
from seektrail.llm.storage import create_file, open_file, qualify_path
from seektrail.llm.tokens import TOKEN_DTYPE, broadcast_encoder
from seektrail.sources.files import exists

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "id_type": pa.string(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write a new dataset at `path` and return its manifest.

    A shard is closed once it reaches `shard_tokens`; documents are never split across shards. A
    null or empty text is encoded as just `end_id`. Rows with a duplicate ``doc_id`` are all
    written, in a deterministic order derived from their text, and rows with a null ``doc_id`` sort
    last. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if exists(spark, f"{path}/*"):
        raise FileExistsError(f"{path} is not empty")
    shard_dir = qualify_path(spark, f"{path}/shards")
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (document_id, np.append(token_ids, end_id).astype(id_type))
            for batch in batches
            for document_id, token_ids in zip(
                batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"])
            )
        )
        for shard_idx, first_doc in enumerate(documents):
            filename = f"{TaskContext.get().partitionId():07}-{shard_idx:07}.zst"
            entry = _write_shard(
                shard_dir, filename, chain([first_doc], documents), shard_tokens
            )
            yield pa.RecordBatch.from_pylist(
                [{**entry, "id_type": id_type}], _MANIFEST_SCHEMA
            )

    sorted_docs = (
        docs.select(doc_id(), *row_key(), valid_text())
        .repartitionByRange(shuffle_partitions(spark), "id", "variant")
        .sortWithinPartitions("id", "variant")
    )
    shards = store(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest = running_total(shards, ["file"], "n_tokens").withColumnRenamed(
        "before", "start"
    )
    return store(manifest, f"{path}/manifest")


def _write_shard(
    shard_dir: str,
    filename: str,
    documents: Iterator[tuple[int | None, np.ndarray]],
    max_tokens: int,
) -> dict:
    entry = {"file": filename, "n_docs": 0, "n_tokens": 0}
    with create_file(shard_dir, filename) as sink:
        writer = SeekableWriter(sink)
        for document_id, token_ids in documents:
            writer.add(document_id, token_ids.tobytes())
            if document_id is not None:
                entry.setdefault("first_doc_id", document_id)
                entry["last_doc_id"] = document_id
            entry["n_docs"] += 1
            entry["n_tokens"] += len(token_ids)
            if entry["n_tokens"] >= max_tokens:
                break
        writer.finish()
    return entry


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and 32-bit token ``ids``.

    If `doc_ids` is given, shards are pruned by their ``doc_id`` range and only matching frames are
    read. A checksum mismatch in a frame fails the job.
    """
    shard_dir = qualify_path(spark, f"{path}/shards")
    manifest = spark.read.parquet(f"{path}/manifest")
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        requested_ids_col = F.lit(np.array(sorted(requested_ids), np.int64))
        bounds = F.col("first_doc_id"), F.col("last_doc_id")
        manifest = manifest.where(
            F.exists(requested_ids_col, lambda x: x.between(*bounds))
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with open_file(f"{shard_dir}/{shard['file']}") as source:
                reader, id_type = SeekableReader(source), np.dtype(shard["id_type"])
                lengths = (reader.sizes // id_type.itemsize).tolist()
                starts = accumulate(lengths, initial=shard["start"])
                for frame_idx, (document_id, start) in enumerate(
                    zip(reader.doc_ids, starts)
                ):
                    if requested_ids is None or document_id in requested_ids:
                        token_ids = np.frombuffer(reader.read(frame_idx), id_type)
                        yield document_id, start, token_ids.astype(
                            TOKEN_DTYPE
                        ).tobytes()

    shards = manifest.repartition(shuffle_partitions(spark))
    return map_to_rows(shards, read_shards, "doc_id long, start long, ids binary")
