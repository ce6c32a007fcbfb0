"""Convert WARC/1.1 records between rows and files with one gzip member per record.

A record is a row of two binary columns. ``header`` holds the exact bytes up to the payload: the
WARC fields, and the HTTP headers if the record has them. ``payload`` holds the rest of the block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.llm.frames import map_to_rows, shuffle_partitions, store
from seektrail.llm.storage import create_file, open_file, qualify_path
from seektrail.sources.files import exists, create_empty_df

RECORD_END = b"\r\n\r\n"

_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")

# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1_hex: Column) -> Column:
    """Encode a hex SHA-1 digest as base32 for WARC. Ten hex digits map to eight base32 digits."""
    groups = [
        F.lpad(F.conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def warc_header(fields: dict[str, Column], http_headers: Column) -> Column:
    """Build a record's ``header``, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_headers).cast(
        "binary"
    )


def header_field(name: str, header: str = "header") -> Column:
    """Extract the value of a WARC field, or null. HTTP headers with the same name are ignored."""
    fields = F.substring_index(F.col(header).cast("string"), "\r\n\r\n", 1)
    value = F.regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def record_bytes() -> Column:
    """Serialize a record to uncompressed WARC bytes."""
    return F.concat("header", F.coalesce("payload", F.lit(b"")), F.lit(RECORD_END))


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record. Raise ValueError on invalid framing."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        header, fields = line, {}
        while line.strip():
            header += (line := stream.readline())
            name, _, value = line.partition(b":")
            fields[name.lower()] = value.strip().lower()
        length = fields.get(b"content-length", b"")
        block = stream.read(int(length)) if length.isdigit() else None
        if block is None or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record does not end where its Content-Length says")
        is_http = fields.get(b"content-type", b"").startswith(b"application/http")
        header_end = _HTTP_HEAD_END.search(block) if is_http else None
        payload_offset = header_end.end() if header_end else 0
        yield header + block[:payload_offset], block[payload_offset:]


def write_warc_files(
    records: DataFrame, path: str, compression_level: int = 6
) -> DataFrame:
    """Write one WARC file per non-empty partition to a new directory.

    Returns each ``file`` name with its number of ``records``.
    """
    spark = records.sparkSession
    if exists(spark, f"{path}/*"):
        raise FileExistsError(f"{path} is not empty")
    output_dir = qualify_path(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        for first_record in raw_records:
            file_name = f"{TaskContext.get().partitionId():07}.warc.gz"
            record_count = 0
            with create_file(output_dir, file_name) as sink:
                for raw_record in chain([first_record], raw_records):
                    sink.write(gzip.compress(raw_record, compression_level, mtime=0))
                    record_count += 1
            yield pa.record_batch([[file_name], [record_count]], ["file", "records"])

    serialized = records.select(record_bytes().alias("record"))
    return store(serialized.mapInArrow(write_partition, "file string, records long"))


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from a directory, with their source ``file`` and record ``number``.

    Files are streamed, so they need not fit in memory. ``*.gz`` files are decompressed.
    """
    schema = "file string, number long, header binary, payload binary"
    pattern = f"{path}/*.warc{{,.gz}}"
    if not exists(spark, pattern):
        return create_empty_df(spark, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            with open_file(quote(uri, safe="/:@")) as source:
                stream = (
                    gzip.open(source)
                    if uri.endswith(".gz")
                    else io.BufferedReader(source)
                )
                for index, record in enumerate(parse_records(stream)):
                    yield uri.rpartition("/")[2], index, *record

    files = spark.read.format("binaryFile").load(pattern).select("path")
    return map_to_rows(
        files.repartition(shuffle_partitions(spark)), read_partition, schema
    )
