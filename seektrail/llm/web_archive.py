"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` holds deduplicated payloads, keyed
by SHA-256 ``address``. ``headers`` holds every record's exact ``header`` bytes (see `warc`) and
the address of its payload. Reading joins the two and verifies each payload against its address.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.llm.frames import columns_except, store, text_bytes
from seektrail.llm.warc import base32, warc_header
from seektrail.operators.combine import lookup

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256)).alias("address")


def _write(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    # Deduplicate on the payload bytes. Each task drops its own duplicates before the shuffle.
    unique_payloads = payloads.select("payload").distinct()
    store(
        unique_payloads.select(_content_address(F.col("payload")), "payload"),
        f"{path}/payloads",
    )
    store(headers, f"{path}/headers")


def archive_records(records: DataFrame, path: str) -> None:
    """Write ``header`` and ``payload`` rows to a new archive, treating nulls as empty bytes.

    Other columns, such as a record's source file, are preserved in an ``origin`` struct.
    """
    extra_columns = columns_except(records, "header", "payload")
    headers = records.select(
        text_bytes("header").alias("header"),
        _content_address(text_bytes("payload")),
        F.lit(True).alias("has_payload"),
        *([F.struct(*extra_columns).alias("origin")] if extra_columns else []),
    )
    _write(headers, records.select(text_bytes("payload").alias("payload")), path)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a new archive with a record for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads of at least
    `min_revisit_bytes`, the lowest ``page_id`` gets a response record and the others get revisit
    records. Null IDs sort last, and ties produce exactly one response. A missing URL defaults to
    ``about:blank``. Other columns are ignored. Empty input produces an empty archive.
    """
    payload = text_bytes("html")
    metadata = store(
        pages.select(
            F.col("page_id").cast("long"),
            _target_uri(F.col("url")).alias("uri"),
            F.monotonically_increasing_id().alias("row"),
            _content_address(payload),
            F.sha1(payload).alias("sha1"),
            F.octet_length(payload).cast("long").alias("size"),
        )
    )
    page_key = F.struct(
        F.isnull("page_id").alias("unnumbered"), "page_id", "uri", "row"
    )
    first_pages = metadata.groupBy("address").agg(F.min(page_key).alias("first"))
    is_revisit = (F.col("row") != F.col("first.row")) & (
        F.col("size") >= min_revisit_bytes
    )
    captures = lookup(metadata, first_pages, ["address"], "inner").withColumns(
        {"page": page_key, "original": F.when(is_revisit, F.col("first"))}
    )
    headers = captures.select(
        _page_header(date).alias("header"),
        "address",
        F.isnull("original").alias("has_payload"),
    )
    _write(headers, pages.select(payload.alias("payload")), path)


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace in the URL so that it cannot terminate the header line."""
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _record_id(page_key: Column, date: str) -> Column:
    """Generate a name-based (version 3) UUID for a record."""
    digest = F.md5(F.concat(F.lit(date), page_key.cast("string"), F.col("sha1")))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _page_header(date: str) -> Column:
    original = F.col("original")
    is_revisit = F.isnotnull("original")
    http_headers = F.concat(
        F.lit(_HTTP_HEAD), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page"), date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        PAGE_ID: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original, date),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        REFERS_TO_PAGE_ID: original["page_id"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_headers)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return warc_header(fields, http_headers)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's original ``header`` and ``payload``, along with its resolved ``content``.

    A revisit record from `archive_pages` has an empty payload and the content of the response it
    refers to. The job fails if a payload is missing or its hash does not match its address.
    """
    headers = spark.read.parquet(f"{path}/headers")
    valid_payload = F.when(
        _content_address(F.col("payload")) == F.col("address"), F.col("payload")
    )
    verified = spark.read.parquet(f"{path}/payloads").select(
        "address", valid_payload.alias("content")
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.hex("address"))
    )
    return (
        lookup(headers, verified, ["address"])
        .withColumn("content", F.coalesce("content", integrity_error))
        .withColumn(
            "payload",
            F.when(F.col("has_payload"), F.col("content")).otherwise(F.lit(b"")),
        )
        .drop("address", "has_payload")
    )
