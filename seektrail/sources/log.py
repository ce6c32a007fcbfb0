"""The message log: Kafka topics, or Parquet files with an equivalent schema.

A location is either a path or ``kafka://host:port[,host:port...]``. Kafka needs the
``spark-sql-kafka`` connector on the classpath.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seektrail.sources.archive import table_path
from seektrail.sources.files import stream_parquet

LOG_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp,"
    " msg_key binary, msg_value binary"
)
REJECT_SCHEMA = f"{LOG_SCHEMA}, status string"
POSITION = ("topic", "msg_partition", "msg_offset")
RAW_COLUMNS = (*POSITION, "msg_ts", "msg_key", "msg_value")
ORIGIN_TYPE = (
    "struct<arrival_us: bigint, topic: string, msg_partition: int, msg_offset: bigint>"
)

_KAFKA_PREFIX = "kafka://"
_OFFSETS_PER_BLOCK = 1024


def activity_log_path(data_dir: str) -> str:
    """Return the path of the raw activity topics under `data_dir`."""
    return table_path(data_dir, "activity_messages")


def metric_log_path(data_dir: str) -> str:
    """Return the path of the published metric topics under `data_dir`."""
    return table_path(data_dir, "metric_messages")


def is_kafka(location: str) -> bool:
    """Return whether the location refers to Kafka brokers rather than files."""
    return location.startswith(_KAFKA_PREFIX)


def kafka_options(location: str, topics: Collection[str] = ()) -> dict[str, str]:
    """Build the Kafka connector options for a location, subscribing to `topics` if given."""
    options = {"kafka.bootstrap.servers": location.removeprefix(_KAFKA_PREFIX)}
    if topics:
        options |= {"subscribe": ",".join(topics), "startingOffsets": "earliest"}
    return options


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the log schema."""
    return records.select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    ).toDF(*RAW_COLUMNS)


def send_to_kafka(messages: DataFrame, location: str, order_by: Sequence[str]) -> None:
    """Send ``msg_key`` and ``msg_value`` to each row's ``topic``, sorted per key by `order_by`.

    Kafka routes a key to one partition and preserves send order, so a single task sends all of a
    key's rows in a micro-batch. Use the job's batch size to limit the load on that task.
    """
    sorted_messages = messages.repartition("topic", "msg_key").sortWithinPartitions(
        *order_by
    )
    records = sorted_messages.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value"
    )
    records.write.save(format="kafka", **kafka_options(location))


def read_log(
    spark: SparkSession, location: str, topics: Collection[str] = ()
) -> DataFrame:
    """Read the given topics. For file sources, omit `topics` to read all of them."""
    if is_kafka(location):
        return from_kafka(
            spark.read.load(format="kafka", **kafka_options(location, topics))
        )
    return _filter_topics(spark.read.schema(LOG_SCHEMA).parquet(location), topics)


def stream_log(
    spark: SparkSession,
    location: str,
    topics: Collection[str] = (),
    batch_size: int | None = None,
    whole: bool = False,
) -> DataFrame:
    """Like `read_log`, but stream at most `batch_size` files or Kafka offsets per batch.

    If `whole` is set, each batch reads to the end of the log instead. ``feed`` identifies each
    message's source file or Kafka partition.
    """
    if is_kafka(location):
        options = kafka_options(location, topics)
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        messages = from_kafka(spark.readStream.load(format="kafka", **options))
        return messages.withColumn("feed", F.concat_ws("/", "topic", "msg_partition"))
    return _filter_topics(
        stream_parquet(spark, location, LOG_SCHEMA, batch_size, whole), topics
    )


def _filter_topics(log: DataFrame, topics: Collection[str]) -> DataFrame:
    return log.filter(F.col("topic").isin(*topics)) if topics else log


def deduplicate_messages(log: DataFrame) -> DataFrame:
    """Deduplicate by topic, partition and offset. Records resent with a new offset are kept."""
    return log.dropDuplicates(["msg_offset", "msg_partition", "topic"])


def deduplicate_by_offset_block(log: DataFrame) -> DataFrame:
    """Like `deduplicate_messages`, for output that will be stored and read repeatedly.

    Blocks of consecutive offsets are co-located, and each task's rows are sorted by topic. This
    needs one sort instead of two, and lets readers skip the Parquet pages of other topics.
    """
    offset_block = F.expr(f"msg_offset div {_OFFSETS_PER_BLOCK}")
    block_window = Window.partitionBy("topic", "msg_partition", offset_block).orderBy(
        "msg_offset"
    )
    is_first = F.row_number().over(block_window) == F.rank().over(block_window)
    return log.withColumn("_first", is_first).filter("_first").drop("_first")


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded messages."""
    return decoded.filter("status = 'ok'")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the raw columns and rejection reason (``status``) of invalid messages."""
    return decoded.filter("status != 'ok'").selectExpr(*RAW_COLUMNS, "status")


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``msg_value`` to null for valid messages, keeping it only for invalid ones."""
    return decoded.withColumn("msg_value", F.expr("IF(status = 'ok', NULL, msg_value)"))


def with_arrival_order(decoded: DataFrame) -> DataFrame:
    """Add the ``at_ms`` and ``origin`` columns used to process messages in arrival order."""
    origin = F.struct(F.unix_micros("msg_ts").alias("arrival_us"), *POSITION)
    return decoded.withColumns({"at_ms": F.unix_millis("msg_ts"), "origin": origin})


def arrival_ms() -> Column:
    """Return the arrival time from ``origin`` in epoch milliseconds."""
    return F.unix_millis(F.timestamp_micros("origin.arrival_us"))


def with_record_origin(records: DataFrame) -> DataFrame:
    """Add ``origin`` to archived records, using the source table as topic and ``seq`` as offset."""
    fields = "0L AS arrival_us, source AS topic, 0 AS msg_partition, seq AS msg_offset"
    return records.withColumn("origin", F.expr(f"struct({fields})"))


def require_valid(decoded: DataFrame) -> DataFrame:
    """Pass decoded messages through, failing the job with the position of any invalid one."""
    error_message = F.format_string(
        "invalid message in topic %s, partition %d, offset %d: %s", *POSITION, "status"
    )
    return decoded.filter(
        F.assert_true(F.col("status") == "ok", error_message).isNull()
    )
