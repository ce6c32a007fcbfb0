"""Utilities for Parquet directories on any Hadoop-compatible file system."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Split a large backlog into batches even without a file limit, so that progress is checkpointed.
_MAX_BATCH_BYTES = 64 << 30
# By default, Spark skips new files that are more than a week older than the latest file.
_MAX_FILE_AGE = "1000000d"

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 16

_claimed: set[str] = set()
_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any match."""
    return bool(glob(spark, pattern))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a completed directory to its final path, so readers see all of its files or none."""
    file_system, target = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, path)[1], target
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def claim_path(spark: SparkSession, path: str) -> str:
    """If `path` doesn't exist, mark it as owned by this run, allowing `delete_claimed_path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        _claimed.add(path)
    return path


def delete_claimed_path(
    spark: SparkSession, path: str, child: str | None = None
) -> None:
    """Delete a path claimed by this run, or one `child` of it. Unclaimed paths are ignored."""
    if path in _claimed:
        file_system, hadoop_path = _resolve_hadoop_path(
            spark, f"{path}/{child}" if child else path
        )
        file_system.delete(hadoop_path, True)
        if not child:
            _claimed.remove(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    whole: bool = False,
) -> DataFrame:
    """Stream a Parquet table's files, oldest first, with each row's source file in ``feed``.

    If `whole` is set, each batch reads all available files.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole:
        reader = reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
    return with_source_file(reader.parquet(path))


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a ``feed`` column with each row's source file path."""
    return df.withColumn("feed", F.col("_metadata.file_path"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of `rows` from plan statistics, without running a job."""
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < unknown_size)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, partitions: str = ""
) -> DataFrame:
    """Read the `schema` columns of a table, or return an empty DataFrame if it doesn't exist.

    A glob in `partitions` restricts both the file listing and the scan to matching partitions.
    """
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = glob(spark, f"{path}/{partitions}")
    if not paths:
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    return df.selectExpr(*parsed_schema.names)


@contextmanager
def few_folders(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, for writes with few output partitions.

    Otherwise each task buffers and sorts all of its output first. Contexts may overlap across
    threads. A writer limit already configured on the session is left unchanged.
    """
    with _unsorted_lock:
        managed = (
            _unsorted_writes[spark] > 0
            or spark.conf.get(_MAX_WRITERS_SETTING, None) is None
        )
        if managed:
            spark.conf.set(_MAX_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if managed:
            with _unsorted_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_MAX_WRITERS_SETTING)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` to a new table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return _read_back(rows, path)


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Like `write_table`, but overwrite existing output so that the write can be rerun."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return _read_back(rows, path)


def write_staging_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a staging table with `rows` and read it back in the `spark` session.

    This detaches a micro-batch from its query's session, where adaptive execution may be disabled.
    """
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_to_table(rows: DataFrame, path: str) -> DataFrame:
    """Append `rows` to a table, creating it if needed, and return the full table."""
    rows.write.mode("append").parquet(path)
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in rows.columns)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*quoted_cols)
    )


def append_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Append a micro-batch idempotently: a replayed batch overwrites its own partitions."""
    writer = rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by, "batch_id"
    )
    writer.parquet(path)
