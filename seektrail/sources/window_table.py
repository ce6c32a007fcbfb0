"""A table of new page counts per user and window, bucketed for single-user lookups.

Rows are stored in ``buckets=<count>/bucket=<hash of the user>``, sorted by user and time. A lookup
therefore lists and scans one directory, using Parquet statistics to skip other users.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.sources import files

_SCHEMA = (
    "user_id string, window_start_ms bigint, window_end_ms bigint, new_pages bigint"
)


@dataclass(frozen=True)
class WindowTable:
    """A bucketed table at `path`. Readers infer the bucket count from the directory layout."""

    spark: SparkSession
    path: str

    def write(self, windows: DataFrame, num_buckets: int | None = None) -> DataFrame:
        """Write `windows` to a new table, with one bucket per shuffle partition by default."""
        num_buckets = num_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        bucketed = windows.withColumn("bucket", _bucket(F.col("user_id"), num_buckets))
        sorted_windows = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "user_id", "window_start_ms"
        )
        if files.exists(self.spark, self.path):
            raise FileExistsError(f"{self.path} holds a table already")
        return files.write_table(
            sorted_windows, self._folder(num_buckets), "bucket"
        ).drop("bucket")

    def of_users(self, users: DataFrame) -> DataFrame:
        """Read the buckets for the ``user_id`` values in `users`, including other users' rows."""
        num_buckets = self._buckets()
        bucket_rows = (
            users.select(_bucket(F.col("user_id"), num_buckets)).distinct().collect()
        )
        return self._read(num_buckets, (row[0] for row in bucket_rows))

    def between(self, user_id: str, from_ms: int, to_ms: int) -> DataFrame:
        """Return a user's windows that start between `from_ms` and `to_ms`, inclusive."""
        user_df = self.spark.range(1, numPartitions=1).select(
            F.lit(user_id).alias("user_id")
        )
        in_range = F.col("window_start_ms").between(from_ms, to_ms)
        return self.of_users(user_df).filter((F.col("user_id") == user_id) & in_range)

    def _buckets(self) -> int:
        paths = files.glob(self.spark, self._folder("*"))
        if not paths:
            raise FileNotFoundError(f"no window table was stored in {self.path}")
        return int(paths[0].rpartition("=")[2])

    def _folder(self, num_buckets: int | str) -> str:
        return f"{self.path}/buckets={num_buckets}"

    def _read(self, num_buckets: int, bucket_ids: Iterable[int]) -> DataFrame:
        pattern = "bucket={" + ",".join(map(str, bucket_ids)) + "}"
        return files.read_table(self.spark, self._folder(num_buckets), _SCHEMA, pattern)


def _bucket(user_id: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(user_id), num_buckets).cast("int")
