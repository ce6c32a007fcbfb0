"""An append-only Parquet table, partitioned by time for efficient reads of recent rows."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seektrail.functions.clock import HOUR_MS
from seektrail.sources import files


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table partitioned by each batch's maximum timestamp in the `clock` column.

    Each batch is one directory, ``hour=<hour>/newest_ms=<time>/batch_id=<batch>``, regardless of
    the time range it covers. Reads prune partitions that end before the requested start time.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    clock: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: a replayed batch overwrites its own rows."""
        max_ms = rows.agg(F.max(self.clock)).first()[0]
        if max_ms is not None:
            hour_dir = files.claim_path(
                self.spark, f"{self.path}/hour={max_ms // HOUR_MS}"
            )
            files.replace_table(
                rows, f"{hour_dir}/newest_ms={max_ms}/batch_id={batch_id}"
            )

    def read(self, from_ms: int, batch_ids: range) -> DataFrame:
        """Read rows at or after `from_ms` from the given batches, which must be complete."""
        batch_dirs = []
        for hour in self._hours():
            if hour >= from_ms // HOUR_MS:
                for batch_dir in files.glob(
                    self.spark, f"{self.path}/hour={hour}/*/batch_id=*"
                ):
                    max_ms, batch_id = map(int, re.findall(r"=(-?\d+)", batch_dir)[-2:])
                    if max_ms >= from_ms and batch_id in batch_ids:
                        batch_dirs.append(batch_dir)
        if not batch_dirs:
            return files.create_empty_df(self.spark, self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*batch_dirs)
        return rows.filter(F.col(self.clock) >= from_ms)

    def discard_before(self, cutoff_ms: int) -> None:
        """Delete hourly partitions created by this run that ended before `cutoff_ms`."""
        for hour in self._hours():
            if hour < cutoff_ms // HOUR_MS:
                files.delete_claimed_path(self.spark, f"{self.path}/hour={hour}")

    def _hours(self) -> list[int]:
        hour_dirs = files.glob(self.spark, f"{self.path}/hour=*")
        return [int(hour_dir.rpartition("=")[2]) for hour_dir in hour_dirs]
