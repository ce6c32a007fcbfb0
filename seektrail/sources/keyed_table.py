"""Upserts on a partitioned Parquet table, for clusters without a table format that has MERGE."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seektrail.operators.combine import lookup
from seektrail.sources import files

PARTS_SETTING = "spark.seektrail.tableParts"


@dataclass
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, updated in numbered batches.

    Rows are stored in ``batch_id=<batch>/part=<part>``, hash-partitioned on the first key column
    and sorted by key. A batch reads only the partitions it needs and writes only changed rows;
    the highest batch ID takes precedence. A partition is compacted once it has `merge_after`
    directories. Readers ignore uncommitted batches, and a replayed batch overwrites its output.

    The first batch fixes the partition count: ``spark.seektrail.tableParts`` if set, otherwise the
    number of shuffle partitions.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | str
    merge_after: int = 16

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, using only batch IDs below `before` if given.

        `matching` filters the rows with a semi join and must include at least the first key column.
        """
        layout = _Layout(self.spark, self.path, before)
        parts = layout.batches.keys()
        if parts and matching is not None:
            parts &= {
                row[0]
                for row in matching.select(self._part(layout)).distinct().collect()
            }
        if not parts:
            return files.create_empty_df(self.spark, self.schema)
        versions = self._scan(layout, parts)
        if matching is not None:
            versions = lookup(
                versions, matching.distinct(), matching.columns, "left_semi"
            )
        if any(len(layout.batches[part]) > 1 for part in parts):
            versions = self._latest(versions)
        return versions.selectExpr(*self.schema.names)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        keep: Column | None = None,
        purge: bool = False,
    ) -> None:
        """Insert or replace `rows`, which must have unique keys.

        Rows that fail `keep` are dropped on compaction; `purge` compacts all partitions now. To
        delete a key, upsert a tombstone row that fails `keep` and apply the same filter on read.
        """
        layout = _Layout(self.spark, self.path, batch_id)
        layout.discard_superseded()
        threshold = 1 if purge else self.merge_after
        to_compact = [
            part
            for part, batches in layout.batches.items()
            if len(batches) >= threshold
        ]
        uncompacted = [part for part in layout.batches if part not in to_compact]

        changes = rows.select(*self.schema.names, self._part(layout))
        if to_compact:
            needs_compaction = F.col("part").isin(to_compact)
            incoming = changes.filter(needs_compaction).withColumn(
                "batch_id", F.lit(batch_id)
            )
            compacted_rows = self._latest(
                self._scan(layout, to_compact).unionByName(incoming)
            )
            changes = changes.filter(~needs_compaction).unionByName(compacted_rows)
        if keep is not None:
            changes = changes.filter(keep | F.col("part").isin(uncompacted))

        batch_dir = f"{self.path}/batch_id={batch_id}"
        sorted_changes = changes.hint("rebalance", "part").sortWithinPartitions(
            "part", *self.keys
        )
        files.replace_table(
            sorted_changes, files.claim_path(self.spark, batch_dir), "part"
        )
        for part in to_compact:
            files.touch(self.spark, f"{batch_dir}/_merged-{part}")
        files.touch(self.spark, f"{batch_dir}/_finished-{layout.parts}")

    def _part(self, layout: "_Layout") -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), layout.parts).cast("int").alias("part")

    def _scan(self, layout: "_Layout", parts: Iterable[int]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("batch_id", "integer")
            .add("part", "integer")
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*layout.folders(parts))

    def _latest(self, versions: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        keys = ("part", *self.keys)
        latest_row = F.max_by(values, "batch_id").alias("_row")
        return versions.groupBy(*keys).agg(latest_row).selectExpr(*keys, "_row.*")


def discard_superseded(spark: SparkSession, path: str, before: int) -> None:
    """Delete keyed table files written by this run that no batch from `before` onwards needs."""
    _Layout(spark, path, before).discard_superseded()


class _Layout:
    """A table's partition count (``parts``) and the live ``batches`` of each partition."""

    def __init__(self, spark: SparkSession, path: str, before: int | None) -> None:
        self._spark, self._path = spark, path
        entries_by_batch = defaultdict(lambda: defaultdict(list))
        for entry in files.glob(spark, f"{path}/batch_id=*/*[0-9]"):
            batch, kind, number = re.search(r"=(-?\d+)/(\w+)[=-](\d+)$", entry).groups()
            if before is None or int(batch) < before:
                entries_by_batch[int(batch)][kind].append(int(number))

        default_parts = spark.conf.get("spark.sql.shuffle.partitions")
        self.parts = int(spark.conf.get(PARTS_SETTING, default_parts))
        self.batches: dict[int, list[int]] = {}
        self._written: dict[int, list[int]] = {}
        self._last_merges: dict[int, int] = {}
        for batch, entries in sorted(entries_by_batch.items()):
            if entries["_finished"]:
                self.parts, self._written[batch] = (
                    entries["_finished"][0],
                    entries["part"],
                )
                for part in entries["_merged"]:
                    self.batches.pop(part, None)
                    self._last_merges[part] = batch
                for part in entries["part"]:
                    self.batches.setdefault(part, []).append(batch)

    def folders(self, parts: Iterable[int]) -> list[str]:
        return [
            f"{self._path}/batch_id={n}/part={p}"
            for p in parts
            for n in self.batches[p]
        ]

    def discard_superseded(self) -> None:
        # Keep these batches: their markers record the partition count and what is superseded.
        retained_batches = {
            *self._last_merges.values(),
            max(self._written, default=None),
        }
        for batch, parts in self._written.items():
            batch_dir = f"{self._path}/batch_id={batch}"
            superseded = [
                part for part in parts if batch not in self.batches.get(part, ())
            ]
            if superseded == parts and batch not in retained_batches:
                files.delete_claimed_path(self._spark, batch_dir)
            else:
                for part in superseded:
                    files.delete_claimed_path(self._spark, batch_dir, f"part={part}")
