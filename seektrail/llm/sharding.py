"""Deterministically shuffle a corpus into shards, so that every row's location can be computed.

Rows are numbered in id order. A Feistel network permutes the smallest power-of-two domain that
holds the row numbers, and out-of-range outputs are re-encrypted until they fall within range
(cycle walking: Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). The permuted
numbers are assigned to shards round-robin. No random-key sort or index is needed: the row count,
shard count and seed determine the mapping between rows and slots in both directions.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.llm.frames import (
    ROW_KEY,
    columns_except,
    row_key,
    shuffle_partitions,
    create_lookup_table,
    store,
    row_as_struct,
)
from seektrail.llm.texts import chain
from seektrail.workspace import release_materialized

_FEISTEL_ROUNDS = 12
# monotonically_increasing_id stores the row's position within its partition in this many low bits,
# and the partition id in the bits above.
_POSITION_BITS = 33


@dataclass(frozen=True)
class ShardPlan:
    """Maps `rows` row numbers to shards and slots. Shard sizes differ by at most one."""

    rows: int
    shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError("there must be at least one shard")

    def size(self, shard: int) -> int:
        """Return the number of rows in a shard."""
        return len(range(shard, self.rows, self.shards))

    def locate(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row number."""
        slots, shards = np.divmod(
            self._walk(row_numbers, range(_FEISTEL_ROUNDS)), self.shards
        )
        return shards, slots

    def row_numbers(self, shard: int, slots: np.ndarray) -> np.ndarray:
        """Return the row number for each of a shard's `slots`."""
        if not 0 <= shard < self.shards:
            raise IndexError(f"there is no shard {shard}")
        return self._walk(
            np.asarray(slots) * self.shards + shard, range(_FEISTEL_ROUNDS)[::-1]
        )

    def _walk(self, indices: np.ndarray, rounds: range) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.rows).any():
            raise IndexError(f"the plan covers {self.rows} rows")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._feistel(values[pending], rounds)
            pending = pending[values[pending] >= self.rows]
        return values.astype(np.int64)

    def _feistel(self, values: np.ndarray, rounds: Iterable[int]) -> np.ndarray:
        """XOR one half with a hash of the other in each round; reversing `rounds` inverts this."""
        bits = max(self.rows - 1, 15).bit_length()
        widths = bits // 2, bits - bits // 2
        masks = [np.uint64((1 << width) - 1) for width in widths]
        halves = [values & masks[0], values >> widths[0]]
        seeds = np.full(_FEISTEL_ROUNDS, self.seed % 2**64, np.uint64)
        round_keys = chain(seeds, np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))
        for round_idx in rounds:
            side = round_idx % 2
            halves[side] ^= chain(halves[1 - side], round_keys[round_idx]) & masks[side]
        return halves[1] << widths[0] | halves[0]


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> ShardPlan:
    """Shuffle `docs` into a new table partitioned by shard, with files sorted by slot.

    Rows are numbered by ``doc_id`` (nulls last) and then by content hash, so the same rows and
    `seed` produce the same shards regardless of input partitioning. Every row gets its own slot,
    including duplicates, and identical texts are distributed like any others. Texts of any length,
    nulls and all other columns are stored unchanged. Empty input produces an empty table.
    """
    keys = row_key(F.to_json(F.struct(*columns_except(docs, "text"), F.isnull("text"))))
    # Identical rows are interchangeable; the input partition id is only a salt to reduce skew.
    keyed = docs.select(row_as_struct(), *keys, F.spark_partition_id().alias("input"))
    sorted_rows = keyed.repartitionByRange(*ROW_KEY, "input").sortWithinPartitions(
        *ROW_KEY
    )
    indexed = sorted_rows.select("row", F.monotonically_increasing_id().alias("place"))
    partitioned = store(
        indexed.withColumn("range", F.shiftright("place", _POSITION_BITS))
    )

    partition_sizes = dict(sorted(partitioned.groupBy("range").count().collect()))
    plan = ShardPlan(sum(partition_sizes.values()), shards, seed)
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    numbered = partitioned.join(
        create_lookup_table(docs.sparkSession, offsets, "range long, base long"),
        "range",
    )
    row_number_expr = f"base + place % {1 << _POSITION_BITS} AS row_number"
    sharded = _dealt(numbered.selectExpr(row_number_expr, "row AS document"), plan)
    # An empty partitioned table has no files, so it would lose its schema.
    store(sharded, path, *(["shard"] if plan.rows else []))
    release_materialized(partitioned)
    return plan


def read_shards(
    spark: SparkSession, path: str, shard: int | None = None, from_slot: int = 0
) -> DataFrame:
    """Read ``shard``, ``slot``, ``row_number`` and the full ``document`` written by `write_shards`.

    A worker can read its own `shard` and resume at `from_slot` without reading earlier rows.
    """
    df = spark.read.parquet(path).select("shard", "slot", "row_number", "document")
    df = df.filter(F.col("slot") >= from_slot)
    return df if shard is None else df.filter(F.col("shard") == shard)


def _dealt(numbered: DataFrame, plan: ShardPlan) -> DataFrame:
    """Assign shards and slots, then repartition into equal ranges so large shards are split."""

    @F.arrow_udf("shard int, slot long")
    def locate(row_numbers: pa.Array) -> pa.Array:
        shards, slots = plan.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shards.astype(np.int32), slots], ["shard", "slot"]
        )

    assigned = numbered.withColumn("at", locate("row_number")).select(
        "at.*", *numbered.columns
    )
    num_partitions = shuffle_partitions(numbered.sparkSession)
    max_shard_size = max(plan.size(0), 1)
    partition_id = F.expr(
        f"int((shard * {max_shard_size}L + slot) * {num_partitions} DIV {plan.shards * max_shard_size})"
    )
    return assigned.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shard", "slot"
    )
