"""Mix sources to target weights and distribute the mixture across shuffled shards.

Each source's documents are ordered and split into blocks of equal average word count. A source's
*draws* iterate over a new permutation of all its blocks in each epoch, and its quota is the number
of draws needed to reach its target. A binary tree splits the exact quotas among the shards, with
one multivariate hypergeometric sample per node. This is equivalent to slicing one uniform shuffle
of all draws, but each shard traverses the tree independently, then shuffles its own documents.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.llm.frames import (
    ROW_KEY,
    doc_id,
    deduplicate_by_row_key,
    columns_except,
    row_key,
    running_total,
    shuffle_partitions,
    create_lookup_table,
    store,
    row_as_struct,
)
from seektrail.llm.texts import chain, owners, places
from seektrail.operators.combine import lookup
from seektrail.workspace import release_materialized

WeightFunction = Callable[[list[str | None]], Sequence[float]]

MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires a population of fewer than a billion items.
MAX_BLOCKS = 999_999_999

_SPACE = r"\x20\x09-\x0D"
_NO_TRUNCATION = np.iinfo(np.int64).max


def cycling_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [index % 3 + 1 for index in range(len(sources))]


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], max_epochs: int
) -> list[float]:
    """Allocate the total size by weight, redistributing any excess over `max_epochs` per source."""
    shares = [Fraction(weight) for weight in weights]
    remaining_size = Fraction(sum(sizes))
    remaining_weight = sum(shares)
    targets = [0.0] * len(sizes)
    active_sources = (source for source, share in enumerate(shares) if share > 0)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / shares[source]
    ):
        target = min(
            remaining_size * shares[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_size = remaining_size - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def allocate_shard_draws(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first draw index and the draw count allocated to `shard`, per source.

    Each node's split is seeded by its shard range, so all shards below it compute the same split.
    """
    total, low, high = int(quotas.sum()), 0, shards
    first_draws = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        n_left = total * middle // shards - total * low // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            quotas, n_left
        )
        if shard < middle:
            quotas, high = left, middle
        else:
            quotas = quotas - left
            first_draws = first_draws + left
            low = middle
    return first_draws, quotas


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Permute each value within ``range(size)`` using a keyed Feistel cipher with cycle walking."""
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    values, pending = values.astype(np.uint64), np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(6):
            left, right = right, left ^ (
                chain(key + np.uint64(round_index), right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def map_draws_to_blocks(
    sources: np.ndarray, draws: np.ndarray, blocks: np.ndarray, seed: int
) -> np.ndarray:
    """Return the block index for each draw, given the per-source block counts in `blocks`."""
    epochs, positions = np.divmod(draws, blocks[sources])
    keys = chain(
        chain(sources.astype(np.uint64), np.uint64(seed)), epochs.astype(np.uint64)
    )
    return permute(positions, blocks[sources], keys)


class Mixture:
    """A mixture of `docs_df` weighted by ``source``, with the same word count as the corpus.

    `weight_func` receives the sources in code point order, with null last as a separate source, and
    returns their weights. Up to `MAX_SOURCES` sources and `MAX_BLOCKS` draws are supported. Each
    source meets its target word count exactly: its last draw stops there, which may truncate one
    document. No document occurs more than `max_epochs` times. Null or blank texts have no words and
    are excluded. Duplicate rows count as separate documents, and empty input produces an empty
    mixture. The result is deterministic for the same rows and `seed`, regardless of partitioning.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        weight_func: WeightFunction,
        max_epochs: int = 3,
        shard_words: int = 1 << 21,
        block_words: int = 1 << 12,
        min_shards: int = 1,
        seed: int = 0,
    ):
        self._docs, self._seed = docs_df, seed
        source = F.col("source").cast("string")
        size = F.coalesce(F.regexp_count("text", F.lit(f"[^{_SPACE}]+")), F.lit(0))
        sizes_df = store(
            docs_df.select(
                doc_id(),
                *_document_key(docs_df),
                source,
                size.cast("long").alias("size"),
            )
        )
        names, sizes = _collect_source_sizes(sizes_df)
        targets = compute_capped_targets(sizes, weight_func(names), max_epochs)
        source_offsets = (np.cumsum(sizes) - sizes).tolist()
        sources_df = create_lookup_table(
            docs_df.sparkSession,
            zip(names, range(len(names)), sizes, targets, source_offsets),
            "name string, number long, source_size long, target double, source_start long",
        )
        joined_df = sizes_df.join(
            sources_df, F.col("source").eqNullSafe(F.col("name"))
        ).drop("name")
        hashed_df = joined_df.withColumn("lot", F.xxhash64(F.lit(seed), *ROW_KEY))
        offsets_df = running_total(hashed_df, ["number", "lot", *ROW_KEY], "size")
        release_materialized(sizes_df)
        block = F.expr(f"(before - source_start) DIV {block_words}")
        self._lined_up = offsets_df.withColumn("block", block)

        self._blocks = -(-np.array(sizes, np.int64) // block_words)
        target_words = np.array([round(target) for target in targets], np.int64)
        quotas, ends = self._quotas(
            *np.divmod(target_words, np.maximum(sizes, 1).astype(np.int64))
        )
        if quotas.sum() > MAX_BLOCKS:
            raise ValueError(f"a mix can draw {MAX_BLOCKS} blocks; raise block_words")
        shards = max(math.ceil(sum(targets) / shard_words), min_shards)
        self._dealt = self._deal(quotas, ends, shards)

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and
        ``shards``. Sizes are in words. ``taken`` sums the words sampled across all copies of the
        document, and ``shards`` lists the shard of each copy.
        """
        shards = F.sort_array(F.collect_list("shard")).alias("shards")
        usage_df = (
            self._copies()
            .groupBy("before", "size")
            .agg(F.sum("words").alias("taken"), shards)
        )
        return lookup(self._lined_up, usage_df, ["before", "size"]).selectExpr(
            *(
                "doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "source",
            ),
            "coalesce(shards, array()) AS shards",
        )

    def shards(self, whole_documents: bool = False) -> DataFrame:
        """Return the ``shard`` and ``document`` of each sampled copy, in shuffled order.

        With `whole_documents`, a copy that would be truncated is kept in full if more than half of
        it is sampled, and dropped otherwise.
        """
        deduped_df = deduplicate_by_row_key(
            self._docs.select(row_as_struct(), *_document_key(self._docs))
        )
        copies_df = self._copies().filter(
            "2 * words > size" if whole_documents else "true"
        )
        sort_key = F.xxhash64(F.lit(self._seed), "before", "draw").alias("place")
        mixed_df = copies_df.select(*ROW_KEY, "shard", "words", "size", sort_key).join(
            deduped_df, ROW_KEY
        )
        if not whole_documents:
            words = F.regexp_extract_all(
                "row.text", F.lit(rf"\G[{_SPACE}]*+[^{_SPACE}]+"), 0
            )
            truncated_text = F.array_join(
                F.slice(words, 1, F.col("words").cast("int")), ""
            )
            text = F.when(F.expr("words < size"), truncated_text).otherwise(
                F.col("row.text")
            )
            mixed_df = mixed_df.withColumn("row", F.col("row").withField("text", text))
        shuffled_df = mixed_df.repartition("shard").sortWithinPartitions(
            "shard", "place"
        )
        return shuffled_df.selectExpr("shard", "row AS document")

    def _quotas(
        self, epochs: np.ndarray, remainders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's draw count and end offset for `epochs` plus `remainders` words."""
        quotas = epochs * self._blocks
        ends = np.full(len(epochs), _NO_TRUNCATION)
        draw_func = partial(
            _draw_last_epoch, blocks=self._blocks, before=quotas.copy(), seed=self._seed
        )
        schema = "number long, draw long, block long"
        draws_df = self._generate(int(self._blocks.sum()), draw_func, schema)
        by_block = self._lined_up.filter("size > 0").groupBy(
            "number", "block", "source_start"
        )
        extents_df = by_block.agg(
            F.min("before").alias("first"), F.sum("size").alias("words")
        )
        drawn_blocks_df = store(extents_df.join(draws_df, ["number", "block"]))
        remainders_df = create_lookup_table(
            draws_df.sparkSession,
            enumerate(remainders.tolist()),
            "number long, rest long",
        )
        last_draws_df = (
            running_total(drawn_blocks_df, ["number", "draw"], "words")
            .join(remainders_df, "number")
            .withColumn("lacking", F.expr("source_start + rest - before"))
            .filter("lacking BETWEEN 1 AND words")
            .selectExpr("number", "draw", "first + lacking")
        )
        for source_id, draw, end in last_draws_df.collect():
            quotas[source_id], ends[source_id] = draw + 1, end
        release_materialized(draws_df, drawn_blocks_df)
        return quotas, ends

    def _deal(self, quotas: np.ndarray, ends: np.ndarray, shards: int) -> DataFrame:
        """Assign draws to each ``shard``, with their ``block`` and truncation offset ``end``."""
        block_counts, seed = self._blocks, self._seed

        def generate_shard_draws(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch["id"].to_pylist():
                    first_draws, counts = allocate_shard_draws(
                        quotas, shards, shard, seed
                    )
                    sources = owners(counts)
                    draws = first_draws[sources] + places(counts)
                    yield pa.record_batch(
                        {
                            "shard": np.full(len(sources), shard),
                            "number": sources,
                            "draw": draws,
                            "block": map_draws_to_blocks(
                                sources, draws, block_counts, seed
                            ),
                            "end": np.where(
                                draws == quotas[sources] - 1,
                                ends[sources],
                                _NO_TRUNCATION,
                            ),
                        }
                    )

        schema = "shard long, number long, draw long, block long, end long"
        return self._generate(
            shards if quotas.any() else 0, generate_shard_draws, schema
        )

    def _generate(self, count: int, func: Callable, schema: str) -> DataFrame:
        """Apply `func` to the ids in ``range(count)`` and materialize the result.

        Without materialization, Spark estimates the output to be as small as the input range.
        """
        spark = self._docs.sparkSession
        ids_df = spark.range(
            count, numPartitions=max(min(count, shuffle_partitions(spark)), 1)
        )
        return store(ids_df.mapInArrow(func, schema))

    def _copies(self) -> DataFrame:
        """Return one row per document in each drawn block, with its count of sampled ``words``."""
        copies_df = self._lined_up.filter("size > 0").join(
            self._dealt, ["number", "block"]
        )
        return copies_df.withColumn(
            "words", F.expr("least(size, end - before)")
        ).filter("words > 0")


def _draw_last_epoch(
    batches: Iterator[pa.RecordBatch], blocks: np.ndarray, before: np.ndarray, seed: int
) -> Iterator[pa.RecordBatch]:
    """Map ids spanning all sources' blocks to last-epoch draws, starting at `before` per source."""
    source_offsets = np.cumsum(blocks) - blocks
    for batch in batches:
        ids = batch["id"].to_numpy()
        sources = np.searchsorted(source_offsets, ids, "right") - 1
        draws = before[sources] + ids - source_offsets[sources]
        block_ids = map_draws_to_blocks(sources, draws, blocks, seed)
        yield pa.record_batch({"number": sources, "draw": draws, "block": block_ids})


def _document_key(docs_df: DataFrame) -> list[Column]:
    """Return a `row_key` over all columns, so that only identical rows share a key."""
    return row_key(F.to_json(F.struct(*columns_except(docs_df, "text"))))


def _collect_source_sizes(sizes_df: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = dict(
        sizes_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mixture can weigh {MAX_SOURCES} sources; group them first")
    names = sorted(totals, key=lambda name: (name is None, name))
    return names, [totals[name] for name in names]
