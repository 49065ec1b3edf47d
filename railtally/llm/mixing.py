"""Sample corpus sources to target mixture weights, in fixed-size token blocks.

Sainte-Laguë apportionment allocates a whole number of blocks to each source, then splits them into
per-shard quotas. A shard's documents, in seeded order, form a circular token sequence. The quota
is sampled as consecutive blocks from a seeded starting block, wrapping around as needed. As a result,
no document repeats until its whole shard is sampled, and at most two per shard are truncated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from railtally.operators.joins import MAX_BROADCAST_ROWS
from railtally.scratch import ScratchSpace

# Shards grow to keep their count within this limit plus one per source, which bounds the quota table.
MAX_SHARDS = 200_000


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a corpus mix.

    `weights` is keyed by source, with None for the null source; unlisted sources are not sampled.
    `budget` is the total token count of the mix and defaults to the corpus size. Each token is
    sampled at most `max_repeats` times, and a source's shortfall is redistributed to the others.
    """

    weights: Mapping[str | None, float]
    budget: int | None = None
    max_repeats: int = 3
    block_tokens: int = 64
    blocks_per_shard: int = 2048
    seed: int = 0


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_size`, the source's token `target`, and the sampled token count (`taken`) to every row.

    `docs` must have `doc_id`, `source`, and `size` in tokens; null or negative sizes count as 0.
    `taken` includes repeats. A source's total is within about one block of its target, or half a
    block per shard if the source is exhausted. The result depends on the seed, but not on row order
    or partitioning. Rows with duplicate or null IDs are counted separately.
    """
    hashed_docs = docs.select(
        F.struct("*").alias("row"),
        "source",
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "size").alias("draw"),
    )
    with ScratchSpace() as scratch:
        doc_sizes = scratch.table(hashed_docs.drop("row"))
        source_quotas = _compute_source_quotas(doc_sizes, config)
        shard_quotas = _compute_shard_quotas(
            _assign_shards(doc_sizes, source_quotas), config
        )

    shard_window = Window.partitionBy("source_no", "shard").orderBy(
        "draw", "row.doc_id", "size"
    )
    doc_start = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    blocks_in_shard = F.ceil(F.col("shard_size") / config.block_tokens)
    sample_start = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source_no", "shard"), blocks_in_shard)
        * config.block_tokens
    )
    sampled_tokens = F.coalesce(
        _count_tokens_before(sample_start + F.col("quota"))
        - _count_tokens_before(sample_start),
        F.lit(0),
    )
    output_row = (
        F.col("row")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
    )
    return (
        _assign_shards(hashed_docs, source_quotas)
        .withColumn("start", doc_start)
        .join(shard_quotas, ["source_no", "shard"], "left")
        .select(output_row.withField("taken", sampled_tokens).alias("row"))
        .select("row.*")
    )


def repeat_documents(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each `mix_sources` row `taken / size` times, rounded so that documents stay whole."""
    num_repeats = F.round(F.try_divide("taken", "size")).cast("int")
    return mixed_docs.select(F.inline(F.array_repeat(F.struct("*"), num_repeats)))


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its index, size, token target, block count and shard count."""
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .collect()
    )
    totals.sort(key=lambda row: (row.source is None, row.source))
    corpus_size = sum(row.size for row in totals)
    targets = allocate_capped_shares(
        corpus_size if config.budget is None else config.budget,
        [config.weights.get(row.source, 0) for row in totals],
        [config.max_repeats * row.size for row in totals],
    )
    blocks = allocate_sainte_lague(
        targets, math.ceil(sum(targets) / config.block_tokens)
    )
    # Count each row as one extra token so that large numbers of empty documents don't skew the shards.
    loads = [row.size + row.rows for row in totals]
    shard_load = max(
        config.blocks_per_shard * config.block_tokens, sum(loads) / MAX_SHARDS
    )
    return _build_lookup_table(
        doc_sizes.sparkSession,
        [
            (
                row.source,
                i,
                row.size,
                float(targets[i]),
                blocks[i],
                math.ceil(loads[i] / shard_load),
            )
            for i, row in enumerate(totals)
        ],
        "name string, source_no int, source_size long, target double, blocks long, shards long",
    )


def _assign_shards(docs: DataFrame, source_quotas: DataFrame) -> DataFrame:
    joined = docs.join(source_quotas, F.col("source").eqNullSafe(F.col("name")))
    return joined.withColumn("shard", F.pmod("draw", F.col("shards")))


def _compute_shard_quotas(sharded_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per non-empty shard with its size and its block quota, both in tokens."""
    shard_sizes = sharded_docs.groupBy("source_no", "blocks", "shard").agg(
        F.sum("size").alias("size")
    )
    sizes_by_source = defaultdict(dict)
    for source_no, blocks, shard, size in sorted(
        shard_sizes.where(F.col("size") > 0).collect()
    ):
        sizes_by_source[source_no, blocks][shard] = size
    quotas = [
        (
            source_no,
            shard,
            size,
            min(allocated_blocks * config.block_tokens, config.max_repeats * size),
        )
        for (source_no, blocks), shards in sizes_by_source.items()
        for (shard, size), allocated_blocks in zip(
            shards.items(), allocate_sainte_lague(list(shards.values()), blocks)
        )
    ]
    return _build_lookup_table(
        sharded_docs.sparkSession,
        quotas,
        "source_no int, shard long, shard_size long, quota long",
    )


def _build_lookup_table(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Build a quota lookup table, with a broadcast hint unless it exceeds `MAX_BROADCAST_ROWS`."""
    schema = StructType.fromDDL(schema_ddl)
    table = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(to_arrow_schema(schema))))
    )
    return F.broadcast(table) if len(rows) <= MAX_BROADCAST_ROWS else table


def _count_tokens_before(offset: Column) -> Column:
    """Count a document's tokens in shard positions [0, `offset`), including repeats from wraparound."""
    full_passes = F.call_function("div", offset, F.col("shard_size"))
    offset_in_doc = offset % F.col("shard_size") - F.col("start")
    return full_passes * F.col("size") + F.least(
        F.greatest(offset_in_doc, F.lit(0)), F.col("size")
    )
