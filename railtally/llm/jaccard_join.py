"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, using the lowest id as the representative.
2. Apply a count filter to each set's prefix (its lowest hashes). This prunes documents that overlap
   too little with the rest of the corpus to reach the threshold with any single document.
3. Build posting lists for the remaining candidates. Shingles that occur in exactly the same
   documents share one weighted list, so a pair of long near-duplicates needs few lists.
4. Group candidates into *cells*. Two matching documents share one of their rarest lists and are
   compared in the cell keyed by that list's lowest document id, so a group of near-duplicates spans
   few cells. Large cells are split into blocks, and each block pair (a *tile*) is a separate task.
5. Run DivideSkip in each tile to find the documents that reach the required overlap.

Clustering does not need every matching pair. Each block is first compared only with its neighbours,
which is enough to connect a large group of near-duplicates. Only documents outside the cell's
largest cluster are then compared with all blocks, so the cost is linear rather than quadratic in
the size of such a group.

Shingles are compared by 64-bit hashes. No step drops a match that could change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from railtally.llm.divide_skip import InvertedIndex
from railtally.llm.text import map_text, hash_windows, hash_words
from railtally.operators.graphs import connected_components
from railtally.operators.joins import broadcast_if_small
from railtally.scratch import ScratchSpace, materialize

DOCUMENTS_PER_BLOCK = 256
POSTINGS_PER_BLOCK = 500_000

# Number of blocks on each side, wrapping around, that a block is compared with in the first pass.
_NEIGHBOURS = 6

# The count filter checks for one in every N of the shingles that two matching sets must share.
_WITNESS_RATE = 8


@dataclass(frozen=True)
class Similarity:
    """Shingling and threshold settings. Documents match at a Jaccard similarity of `percent`% or more.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `width` words
    is a single shingle. A text with no words has no shingles and never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the hashes of a text's distinct shingles, in ascending order."""
        word_hashes = hash_words(text.lower().split())
        if not len(word_hashes):
            return np.empty(0, np.int64)
        hashes = np.sort(
            hash_windows(word_hashes, min(self.width, len(word_hashes))).view(np.int64)
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def least_overlap(self, size: int) -> int:
        """Return a set's minimum overlap with any matching set, which is also that set's minimum size."""
        return -(-self.percent * size // 100)

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the overlap a set of `size` needs to match a set of each of `other_sizes`."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


def cluster_similar_documents(
    docs: DataFrame,
    config: Similarity = Similarity(),
    block_size: int = DOCUMENTS_PER_BLOCK,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document with its connected component in the similarity graph.

    The output has `doc_id`, `n_shingles`, `component_id` (the lowest id in the component) and
    `representative_id` (the lowest id with the same shingle set). `count_links` adds `n_links`, the
    number of matching documents, which requires comparing every block pair in a cell.

    Rows with a null id are ignored. Rows with the same id are treated as one document, using the
    text with the most shingles; `n_rows` counts them.
    """

    def build_forest(tiles: GroupedData) -> DataFrame:
        return tiles.applyInArrow(
            lambda tile: _compute_tile_components(tile, config),
            "src long, dst long, links long",
        )

    columns = ["doc_id", "n_shingles", "component_id", "representative_id", "n_rows"]
    with ScratchSpace() as scratch:
        members, records, cells = _build_index(docs, config, block_size, scratch)
        if count_links:
            edges = scratch.table(
                build_forest(
                    _group_into_tiles(_assign_blocks(records, cells), _all_blocks())
                )
            )
            members, components = _with_link_counts(
                members, edges
            ), connected_components(edges)
            columns.append("n_links")
        else:
            components = connected_components(
                build_forest(
                    _group_into_tiles(
                        _assign_blocks(records, cells), _neighbour_blocks()
                    )
                )
            )
            large_cells = cells.filter(F.col("blocks") > 2 * _NEIGHBOURS + 1)
            if not large_cells.isEmpty():
                residual_edges = build_forest(
                    _group_residual_tiles(
                        _assign_blocks(records, large_cells), components, scratch
                    )
                )
                components = connected_components(
                    residual_edges.drop("links").union(components)
                )
        return materialize(
            members.join(
                components.toDF("representative_id", "component_id"),
                "representative_id",
                "left",
            )
            .withColumn("component_id", F.coalesce("component_id", "representative_id"))
            .select(*columns)
        )


def find_similar_pairs(
    docs: DataFrame,
    config: Similarity = Similarity(),
    block_size: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return each matching pair of representatives once, as `doc_id`, a higher `other_id`, and `jaccard`.

    Use `cluster_similar_documents` to map documents to their representatives.
    """
    with ScratchSpace() as scratch:
        _, records, cells = _build_index(docs, config, block_size, scratch)
        tiles = _group_into_tiles(_assign_blocks(records, cells), _all_blocks())
        schema = "doc_id long, other_id long, jaccard double"
        return materialize(
            tiles.applyInArrow(lambda tile: _compute_tile_pairs(tile, config), schema)
        )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep one row for the lowest document id in each cluster. All rows with a null id are kept."""
    clusters = cluster_similar_documents(docs, config)
    is_canonical = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    excluded_ids = broadcast_if_small(
        clusters.filter(~is_canonical | has_duplicate_id).select("doc_id")
    )
    ids_to_deduplicate = broadcast_if_small(
        clusters.filter(is_canonical & has_duplicate_id).select("doc_id")
    )
    deduplicated = docs.join(ids_to_deduplicate, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return (
        docs.join(excluded_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .to(docs.schema)
    )


def _build_index(
    docs: DataFrame, config: Similarity, block_size: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-representative mapping, the candidates' index records, and their cells."""
    docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    with ScratchSpace() as sketch_scratch:
        sketches = sketch_scratch.table(_build_sketches(docs, config))
        members = scratch.table(_assign_representatives(sketches, sketch_scratch))
        candidates = scratch.table(_filter_candidates(sketches, members))
    with ScratchSpace() as postings_scratch:
        postings = _postings(
            postings_scratch.table(_build_shingle_sets(docs, candidates, config)),
            postings_scratch,
        )
        postings_with_sizes = postings.join(
            candidates.select("doc_id", "n_shingles", "copies"), "doc_id"
        )
        records = scratch.table(_records(postings_with_sizes, config))
    return (
        members,
        records,
        scratch.table(_compute_cell_block_counts(records, block_size)),
    )


def _build_sketches(docs: DataFrame, config: Similarity) -> DataFrame:
    """Sketch each row's shingle set: size, digest, prefix (`lowest`) and max unshared prefix hashes (`spare`).

    If two sets share T hashes, the k lowest of these are among the lowest n - T + k of either set,
    where n is that set's size.
    """

    def min_prefix_overlap(size: int) -> int:
        return -(-config.least_overlap(size) // _WITNESS_RATE)

    def build_sketch(text: bytes) -> tuple:
        shingles = config.shingles(text)
        size = len(shingles)
        min_overlap = config.least_overlap(len(shingles))
        prefix = shingles[: size - min_overlap + min_prefix_overlap(size)]
        return (
            size,
            xxhash.xxh3_128_digest(shingles),
            len(prefix) - min_prefix_overlap(min_overlap),
            prefix,
        )

    schema = "struct<n_shingles long, digest binary, spare long, lowest array<long>>"
    return docs.select(
        "doc_id", map_text(build_sketch, "text", schema).alias("set")
    ).select("doc_id", "set.*")


def _assign_representatives(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per id, with the lowest id and count of the documents that have the same shingle set."""
    documents = scratch.table(
        sketches.groupBy("doc_id")
        .agg(
            F.max(F.struct("n_shingles", "digest", "spare")).alias("set"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "set.*", "n_rows")
    )
    # Rebalance to separate the aggregation from the join, so skewed join partitions can be split
    # when a set has many duplicates.
    duplicate_sets = (
        documents.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("representative_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .hint("rebalance")
    )
    return (
        documents.join(duplicate_sets, "digest", "left")
        .withColumn("representative_id", F.coalesce("representative_id", "doc_id"))
        .fillna({"copies": 1})
    )


def _filter_candidates(sketches: DataFrame, members: DataFrame) -> DataFrame:
    """Keep representatives with at most `spare` prefix hashes that appear in no other prefix."""
    is_representative = F.col("doc_id") == F.col("representative_id")
    unshared_counts = (
        sketches.join(
            broadcast_if_small(members.filter(~is_representative).select("doc_id")),
            "doc_id",
            "left_anti",
        )
        .select("doc_id", F.explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("unshared"))
    )
    # The count for a duplicated id mixes several texts, so it cannot be used for pruning.
    is_candidate = (F.coalesce("unshared", F.lit(0)) <= F.col("spare")) | (
        F.col("n_rows") > 1
    )
    return (
        members.filter(is_representative & (F.col("n_shingles") > 0))
        .join(unshared_counts, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id", "digest", "n_shingles", "copies")
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, config: Similarity
) -> DataFrame:
    def build_shingle_set(text: bytes) -> tuple:
        shingles = config.shingles(text)
        return xxhash.xxh3_128_digest(shingles), shingles

    return (
        docs.join(broadcast_if_small(candidates.select("doc_id", "digest")), "doc_id")
        .withColumn(
            "set",
            map_text(
                build_shingle_set, "text", "struct<digest binary, shingles array<long>>"
            ),
        )
        .filter(F.col("set.digest") == F.col("digest"))
        .groupBy("doc_id")
        .agg(F.first("set.shingles").alias("shingles"))
    )


def _postings(shingle_sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build postings for lists of two or more documents. `weight` counts the shingles sharing the list."""
    occurrences = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    posting_lists = scratch.table(
        occurrences.groupBy("shingle")
        .agg(
            F.count("*").alias("length"),
            F.bit_xor(F.xxhash64("doc_id")).alias("list"),
            F.min("doc_id").alias("cell"),
        )
        .filter(F.col("length") > 1)
    )
    return (
        occurrences.join(posting_lists, "shingle")
        .groupBy("doc_id", "length", "list", "cell")
        .agg(F.count("*").alias("weight"))
    )


def _records(postings: DataFrame, config: Similarity) -> DataFrame:
    """Build one row per document with its `lists` and `weights`, rarest first, and its prefix lists' `cells`.

    A list is in the prefix if its weight plus that of all later lists is enough for a match.
    """
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("length"), F.desc("list")
    )
    suffix_weight = F.sum("weight").over(
        suffix_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_in_prefix = 100 * suffix_weight >= config.percent * F.col("n_shingles")
    return (
        postings.withColumn("cell", F.when(is_in_prefix, F.col("cell")))
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("length", "list", "weight", "cell"))
            ).alias("entries")
        )
        .select(
            "doc_id",
            "n_shingles",
            "copies",
            F.col("entries.list").alias("lists"),
            F.col("entries.weight").alias("weights"),
            F.array_compact("entries.cell").alias("cells"),
        )
        .filter(F.size("cells") > 0)
    )


def _explode_cells(records: DataFrame) -> DataFrame:
    return records.withColumn("cell", F.explode(F.array_distinct("cells")))


def _compute_cell_block_counts(records: DataFrame, block_size: int) -> DataFrame:
    """Compute the number of `blocks` needed for each `cell` with two or more documents."""
    load = F.greatest(
        F.count("*") / block_size, F.sum(F.size("lists")) / POSTINGS_PER_BLOCK
    )
    cells = (
        _explode_cells(records)
        .groupBy("cell")
        .agg(F.ceil(load).alias("blocks"), F.count("*").alias("documents"))
    )
    return cells.filter(F.col("documents") > 1).drop("documents")


def _assign_blocks(records: DataFrame, cells: DataFrame) -> DataFrame:
    return (
        _explode_cells(records)
        .join(cells, "cell")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    )


def _all_blocks() -> Column:
    return F.sequence(F.lit(0), F.col("blocks") - 1)


def _neighbour_blocks() -> Column:
    block_range = F.sequence(F.col("block") - _NEIGHBOURS, F.col("block") + _NEIGHBOURS)
    return F.array_distinct(
        F.transform(block_range, lambda block: F.pmod(block, F.col("blocks")))
    )


def _group_into_tiles(block_records: DataFrame, paired_blocks: Column) -> GroupedData:
    """Replicate each document once per block in `paired_blocks`, then group by cell and block pair."""
    return (
        block_records.withColumn("other", F.explode(paired_blocks))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .drop("blocks", "other")
        .groupBy("cell", "low_block", "high_block")
    )


def _group_residual_tiles(
    block_records: DataFrame, components: DataFrame, scratch: ScratchSpace
) -> GroupedData:
    """Move documents outside a cell's largest cluster to negative block ids and pair those with all blocks."""
    clustered = block_records.join(components.toDF("doc_id", "class"), "doc_id", "left")
    clustered = clustered.withColumn("class", F.coalesce("class", "doc_id"))
    residual_fraction = 1 - F.max("count") / F.sum("count")
    largest_clusters = scratch.table(
        clustered.groupBy("cell", "class")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by("class", "count").alias("largest"),
            residual_fraction.alias("strays_share"),
        )
        .filter(F.col("strays_share") > 0)
    )
    is_residual = F.col("class") != F.col("largest")
    n_residual_blocks = F.ceil(F.col("strays_share") * F.col("blocks"))
    block = F.when(
        is_residual, -1 - F.pmod(F.xxhash64("doc_id"), n_residual_blocks)
    ).otherwise(F.col("block"))
    paired_blocks = F.sequence(
        -n_residual_blocks, F.when(is_residual, F.col("blocks")).otherwise(0) - 1
    )
    return _group_into_tiles(
        clustered.join(largest_clusters, "cell").withColumn("block", block),
        paired_blocks,
    )


def _with_link_counts(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other documents with an identical or matching shingle set."""
    link_counts = edges.groupBy(F.col("src").alias("representative_id")).agg(
        F.sum("links").alias("links")
    )
    joined = members.join(link_counts.hint("rebalance"), "representative_id", "left")
    return joined.withColumn(
        "n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    )


def _iter_tile_links(
    tile: pa.Table, config: Similarity
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, indices of earlier matching rows, overlaps) for the rows of a tile.

    A pair is emitted only in the cell of its rarest shared list, so it appears in exactly one tile.
    """
    sizes = tile["n_shingles"].to_numpy()
    blocks = tile["block"].to_numpy()
    lists, weights, cells = (
        tile[name].to_numpy() for name in ("lists", "weights", "cells")
    )
    list_counts = [len(row_lists) for row_lists in lists]
    _, list_ids = np.unique(np.concatenate(lists), return_inverse=True)
    index = InvertedIndex(list_ids, np.repeat(np.arange(len(tile)), list_counts))
    cell = tile["cell"][0].as_py()
    is_single_block = tile["low_block"][0] == tile["high_block"][0]

    for row, row_list_ids in enumerate(np.split(list_ids, np.cumsum(list_counts)[:-1])):
        eligible = np.zeros(len(tile), bool)
        is_in_cell = cells[row] == cell
        for i in range(np.flatnonzero(is_in_cell)[-1], -1, -1):
            eligible[index[row_list_ids[i]]] = is_in_cell[i]
        eligible[row:] = False
        required_overlaps = config.required_overlap(sizes[row], sizes)
        eligible &= (required_overlaps <= np.minimum(sizes, sizes[row])) & (
            is_single_block | (blocks != blocks[row])
        )
        if eligible.any():
            yield row, *index.search(
                row_list_ids, weights[row], eligible, required_overlaps
            )


def _compute_tile_pairs(tile: pa.Table, config: Similarity) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    links = [
        np.empty((3, 0), np.int64),
        *(np.broadcast_arrays(*link) for link in _iter_tile_links(tile, config)),
    ]
    rows, matched_rows, overlaps = np.concatenate(links, axis=1)
    return pa.table(
        {
            "doc_id": np.minimum(ids[rows], ids[matched_rows]),
            "other_id": np.maximum(ids[rows], ids[matched_rows]),
            "jaccard": overlaps / (sizes[rows] + sizes[matched_rows] - overlaps),
        }
    )


def _compute_tile_components(tile: pa.Table, config: Similarity) -> pa.Table:
    """Return one row per matched document, with the lowest id in its tile-local component and its match count."""
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    component_ids = ids.copy()
    link_counts = np.zeros(len(tile), np.int64)
    for row, matched_rows, _ in _iter_tile_links(tile, config):
        link_counts[row] += copies[matched_rows].sum()
        link_counts[matched_rows] += copies[row]
        ids_to_merge = np.unique(
            np.append(component_ids[matched_rows], component_ids[row])
        )
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge[0]
    return pa.table({"src": ids, "dst": component_ids, "links": link_counts}).filter(
        link_counts > 0
    )
