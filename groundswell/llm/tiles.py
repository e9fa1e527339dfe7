"""Exact Jaccard similarity between sets that share a key, computed as a blocked sparse matrix product.

Each set is a row of an incidence matrix, and multiplying that matrix by its transpose gives the intersection
sizes. Rows are grouped into *blocks* of bounded size, and a task multiplies a pair of blocks, called a *tile*.
A tile is computed only if its blocks share a key, using only the rows with that key. Each tile emits at most
one row per input row rather than one per pair. A cluster of thousands of near-duplicates therefore costs
a few matrix products spread across executors instead of a shuffle of millions of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from groundswell.llm.components import connected_components, min_component_labels
from groundswell.llm.ragged import RaggedArray
from groundswell.llm.salting import salted_join
from groundswell.llm.staging import store
from groundswell.operators.partitioning import repartition_by_keys
from groundswell.storage.folders import Folder

# Columns that fill less than this fraction of a tile are accumulated pairwise. The rest use dense panels.
_DENSITY_THRESHOLD = 1 / 4096
_PANEL_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and per-task block size limits.

    Attributes:
        threshold: minimum Jaccard similarity between the shingle sets of two near-duplicate texts.
        shingle_words: number of words per shingle.
        block_rows, block_entries: approximate maximum number of sets and of total elements per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_rows: int = 1024
    block_entries: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )
        if min(self.shingle_words, self.block_rows, self.block_entries) < 1:
            raise ValueError(
                "shingle_words, block_rows and block_entries must be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), which avoids rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_candidate_sets(postings: DataFrame, scratch: Folder) -> DataFrame:
    """Return the sets in ``postings`` (node, size, key) that share a key with another set.

    Each row has the shared ``keys``, the most frequent of them as ``anchor``, and its frequency as ``holders``.
    Blocks are assigned by anchor, which co-locates a cluster of near-duplicates.
    """
    key_counts = (
        postings.groupBy("key").agg(count("*").alias("holders")).where("holders > 1")
    )
    shared_postings = salted_join(
        postings, key_counts, "key", "holders", scratch=scratch
    )
    most_frequent_key = F.max(struct("holders", col("key").alias("anchor"))).alias(
        "widest"
    )
    nodes = shared_postings.groupBy("node", "size").agg(
        most_frequent_key, collect_list("key").alias("keys")
    )
    return store(
        nodes.select(
            "node", "size", "keys", "widest.*", lit(None).cast("long").alias("family")
        ),
        scratch,
    )


def plan_tiles(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Route the output of ``find_candidate_sets`` to tiles, returning rows of (node, block, other).

    Any two sets that share a key, and whose sizes allow them to reach the threshold, are compared in
    exactly one tile, unless they are already assigned to the same ``family``.
    """
    blocked_nodes = _with_block(
        nodes.withColumn("anchor", coalesce("family", "anchor")), similarity, scratch
    )
    postings = blocked_nodes.select(
        "node", "size", "family", "block", explode("keys").alias("key")
    )
    key_window = Window.partitionBy("key")
    blocks_by_key = (
        postings.groupBy("key", "family", "block")
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            count("*").alias("sets"),
        )
        .withColumns(
            {
                "blocks": count("*").over(key_window),
                "holders": F.sum("sets").over(key_window),
            }
        )
        .where("blocks > 1")
        .groupBy("key", "holders", col("family").alias("other_family"))
        .agg(collect_list(struct("block", "least", "most")).alias("reach"))
    )
    numerator, denominator = similarity.ratio

    def is_candidate_block(other: Column) -> Column:
        size = col("size")
        sizes_compatible = (other["most"] * denominator >= size * numerator) & (
            size * denominator >= other["least"] * numerator
        )
        return sizes_compatible & (other["block"] != col("block"))

    cross_block_routes = (
        salted_join(postings, blocks_by_key, "key", "holders", scratch=scratch)
        .where("coalesce(family != other_family, true)")
        .groupBy("node", "block")
        .agg(
            flatten(collect_set(F.filter("reach", is_candidate_block)["block"])).alias(
                "others"
            )
        )
        .select("node", "block", explode(array_distinct("others")).alias("other"))
    )
    return store(
        cross_block_routes.union(
            blocked_nodes.where("family IS NULL").select("node", "block", "block")
        ),
        scratch,
    )


def find_similar_components(
    nodes: DataFrame, sets: DataFrame, similarity: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Return the ``connected_components`` of the similarity graph over the output of ``find_candidate_sets``.

    ``sets`` holds the materialized set contents. Sets already known to be connected need no comparison, so
    sets with a hot key that exceeds one block are first compared only with the adjacent blocks for their keys,
    at linear cost. Members of each resulting large cluster are then compared only with sets outside it.
    """
    hot_key_nodes = nodes.where(col("holders") > similarity.block_rows)
    known_edges = []
    if not hot_key_nodes.isEmpty():
        chain_edges = multiply_tiles(
            sets, _plan_chain(hot_key_nodes, similarity, scratch), similarity
        )
        labels = connected_components(chain_edges, scratch)
        large_clusters = store(
            labels.groupBy("label").count().where(col("count") > similarity.block_rows),
            scratch,
        )
        cluster_members = labels.join(large_clusters, "label").selectExpr(
            "node", "label AS family"
        )
        nodes = store(
            nodes.drop("family").join(cluster_members, "node", "left"), scratch
        )
        known_edges = [labels]
    edges = multiply_tiles(
        sets, plan_tiles(nodes, similarity, scratch), similarity
    ).select("node", "other")
    return connected_components(reduce(DataFrame.union, known_edges, edges), scratch)


def multiply_tiles(
    sets: DataFrame, routes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the tiles in ``routes`` from ``sets`` (node, size, weight, members).

    ``members`` holds 64-bit elements packed as bytes, and may omit elements unique to that set. Returns one
    row per node and tile in which it has a match: the ``node``, the representative of its component within
    the tile as ``other``, and the total weight of its neighbours in the tile as ``links``.
    """
    tile_key = least("block", "other").alias("low"), greatest("block", "other").alias(
        "high"
    )
    tile_rows = routes.join(sets, "node").select(
        *tile_key, "block", "node", "size", "weight", "members"
    )
    sorted_rows = repartition_by_keys(tile_rows, "low", "high").sortWithinPartitions(
        "low", "high", "block", "node"
    )
    return sorted_rows.mapInArrow(
        partial(_link_tiles, ratio=similarity.ratio),
        "node long, other long, links long",
    )


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in ``left`` and ``right``."""
    elements, columns = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_postings = _transpose(left.holding(columns[: len(left.values)]), len(elements))
    right_postings = _transpose(
        right.holding(columns[len(left.values) :]), len(elements)
    )
    pair_counts = left_postings.sizes * right_postings.sizes
    n_cells = len(left) * len(right)
    product = np.zeros((len(left), len(right)), np.int64)

    if len(
        sparse_columns := np.flatnonzero(
            (pair_counts > 0) & (pair_counts < n_cells * _DENSITY_THRESHOLD)
        )
    ):
        left_rows = left_postings.take(sparse_columns)
        right_rows = right_postings.take(sparse_columns[left_rows.owners])
        cell_indices = (
            np.repeat(left_rows.values * len(right), right_rows.sizes)
            + right_rows.values
        )
        product += np.bincount(cell_indices, minlength=n_cells).reshape(product.shape)

    dense_columns = np.flatnonzero(pair_counts >= n_cells * _DENSITY_THRESHOLD)
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel = dense_columns[start : start + _PANEL_COLUMNS]
        product += (
            _build_dense_panel(left_postings.take(panel), len(left)).T
            @ _build_dense_panel(right_postings.take(panel), len(right))
        ).astype(np.int64)
    return product


def _with_block(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Assign each set a block by hashing its anchor, salted to limit block size, and materialize the result."""
    load_factor = greatest(
        count("*") / similarity.block_rows, F.sum("size") / similarity.block_entries
    )
    skewed_anchors = (
        nodes.groupBy("anchor")
        .agg(ceil(load_factor).alias("parts"), count("*").alias("sets"))
        .where("parts > 1")
    )
    joined = salted_join(nodes, skewed_anchors, "anchor", "sets", "left", scratch)
    salt = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    return store(
        joined.select(
            "node", "size", "keys", "family", xxhash64("anchor", salt).alias("block")
        ),
        scratch,
    )


def _plan_chain(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Route each set to its own block and to the previous and next block for each of its keys."""
    postings = _with_block(nodes, similarity, scratch).select(
        "node", "block", explode("keys").alias("key")
    )
    key_window = Window.partitionBy("key").orderBy("block")
    adjacent_blocks = array_compact(
        array(lag("block").over(key_window), "block", lead("block").over(key_window))
    )
    block_adjacency = store(
        postings.select("key", "block")
        .distinct()
        .withColumn("others", adjacent_blocks),
        scratch,
    )
    routes = postings.join(block_adjacency, ["key", "block"]).select(
        "node", "block", explode("others").alias("other")
    )
    return store(routes.distinct(), scratch)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], ratio: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    tile_results = (
        _link_tile(list(tile), ratio) for _, tile in groupby(rows, itemgetter(0, 1))
    )
    for chunk in batched(chain.from_iterable(tile_results), 10_000):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)],
            ["node", "other", "links"],
        )


def _link_tile(rows: list[tuple], ratio: tuple[int, int]) -> list[list[int]]:
    """Link similar sets within one tile. Rows from the lower block must come first."""
    low_blocks, high_blocks, blocks, nodes, sizes, weights, members = zip(*rows)
    nodes, sizes, weights = np.array([nodes, sizes, weights], np.int64)
    sets = RaggedArray.of_sizes(
        np.frombuffer(b"".join(members), np.uint64),
        np.array([len(row) // 8 for row in members]),
    )
    left = np.arange(blocks.count(low_blocks[0]))
    right = left if low_blocks[0] == high_blocks[0] else np.arange(len(left), len(rows))
    if len(rows) < 2 or not len(left) or not len(right):
        return []

    # Jaccard test, rearranged to avoid division: overlap / (a + b - overlap) >= numerator / denominator.
    numerator, denominator = ratio
    is_similar = intersection_sizes(sets.take(left), sets.take(right)) * (
        numerator + denominator
    ) >= numerator * (sizes[left, None] + sizes[right])
    src, dst = np.nonzero(is_similar & (left[:, None] < right))
    src, dst = left[src], right[dst]
    neighbour_weights = np.zeros(len(rows), np.int64)
    np.add.at(neighbour_weights, src, weights[dst])
    np.add.at(neighbour_weights, dst, weights[src])
    representatives = nodes[min_component_labels(len(rows), src, dst)]
    return np.stack([nodes, representatives, neighbour_weights], axis=1)[
        neighbour_weights > 0
    ].tolist()


def _transpose(rows: RaggedArray, columns: int) -> RaggedArray:
    """Return, for each column, the indices of the rows that contain it."""
    return RaggedArray.of_sizes(
        rows.owners[np.argsort(rows.values)],
        np.bincount(rows.values, minlength=columns),
    )


def _build_dense_panel(columns: RaggedArray, rows: int) -> np.ndarray:
    panel = np.zeros((len(columns), rows), np.float32)
    panel[columns.owners, columns.values] = 1
    return panel
