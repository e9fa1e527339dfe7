"""Compute topic co-occurrence in wide baskets without enumerating their pairs.

Topics with the same wide baskets and the same total basket count form an *equivalence class* (``kin``). They have
the same neighbors through those baskets, so a few *representatives* per class suffice. Representatives are split
into blocks, and each task multiplies the membership matrices of two blocks that share a basket. It emits only each
class's top neighbors and a count, so no task or shuffle ever holds all the pairs of a basket.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, sort_array

from groundswell.functions.clock import trunc_div
from groundswell.operators.ordering import with_row_number
from groundswell.storage.workspace import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BASKET_BATCH_SIZE = 4096
_NEIGHBORS_SCHEMA = """kin string, size bigint, reach bigint,
    others array<string>, other_sizes array<bigint>, shared array<bigint>"""


@dataclass(frozen=True)
class NeighborCriteria:
    """Criteria for selecting a topic's top ``keep`` neighbors among those sharing at least ``min_shared`` baskets.

    Neighbors are ranked by shared basket count, or by Jaccard similarity if ``by_similarity`` is set.
    Ties are broken by name in ascending order.
    """

    keep: int
    by_similarity: bool = False
    min_shared: int = 1

    def score(self, shared, size, other_size):
        """Compute a neighbor's ranking score. Accepts NumPy arrays or Spark columns."""
        return shared / (size + other_size - shared) if self.by_similarity else shared


def find_class_neighbors(
    topics: DataFrame, criteria: NeighborCriteria, block_size: int
) -> DataFrame:
    """Find the top neighbors per block for each equivalence class (``kin``) in ``topics`` (topic, size, wide, kin).

    ``reach`` counts the topics that share at least ``criteria.min_shared`` wide baskets with the class, including
    its own. ``others`` lists the top ``criteria.keep + 1``, with their ``other_sizes`` and ``shared`` basket counts.
    """
    representatives = _select_representatives(
        topics.where(F.size("wide") >= criteria.min_shared),
        criteria.keep + 1,
        block_size,
    )
    block_baskets = materialize(
        representatives.select("block", explode("wide").alias("basket")).distinct()
    )
    # Baskets that span the same blocks produce the same block pairs, so deduplicate before pairing.
    block_sets = (
        block_baskets.groupBy("basket")
        .agg(sort_array(collect_list("block")).alias("blocks"))
        .select("blocks")
    )
    left_blocks = (
        block_sets.distinct()
        .select(explode("blocks").alias("near"), "blocks")
        .repartition("near")
    )
    block_pairs = materialize(
        left_blocks.select("near", explode("blocks").alias("far")).distinct()
    )

    def group_by_block_pair(df: DataFrame, join_key: str):
        return (
            df.withColumnRenamed("block", join_key)
            .join(block_pairs, join_key)
            .groupBy("near", "far")
        )

    def compare_blocks(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _top_neighbors_in_block(queries, candidates.sort_by("topic"), criteria)

    queries = materialize(representatives.where("weight > 0"))
    return (
        group_by_block_pair(queries, "near")
        .cogroup(group_by_block_pair(representatives, "far"))
        .applyInArrow(compare_blocks, _NEIGHBORS_SCHEMA)
    )


def _select_representatives(
    topics: DataFrame, max_per_class: int, block_size: int
) -> DataFrame:
    """Select each class's first ``max_per_class`` topics by name and split them into blocks of similar membership.

    The first representative of each class has the class size as its ``weight``; the others have 0.
    """
    row_number = F.row_number().over(Window.partitionBy("kin").orderBy("topic"))
    representatives = topics.withColumn("place", row_number).where(
        col("place") <= max_per_class
    )
    with_counts = representatives.join(topics.groupBy("kin").count(), "kin")
    weighted = materialize(
        with_counts.selectExpr(
            "topic", "kin", "size", "wide", "if(place = 1, count, 0) AS weight"
        )
    )
    ordered = with_row_number(weighted, [], ["wide", "topic"], "block")
    return materialize(ordered.withColumn("block", trunc_div("block", block_size)))


def _top_neighbors_in_block(
    queries: pa.Table, candidates: pa.Table, criteria: NeighborCriteria
) -> pa.Table:
    shared_counts = _count_shared_baskets(
        queries["wide"].combine_chunks(), candidates["wide"].combine_chunks()
    )
    is_eligible = shared_counts >= criteria.min_shared
    scores = criteria.score(
        shared_counts,
        queries["size"].to_numpy()[:, None],
        candidates["size"].to_numpy(),
    )
    top_indices = np.argsort(
        np.where(is_eligible, -scores, np.inf), axis=1, kind="stable"
    )[:, : criteria.keep + 1]
    is_selected = np.take_along_axis(is_eligible, top_indices, axis=1)
    offsets = pa.array(np.append(0, is_selected.sum(axis=1).cumsum()), pa.int32())
    flat_columns = {
        "others": candidates["topic"].combine_chunks().take(top_indices[is_selected]),
        "other_sizes": candidates["size"]
        .combine_chunks()
        .take(top_indices[is_selected]),
        "shared": np.take_along_axis(shared_counts, top_indices, axis=1)[is_selected],
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    neighbor_counts = is_eligible @ candidates["weight"].to_numpy()
    neighbors = pa.table(
        {
            "kin": queries["kin"],
            "size": queries["size"],
            "reach": neighbor_counts,
            **list_columns,
        }
    )
    return neighbors.filter(is_eligible.any(axis=1))


def _count_shared_baskets(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the basket lists in ``left`` and ``right``."""
    common_baskets = np.intersect1d(left.flatten(), right.flatten())

    def build_membership_matrix(
        basket_lists: pa.ListArray, baskets: np.ndarray
    ) -> np.ndarray:
        col_indices = pc.index_in(basket_lists.flatten(), pa.array(baskets))
        matrix = np.zeros((len(basket_lists), len(baskets)), np.float32)
        matrix[
            basket_lists.value_parent_indices().filter(col_indices.is_valid()),
            col_indices.drop_null(),
        ] = 1
        return matrix

    shared_counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_baskets), _BASKET_BATCH_SIZE):
        batch = common_baskets[start : start + _BASKET_BATCH_SIZE]
        shared_counts += (
            build_membership_matrix(left, batch)
            @ build_membership_matrix(right, batch).T
        ).astype(np.int64)
    return shared_counts
