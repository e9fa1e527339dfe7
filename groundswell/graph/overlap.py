"""Exact topic co-occurrence counts that scale to very large baskets.

A typical basket holds a few topics, and identical baskets are aggregated before their pairs are
generated. But one basket can hold nearly every topic: all RSVPs without an id share one, for example.
Wide baskets are therefore handled separately. Each topic stores the wide baskets it belongs to, and
``kins`` computes their contribution from those memberships.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    inline,
    size,
    sort_array,
)

from groundswell.graph.baskets import WIDE_BASKET_THRESHOLD, split_wide_baskets
from groundswell.graph.kins import NeighborCriteria, find_class_neighbors
from groundswell.operators.partitioning import repartition_by_keys
from groundswell.operators.ranking import top_per_group
from groundswell.storage.workspace import materialize


class TopicOverlaps:
    """The topic co-occurrence graph built from basket memberships.

    A basket is wide if it has more than ``wide`` topics. Topics in wide baskets are compared in blocks,
    ``block_size`` by ``block_size`` per task.
    """

    def __init__(
        self,
        members: DataFrame,
        wide: int = WIDE_BASKET_THRESHOLD,
        block_size: int = 1024,
    ):
        self._narrow, topics = split_wide_baskets(members, wide)
        class_key = expr(
            "if(size(wide) > 0, sha2(to_json(struct(size, wide)), 256), NULL)"
        )
        self._topics = materialize(topics.withColumn("kin", class_key))
        self._any_wide = not self._topics.where("kin IS NOT NULL").isEmpty()
        self._block_size = block_size

    def best_links(self, criteria: NeighborCriteria) -> DataFrame:
        """Return each topic's top neighbors: ``rank``, name (``other``), ``shared`` basket count and ``score``."""
        ranked = _top_neighbors(
            self.best_link_candidates(criteria), "topic", criteria.keep, criteria
        )
        return ranked.select("topic", "rank", "other", "shared", "score")

    def best_link_candidates(self, criteria: NeighborCriteria) -> DataFrame:
        """Return candidate edges that are guaranteed to include each topic's top neighbors.

        Columns are ``topic``, ``other``, their basket counts (``size``, ``other_size``) and the ``shared``
        count. Candidates are the edges from narrow baskets, plus the top few ranked on wide baskets alone.
        """
        columns = ["topic", "other", "size", "other_size"]
        narrow_edges = (
            self._narrow_links()
            .where(col("shared") >= criteria.min_shared)
            .select(*columns, "shared")
        )
        if not self._any_wide:
            return narrow_edges
        exploded = inline(arrays_zip("others", "other_sizes", "shared")).alias(
            "other", "other_size", "shared"
        )
        candidates = find_class_neighbors(
            self._topics, criteria, self._block_size
        ).select("kin", "size", exploded)
        class_neighbors = materialize(
            _top_neighbors(candidates, "kin", criteria.keep + 1, criteria).drop("size")
        )
        wide_edges = (
            self._topics.join(class_neighbors, "kin")
            .where("topic != other")
            .select(*columns, "shared")
        )
        # When an edge appears in both inputs, the narrow one has the full count.
        return (
            narrow_edges.union(wide_edges)
            .groupBy(*columns)
            .agg(F.max("shared").alias("shared"))
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the degree (``neighbours``) of each topic that has at least one neighbor."""
        counts = (
            self._narrow_links()
            .where("shared_wide = 0")
            .selectExpr("topic", "1L AS neighbours")
        )
        if self._any_wide:
            class_neighbors = find_class_neighbors(
                self._topics, NeighborCriteria(keep=0), self._block_size
            )
            class_totals = materialize(
                class_neighbors.groupBy("kin").agg(F.sum("reach").alias("reach"))
            )
            counts = counts.union(
                self._topics.join(class_totals, "kin").selectExpr("topic", "reach - 1")
            )
        return counts.groupBy("topic").agg(F.sum("neighbours").alias("neighbours"))

    def _narrow_links(self) -> DataFrame:
        """Return both directions of each edge from a narrow basket, with its total co-occurrence count."""
        baskets = self._narrow.groupBy("basket").agg(
            sort_array(collect_list("topic")).alias("topics")
        )
        edges = (
            repartition_by_keys(baskets.groupBy("topics").count(), "topics")
            .withColumn("topic", explode("topics"))
            .select("topic", explode("topics").alias("other"), "count")
            .where("topic != other")
            .groupBy("topic", "other")
            .agg(F.sum("count").alias("shared_narrow"))
        )
        return (
            edges.join(self._topics, "topic")
            .join(
                self._topics.selectExpr(
                    "topic AS other", "size AS other_size", "wide AS other_wide"
                ),
                "other",
            )
            .withColumn("shared_wide", size(array_intersect("wide", "other_wide")))
            .withColumn("shared", expr("shared_narrow + shared_wide"))
        )


def find_similar_topics(
    overlaps: TopicOverlaps, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each topic's ``top_n`` nearest neighbors by Jaccard ``similarity`` of their baskets."""
    neighbors = overlaps.best_links(
        NeighborCriteria(top_n, by_similarity=True, min_shared=min_shared)
    )
    return neighbors.withColumnsRenamed({"other": "related", "score": "similarity"})


def _top_neighbors(
    edges: DataFrame, key: str, top_n: int, criteria: NeighborCriteria
) -> DataFrame:
    scored = edges.withColumn(
        "score", criteria.score(col("shared"), col("size"), col("other_size"))
    )
    return top_per_group(scored, [key], top_n, score="score", name="other")
