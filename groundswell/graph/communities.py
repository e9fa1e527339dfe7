"""Detect connected communities of topics (themes) by greedy optimization of weighted modularity."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from groundswell.graph.baskets import WIDE_BASKET_THRESHOLD, get_linked_members
from groundswell.graph.components import connected_components, name_clusters
from groundswell.graph.kins import NeighborCriteria
from groundswell.graph.overlap import TopicOverlaps
from groundswell.storage.workspace import materialize


def detect_communities(
    members: DataFrame, tolerance: float = 0.004, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Assign each linked topic to a ``community``, named after its lexicographically smallest topic.

    Each topic is first clustered with its highest-weight neighbor. The clusters are then merged
    greedily, highest gain first, until no merge increases modularity by more than ``tolerance``.
    """
    strongest_edges = materialize(
        TopicOverlaps(members, wide).best_links(NeighborCriteria(keep=1))
    )
    clusters = connected_components(strongest_edges.select("topic"), strongest_edges)
    member_counts = (
        get_linked_members(members)
        .join(clusters, "topic")
        .groupBy("basket", "label", "links")
        .count()
    )
    label_mapping = _find_community_merges(materialize(member_counts), tolerance)
    merged = (
        clusters.replace(label_mapping, subset="label") if label_mapping else clusters
    )
    return name_clusters(merged, "community", "community_size")


def _find_community_merges(
    member_counts: DataFrame, tolerance: float
) -> dict[str, str]:
    """Return a mapping from original to merged labels, given topic counts per basket and label.

    A merge gains at most twice the smaller cluster's share of the total edge weight. Only clusters whose
    share exceeds half the tolerance therefore matter, and there are fewer than ``2 / tolerance`` of them regardless
    of graph size. Spark aggregates the weights between them, and the driver runs the merges on that small matrix.
    """
    weight = expr("sum(count * links) AS weight")
    total_weight = member_counts.agg(weight).first()["weight"]
    if not total_weight:
        return {}
    label_weights = dict(
        member_counts.groupBy("label")
        .agg(weight)
        .where(col("weight") > total_weight * tolerance / 2)
        .collect()
    )
    labels = sorted(label_weights)
    member_counts = member_counts.where(col("label").isin(labels))
    other_counts = member_counts.selectExpr(
        "basket", "label AS other", "count AS other_count"
    )
    label_pairs = (
        member_counts.join(other_counts, "basket")
        .where("label < other")
        .groupBy("label", "other")
    )

    index = {label: position for position, label in enumerate(labels)}
    weight_shares = np.array([label_weights[label] / total_weight for label in labels])
    gain = -np.outer(weight_shares, weight_shares)
    for label, other, pair_weight in label_pairs.agg(
        expr("sum(count * other_count)")
    ).collect():
        gain[index[label], index[other]] += pair_weight / total_weight
        gain[index[other], index[label]] += pair_weight / total_weight
    assignments = _merge_greedily(gain)
    return {
        label: labels[target]
        for label, target in zip(labels, assignments)
        if label != labels[target]
    }


def _merge_greedily(gain: np.ndarray) -> np.ndarray:
    """Merge the highest-gain pair until no positive gain remains, and return each row's final cluster index."""
    assignments = np.arange(len(gain))
    np.fill_diagonal(gain, -np.inf)
    while gain.size and gain.max() > 0:
        target, source = np.unravel_index(gain.argmax(), gain.shape)
        gain[target] = gain[:, target] = gain[target] + gain[source]
        gain[source] = gain[:, source] = -np.inf
        assignments[assignments == source] = target
    return assignments
