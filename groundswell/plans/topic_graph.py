"""Topic graph jobs: similarity, alias clustering, centrality, community detection and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.graph.baskets import build_group_baskets, build_rsvp_baskets
from groundswell.graph.centrality import page_rank
from groundswell.graph.communities import detect_communities
from groundswell.graph.components import cluster_topic_aliases
from groundswell.graph.itemsets import find_frequent_itemsets
from groundswell.graph.overlap import TopicOverlaps, find_similar_topics
from groundswell.sources.tables import RSVPS
from groundswell.storage.workspace import releasing


@releasing
def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's five nearest neighbours by the Jaccard similarity of their RSVP sets."""
    return find_similar_topics(
        TopicOverlaps(build_rsvp_baskets(RSVPS.read(spark, data_dir)))
    )


@releasing
def topic_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names that refer to the same topic across translations and renames."""
    return cluster_topic_aliases(RSVPS.read(spark, data_dir))


@releasing
def topic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's neighbour count and PageRank from topic co-occurrence within groups."""
    baskets = build_group_baskets(RSVPS.read(spark, data_dir))
    return TopicOverlaps(baskets).neighbour_counts().join(page_rank(baskets), "topic")


@releasing
def topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of topics that co-occur within groups."""
    return detect_communities(build_group_baskets(RSVPS.read(spark, data_dir)))


@releasing
def frequent_topic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four topics that co-occur in many groups and therefore trend together."""
    itemsets = find_frequent_itemsets(build_group_baskets(RSVPS.read(spark, data_dir)))
    return itemsets.selectExpr(
        "topics", "size(topics) AS set_size", "baskets AS group_count"
    )
