"""Connected components and topic alias clustering."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline

from groundswell.functions.text import trimmed
from groundswell.operators.partitioning import with_group_aggregates
from groundswell.storage.workspace import IterationCheckpoint, materialize


def connected_components(topics: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``label`` column to ``topics`` identifying each topic's connected component in ``edges`` (topic, other).

    Each iteration assigns random priorities and contracts every node into the minimum-priority node within two
    hops. This shrinks any graph by a constant fraction, so even a long chain takes a logarithmic
    number of iterations (Bögeholz et al., "In-database connected component analysis").
    """
    checkpoint, mappings = IterationCheckpoint(), []
    for seed in count():
        ordered = edges.selectExpr(
            "least(topic, other) AS topic", "greatest(topic, other) AS other"
        )
        edges, metrics = checkpoint.advance(
            ordered.where("topic != other").distinct(), F.count("*").alias("edges")
        )
        if not metrics["edges"]:
            break
        mappings.append(materialize(_find_representatives(edges, seed)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "topic", mappings[-1]), "other", mappings[-1]
        )

    labeled = topics.withColumn("label", col("topic"))
    if mappings:
        # Compose the mappings in reverse order, since the later ones are smaller.
        resolved = reduce(
            lambda acc, mapping: _relabel_nodes(mapping, "leader", acc),
            reversed(mappings),
        )
        labeled = _relabel_nodes(labeled, "label", resolved)
    return materialize(labeled)


def name_clusters(labeled: DataFrame, name_col: str, size_col: str) -> DataFrame:
    """Replace each ``label`` with the cluster's name (its lexicographically smallest topic) and size."""
    named = with_group_aggregates(
        labeled, "label", F.min("topic").alias(name_col), F.count("*").alias(size_col)
    )
    return named.select("topic", name_col, size_col)


def cluster_topic_aliases(rsvps: DataFrame) -> DataFrame:
    """Cluster the topic names that share a URL key, directly or transitively."""
    entries = rsvps.select(inline("group_topics")).select(
        trimmed("topic_name").alias("topic"), trimmed("urlkey").alias("urlkey")
    )
    entries = materialize(entries.where("topic != ''").distinct())
    # Link each name to the smallest name with the same URL key, which connects them without generating all pairs.
    edges = with_group_aggregates(
        entries.where("urlkey != ''"), "urlkey", F.min("topic").alias("other")
    )
    return name_clusters(
        connected_components(entries.select("topic").distinct(), edges),
        "canonical",
        "cluster_size",
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the minimum-priority node within two hops."""

    def priority_sql(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS draw, {node_col} AS node)"

    directed_edges = edges.selectExpr(
        "inline(array((topic AS node, other AS near), (other AS node, topic AS near)))"
    )
    min_priority = expr(
        f"min(least({priority_sql('node')}, {priority_sql('near')})) AS best"
    )
    return (
        with_group_aggregates(directed_edges, "near", min_priority)
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its ``leader``, leaving unmapped nodes unchanged."""
    lookup = mapping.selectExpr(f"node AS {node_col}", "leader AS _leader")
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, coalesce("_leader", node_col))
        .drop("_leader")
    )
