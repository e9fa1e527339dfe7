"""Weighted PageRank over the topic co-occurrence graph, computed without enumerating its edges.

A topic receives from each basket the sum of all members' contributions, minus its own. Each
iteration therefore takes two aggregations over the members, regardless of basket size. Baskets
with identical topics are deduplicated and weighted by their count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from groundswell.graph.baskets import deduplicate_baskets
from groundswell.storage.workspace import IterationCheckpoint, materialize

_CHECKPOINT_INTERVAL = 4

# Up to this many memberships, an iteration's broadcasts stay under 1 MB and are faster than shuffling.
_MAX_BROADCAST_MEMBERSHIPS = 20_000


def page_rank(
    members: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 400,
) -> DataFrame:
    """Compute each linked topic's PageRank ``score``, iterating until all relative changes are within ``tolerance``.

    The graph is undirected, which permits a momentum term (Golub and Varga, 1961) that cuts the iteration
    count to less than a third. Raises ``ArithmeticError`` if the scores do not converge within ``max_steps``.
    """
    linked_members = deduplicate_baskets(members)
    topics = materialize(
        linked_members.groupBy("topic")
        .agg(expr("sum(links * copies) AS degree"), F.sum("copies").alias("baskets"))
        .withColumn("node", monotonically_increasing_id())
    )
    num_nodes = max(topics.count(), 1)
    # Give each topic a singleton "own" basket that carries its current scores through an iteration.
    memberships = materialize(
        linked_members.join(topics.hint("shuffle_hash"), "topic")
        .selectExpr(
            "node", "degree", "basket", "links", "false AS own", "copies AS factor"
        )
        .union(topics.selectExpr("node", "degree", "node", "0L", "true", "-baskets"))
    )

    checkpoint = IterationCheckpoint()
    is_small = memberships.count() <= _MAX_BROADCAST_MEMBERSHIPS
    scores = topics.select(
        "node", lit(1 / num_nodes).alias("score"), lit(1 / num_nodes).alias("previous")
    )
    for _ in range(0, max_steps, _CHECKPOINT_INTERVAL):
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = _propagate_scores(
                scores, memberships, damping, num_nodes, is_small
            )
        scores, metrics = checkpoint.advance(
            scores, expr("max(abs(1 - try_divide(previous, score))) AS moved")
        )
        if (metrics["moved"] or 0.0) <= tolerance:
            return topics.join(scores.hint("shuffle_hash"), "node").select(
                "topic", "score"
            )
    raise ArithmeticError(f"the scores did not settle within {max_steps} steps")


def _propagate_scores(
    scores: DataFrame,
    memberships: DataFrame,
    damping: float,
    num_nodes: int,
    is_small: bool,
) -> DataFrame:
    """Run one PageRank iteration, propagating scores from topics to baskets and back.

    Both aggregations group by one column beyond the next join's keys. This forces a separate shuffle for
    the join, which Spark needs in order to split a skewed key (a wide basket or very common topic) across tasks.

    Unless the graph ``is_small``, both joins are shuffle hash joins that build on the side with one row per key.
    Without the hint, Spark broadcasts multi-megabyte tables through the driver on every iteration.
    """

    def with_join_hint(df: DataFrame) -> DataFrame:
        return df if is_small else df.hint("shuffle_hash")

    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    base_update = f"{(1 - damping) / num_nodes}D + {damping}D * sum(factor * sent)"
    baskets = (
        with_join_hint(scores)
        .join(memberships, "node")
        .groupBy("basket", "own", "links")
        .agg(expr("sum(score / degree) AS sent"), expr("sum(previous) AS before"))
    )
    return (
        with_join_hint(baskets)
        .join(memberships, ["basket", "own"])
        .groupBy("node", "degree")
        .agg(
            expr(
                f"{momentum}D * ({base_update}) - {momentum - 1}D * sum(if(own, before, 0)) AS score"
            ),
            expr("sum(if(own, sent * degree, 0)) AS previous"),
        )
        .drop("degree")
    )
