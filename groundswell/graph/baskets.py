"""Build and preprocess baskets of co-occurring topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, expr, lit, xxhash64

from groundswell.functions.text import trimmed
from groundswell.operators.mentions import normalize_rsvps, explode_mentions
from groundswell.operators.ordering import with_row_number
from groundswell.operators.partitioning import with_group_aggregates
from groundswell.storage.workspace import materialize

WIDE_BASKET_THRESHOLD = 128
"""A basket with more topics than this is *wide*: too large to enumerate its topic pairs."""


def build_group_baskets(rsvps: DataFrame) -> DataFrame:
    """Return each group's distinct topics across all deliveries, regardless of the RSVP response."""
    members = rsvps.selectExpr(
        "group_id AS basket", "explode(group_topics.topic_name) AS topic"
    ).dropna()
    return materialize(members.withColumn("topic", trimmed("topic")).distinct())


def build_rsvp_baskets(rsvps: DataFrame) -> DataFrame:
    """Return the distinct topics mentioned by each RSVP across all deliveries."""
    return materialize(
        explode_mentions(normalize_rsvps(rsvps))
        .selectExpr("rsvp_id AS basket", "topic")
        .distinct()
    )


def get_linked_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-topic baskets, with the number of other topics in the basket as ``links``."""
    return with_group_aggregates(
        members, "basket", expr("count(*) - 1 AS links")
    ).where("links > 0")


def deduplicate_baskets(members: DataFrame) -> DataFrame:
    """Like ``get_linked_members``, but keep one basket per distinct topic set, with the basket count as ``copies``.

    Baskets are compared by a 128-bit XOR of their topic hashes, which avoids collecting a basket into an array.
    """
    digest = (
        bit_xor(xxhash64(lit(half), "topic")).alias(half) for half in ("low", "high")
    )
    baskets = (
        members.groupBy("basket")
        .agg(expr("count(*) - 1 AS links"), *digest)
        .where("links > 0")
    )
    deduped = baskets.groupBy("links", "low", "high").agg(
        F.min("basket").alias("basket"), count("*").alias("copies")
    )
    return members.join(materialize(deduped.drop("low", "high")), "basket")


def split_wide_baskets(
    members: DataFrame, threshold: int, limit: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split off the baskets with more than ``threshold`` topics, or only the ``limit`` widest of them.

    Returns the members of the remaining baskets, and one row per topic with its total basket count
    (``size``) and the ids of its baskets that were split off (``wide``). The split is lossless.
    """
    wide_baskets = materialize(
        members.groupBy("basket")
        .agg(count("*").alias("width"))
        .where(col("width") > threshold)
    )
    if limit is not None and wide_baskets.count() > limit:
        ranked = with_row_number(wide_baskets, [], [desc("width"), "basket"], "place")
        wide_baskets = materialize(ranked.where(col("place") <= limit).drop("place"))
    topics = (
        members.join(wide_baskets, "basket", "left")
        .groupBy("topic")
        .agg(
            count("*").alias("size"),
            expr("sort_array(collect_list(nvl2(width, basket, NULL))) AS wide"),
        )
    )
    # Materialize so that a downstream groupBy on basket cannot prevent Spark from splitting skewed keys in this join.
    return (
        members
        if wide_baskets.isEmpty()
        else materialize(members.join(wide_baskets, "basket", "anti"))
    ), topics
