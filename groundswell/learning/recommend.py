"""Recommend topics to members based on their peers' yes RSVPs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, max_by

from groundswell.functions.text import is_interested, trimmed
from groundswell.operators.ordering import with_row_number
from groundswell.operators.partitioning import repartition_by_keys
from groundswell.operators.ranking import top_per_group
from groundswell.storage.workspace import materialize

# A cohort (``circle``) has its own topic ranking. It is either the peers of one home group or all members.
_COHORT_KEYS = ["of_peers", "circle"]
_PEER_COHORT_EXPRS = ["true AS of_peers", "home AS circle"]
_GLOBAL_COHORT_EXPRS = ["false AS of_peers", "0L AS circle"]


def recommend(rsvps: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend ``top_n`` new topics, ranked best first, to each member with a yes RSVP for any topic.

    Peers are members with the same home group, the group they RSVP to most often. Topics are ranked
    by popularity among peers, and any remaining slots are filled by global popularity.
    """
    profiles = materialize(_build_member_profiles(rsvps.where("member_id IS NOT NULL")))
    cohort_topics = (
        profiles.selectExpr("topic", *_PEER_COHORT_EXPRS)
        .dropna()
        .union(profiles.selectExpr("topic", *_GLOBAL_COHORT_EXPRS))
    )
    popularity = materialize(
        cohort_topics.groupBy(*_COHORT_KEYS, "topic").agg(count("*").alias("members"))
    )
    candidates = (
        _get_candidate_ranks(profiles, popularity, top_n)
        .join(
            with_row_number(
                popularity, _COHORT_KEYS, [desc("members"), "topic"], "place"
            ),
            [*_COHORT_KEYS, "place"],
        )
        .join(profiles, ["member_id", "topic"], "anti")
        .groupBy("member_id", "topic")
        .agg(
            F.max("of_peers").alias("of_peers"),
            max_by("place", "of_peers").alias("place"),
        )
    )
    recommendations = top_per_group(
        candidates, ["member_id"], top_n, score="of_peers", name="place"
    )
    return recommendations.select("member_id", "rank", "topic")


def _build_member_profiles(rsvps: DataFrame) -> DataFrame:
    """Return the distinct topics of each member's yes RSVPs, with the member's ``home`` group, if any."""
    topics = rsvps.where(is_interested("response")).selectExpr(
        "member_id", "explode(group_topics.topic_name) AS topic"
    )
    home_groups = (
        rsvps.where("group_id IS NOT NULL")
        .groupBy("member_id", "group_id")
        .count()
        .groupBy("member_id")
        .agg(expr("max_by(group_id, struct(count, group_id)) AS home"))
    )
    return (
        topics.dropna()
        .withColumn("topic", trimmed("topic"))
        .distinct()
        .join(materialize(home_groups), "member_id", "left")
    )


def _get_candidate_ranks(
    profiles: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return the positions in the cohort rankings that are guaranteed to cover each member's recommendations.

    Only a member's existing topics are excluded, so their topic count plus ``top_n`` positions is enough.
    The result is exact, and the cost scales with the profile rows rather than with members times topics.
    """
    topic_counts = (
        popularity.where("of_peers")
        .groupBy(col("circle").alias("home"))
        .agg(count("*").alias("offered"))
    )
    members = profiles.groupBy("member_id", "home").agg(
        (count("*") + top_n).alias("depth")
    )
    members = repartition_by_keys(
        members.join(materialize(topic_counts), "home", "left"), "member_id"
    )
    peer_depths = members.dropna().selectExpr(
        "member_id", *_PEER_COHORT_EXPRS, "least(depth, offered) AS depth"
    )
    global_depths = members.where("coalesce(offered, 0) < depth").selectExpr(
        "member_id", *_GLOBAL_COHORT_EXPRS, "depth"
    )
    return peer_depths.union(global_depths).withColumn(
        "place", expr("explode(sequence(1L, depth))")
    )
