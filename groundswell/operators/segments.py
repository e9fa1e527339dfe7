"""Trends segmented by location, event and normalized topic name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, max_by, struct, when

from groundswell.functions.geo import (
    distance_km,
    longitude_cells_in_radius,
    latitude_cells_in_radius,
)
from groundswell.functions.text import folded, trimmed
from groundswell.operators.mentions import (
    MENTION_KEY,
    normalize_rsvps,
    explode_mentions,
)
from groundswell.operators.ranking import scores_by, top_n_rows, top_per_group
from groundswell.operators.recent import get_retained_mentions
from groundswell.operators.repeats import arrival_order, first_per_key
from groundswell.settings import Settings
from groundswell.storage.workspace import materialize


def rank_topics_by_city(
    rsvps: DataFrame, current_bucket: int, settings: Settings
) -> DataFrame:
    """Rank topics per country and city. Location names are trimmed, and nulls become ``""``."""
    location_cols = ["group_country", "group_city"]
    mentions = (
        get_retained_mentions(rsvps, current_bucket, settings)
        .fillna("", location_cols)
        .withColumns({name: trimmed(name) for name in location_cols})
    )
    scored = scores_by(mentions, [*location_cols, "topic"], current_bucket, settings)
    return top_per_group(scored, location_cols, settings.top_n).select(
        *location_cols, "rank", "topic", "trend"
    )


def rank_nearby_topics(
    rsvps: DataFrame, current_bucket: int, settings: Settings, radius_km: float = 100.0
) -> DataFrame:
    """Rank topics for each whole-degree grid point, using the groups within ``radius_km`` of it.

    Mentions are pre-aggregated by coordinates. Each location is then exploded to the few grid points
    that may lie within its radius, which avoids a join with the full grid.
    """
    lat, lon = col("group_lat"), col("group_lon")
    grid_cols = ["grid_lat", "grid_lon"]
    nearby_mentions = (
        get_retained_mentions(rsvps, current_bucket, settings)
        .where(lat.between(-90, 90) & lon.between(-180, 180))
        .groupBy(lat, lon, "topic", "bucket")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("grid_lat", explode(latitude_cells_in_radius(lat, radius_km)))
        .withColumn("grid_lon", explode(longitude_cells_in_radius(lat, lon, radius_km)))
        .where(distance_km(lat, lon, col("grid_lat"), col("grid_lon")) <= radius_km)
    )
    scored = scores_by(nearby_mentions, [*grid_cols, "topic"], current_bucket, settings)
    return top_per_group(scored, grid_cols, settings.top_n).select(
        *grid_cols, "rank", "topic", "trend"
    )


def rank_events(rsvps: DataFrame, current_bucket: int, settings: Settings) -> DataFrame:
    """Return the top events by decayed attendance, each with its latest non-null name."""
    event_rsvps = rsvps.where("event_id IS NOT NULL")
    deduplicated = first_per_key(
        normalize_rsvps(event_rsvps).where("interested"), ["rsvp_id", "event_id"]
    )
    top_events = materialize(
        top_n_rows(
            scores_by(deduplicated, ["event_id"], current_bucket, settings),
            settings.top_n,
            name="event_id",
        )
    )
    # Broadcast the ranking (at most top_n rows) to look up names for only those events.
    name_order = when(col("event_name").isNotNull(), struct(*arrival_order(rsvps)))
    return (
        event_rsvps.join(broadcast(top_events), "event_id")
        .groupBy("rank", "event_id", "attendance", "trend")
        .agg(max_by("event_name", name_order).alias("event_name"))
        .select("rank", "event_id", "event_name", "attendance", "trend")
    )


def score_normalized_topics(
    rsvps: DataFrame, current_bucket: int, settings: Settings
) -> DataFrame:
    """Score topics with case and spacing ignored, and count the ``spellings`` merged into each."""
    mentions = explode_mentions(normalize_rsvps(rsvps))
    deduplicated = first_per_key(
        mentions.withColumn("topic", folded("topic")), MENTION_KEY
    )
    distinct_topics = mentions.select("topic").distinct()
    spelling_counts = distinct_topics.groupBy(folded("topic").alias("topic")).count()
    scored = scores_by(deduplicated, ["topic"], current_bucket, settings)
    return scored.join(spelling_counts, "topic").selectExpr(
        "topic", "count AS spellings", "trend"
    )
