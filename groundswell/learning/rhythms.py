"""Cluster topics by the hour-of-day distribution of their RSVPs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from groundswell.functions.clock import DAY_MS, HOUR_MS
from groundswell.storage.workspace import materialize


def cluster_hourly_profiles(
    mentions: DataFrame,
    num_clusters: int = 6,
    min_mentions: int = 24,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the ``peak_hour`` (UTC) and ``cluster_no`` of each topic with at least ``min_mentions`` mentions.

    Runs k-means on normalized 24-hour profiles. Clusters are initialized by binning peak hours into
    equal parts of the day, which Spark's KMeans does not support. This makes the result deterministic
    and orders the clusters roughly by time of day. Iteration stops when the fraction of topics that
    would be reassigned is at most ``tolerance``.
    """
    profiles = materialize(_build_hourly_profiles(mentions, min_mentions))
    assignment = expr(f"int(peak_hour * {num_clusters} div 24)")
    _, centroids = _summarize_clusters(profiles, assignment, assignment)
    while centroids:
        next_assignment = _nearest_centroid(centroids)
        reassigned_fraction, centroids = _summarize_clusters(
            profiles, next_assignment, assignment
        )
        if reassigned_fraction <= tolerance:
            break
        assignment = next_assignment
    return profiles.select(
        "topic", "mentions", "peak_hour", assignment.alias("cluster_no")
    )


def _build_hourly_profiles(mentions: DataFrame, min_mentions: int) -> DataFrame:
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    return (
        mentions.selectExpr("topic", f"pmod(mtime, {DAY_MS}) div {HOUR_MS} AS hour")
        .groupBy("topic")
        .agg(count("*").alias("mentions"), expr(f"array({hourly_counts_sql}) AS hours"))
        .where(col("mentions") >= min_mentions)
        .selectExpr(
            "topic",
            "mentions",
            "int(array_position(hours, array_max(hours)) - 1) AS peak_hour",
            "transform(hours, n -> n / mentions) AS profile",
        )
    )


def _summarize_clusters(
    profiles: DataFrame, assignment: Column, previous: Column
) -> tuple[float, dict[int, list[float]]]:
    """Return the fraction of topics reassigned since ``previous``, and the centroid of each cluster."""
    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(24))
    rows = (
        profiles.select(
            "profile", assignment.alias("cluster"), previous.alias("previous")
        )
        .groupBy("cluster")
        .agg(
            count("*").alias("topics"),
            expr("count_if(cluster != previous) AS moved"),
            expr(f"array({centroid_sql}) AS mean"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in rows) / max(
        sum(row.topics for row in rows), 1
    )
    return reassigned_fraction, {row.cluster: row.mean for row in rows}


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    def build_distance_struct(cluster: int, centroid: list[float]) -> str:
        centroid_sql = ", ".join(f"{value!r}D" for value in centroid)
        squared_diffs = (
            f"zip_with(profile, array({centroid_sql}), (a, b) -> (a - b) * (a - b))"
        )
        return f"(aggregate({squared_diffs}, 0D, (a, b) -> a + b) AS distance, {cluster} AS cluster)"

    return expr(
        f"array_min(array({', '.join(build_distance_struct(*item) for item in centroids.items())})).cluster"
    )
