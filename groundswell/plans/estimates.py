"""Jobs that compute approximate aggregates with sketches."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.operators import sketches
from groundswell.sinks.tables import replace_table
from groundswell.sources.tables import RSVPS
from groundswell.storage.workspace import resolve_output_folder, create_workspace
from groundswell.streaming.job import AVAILABLE_NOW
from groundswell.streaming.tallies import HeavyHittersJob


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct members with a positive RSVP per topic."""
    return sketches.estimate_topic_reach(RSVPS.read(spark, data_dir))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per topic and hour, then estimate distinct members over a rolling 24-hour window."""
    sketch_df = sketches.build_hourly_member_sketches(RSVPS.read(spark, data_dir))
    return sketches.estimate_rolling_reach(
        replace_table(
            sketch_df, resolve_output_folder(spark, output, "member-sketches")
        )
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of RSVP arrival delay, for tuning retention and lateness thresholds."""
    return sketches.estimate_lateness_quantiles(RSVPS.read(spark, data_dir))


def approx_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most mentioned topics (heavy hitters) in a stream using fixed-size state."""
    job = HeavyHittersJob(create_workspace(spark, "heavy-topics"))
    job.start(RSVPS.stream(spark, data_dir), AVAILABLE_NOW).awaitTermination()
    return job.read()
