"""Batch rankings over stored data, computed as of the latest arrival time."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.operators import segments
from groundswell.operators.log_ranking import rank_log, rank_requests, parse_requests
from groundswell.operators.mentions import counted_mentions
from groundswell.operators.ranking import explain_ranking, top_n_rows
from groundswell.operators.recent import get_retained_mentions
from groundswell.operators.span import get_arrival_range
from groundswell.operators.spells import build_state_as_of
from groundswell.settings import (
    PRODUCTION_CHANNELS,
    TOP_20_SETTINGS,
    Counting,
    Settings,
)
from groundswell.sources.tables import BROKER_LOG, JOB_ARGUMENTS, RSVPS
from groundswell.storage.workspace import releasing

log = logging.getLogger(__name__)


def trending_topics(
    spark: SparkSession,
    data_dir: str,
    channels: str = PRODUCTION_CHANNELS,
    top_n: int = 20,
    last_days: int = 1,
    decay: float = 1.0,
    as_of: int | None = None,
) -> DataFrame:
    """Rank topics in the stored broker log by time-decayed attendance.

    Mentions are deduplicated by RSVP and topic, no matter how late a duplicate arrives. ``as_of``
    defaults to the latest arrival time in the selected channels. Raises ``ValueError`` if ``top_n``
    or ``last_days`` is negative, or if ``decay`` is not finite.
    """
    return rank_log(
        BROKER_LOG.read(spark, data_dir),
        channels,
        Settings(top_n, last_days, decay),
        as_of,
    )


def trending_first_topics(
    spark: SparkSession, data_dir: str, settings: Settings = TOP_20_SETTINGS
) -> DataFrame:
    """Rank broker log topics using only each RSVP's first topic, so long topic lists have no advantage."""
    return rank_log(
        BROKER_LOG.read(spark, data_dir),
        PRODUCTION_CHANNELS,
        settings,
        counting=Counting.FIRST_TOPIC,
    )


def trending_windowed(
    spark: SparkSession, data_dir: str, settings: Settings = TOP_20_SETTINGS
) -> DataFrame:
    """Rank broker log topics with sliding-window counts, to validate the windowed stream without a replay."""
    return rank_log(
        BROKER_LOG.read(spark, data_dir),
        PRODUCTION_CHANNELS,
        settings,
        counting=Counting.WINDOWED,
    )


@releasing
def rankings_by_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ranking for each stored request and log any rejected requests."""
    requests = parse_requests(JOB_ARGUMENTS.read(spark, data_dir))
    for request in requests.where("rejection IS NOT NULL").toLocalIterator():
        log.warning("request %s is rejected: %s", request.request_id, request.rejection)
    return rank_requests(BROKER_LOG.read(spark, data_dir), requests)


def popular_topics(
    spark: SparkSession, data_dir: str, settings: Settings = TOP_20_SETTINGS
) -> DataFrame:
    """Rank topics by total attendance in the retention window (one day by default), without decay or idle timeout."""
    rsvps = RSVPS.read(spark, data_dir)
    retained = get_retained_mentions(
        rsvps, get_arrival_range(rsvps).last_bucket, settings
    )
    return top_n_rows(
        retained.groupBy("topic").agg(F.sum("weight").alias("attendance")),
        settings.top_n,
        "attendance",
    )


def trend_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = TOP_20_SETTINGS
) -> DataFrame:
    """Break down each ranked topic's trend score by hourly bucket."""
    rsvps = RSVPS.read(spark, data_dir)
    as_of = get_arrival_range(rsvps).last_ms
    return explain_ranking(
        build_state_as_of(counted_mentions(rsvps), as_of, settings), as_of, settings
    )


@releasing
def trending_by_city(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Rank topics within each city."""
    rsvps = RSVPS.read(spark, data_dir)
    return segments.rank_topics_by_city(
        rsvps, get_arrival_range(rsvps).last_bucket, settings
    )


@releasing
def trending_nearby(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Rank topics within 100 km of each point on a one-degree grid, for display on a map."""
    rsvps = RSVPS.read(spark, data_dir)
    return segments.rank_nearby_topics(
        rsvps, get_arrival_range(rsvps).last_bucket, settings
    )


@releasing
def trending_events(
    spark: SparkSession, data_dir: str, settings: Settings = TOP_20_SETTINGS
) -> DataFrame:
    """Rank events, grouping by event ID because titles are not unique and can change."""
    rsvps = RSVPS.read(spark, data_dir)
    return segments.rank_events(rsvps, get_arrival_range(rsvps).last_bucket, settings)


def trending_folded_names(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Score all topics by normalized name, merging variants that differ only in case or whitespace."""
    rsvps = RSVPS.read(spark, data_dir)
    return segments.score_normalized_topics(
        rsvps, get_arrival_range(rsvps).last_bucket, settings
    )
