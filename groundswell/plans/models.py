"""Jobs that train models on the stored feed and apply them to held-out data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundswell.functions.clock import DAY_MS
from groundswell.learning.decay import backtest_decays
from groundswell.learning.forecast import forecast_attendance
from groundswell.learning.recommend import recommend
from groundswell.learning.response import predict_interest
from groundswell.learning.rhythms import cluster_hourly_profiles
from groundswell.learning.tagging import suggest_topics
from groundswell.operators.attendance import hourly_attendance
from groundswell.operators.mentions import counted_mentions
from groundswell.operators.span import get_arrival_range
from groundswell.settings import TOP_20_SETTINGS
from groundswell.sources.tables import RSVPS
from groundswell.storage.workspace import releasing


@releasing
def fit_decay_factor(
    spark: SparkSession,
    data_dir: str,
    decays_in_tenths: Sequence[int] = (0, 5, 10, 20, 30),
) -> DataFrame:
    """Backtest decay factors to find the one whose top 20 topics capture the most attendance in the next hour."""
    rsvps = RSVPS.read(spark, data_dir)
    hourly = hourly_attendance(counted_mentions(rsvps))
    return backtest_decays(
        hourly, get_arrival_range(rsvps), decays_in_tenths, TOP_20_SETTINGS
    )


@releasing
def forecast_topic_attendance(
    spark: SparkSession, data_dir: str, hours: int = 12
) -> DataFrame:
    """Forecast each topic's attendance one hour ahead for the feed's last ``hours`` complete hours."""
    rsvps = RSVPS.read(spark, data_dir)
    last_bucket = get_arrival_range(rsvps).last_bucket
    return forecast_attendance(
        hourly_attendance(counted_mentions(rsvps)), last_bucket - hours, last_bucket - 1
    )


@releasing
def predict_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a positive response for each RSVP in the last day, training on earlier days."""
    rsvps = RSVPS.read(spark, data_dir)
    return predict_interest(rsvps, get_arrival_range(rsvps).last_ms - DAY_MS)


@releasing
def recommend_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new topics per member, holding out the last day for evaluation."""
    rsvps = RSVPS.read(spark, data_dir)
    return recommend(
        rsvps.where(col("arrival_ms") <= get_arrival_range(rsvps).last_ms - DAY_MS)
    )


@releasing
def cluster_topic_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster topics by hour-of-day profile, to distinguish daily seasonality from real trends."""
    return cluster_hourly_profiles(counted_mentions(RSVPS.read(spark, data_dir)))


@releasing
def tag_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a topic from each event name, so that groups without topics can be attributed to one."""
    return suggest_topics(RSVPS.read(spark, data_dir))
