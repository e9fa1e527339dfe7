"""Filters that restrict history to the retention window.

The filter runs after deduplication, because an old delivery determines whether a recent one is a
duplicate. Selecting recent RSVPs beforehand would shuffle raw deliveries by ``rsvp_id``, sending all
deliveries of one ID to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from groundswell.operators.mentions import counted_mentions
from groundswell.settings import Settings


def is_within_retention(current_bucket: int, settings: Settings) -> Column:
    """Check whether a row's ``bucket`` is within the retention window as of ``current_bucket``."""
    return col("bucket") >= current_bucket - settings.kept_hours


def get_retained_mentions(
    rsvps: DataFrame, current_bucket: int, settings: Settings
) -> DataFrame:
    """Return the counted mentions within the retention window as of ``current_bucket``."""
    return counted_mentions(rsvps).where(is_within_retention(current_bucket, settings))
