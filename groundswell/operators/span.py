"""The time range of a table, used in place of wall-clock time when processing stored data."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from groundswell.functions.clock import hour_bucket_from_ms


class TimeRange(NamedTuple):
    """The earliest and latest timestamps (both 0 if there are none) and the row count."""

    first_ms: int
    last_ms: int
    rows: int

    @property
    def first_bucket(self) -> int:
        """The hour bucket of the earliest timestamp."""
        return hour_bucket_from_ms(self.first_ms)

    @property
    def last_bucket(self) -> int:
        """The hour bucket of the latest timestamp."""
        return hour_bucket_from_ms(self.last_ms)


def get_arrival_range(df: DataFrame, time_col: str = "arrival_ms") -> TimeRange:
    """Return the range of a timestamp column. This triggers a job that reads only that column."""
    return TimeRange(
        *df.selectExpr(
            f"coalesce(min({time_col}), 0)", f"coalesce(max({time_col}), 0)", "count(*)"
        ).first()
    )
