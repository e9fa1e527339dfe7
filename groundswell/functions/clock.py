"""Integer time arithmetic on epoch milliseconds, minutes, hours ("buckets") and days, all in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when

from groundswell.functions import to_column

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def trunc_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", value, lit(divisor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding down so that all periods have the same length."""
    return trunc_div(to_column(value) - pmod(value, lit(divisor)), divisor)


def epoch_minute(ms: Column | str) -> Column:
    """Convert epoch milliseconds to epoch minutes."""
    return trunc_div(ms, MINUTE_MS)


def hour_bucket(ms: Column | str) -> Column:
    """Convert epoch milliseconds to an hourly bucket."""
    return trunc_div(ms, HOUR_MS)


def end_of_bucket(bucket: Column) -> Column:
    """Return the last epoch millisecond that ``hour_bucket`` maps to ``bucket``."""
    return bucket * HOUR_MS + when(bucket < 0, 0).otherwise(HOUR_MS - 1)


def epoch_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to epoch days."""
    return trunc_div(ms, DAY_MS)


def hour_bucket_from_ms(ms: int) -> int:
    """Compute ``hour_bucket`` for a Python integer."""
    return ms // HOUR_MS if ms >= 0 else -(-ms // HOUR_MS)


def start_of_minute(ms: int) -> int:
    """Round epoch milliseconds down to the start of the minute."""
    return ms - ms % MINUTE_MS
