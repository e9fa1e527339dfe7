"""Expressions for aggregating and scoring a topic's hourly counts.

A *counts* value is an ``array<struct<bucket, attendance>>`` with one entry per hour, oldest first.
Floating-point sums are order-dependent and scores are truncated to integers, so the fixed order is
required for deterministic rankings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    try_add,
    try_divide,
)

from groundswell.functions import to_column

COUNTS_TYPE = "array<struct<bucket: bigint, attendance: bigint>>"

_MAX_SCORE = float(2**63 - 1)


def collect_counts(value_col: str = "attendance") -> Column:
    """Collect per-``bucket`` rows into a sorted counts array, skipping rows with a null bucket or value."""
    entry = f"if(bucket IS NULL OR {value_col} IS NULL, NULL, struct(bucket, {value_col} AS attendance))"
    return expr(f"sort_array(collect_list({entry}))")


def filter_retained_counts(counts: Column | str, min_bucket: Column | int) -> Column:
    """Keep the entries at or after ``min_bucket``, including future ones."""
    return F.filter(counts, lambda entry: entry["bucket"] >= min_bucket)


def total_attendance(counts: Column | str) -> Column:
    """Sum attendance across all buckets without decay."""
    return aggregate(to_column(counts)["attendance"], lit(0).cast("bigint"), try_add)


def decay_coefficient(
    bucket: Column | str, now: Column | int, decay: Column | float
) -> Column:
    """Return a bucket's weight: ``1 / (abs(bucket - now) + 1) ** decay``, or 1 if the denominator is 0."""
    denominator = F.pow(F.abs(to_column(bucket) - now) + 1, lit(decay))
    return coalesce(try_divide(lit(1.0), denominator), lit(1.0))


def trend(counts: Column | str, now: Column | int, decay: Column | float) -> Column:
    """Return the time-decayed sum of attendance, truncating only the final result toward zero.

    An extreme decay cannot fail the job: sums that overflow 64 bits saturate, and NaN sums score 0.
    """
    return aggregate(
        counts,
        lit(0.0),
        lambda score, entry: score
        + entry["attendance"] * decay_coefficient(entry["bucket"], now, decay),
        _clamp_to_bigint,
    )


def _clamp_to_bigint(score: Column) -> Column:
    score_or_zero = nanvl(score, lit(0.0))
    return greatest(least(score_or_zero, lit(_MAX_SCORE)), lit(-_MAX_SCORE)).cast(
        "bigint"
    )
