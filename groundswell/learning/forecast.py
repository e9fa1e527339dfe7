"""Forecast a topic's hourly attendance from the preceding 24 hours."""

import math

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, expr, greatest, least, lit, log1p

from groundswell.learning.linear import fit_linear
from groundswell.operators.attendance import explode_trailing_hours
from groundswell.storage.workspace import materialize

# Each feature sums a term over a topic's past hours. ``level`` is ln(1 + attendance).
_HISTORY_FEATURES = {
    "last_hour": "if(age = 0, level, 0)",
    "day_ago": "if(age = 23, level, 0)",
    "recent_level": "level / (2 + age)",
    "daily_level": "level / 24",
    "active_share": "1 / 24",
}

# Model daily seasonality as an interaction between a topic's mean level and the time of day.
_TIME_OF_DAY_FEATURES = {
    f"level_{func}": f"daily_level * {func}(2 * pi() * pmod(now, 24) / 24)"
    for func in ("sin", "cos")
}

_MAX_LOG_ATTENDANCE = math.log(2**63)


def forecast_attendance(
    hourly: DataFrame, first_bucket: int, last_bucket: int
) -> DataFrame:
    """Return ``actual`` and ``predicted`` attendance of recently active topics for each hour in the range.

    A single linear model of ``ln(1 + attendance)`` is pooled across topics, so sparse topics benefit
    from the others' data. It is trained in one pass on the hours before ``first_bucket``; if there are
    none, the forecast falls back to the topic's mean level. Negative totals are treated as 0.
    """
    positive = materialize(
        hourly.where("attendance > 0").withColumn("level", log1p("attendance"))
    )
    log_prediction = col("daily_level")
    if not positive.where(col("bucket") < first_bucket - 1).isEmpty():
        regression = GeneralizedLinearRegression(regParam=1e-4)
        log_prediction = fit_linear(
            regression,
            _build_examples(positive, None, first_bucket - 2),
            [*_HISTORY_FEATURES, *_TIME_OF_DAY_FEATURES],
        )
    predicted = expm1(
        least(greatest(log_prediction, lit(0.0)), lit(_MAX_LOG_ATTENDANCE))
    )
    return _build_examples(positive, first_bucket - 1, last_bucket - 1).select(
        "topic", expr("now + 1 AS bucket"), "actual", predicted.alias("predicted")
    )


def _build_examples(
    hourly: DataFrame, first_bucket: int | None, last_bucket: int
) -> DataFrame:
    """Build the features and next-hour label for each recently active topic at each hour ``now``."""
    return (
        explode_trailing_hours(hourly, 23, first_bucket, last_bucket)
        .groupBy("topic", "now")
        .agg(
            expr("sum(if(age < 0, attendance, 0)) AS actual"),
            *(
                expr(f"sum(if(age < 0, 0, {term})) AS {name}")
                for name, term in _HISTORY_FEATURES.items()
            ),
        )
        .where("active_share > 0")
        .selectExpr(
            "*",
            "log1p(actual) AS label",
            *(f"{sql} AS {name}" for name, sql in _TIME_OF_DAY_FEATURES.items()),
        )
    )
