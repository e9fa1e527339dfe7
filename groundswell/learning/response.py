"""Predict whether an RSVP is a yes from its member, group, event and timing."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit

from groundswell.functions.clock import DAY_MS
from groundswell.functions.text import is_interested
from groundswell.learning.linear import fit_linear
from groundswell.operators.repeats import first_per_key
from groundswell.storage.workspace import materialize

_ENTITY_COLUMNS = ("group_id", "member_id", "event_id")

# Each entity's yes rate is smoothed toward the global rate with this many pseudo-observations.
_PRIOR_PSEUDOCOUNT = 10

_TIMING_FEATURES = {
    "notice": f"ln(1 + greatest((double(event_time) - arrival_ms) / {DAY_MS}, 0))",
    "time_sin": f"sin(2 * pi() * pmod(arrival_ms, {DAY_MS}) / {DAY_MS})",
    "time_cos": f"cos(2 * pi() * pmod(arrival_ms, {DAY_MS}) / {DAY_MS})",
}


def predict_interest(rsvps: DataFrame, train_cutoff_ms: int) -> DataFrame:
    """Predict the ``probability`` of a yes for each RSVP that first arrives after ``train_cutoff_ms``.

    A logistic regression is trained on the first delivery of each RSVP up to the cutoff. Group, member
    and event are target-encoded, so the model has six coefficients regardless of their cardinality.
    Unseen entities get the global yes rate.
    """
    examples = materialize(
        first_per_key(rsvps.where("rsvp_id IS NOT NULL"), ["rsvp_id"]).select(
            "rsvp_id",
            is_interested("response").cast("int").alias("label"),
            (col("arrival_ms") <= train_cutoff_ms).alias("training"),
            *_ENTITY_COLUMNS,
            *(expr(sql).alias(name) for name, sql in _TIMING_FEATURES.items()),
        )
    )
    training = examples.where("training")
    (global_rate,) = training.selectExpr("coalesce(avg(label), 0D)").first()
    probability = lit(global_rate)
    if 0 < global_rate < 1:
        for entity_col in _ENTITY_COLUMNS:
            examples = _with_target_encoding(
                examples, training, entity_col, global_rate
            )
        feature_cols = [
            *(f"{entity_col}_odds" for entity_col in _ENTITY_COLUMNS),
            *_TIMING_FEATURES,
        ]
        examples = materialize(examples)
        log_odds = fit_linear(
            LogisticRegression(regParam=1e-3, tol=1e-4),
            examples.where("training"),
            feature_cols,
        )
        probability = 1 / (1 + exp(-log_odds))
    return examples.where("NOT training").select(
        "rsvp_id", expr("label = 1 AS interested"), probability.alias("probability")
    )


def _with_target_encoding(
    examples: DataFrame, training: DataFrame, entity_col: str, global_rate: float
) -> DataFrame:
    """Add a column with the entity's smoothed log-odds of a yes minus the global log-odds.

    Training examples use leave-one-out encoding; otherwise the model would overfit to their leaked labels.
    """
    entity_counts = training.groupBy(entity_col).agg(
        F.sum("label").alias("yes"), count("*").alias("answers")
    )
    yes_sql = f"coalesce(yes - if(training, label, 0), 0) + {_PRIOR_PSEUDOCOUNT * global_rate}D"
    total_sql = f"coalesce(answers - if(training, 1, 0), 0) + {_PRIOR_PSEUDOCOUNT}"
    log_odds_sql = f"ln(({yes_sql}) / ({total_sql} - ({yes_sql}))) - ({math.log(global_rate / (1 - global_rate))}D)"
    joined = examples.join(materialize(entity_counts), entity_col, "left")
    return joined.withColumn(f"{entity_col}_odds", expr(log_odds_sql)).drop(
        "yes", "answers"
    )
