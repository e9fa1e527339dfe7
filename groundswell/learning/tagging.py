"""Suggest a topic for an event from its title alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from groundswell.functions.text import distinct_names
from groundswell.operators.partitioning import repartition_by_keys
from groundswell.operators.repeats import first_per_key
from groundswell.storage.workspace import materialize

# Pseudocount of groups that use a phrase without the label, so rare phrases get lower confidence.
_CONFIDENCE_SMOOTHING = 3

_WORDS_EXPR = (
    r"regexp_extract_all(lower(coalesce(event_name, '')), '[\\p{L}\\p{M}]+', 0)"
)

# A title's unigrams and bigrams, plus an empty phrase that matches every title.
_PHRASES_EXPR = """array_distinct(concat(
    array(''), words, transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1)))))"""


def suggest_topics(rsvps: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return one ``suggested`` topic per event, and whether the event is ``labelled`` by its group.

    Each title phrase predicts the most common label among the groups that use it, and the phrase with
    the highest confidence is chosen. Groups are hashed into folds and predictions use out-of-fold
    counts. An event's own group never leaks into its prediction, so labelled events give a fair evaluation.
    """
    valid_rsvps = rsvps.where("event_id IS NOT NULL AND group_id IS NOT NULL")
    events = materialize(
        first_per_key(valid_rsvps, ["event_id"])
        .withColumn("words", expr(_WORDS_EXPR))
        .select(
            "event_id",
            "group_id",
            expr(f"int(pmod(xxhash64(group_id), {num_folds})) AS fold"),
            expr(f"{_PHRASES_EXPR} AS phrases"),
            coalesce(distinct_names("group_topics.topic_name"), array()).alias(
                "labels"
            ),
        )
    )
    labelled = events.where("size(labels) > 0")
    return (
        events.selectExpr(
            "event_id",
            "group_id",
            "fold",
            "size(labels) > 0 AS labelled",
            "explode(phrases) AS phrase",
        )
        .join(
            materialize(_best_label_per_phrase(labelled, num_folds)),
            ["phrase", "fold"],
            "left",
        )
        .groupBy("event_id", "group_id", "labelled")
        .agg(F.max("pointer")["label"].alias("label"))
        .select(
            "event_id",
            "labelled",
            coalesce("label", _fallback_label(labelled)).alias("suggested"),
        )
    )


def _best_label_per_phrase(labelled: DataFrame, num_folds: int) -> DataFrame:
    """Return the best out-of-fold ``label`` and its ``confidence`` for each phrase and fold."""
    # The null label is a sentinel that counts all groups using the phrase.
    phrase_labels = (
        repartition_by_keys(labelled, "event_id")
        .withColumn("phrase", explode("phrases"))
        .selectExpr(
            "group_id", "fold", "phrase", "explode(array_append(labels, NULL)) AS label"
        )
        .distinct()
    )
    out_of_fold_counts_sql = ", ".join(
        f"count_if(fold != {fold})" for fold in range(num_folds)
    )
    return (
        phrase_labels.groupBy("phrase", "label")
        .agg(expr(f"posexplode(array({out_of_fold_counts_sql})) AS (fold, users)"))
        .where("users > 0")
        .groupBy("phrase", "fold")
        .agg(
            expr("max(if(label IS NULL, NULL, struct(users, label))) AS best"),
            F.max("users").alias("users"),
        )
        .selectExpr(
            "phrase",
            "fold",
            f"struct(best.users / (users + {_CONFIDENCE_SMOOTHING}) AS confidence, best.label) AS pointer",
        )
    )


def _fallback_label(labelled: DataFrame) -> Column:
    """Return a label from another group, for feeds so small that all labelled groups fall in one fold."""
    group_labels = (
        labelled.groupBy("group_id")
        .agg(F.min(array_min("labels")))
        .orderBy("group_id")
        .limit(2)
        .collect()
    )
    candidates = [
        when(col("group_id") != group_id, label) for group_id, label in group_labels
    ]
    return coalesce(*candidates, lit(None).cast("string"))
