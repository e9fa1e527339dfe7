"""Mix data sources according to target weights, using only DataFrame functions.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The remainder is
filled by weighted sampling without replacement (Efraimidis and Spirakis): each document gets an exponential
sampling key divided by its quality, and documents are selected in key order until their sizes cover the remainder.
This yields one key cutoff per source, so applying a mix does not require shuffling text by document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
)

from groundswell.llm.documents import (
    WHITESPACE_CHARS,
    doc_id,
    unique_column_name,
    text_key,
    hash_uniform,
    text_or_empty,
)
from groundswell.llm.prefix_sums import with_prefix_sums
from groundswell.llm.staging import store
from groundswell.storage.folders import Folder
from groundswell.storage.workspace import create_workspace

Weights = Mapping[str | None, float] | Sequence[float]
"""A mapping from source name to weight (unlisted sources get 0), or a sequence of weights cycled over the
sources in code point order, nulls last."""

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    Attributes:
        sources: one row per ``source`` with its ``source_size``, ``target``, full ``epochs`` and key ``cutoff``.
        drawn: one row per document with its ``doc_id``, ``source``, ``size`` and sampling ``key``.
        key: the expression that computes a document's sampling key.
    """

    sources: DataFrame
    drawn: DataFrame
    key: Column

    def decisions(self) -> DataFrame:
        """Return one row per document with its number of ``copies`` and total sampled size (``taken``)."""
        decisions_df = self._with_plan(self.drawn, "plan").withColumn(
            "copies", _repeat_count(col("plan"), col("key"))
        )
        sampled_size = (col("size") * col("copies")).alias("taken")
        return decisions_df.select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            sampled_size,
            "source",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the documents it was built from, returning one row per sampled copy with all columns."""
        plan_col = unique_column_name(docs, "plan")
        copy_col = unique_column_name(docs, "copy")
        copies = explode(array_repeat(lit(0), _repeat_count(col(plan_col), self.key)))
        return (
            self._with_plan(docs, plan_col)
            .withColumn(copy_col, copies)
            .drop(plan_col, copy_col)
        )

    def _with_plan(self, df: DataFrame, plan_col: str) -> DataFrame:
        """Join each row to the plan for its source.

        The plan is materialized, so Spark knows its size: it broadcasts a small plan and otherwise splits
        skewed source partitions.
        """
        plans_df = self.sources.select(struct("*").alias(plan_col))
        return df.join(
            plans_df, col("source").cast("string").eqNullSafe(col(plan_col)["source"])
        )


def word_count() -> Column:
    """Return the number of words in the text."""
    return regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+"))


def letter_ratio() -> Column:
    """Return a simple quality score: the fraction of characters that are not digits or ASCII punctuation."""
    return 1 - try_divide(
        regexp_count(text_or_empty(), lit(r"[!-@\[-`{-~]")), length(text_or_empty())
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of ``budget_share`` times the total document size across sources by weight.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    ``size`` defaults to ``word_count`` and ``quality`` to ``letter_ratio``. Documents are never split,
    so a source misses its target by at most half a document. The mix is deterministic for a given seed.

    A null source is treated like any other. Null or empty texts have size 0, and sources of size 0 are skipped.
    Null or non-positive quality scores are clamped to the minimum. Rows with the same id and text get the
    same sampling key and are selected or dropped together. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        value >= 0 for value in [*weight_values, budget_share, max_epochs]
    ):
        raise ValueError(
            "there must be a weight, and weights, budget_share and max_epochs must not be negative"
        )
    quality_score = greatest(
        nanvl(letter_ratio() if quality is None else quality, lit(0.0)),
        lit(_MIN_QUALITY),
    )
    sampling_key = -log(hash_uniform(lit(seed), doc_id(), text_key())) / quality_score
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    keyed_docs_df = store(
        docs.select(
            doc_id(),
            col("source").cast("string"),
            size.alias("size"),
            sampling_key.alias("key"),
        )
    )

    with create_workspace(docs.sparkSession, "mix") as scratch:
        source_sizes_df = store(
            keyed_docs_df.groupBy("source").agg(F.sum("size").alias("source_size")),
            scratch,
        )
        targets_df = _with_target(
            _with_weight(source_sizes_df, weights, scratch),
            budget_share,
            max_epochs,
            scratch,
        )
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
            "int"
        )
        budgets_df = targets_df.select(
            struct("source").alias("origin"),
            "source_size",
            "target",
            full_epochs.alias("epochs"),
        )
        cutoffs_df = _compute_cutoffs(keyed_docs_df, budgets_df, scratch)
        sources_df = store(
            budgets_df.join(cutoffs_df, "origin", "left")
            .select("origin.source", "*")
            .drop("origin")
        )
    return MixPlan(sources_df, keyed_docs_df, sampling_key)


def _with_weight(sources_df: DataFrame, weights: Weights, scratch: Folder) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit([*named_weights]).cast("array<string>"), lit([*named_weights.values()])
        )
        weight = when(isnull("source"), weights.get(None)).otherwise(
            try_element_at(weight_map, col("source"))
        )
        return sources_df.withColumn("weight", coalesce(weight, lit(0.0)))
    indexed_df = with_prefix_sums(
        sources_df, [], [asc_nulls_last("source")], scratch, place=lit(1)
    )
    weight = lit([float(weight) for weight in weights])[
        (col("place") % len(weights)).cast("int")
    ]
    return store(indexed_df.withColumn("weight", weight).drop("place"), scratch)


def _with_target(
    sources_df: DataFrame, budget_share: float, max_epochs: float, scratch: Folder
) -> DataFrame:
    """Add each source's ``target`` size using weighted water-filling with per-source caps.

    Sources saturate in order of cap divided by weight. For each source, assume that all earlier ones are
    saturated and the rest share the remaining budget. Each resulting level is a lower bound and one is
    exact, so the maximum is the true level.
    """
    cap = col("source_size") * float(max_epochs)
    total_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted_df = sources_df.where("weight > 0").withColumn(
        "full_at", cap / col("weight")
    )
    cumulative_df = with_prefix_sums(
        weighted_df, [], ["full_at", "source"], scratch, used=cap, served=col("weight")
    )
    candidate_level = try_divide(
        budget_share * (total_size or 0) - col("used"),
        (total_weight or 0) - col("served"),
    )
    level = cumulative_df.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources_df.withColumn("target", least(cap, level * col("weight")))


def _compute_cutoffs(
    keyed_docs_df: DataFrame, budgets_df: DataFrame, scratch: Folder
) -> DataFrame:
    """Return each source's cutoff: the sampling key of the last document that brings it closer to its target."""
    keys_df = keyed_docs_df.select(struct("source").alias("origin"), "key", "size")
    cumulative_df = with_prefix_sums(
        keys_df.join(budgets_df, "origin"),
        ["origin"],
        ["key"],
        scratch,
        before=col("size"),
    )
    selected_df = cumulative_df.where(
        "epochs * source_size + before + size / 2 < target"
    )
    return selected_df.groupBy("origin").agg(F.max("key").alias("cutoff"))


def _repeat_count(plan: Column, sampling_key: Column) -> Column:
    return plan["epochs"] + when(sampling_key <= plan["cutoff"], 1).otherwise(0)
