"""Weakly supervised PII detection using only Spark SQL functions.

Broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Spark
counts each vote pattern across the corpus. From this small aggregate, a label model estimates each
labeler's reliability and trains a span classifier, which is applied as a column expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from groundswell.llm.documents import doc_id, text_or_empty
from groundswell.llm.label_model import fit_classifier, fit_label_model
from groundswell.llm.pii_labelers import FEATURES, PII_TYPES, PiiType
from groundswell.llm.spans import let, mask_spans, find_matches, span
from groundswell.llm.staging import store


@dataclass(frozen=True)
class SpanClassifier:
    """A trained PII span classifier.

    Attributes:
        kinds: the PII types it was trained on.
        weights: per PII type, an intercept followed by one weight for each labeler and feature.
        reliabilities: the estimated probability that a vote is correct, keyed by PII type and labeler.
    """

    kinds: Sequence[PiiType]
    weights: list[list[float]]
    reliabilities: dict[tuple[str, str], float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text, sorted by start offset and then by PII type order."""
        return self.accepted(candidates(text, self.kinds))

    def accepted(self, candidates_col: Column) -> Column:
        """Return the candidate spans that are base findings or have a predicted probability above 0.5."""
        weights = array(*map(lit, self.weights))

        def is_accepted(candidate: Column) -> Column:
            inputs = array_prepend(candidate["evidence"], True)
            terms = zip_with(
                weights[candidate["span"]["rank"]],
                inputs,
                lambda weight, x: weight * x.cast("int"),
            )
            return candidate["span"]["base"] | (
                aggregate(terms, lit(0.0), lambda acc, x: acc + x) > 0
            )

        return sort_array(F.filter(candidates_col, is_accepted)["span"])


def candidates(text: Column, pii_types: Sequence[PiiType] = PII_TYPES) -> Column:
    """Return all candidates in a text, each with its ``span`` and ``evidence`` (votes followed by features)."""
    text = coalesce(text, lit(""))
    prefilters = list(dict.fromkeys(pii_type.needs for pii_type in pii_types))

    def find_type_candidates(
        rank: int, pii_type: PiiType, prefilter_hits: Column
    ) -> Column:
        def build_candidate(match: Column) -> Column:
            predicates = [
                *(labeler.test for labeler in pii_type.labelers),
                *FEATURES.values(),
            ]
            match_span = span(
                match,
                rank,
                pii_type.name,
                pii_type.certain(match) if pii_type.certain else lit(False),
            )
            return struct(
                match_span.alias("span"),
                array(*(pred(match) for pred in predicates)).alias("evidence"),
            )

        type_candidates = transform(
            find_matches(text, pii_type.pattern), build_candidate
        )
        return when(
            prefilter_hits[prefilters.index(pii_type.needs)], type_candidates
        ).otherwise(array())

    return let(
        array(*map(text.rlike, prefilters)),
        lambda hits: concat(
            *(
                find_type_candidates(rank, pii_type, hits)
                for rank, pii_type in enumerate(pii_types)
            )
        ),
    )


def train_span_classifier(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
) -> SpanClassifier:
    """Train a classifier on the candidates in all documents. A PII type with no candidates keeps its prior."""
    return _train_on_candidates(
        docs.select(candidates(text_or_empty(), pii_types).alias("candidates")),
        pii_types,
    )


def detect_pii(docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES) -> DataFrame:
    """Train on the documents and return each row's ``doc_id`` and ``spans``, scanning the texts only once.

    Candidates of the same type are leftmost, non-overlapping matches; different types may overlap. Null or
    empty text yields no spans. Each row gets the spans of its own text, even with null or duplicate IDs,
    and every duplicate row counts in training. Intermediate data contains no document text.
    """
    candidates_df = store(
        docs.select(
            doc_id(), candidates(text_or_empty(), pii_types).alias("candidates")
        )
    )
    return candidates_df.select(
        "doc_id",
        _train_on_candidates(candidates_df, pii_types)
        .accepted(col("candidates"))
        .alias("spans"),
    )


def mask_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with ``[kind]`` in a batch or streaming DataFrame. Nulls are preserved."""
    return docs.withColumn(
        "text", mask_spans(col("text"), classifier.spans(col("text")))
    )


def _train_on_candidates(
    candidates_df: DataFrame, pii_types: Sequence[PiiType]
) -> SpanClassifier:
    # Evidence is only a few booleans, so the number of collected patterns is bounded regardless of corpus size.
    exploded = (
        candidates_df.select(inline_outer("candidates"))
        .select("span.rank", "evidence")
        .dropna()
    )
    patterns = sorted(
        map(tuple, exploded.groupBy("rank", "evidence").count().collect())
    )
    weights, reliabilities = [], {}
    for rank, pii_type in enumerate(pii_types):
        type_patterns = [pattern for pattern in patterns if pattern[0] == rank]
        votes_for = np.array([labeler.votes_for for labeler in pii_type.labelers])
        evidence = np.array([flags for _, flags, _ in type_patterns], bool).reshape(
            len(type_patterns), len(votes_for) + len(FEATURES)
        )
        counts = np.array([count for _, _, count in type_patterns], float)
        model = fit_label_model(evidence[:, : len(votes_for)], counts, votes_for)
        weights.append(fit_classifier(evidence, counts, model).tolist())
        for labeler, reliability in zip(pii_type.labelers, model.reliability.tolist()):
            reliabilities[pii_type.name, labeler.name] = reliability
    return SpanClassifier(pii_types, weights, reliabilities)
