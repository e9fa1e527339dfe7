"""Exact duplicate passage detection across documents, independent of paragraph boundaries.

Paragraph similarity misses passages that are embedded in a paragraph or spread over short lines. This module
gives every sliding window of ``min_words`` words a single-value MinHash signature: the minimum hash of its
long shingles, called its *anchor*. Adjacent windows usually share an anchor, so only about one value per ten
words is shuffled (Schleimer et al., "Winnowing"). Identical windows always collide, and only colliding
windows are then compared in full, using 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, count, expr

from groundswell.llm.ragged import RaggedArray
from groundswell.llm.salting import salted_join
from groundswell.llm.staging import materialize_lookup, store
from groundswell.llm.words import split_batches, covered, window_hashes, word_hashes
from groundswell.storage.folders import Folder

_HASHES_SCHEMA = "doc_id long, hash long"


def find_duplicate_passages(
    texts: DataFrame, min_words: int, scratch: Folder
) -> DataFrame:
    """Find spans in ``texts`` (doc_id, text_key, text) covered by windows that also occur in an earlier document.

    Returns ``doc_id``, ``text_key``, and the ``start`` and ``end`` word offsets of each span.
    """
    anchors = store(
        texts.mapInArrow(
            partial(_distinct_anchors, min_words=min_words), _HASHES_SCHEMA
        ),
        scratch,
    )
    counts = anchors.groupBy("hash").agg(
        count("*").alias("holders"), expr("max(doc_id) > min(doc_id) AS shared")
    )
    shared_anchors = salted_join(
        anchors,
        counts.where("shared").drop("shared"),
        "hash",
        "holders",
        scratch=scratch,
    )
    anchors_by_doc = store(
        shared_anchors.groupBy("doc_id").agg(collect_set("hash").alias("anchors")),
        scratch,
    )
    # There are far fewer IDs than anchors, so a semi join on IDs may filter the texts before any shuffle.
    filtered_texts = texts.join(
        materialize_lookup(anchors_by_doc.select("doc_id"), scratch), "doc_id", "semi"
    )
    candidates = store(filtered_texts.join(anchors_by_doc, "doc_id"), scratch)

    # Aggregating first occurrences per document avoids a join on the hash, so frequent windows cause no skew.
    candidate_hashes = candidates.mapInArrow(
        partial(_emit_candidate_hashes, min_words=min_words), _HASHES_SCHEMA
    )
    first_seen = candidate_hashes.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    first_seen_by_doc = store(
        first_seen.groupBy("doc_id").agg(collect_list("hash").alias("owned")), scratch
    )
    schema = "doc_id long, text_key long, start long, end long"
    return candidates.join(first_seen_by_doc, "doc_id", "left").mapInArrow(
        partial(_find_duplicate_spans, min_words=min_words), schema
    )


def _compute_anchors(words: RaggedArray, min_words: int) -> RaggedArray:
    """Compute the anchor (minimum shingle hash) of every window in each row."""
    shingle_words = max(1, 3 * min_words // 5)
    shingles = window_hashes(words, shingle_words)
    min_hashes = shingles.values.copy()
    width = 1
    shingles_per_window = min_words - shingle_words + 1
    while width < shingles_per_window:
        step = min(width, shingles_per_window - width)
        min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    starts = RaggedArray.ranges(
        shingles.bounds[:-1], np.maximum(words.sizes - min_words + 1, 0)
    )
    return starts.holding(min_hashes[starts.values].view(np.int64))


def _distinct_anchors(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        anchors = _compute_anchors(word_hashes(batch["text"]), min_words).distinct()
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(anchors.owners), "hash": anchors.values}
        )


def _find_candidate_windows(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row, yield the offsets and hashes of the windows whose anchors collide."""
    words = word_hashes(batch["text"])
    for anchors, hashes, shared_anchors in zip(
        _compute_anchors(words, min_words),
        window_hashes(words, min_words),
        batch["anchors"],
    ):
        offsets = np.flatnonzero(_is_in(anchors, shared_anchors))
        yield offsets, hashes[offsets].view(np.int64)


def _emit_candidate_hashes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes = [
            row_hashes for _, row_hashes in _find_candidate_windows(batch, min_words)
        ]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, hashes)))
        yield pa.record_batch({"doc_id": doc_ids, "hash": np.concatenate(hashes)})


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        span_bounds = []
        for (offsets, hashes), first_seen_hashes in zip(
            _find_candidate_windows(batch, min_words), batch["owned"]
        ):
            duplicate_starts = offsets[~_is_in(hashes, first_seen_hashes)]
            is_duplicate = covered(
                duplicate_starts, min_words, duplicate_starts.max(initial=0) + min_words
            )
            span_bounds.append(
                np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            )
        row_indices = np.repeat(
            np.arange(len(batch)), [len(bounds) // 2 for bounds in span_bounds]
        )
        id_cols = {
            name: batch[name].take(row_indices) for name in ("doc_id", "text_key")
        }
        starts, ends = np.concatenate(span_bounds).reshape(-1, 2).T
        yield pa.record_batch({**id_cols, "start": starts, "end": ends})


def _is_in(values: np.ndarray, lookup: pa.ListScalar) -> np.ndarray:
    if not lookup.is_valid:
        return np.zeros(len(values), bool)
    sorted_lookup = np.sort(lookup.values.to_numpy())
    return (
        sorted_lookup[
            np.minimum(np.searchsorted(sorted_lookup, values), len(sorted_lookup) - 1)
        ]
        == values
    )
