"""Substring deduplication: remove spans of text that already appear in an earlier document."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, size, struct
from pyspark.sql.pandas.types import from_arrow_schema

from groundswell.llm.documents import WHITESPACE_CHARS, doc_id, text_key
from groundswell.llm.paragraphs import Banding, find_duplicate_paragraphs
from groundswell.llm.passages import find_duplicate_passages
from groundswell.llm.staging import materialize_lookup, store
from groundswell.llm.tiles import SimilarityConfig
from groundswell.llm.words import split_batches
from groundswell.storage.workspace import create_workspace

_WORD_PATTERN = re.compile(f"[^{WHITESPACE_CHARS}]+")
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_removed_words": pa.int64(),
        "n_removed_paragraphs": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.999,
    embedded: bool = True,
    paragraph_words: int = 20,
) -> DataFrame:
    """Remove near-duplicate paragraphs and exact duplicate passages that occur in a document with a lower id.

    A passage has at least ``min_words`` words. A paragraph is a line of at least ``paragraph_words`` words,
    or a run of shorter lines. A run below that word count is removed only if as many adjacent words are also
    duplicated, or if it is the entire text. Word comparison ignores ASCII case. Similar paragraphs are detected
    with at least the given ``recall`` and clustered, and only a cluster's first document keeps its paragraphs.
    If ``embedded`` is false, passages that are not whole paragraphs are retained.

    Returns one row per row of ``docs``: ``doc_id``, the remaining ``text``, ``n_removed_words``,
    ``n_removed_paragraphs``, and the ``removed`` spans as code point offsets into the original text. Whitespace
    after a span is also removed, unless it contains a line break needed to separate the remaining words.

    Null and blank texts are unchanged, as is content that repeats only within one document. Rows with the
    same id are treated as one document. Rows with a null id are unchanged and do not affect other rows.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, got {min_words}")
    if paragraph_words < 1:
        raise ValueError(f"paragraph_words must be positive, got {paragraph_words}")
    spark = docs.sparkSession
    banding = Banding.tuned(similarity.threshold, recall)
    texts = docs.select(doc_id(), text_key(), col("text").cast("string"))
    valid_texts = texts.dropna(subset=["doc_id", "text"])

    with create_workspace(spark, "repeats") as results_folder:
        with create_workspace(spark, "paragraphs") as scratch:
            paragraphs = find_duplicate_paragraphs(
                valid_texts, paragraph_words, similarity, banding, scratch
            )
            duplicates = store(
                paragraphs.withColumn("is_paragraph", lit(True)), results_folder
            )
        if embedded:
            with create_workspace(spark, "passages") as scratch:
                passages = find_duplicate_passages(valid_texts, min_words, scratch)
                duplicates = duplicates.union(
                    store(
                        passages.withColumn("is_paragraph", lit(False)), results_folder
                    )
                )
        spans_agg = collect_set(struct("start", "end", "is_paragraph")).alias("cuts")
        spans_by_text = materialize_lookup(
            duplicates.groupBy("doc_id", "text_key").agg(spans_agg),
            entries=size("cuts"),
        )
    return texts.join(spans_by_text, ["doc_id", "text_key"], "left").mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = map(
            _remove_spans,
            batch["text"].cast(pa.large_binary()).to_pylist(),
            batch["cuts"].to_pylist(),
        )
        texts, *removal_columns = zip(*rows)
        columns = [
            batch["doc_id"],
            pa.array(texts, pa.binary()).view(pa.string()),
            *map(list, removal_columns),
        ]
        yield pa.record_batch(columns, schema=_RESULT_SCHEMA)


def _remove_spans(
    content: bytes | None, cuts: list[dict] | None
) -> tuple[bytes | None, int, int, list[tuple[int, int]]]:
    if not cuts:
        return content, 0, 0, []
    text = content.decode(errors="surrogateescape")
    words = list(_WORD_PATTERN.finditer(text))
    word_spans = _merge_intervals(sorted((span["start"], span["end"]) for span in cuts))
    removed_spans = []
    for first, end in word_spans:
        start, stop = words[first].start(), words[end - 1].end()
        next_word_start = words[end].start() if end < len(words) else len(text)
        is_line_start = first == 0 or "\n" in text[words[first - 1].end() : start]
        removed_spans.append(
            (
                start,
                (
                    next_word_start
                    if is_line_start or "\n" not in text[stop:next_word_start]
                    else stop
                ),
            )
        )
    boundaries = [0, *(offset for span in removed_spans for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
    n_words = sum(end - first for first, end in word_spans)
    n_paragraphs = sum(span["is_paragraph"] for span in cuts)
    return (
        remaining_text.encode(errors="surrogateescape"),
        n_words,
        n_paragraphs,
        removed_spans,
    )


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted."""
    merged = intervals[:1]
    for start, end in intervals[1:]:
        if start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
