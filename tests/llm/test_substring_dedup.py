"""Tests for substring deduplication against a brute-force comparison of all paragraphs and word windows."""

import random
from itertools import batched, combinations, groupby

import numpy as np
import pytest

from groundswell.llm.jobs import texts_without_repeats
from groundswell.llm.paragraphs import Banding
from groundswell.llm.ragged import RaggedArray
from groundswell.llm.substring_dedup import deduplicate_substrings
from groundswell.llm.tiles import SimilarityConfig
from tests import model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    are_similar,
    to_multiset,
    apply_random_edits,
    make_docs_df,
    lowercase_words,
    make_random_text,
    read_texts,
    shingles,
    words,
)


def shingle_paragraphs(text: str, min_words: int = 20):
    """Yield each paragraph's word positions and (context, shingle) pairs.

    Consecutive short lines are merged. Paragraphs still below `min_words` use adjacent words as context.
    """
    tokens, start = lowercase_words(text), 0
    sizes = [len(words(line)) for line in text.split("\n") if words(line)]
    for is_long, run in groupby(sizes, lambda size: size >= min_words):
        for size in run if is_long else [sum(run)]:
            end = start + size
            context = (
                ()
                if size >= min_words
                else tuple(
                    tokens[start - min_words : start]
                    if start
                    else tokens[end : end + min_words]
                )
            )
            yield range(start, end), frozenset(
                (context, shingle) for shingle in shingles(" ".join(tokens[start:end]))
            )
            start = end


def brute_force_dedup(rows, window_size: int = 50) -> list[tuple]:
    """Return (doc_id, remaining words, removed word count, removed paragraph count) for each row."""
    valid_docs = [
        (row_idx, doc_id, text)
        for row_idx, (doc_id, text) in enumerate(rows)
        if doc_id is not None and text
    ]
    removed_positions = [set() for _ in rows]
    removed_paragraph_counts = [0] * len(rows)

    paragraphs = [
        (doc_id, row_idx, *paragraph)
        for row_idx, doc_id, text in valid_docs
        for paragraph in shingle_paragraphs(text)
    ]
    edges = [
        (a, b)
        for a, b in combinations(paragraphs, 2)
        if not a[3].isdisjoint(b[3]) and are_similar(a[3], b[3])
    ]
    for cluster in model.find_components(paragraphs, edges):
        for doc_id, row_idx, positions, _ in cluster:
            if doc_id > min(member[0] for member in cluster):
                removed_positions[row_idx].update(positions)
                removed_paragraph_counts[row_idx] += 1

    first_doc_by_window = {}
    for row_idx, doc_id, text in sorted(valid_docs, key=lambda row: row[1]):
        tokens = lowercase_words(text)
        for start in range(len(tokens) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(tokens[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_positions[row_idx].update(range(start, start + window_size))

    return [
        (
            doc_id,
            tuple(word for pos, word in enumerate(words(text)) if pos not in removed),
            len(removed),
            count,
        )
        for (doc_id, text), removed, count in zip(
            rows, removed_positions, removed_paragraph_counts
        )
    ]


def summarize_results(rows) -> list[tuple]:
    return [
        (
            row.doc_id,
            tuple(words(row.text)),
            row.n_removed_words,
            row.n_removed_paragraphs,
        )
        for row in rows
    ]


def test_tuned_banding_meets_target_recall():
    banding = Banding.tuned(0.8, recall=0.999)
    assert banding == Banding(bands=14, rows=4)
    hashes = np.random.default_rng(0).integers(0, 2**64, (5000, 100), np.uint64)
    similar_sets = hashes[:, :90], hashes[:, 10:]
    keys = [
        banding.keys(RaggedArray.of_sizes(part.ravel(), np.full(5000, 90))).values
        for part in similar_sets
    ]
    assert (keys[0] == keys[1]).reshape(5000, -1).any(axis=1).mean() > 0.997
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(0.01)


def test_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    passage = make_random_text("passage", 70).split()
    story = make_random_text("story", 200).split()
    excerpts = [" ".join(passage[:size]) for size in (70, 70, 51, 50, 49)]
    texts = [
        *(
            f"{make_random_text(n, 90)} {excerpt} {make_random_text(-n, 9)}"
            for n, excerpt in enumerate(excerpts, 1)
        ),
        *(
            f"é🎲 {make_random_text(n, 5)}\n{apply_random_edits(make_random_text('family', 100), n, n % 3)}\n{make_random_text(-n, 60)}"
            for n in range(10, 50)
        ),
        *(" ".join(story[start : start + 100]) for start in range(0, 100, 9)),
        "\n".join(passage).upper(),
        *(
            f"{make_random_text(n)}\nthe same short line in many texts"
            for n in range(60, 70)
        ),
        f"{make_random_text('echo')}\n{make_random_text('echo')}",
    ]
    extra_rows = [
        (1000, make_random_text("twice")),
        (1000, make_random_text("fresh")),
        (1001, make_random_text("nameless")),
        (None, make_random_text("twice")),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *zip(rng.sample(range(100, 999), len(texts)), texts),
        *extra_rows,
        extra_rows[0],
    ]
    actual = deduplicate_substrings(
        make_docs_df(spark, rows), similarity=SimilarityConfig(block_rows=8)
    ).collect()
    assert to_multiset(summarize_results(actual)) == to_multiset(
        brute_force_dedup(rows)
    )
    assert {row[:2] for row in actual if not row.removed} <= set(rows)


def test_removes_line_break_with_duplicate_paragraph(spark):
    paragraph = make_random_text("shared", 60)
    rows = [
        (1, paragraph),
        (2, f"🎲 head\n{paragraph} more\ntail"),
        (3, f"{make_random_text(3)} {paragraph}"),
    ]
    actual = sorted(
        deduplicate_substrings(make_docs_df(spark, rows), embedded=False).collect()
    )
    assert actual[1] == (2, "🎲 head\ntail", 61, 1, [(7, 13 + len(paragraph))])
    assert [actual[0].text, actual[2].text] == [rows[0][1], rows[2][1]]


def test_removes_near_duplicate_with_only_short_paragraphs(spark):
    lines = [make_random_text(size, size) for size in (20, 27, 35, 48)]
    rows = [(1, "\n".join(lines)), (2, "\n\n".join(f"{line} more" for line in lines))]
    actual = sorted(
        row[:4] for row in deduplicate_substrings(make_docs_df(spark, rows)).collect()
    )
    assert actual == [(*rows[0], 0, 0), (2, "", 134, 4)]


def test_matches_adjacent_short_lines_regardless_of_line_breaks(spark):
    verse = make_random_text("verse", 42).split()
    first, second = (
        "\n".join(map(" ".join, batched(verse, width))) for width in (6, 9)
    )
    rows = [(1, first), (2, f"{make_random_text(2)}\nrefrain\n{second}")]
    actual = sorted(
        row[:4] for row in deduplicate_substrings(make_docs_df(spark, rows)).collect()
    )
    assert actual == [(1, first, 0, 0), (2, f"{make_random_text(2)}\n", 43, 1)]


def test_removes_short_duplicates_but_keeps_common_lines_in_different_contexts(spark):
    # The letters are synthetic test data.
    note = make_random_text("note", 7)
    format_letter = "Dear reader\n{}\nKind regards".format
    texts = [
        note,
        note,
        format_letter(make_random_text(1, 25)),
        format_letter(make_random_text(1, 25)),
        format_letter(make_random_text(2, 25)),
        f"{make_random_text(3)}\n{note}",
    ]
    actual = sorted(
        deduplicate_substrings(make_docs_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.text for row in actual] == [note, "", texts[2], "", *texts[4:]]


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_substrings(make_docs_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(read_texts(small_dir))
    assert any(row[3] for row in expected)
    assert to_multiset(
        summarize_results(texts_without_repeats(spark, small_dir).collect())
    ) == to_multiset(expected)
