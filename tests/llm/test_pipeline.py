"""Tests for each pipeline stage on a corpus with known defects, and for the pipeline end to end."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from groundswell.llm.jobs import packing_layout, read_documents
from groundswell.llm.packing import assemble_sequences
from groundswell.llm.staging import store
from groundswell.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_docs_retained,
    to_multiset,
    make_docs_df,
    make_random_text,
    read_texts,
    words,
)


@pytest.fixture
def labelled_dir(tmp_path) -> str:
    labels = {
        "doc_id": [*range(100, 130), *range(200, 215)],
        "quality": [1] * 30 + [0] * 15,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_outputs_expected_documents(spark, labelled_dir):
    clean = [
        (doc_id, make_random_text(doc_id), "ab"[doc_id % 2])
        for doc_id in range(100, 160)
    ]
    low_quality = [
        (doc_id, make_random_text(doc_id).replace(" ", "$$$ "), "a")
        for doc_id in range(200, 220)
    ]
    exact_dups = [(300, clean[0][1], "b")]
    near_dups = [(400, f"{clean[1][1]} postscript", None)]
    valid_edge_cases = [row for row in EDGE_CASE_ROWS if len(words(row[1])) >= 10]
    unique_edge_cases = list(dict.fromkeys(valid_edge_cases))
    docs = input_docs = make_docs_df(
        spark, [*EDGE_CASE_ROWS, *clean, *low_quality, *exact_dups, *near_dups]
    )

    *filters, (_, mix), (_, pack) = corpus_pipeline.PIPELINE_STAGES
    expected_by_stage = (
        [*valid_edge_cases, *clean, *exact_dups, *near_dups],
        [*unique_edge_cases, *clean, *near_dups],
        [*unique_edge_cases, *clean],
    )
    for (_, stage), expected in zip(filters, expected_by_stage, strict=True):
        assert_docs_retained(
            docs := store(stage(spark, docs, labelled_dir)), input_docs, expected
        )

    mixed = store(mix(spark, docs, labelled_dir))
    assert mixed.dtypes == input_docs.dtypes
    sample_counts = Counter(row.doc_id for row in mixed.collect())
    assert all(sample_counts[row[0]] == 2 for row in clean)
    assert (
        Counter(
            row.doc_id
            for row in pack(spark, mixed, labelled_dir).where("piece = 0").collect()
        )
        == sample_counts
    )


def test_packing_stage_preserves_all_tokens(spark, tmp_path):
    texts = [make_random_text(0, 3000), make_random_text(1), make_random_text(2), None]
    data_dir = str(tmp_path)
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    packed = store(
        corpus_pipeline.pack_sequences(spark, read_documents(spark, data_dir), data_dir)
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = [[] for _ in texts]
    for piece in packed.orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert tokens_by_doc == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert to_multiset(packing_layout(spark, data_dir).collect()) == to_multiset(
        packed.drop("ids").collect()
    )


def test_every_stage_handles_empty_input(spark, labelled_dir):
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage(spark, make_docs_df(spark, []), labelled_dir).collect() == []


def test_pipeline_packs_deduplicated_documents_into_full_sequences(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    texts = dict(read_texts(small_dir))
    packed_doc_ids = {piece.doc_id for piece in pieces}
    assert (
        len({texts[doc_id] for doc_id in packed_doc_ids})
        == len(packed_doc_ids)
        > len(texts) / 2
    )
    assert (
        len({piece.sequence_id for piece in pieces})
        <= sum(piece.length for piece in pieces) / 4096 + 2
    )
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
