"""Tests for cached encoding, sequence packing and token file round trips against direct tokenizer output."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from groundswell.llm.jobs import packing_layout, token_file_contents
from groundswell.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_chunks,
    tokenize_and_chunk,
)
from groundswell.llm.token_files import TokenPart, read_token_files, write_token_files
from groundswell.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_docs_df,
    make_random_text,
    read_texts,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aB1.,'! \n\t\r\xa0\x85 　é́ΣİЖ漢🎲",
    "  ",
    "'s",
    "'re",
    "word",
    "<|endoftext|>",
    "<|",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(tokenizer(name).to_str(), cache_size=50)


def encode_token_ids(text: str | None, name: str, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def split_into_pieces(rows, capacity: int):
    for doc_id, text in rows:
        ids = encode_token_ids(text, WORD_BPE, 1)
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_idx, start, len(
                chunk := ids[start : start + capacity]
            ), token_ids_to_bytes(chunk)


def build_sequences(chunks, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(name, texts):
    actual = encoder(name).encode(pa.array(["skipped", *texts])[1:], end_id=2)
    assert [row.tolist() for row in actual] == [
        encode_token_ids(text, name, 2) for text in texts
    ]


def test_short_words_are_encoded_once_until_cache_is_full(monkeypatch):
    caching_encoder = CachingEncoder(tokenizer(BYTE_BPE).to_str(), cache_size=100)
    tokenize_calls = []
    tokenize = caching_encoder._tokenize
    monkeypatch.setattr(
        caching_encoder,
        "_tokenize",
        lambda word: tokenize_calls.append(word) or tokenize(word),
    )

    def get_cache_misses(text: str) -> list[str]:
        tokenize_calls.clear()
        assert caching_encoder.encode(
            pa.array([text]), end_id=2
        ).values.tolist() == encode_token_ids(text, BYTE_BPE, 2)
        return tokenize_calls

    long_word = " " + "z" * 100
    assert get_cache_misses(f" red green red{long_word}") == [
        " red",
        " green",
        long_word,
    ]
    assert get_cache_misses(f" green blue{long_word}") == [" blue", long_word]
    assert len(get_cache_misses("".join(f" w{i}" for i in range(200)))) == 200
    assert get_cache_misses(" red") == []
    assert get_cache_misses(" red green") == [" green"]


def test_encodes_full_text_when_tokenizer_merges_across_words():
    cross_word_tokenizer = Tokenizer(
        models.WordLevel({"a b": 0, "?": 1}, unk_token="?")
    )
    assert CachingEncoder(cross_word_tokenizer.to_str()).encode(
        pa.array(["a b"]), end_id=9
    ).values.tolist() == [0, 9]


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_selects_tightest_bin(case):
    capacity, lengths = case
    bin_loads = []
    for length, (bin_idx, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_loads += [0] * (offset == 0)
        assert bin_loads[bin_idx] == offset
        bin_loads[bin_idx] += length


def test_packed_sequences_contain_every_token_exactly_once(spark):
    boundary_rows = [(100 + extra, "a " * (63 + extra)) for extra in (-1, 0, 1, 64)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *(
            (doc_id, make_random_text(doc_id, doc_id % 30))
            for doc_id in range(200, 300)
        ),
    ]
    chunks_df = tokenize_and_chunk(
        make_docs_df(spark, rows),
        resolve_tokenizer_path(WORD_BPE),
        end_id=1,
        capacity=64,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'kept' AS row", "'old' AS offset"), 64, pool_size=500
    )
    actual = packed_df.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        split_into_pieces(rows, 64)
    )
    assert {row.row for row in actual} == {"kept"}
    expected = {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in build_sequences(actual, 64).items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected
    )


def test_packing_overhead_is_about_one_sequence_per_pool(spark):
    rng = random.Random(0)
    lengths = [min(512, 1 + int(rng.lognormvariate(4, 1))) for _ in range(8000)]
    packed_df = pack_chunks(
        spark.createDataFrame(pa.table({"length": lengths})), 512, pool_size=2000
    )
    assert packed_df.select("sequence_id").distinct().count() <= sum(lengths) / 512 + 5
    with pytest.raises(PythonException, match="from 1 to 3"):
        pack_chunks(spark.range(5).toDF("length"), 3).collect()


def test_empty_corpus_produces_no_chunks_or_part_files(spark, folder):
    empty_df = make_docs_df(spark, [])
    assert (
        pack_chunks(
            tokenize_and_chunk(empty_df, resolve_tokenizer_path(WORD_BPE), 1, 64), 64
        ).collect()
        == []
    )
    assert (
        write_token_files(
            empty_df, folder, resolve_tokenizer_path(BYTE_BPE), 2
        ).collect()
        == []
    )
    assert read_token_files(folder).collect() == []


@pytest.mark.usefixtures("many_slices")
def test_token_files_round_trip_in_doc_id_order(spark, folder):
    rows = [*EDGE_CASE_ROWS, *((900 - i, make_random_text(i)) for i in range(60))]
    output_dir = folder / "token files é"
    parts = sorted(
        write_token_files(
            make_docs_df(spark, rows),
            output_dir,
            resolve_tokenizer_path(BYTE_BPE),
            end_id=2,
        ).collect()
    )
    # Simulate a partial file left by a failed task attempt.
    output_dir.write_text("part-000000-lost.tokens", "half")
    actual = sorted(read_token_files(output_dir).collect(), key=lambda row: row.start)

    assert len(parts) > 2
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(
        (i, token_ids_to_bytes(encode_token_ids(t, BYTE_BPE, 2))) for i, t in rows
    )
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    all_token_ids = np.concatenate(
        [
            np.memmap(Path(output_dir.path) / f"{part.name}.tokens", "<u2", "r")
            for part in parts
        ]
    )
    assert token_ids_to_bytes(all_token_ids) == b"".join(row.ids for row in actual)
    with TokenPart(output_dir.uri, parts[0].name, parts[0].id_type) as part:
        assert token_ids_to_bytes(part.documents(1, 2).values) == actual[1].ids
    with pytest.raises(FileExistsError):
        write_token_files(
            make_docs_df(spark, rows),
            output_dir,
            resolve_tokenizer_path(BYTE_BPE),
            end_id=2,
        )


def test_large_vocabulary_uses_wider_dtype(spark, folder, tmp_path):
    large_vocab_tokenizer = Tokenizer(
        models.WordLevel(
            {f"w{token_id}": token_id for token_id in range(70_000)}, unk_token="w0"
        )
    )
    large_vocab_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    large_vocab_tokenizer.save(path := str(tmp_path / "wide.json"))
    write_token_files(
        make_docs_df(spark, [(1, "w69999 w5")]), folder / "files", path, end_id=2
    )
    assert read_token_files(folder / "files").collect() == [
        (1, 0, 3, token_ids_to_bytes([69_999, 5, 2]))
    ]


def test_job_checksums_match_tokenizer_output(spark, small_dir):
    rows = sorted(read_texts(small_dir))
    packed_rows = packing_layout(spark, small_dir).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in split_into_pieces(rows, 4096)
    )
    assert (
        len(build_sequences(packed_rows, 4096))
        <= sum(row.length for row in packed_rows) / 4096 + 2
    )

    encoded = [encode_token_ids(text, BYTE_BPE, 2) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert sorted(token_file_contents(spark, small_dir).collect()) == expected
