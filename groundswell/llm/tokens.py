"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from groundswell.llm.ragged import RaggedArray

TOKEN_ID_DTYPE = "<u4"
"""All token id columns are binary, packed as little-endian unsigned 32-bit integers."""

_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
_MAX_CACHED_LENGTH = 64
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f" [{_LETTERS}]+")
_PROBE_TEXT = f"It's a {_LETTERS} JavaScript iPhone test,  of Two\n\nlines.\r\n\tÉté à 12 345... (x)   y . end.\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class CachingEncoder:
    """Tokenizer wrapper that encodes each distinct word once, producing the same ids without special tokens.

    Texts are split where whitespace follows a word and where a comma or full stop follows a letter, since
    word-level and byte-level tokenizers never merge across these boundaries. Words of Latin-1 letters are
    preprocessed with a translation table and passed directly to the tokenizer's model, which accounts for most
    of the speedup on rare words. If these optimizations change the ids of a probe text or of an added token,
    the encoder falls back to encoding whole texts.

    The cache holds up to roughly ``cache_size`` pieces, and only short ones. It is stored in Arrow columns
    because Python objects take several times as much memory, which a worker never releases.
    """

    def __init__(self, definition: str, cache_size: int = 600_000):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _CACHE_SCHEMA.empty_table()
        self._cache_size = cache_size
        self._model = self._tokenizer.model
        space_prefix = self._prepared(" a").removesuffix("a")
        letter_map = {
            letter: self._prepared(f" {letter}").removeprefix(space_prefix)
            for letter in _LETTERS
        }
        self._spelling = str.maketrans({" ": space_prefix, **letter_map})

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE_TEXT + "".join(
            f"a {token} b  {token}{token}." for token in added_tokens
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._by_word = True
        if self._encode(pa.array([probe])).values.tolist() != expected_ids:
            self._by_word = False
            self._cache = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text with ``end_id`` appended. Nulls are treated as empty strings."""
        ids = self._encode(texts)
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1
        )

    def _encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.from_binary(texts, np.uint8)
        is_boundary = (
            _word_boundary_mask(text_bytes.values)
            if self._by_word
            else np.zeros(len(text_bytes.values) + 1, bool)
        )
        is_boundary[text_bytes.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = (
            RaggedArray(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        ids = RaggedArray.from_binary(
            self._ids_of(pieces.dictionary.cast(pa.large_binary())).take(
                pieces.indices
            ),
            TOKEN_ID_DTYPE,
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(boundaries, text_bytes.bounds)]
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for distinct ``pieces``. If the cache is full, evict entries this call does not use."""
        cache_hits = self._cache.filter(pc.is_in(self._cache["piece"], pieces))
        cache_misses = pieces.filter(pc.invert(pc.is_in(pieces, cache_hits["piece"])))
        encoded = (
            self._tokenize(piece.decode(errors="replace"))
            for piece in cache_misses.to_numpy(zero_copy_only=False)
        )
        new_entries = pa.table(
            [cache_misses, [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]],
            schema=_CACHE_SCHEMA,
        )

        retained_entries = (
            cache_hits if len(self._cache) > self._cache_size else self._cache
        )
        cacheable_entries = new_entries.filter(
            pc.less_equal(pc.binary_length(cache_misses), _MAX_CACHED_LENGTH)
        )
        self._cache = pa.concat_tables(
            [retained_entries, cacheable_entries]
        ).combine_chunks()
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(pieces, lookup["piece"]))

    def _tokenize(self, piece: str) -> list[int]:
        if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(piece):
            return [
                token.id
                for token in self._model.tokenize(piece.translate(self._spelling))
            ]
        return self._tokenizer.encode_batch_fast([piece], add_special_tokens=False)[
            0
        ].ids

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's shared encoder."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> CachingEncoder:
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where UTF-8 ``data`` can be split, with an extra entry for the end offset."""
    is_whitespace = (data == 0x20) | (data == 0x0A)
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    # Match printable ASCII or the last byte of a two-byte character from U+00C0 up. Neither is whitespace.
    ends_visible_char = (data - np.uint8(0x21)) < 0x5E
    ends_visible_char[1:] |= (data[:-1] - np.uint8(0xC3)) < 0x1D
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_whitespace[1:] & ends_visible_char[:-1] | is_punctuation[1:] & is_letter[:-1]
    )
    return is_boundary
