"""Language-independent text quality statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from groundswell.llm.ragged import RaggedArray
from groundswell.llm.words import (
    covered,
    chunk_slices,
    mix64,
    split_lines,
    split_words,
    window_hashes,
)

COUNT_DESCRIPTIONS = {
    "n_words": "runs of characters other than U+0020 and U+0009 to U+000D",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text has twice or more, the first included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_marks": "characters among .,;:!?",
}
"""Name and description of each field returned by ``text_counts``."""

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_marks": b".,;:!?",
}
_REPEAT_NGRAM_SIZE = 5


def text_counts(text: Column) -> Column:
    """Return a struct of the ``COUNT_DESCRIPTIONS`` counts for the full text. All are 0 for null or empty text."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_counts(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    return arrow_udf(count, ", ".join(f"{name} long" for name in COUNT_DESCRIPTIONS))(
        text
    )


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    words, vocabulary = split_words(texts)
    lines = _encode_nonblank_lines(texts)
    counts = {
        "n_words": words.sizes,
        "word_chars": words.holding(
            pc.utf8_length(vocabulary).to_numpy()[words.values]
        ).sums(),
        "n_dup_lines": lines.sizes - lines.distinct().sizes,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.sizes,
        "n_distinct_words": words.distinct().sizes,
        **_character_counts(texts),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_DESCRIPTIONS], list(COUNT_DESCRIPTIONS)
    )


def _encode_nonblank_lines(texts: pa.Array) -> RaggedArray:
    """Dictionary-encode the non-blank lines of each text, so that identical lines get the same code."""
    line_positions, lines = split_lines(texts)
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    return line_positions.holding(lines.dictionary_encode().indices.to_numpy()).where(
        has_word
    )


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    # Salt each word hash with its text's index so that n-grams match only within the same text.
    salted_hashes = words.holding(
        mix64((words.owners + 1 << 32 | words.values).view(np.uint64))
    )
    ngram_hashes = window_hashes(salted_hashes, _REPEAT_NGRAM_SIZE)
    _, inverse, counts = np.unique(
        ngram_hashes.values, return_inverse=True, return_counts=True
    )
    starts = RaggedArray.ranges(words.bounds[:-1], ngram_hashes.sizes).values[
        counts[inverse] > 1
    ]
    return words.holding(covered(starts, _REPEAT_NGRAM_SIZE, len(words.values))).sums()


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_by_byte[list(characters)] = class_id
    text_bytes = RaggedArray.from_binary(texts, np.uint8)
    class_ids = text_bytes.holding(class_by_byte[text_bytes.values])
    class_ids = class_ids.where(class_ids.values > 0)
    return {
        name: class_ids.where(class_ids.values == class_id).sizes
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
