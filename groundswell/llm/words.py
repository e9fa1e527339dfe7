"""Word and line tokenization and n-gram hashing for text in Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from groundswell.llm.ragged import RaggedArray

CHUNK_BYTES = 2**21
"""Texts are processed in chunks of about this size to bound memory usage per task."""

_HASH_BASE = 0x9E3779B97F4A7C15


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that divide a column into chunks of about ``CHUNK_BYTES`` without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into chunks based on the size of their ``text`` column.

    The worker is reused by later stages, so unused memory is released to the OS at the end.
    """
    yield from (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_bytes``. The last table may be smaller."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (size := size + batch.nbytes) >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts on whitespace, returning each text's word indices and the vocabulary they refer to."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = parts.flatten().dictionary_encode()
    words = RaggedArray(encoded.indices.to_numpy(), parts.offsets.to_numpy())
    return (
        words.where(words.values != pc.index(encoded.dictionary, "").as_py()),
        encoded.dictionary,
    )


def split_lines(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts on newlines, returning each text's line indices and the flat array of all lines."""
    parts = pc.split_pattern(texts.fill_null(""), "\n")
    lines = parts.flatten()
    return RaggedArray(np.arange(len(lines)), parts.offsets.to_numpy()), lines


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash for each word of each text, after lowercasing ASCII letters."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return words.holding(hashes[words.values])


def window_hashes(
    words: RaggedArray, width: int, keep_short: bool = False
) -> RaggedArray:
    """Hash every sliding window of ``width`` word hashes in each row, in order.

    With ``keep_short``, a non-empty row shorter than ``width`` counts as a single window. The polynomial
    rolling hash is computed from prefix sums, so its cost does not depend on the width.
    """
    sizes = words.sizes
    counts = np.maximum(sizes - width + 1, (sizes > 0) & keep_short)
    starts = RaggedArray.ranges(words.bounds[:-1], counts)
    ends = starts.values + np.repeat(np.minimum(sizes, width), counts)
    num_words = len(words.values)
    prefix_sums = np.zeros(num_words + 1, np.uint64)
    np.cumsum(words.values * _powers(_HASH_BASE, num_words), out=prefix_sums[1:])
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), num_words)[starts.values]
    return starts.holding(
        mix64((prefix_sums[ends] - prefix_sums[starts.values]) * inverse_powers)
    )


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each row's distinct shingle hashes in ascending order. A row shorter than ``width`` is one shingle."""
    return window_hashes(words, width, keep_short=True).distinct()


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of ``length`` positions marking the windows of ``width`` at ``starts``, which must be distinct."""
    deltas = np.zeros(length + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
