"""Near-duplicate paragraph detection across documents using MinHash LSH.

Paragraphs with identical shingle sets share one graph *node*. Nodes that collide in an LSH band are verified
by exact Jaccard similarity, and the resulting edges are grouped into connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, first, lit, size

from groundswell.llm.components import with_component_min
from groundswell.llm.ragged import RaggedArray
from groundswell.llm.salting import salted_join
from groundswell.llm.staging import materialize_lookup, store
from groundswell.llm.tiles import (
    SimilarityConfig,
    find_candidate_sets,
    find_similar_components,
)
from groundswell.llm.words import (
    split_batches,
    mix64,
    split_lines,
    window_hashes,
    word_hashes,
)
from groundswell.storage.folders import Folder

_SIGNATURE_SCHEMA = "doc_id long, text_key long, start long, end long, node long, size long, bands array<bigint>"


@dataclass(frozen=True)
class Banding:
    """MinHash LSH parameters: the number of ``bands`` and the number of ``rows`` per band."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = 0.999, max_hashes: int = 64
    ) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (banding := cls(bands, rows)).collision_chance(threshold) >= recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Compute one 64-bit bucket key per band for each set. Sets must be non-empty."""
        multipliers = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(sets), 1))
        for i, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(sets.values * multiplier, sets.bounds[:-1])
            keys[:, i // self.rows] = mix64(keys[:, i // self.rows] + min_hashes)
        return RaggedArray.of_sizes(keys.ravel(), np.full(len(sets), self.bands))


def find_duplicate_paragraphs(
    texts: DataFrame,
    paragraph_words: int,
    similarity: SimilarityConfig,
    banding: Banding,
    scratch: Folder,
) -> DataFrame:
    """Find paragraphs in ``texts`` (doc_id, text_key, text) whose component first appears in an earlier document.

    Every word belongs to exactly one paragraph: either a line of at least ``paragraph_words`` words or a
    maximal run of shorter lines. A run that is still below that length matches only if its ``paragraph_words``
    context words also match: the preceding words, or the following ones at the start of a text. This preserves
    common headings and footers. A run spanning the whole text is compared without context, regardless of length.

    Returns ``doc_id``, ``text_key``, and the ``start`` and ``end`` word offsets of each duplicate.
    """
    parse_paragraphs = partial(
        _Paragraphs,
        paragraph_words=paragraph_words,
        shingle_words=similarity.shingle_words,
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            parsed = parse_paragraphs(batch["text"])
            id_cols = {
                name: batch[name].take(parsed.owners) for name in ("doc_id", "text_key")
            }
            span_cols = {
                "start": parsed.starts,
                "end": parsed.ends,
                "node": parsed.nodes,
                "size": parsed.sets.sizes,
            }
            yield pa.record_batch(
                {**id_cols, **span_cols, "bands": banding.keys(parsed.sets).to_longs()}
            )

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            parsed = parse_paragraphs(batch["text"])
            indices = np.flatnonzero(
                np.isin(parsed.nodes, batch["wanted"].flatten().to_numpy())
            )
            sets = parsed.sets.take(indices)
            yield pa.record_batch(
                {
                    "node": parsed.nodes[indices],
                    "size": sets.sizes,
                    "members": sets.to_binary(),
                }
            )

    paragraphs = store(texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA), scratch)
    agg_exprs = (
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        first("bands").alias("bands"),
    )
    nodes = store(
        paragraphs.groupBy("node", "size").agg(*agg_exprs, count("*").alias("copies")),
        scratch,
    )
    candidates = find_candidate_sets(
        nodes.select("node", "size", explode("bands").alias("key")), scratch
    )

    # Shingles are several times larger than the source text, so recompute them only for candidate nodes.
    nodes_by_doc = nodes.join(candidates, "node", "semi").groupBy(
        col("first").alias("doc_id")
    )
    lookup = materialize_lookup(
        nodes_by_doc.agg(collect_list("node").alias("wanted")), scratch, size("wanted")
    )
    node_shingles = texts.join(lookup, "doc_id").mapInArrow(
        compute_shingle_sets, "node long, size long, members binary"
    )
    sets = store(
        node_shingles.dropDuplicates(["node"]).withColumn("weight", lit(1)), scratch
    )

    labels = find_similar_components(candidates, sets, similarity, scratch)
    canonical_docs = _find_canonical_docs(
        nodes.select("node", "first", "last", "copies"), labels, scratch
    )
    joined = salted_join(
        paragraphs.drop("bands"), canonical_docs, "node", "copies", scratch=scratch
    )
    return joined.where("doc_id > keeper").select("doc_id", "text_key", "start", "end")


class _Paragraphs:
    """Paragraphs parsed from a batch of texts, each with its source row, word offsets, shingle set and node ID."""

    def __init__(self, texts: pa.Array, paragraph_words: int, shingle_words: int):
        line_positions, lines = split_lines(texts)
        words = word_hashes(lines)
        nonempty_lines = np.flatnonzero(words.sizes)
        text_indices = line_positions.owners[nonempty_lines]
        is_long = words.sizes[nonempty_lines] >= paragraph_words
        is_start = (
            is_long | np.roll(is_long, 1) | (np.diff(text_indices, prepend=-1) > 0)
        )
        paragraphs = RaggedArray(
            words.values,
            np.append(words.bounds[nonempty_lines[is_start]], len(words.values)),
        )
        self.owners = text_indices[is_start]
        self.starts = (
            paragraphs.bounds[:-1] - words.bounds[line_positions.bounds[self.owners]]
        )
        self.ends = self.starts + paragraphs.sizes
        shingles = window_hashes(paragraphs, shingle_words, keep_short=True)
        context_hashes = self._contexts(paragraphs, paragraph_words)
        self.sets = shingles.holding(
            shingles.values ^ context_hashes[shingles.owners]
        ).distinct()
        self.nodes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.sets), np.uint64, len(self.sets)
        ).view(np.int64)

    def _contexts(self, paragraphs: RaggedArray, width: int) -> np.ndarray:
        """Hash the ``width`` context words of each short paragraph that has a neighbour. Others get zero."""
        needs_context = (paragraphs.sizes < width) & (
            np.bincount(self.owners)[self.owners] > 1
        )
        context_starts = np.where(
            self.starts > 0, paragraphs.bounds[:-1] - width, paragraphs.bounds[1:]
        )
        indices = RaggedArray.ranges(context_starts, needs_context * width)
        context_hashes = np.zeros(len(paragraphs), np.uint64)
        context_hashes[needs_context] = window_hashes(
            indices.holding(paragraphs.values[indices.values]), width
        ).values
        return context_hashes


def _find_canonical_docs(
    nodes: DataFrame, labels: DataFrame, scratch: Folder
) -> DataFrame:
    """Map each duplicated node to its canonical document (``keeper``), the earliest in its component."""
    labelled_nodes = store(nodes.join(labels, "node"), scratch)
    near_duplicates = with_component_min(
        labelled_nodes, "first", "keeper", scratch
    ).select("node", "copies", "keeper")
    exact_duplicates = (
        nodes.where("last > first")
        .join(labels, "node", "anti")
        .select("node", "copies", "first")
    )
    return near_duplicates.union(exact_duplicates)
