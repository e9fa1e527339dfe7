"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling").
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from groundswell.llm.documents import doc_id, unique_column_name, text_or_empty
from groundswell.llm.ragged import RaggedArray
from groundswell.llm.staging import materialize_and_count
from groundswell.llm.tokens import distribute_encoder
from groundswell.llm.words import split_batches


class OpenBins:
    """Open bins indexed by free space, with a segment tree for best-fit lookup in logarithmic time.

    Leaf ``r`` is set if some bin has exactly ``r`` free slots. An internal node is set if either child is set.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = bytearray(2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, bin_id: int, free_space: int) -> None:
        """Add a bin with the given free space."""
        self._bins.setdefault(free_space, []).append(bin_id)
        node = self._leaves + free_space
        while node and not self._tree[node]:
            self._tree[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the fullest bin that fits ``length``. Return its id and free space, or None if no bin fits."""
        tree, node = self._tree, self._leaves + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            tree[node] = 0
            while node > 1 and not tree[node ^ 1]:
                node >>= 1
                tree[node] = 0
        return bin_id, free_space


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the fullest bin that fits it. Return a (bin id, offset) pair for each."""
    open_bins = OpenBins(capacity)
    num_bins = 0
    assignments = []
    for length in lengths:
        bin_id, free_space = open_bins.take(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        assignments.append((bin_id, capacity - free_space))
        if free_space > length:
            open_bins.put(bin_id, free_space - length)
    return assignments


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids``. A null or empty text yields one chunk containing only ``end_id``. Every row is
    treated as a separate document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids = get_encoder().encode(batch["text"], end_id)
            chunk_indices = RaggedArray.ranges(
                np.zeros(len(token_ids), np.int64),
                (token_ids.sizes + capacity - 1) // capacity,
            )
            doc_indices = chunk_indices.owners
            starts = chunk_indices.values * capacity
            chunks = RaggedArray.of_sizes(
                token_ids.values,
                np.minimum(token_ids.sizes[doc_indices] - starts, capacity),
            )
            metadata = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.values.astype(np.int32),
                "start": starts,
            }
            yield pa.record_batch(
                {**metadata, "length": chunks.sizes, "ids": chunks.to_binary()}
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(chunk_documents, schema)


def pack_chunks(
    chunks_df: DataFrame, capacity: int, pool_size: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``. Every ``length`` must be between 1 and ``capacity``.

    Chunks are hash-partitioned into pools of about ``pool_size``, each packed by a single task. All pools
    therefore have a similar length distribution, and the overhead is about one partially filled sequence per
    pool. Only row ids and lengths are sent to the packing tasks. Chunks of equal length are packed in stored
    order, and duplicate rows each get their own position. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all other columns are preserved.
    """
    row_id_col = unique_column_name(chunks_df, "row")
    indexed_df = chunks_df.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized_df, num_chunks = materialize_and_count(indexed_df)
    num_pools = max(1, math.ceil(num_chunks / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), (row_id_col, "ascending")])
        lengths = pool["length"].fill_null(0).to_pylist()
        if not 1 <= lengths[-1] <= lengths[0] <= capacity:
            raise ValueError(f"every length must be from 1 to {capacity}")
        bin_ids, offsets = np.array(pack_best_fit(lengths, capacity), np.int64).T
        return pa.table(
            {
                row_id_col: pool[row_id_col],
                "sequence_id": bin_ids * num_pools + pool["pool"][0].as_py(),
                "offset": offsets,
            }
        )

    pooled_df = materialized_df.select(
        row_id_col, "length", pmod(xxhash64(row_id_col), lit(num_pools)).alias("pool")
    )
    assignments_df = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, f"{row_id_col} long, sequence_id long, offset long"
    )
    return materialized_df.join(assignments_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``ids`` and per-chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
    )
    layout_columns = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids.alias("ids"), *layout_columns)
    )
