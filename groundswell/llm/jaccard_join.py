"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Intersection sizes are the product of the document-by-n-gram incidence matrix and its transpose. Most of
the matrix cannot affect the result and is pruned without introducing false negatives:

1. Documents with identical shingle sets are deduplicated into one row.
2. Columns that occur in only one row contribute to no intersection and are dropped.
3. A row with ``n`` entries needs an overlap of ``threshold * n``, so it is dropped if it has fewer shared columns.
4. Rows with the same size and shared columns, such as documents generated from one template, have the same
   neighbors. They share a signature (the ``shape`` column), and only one representative is compared.
5. Prefix filtering: with columns ordered by ascending frequency, two similar rows must share one of their first
   ``(1 - threshold) * n + 1`` columns. These prefixes determine which blocks are multiplied, so common
   boilerplate does not generate candidates.

N-grams are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from groundswell.llm.components import connected_components, with_component_min
from groundswell.llm.documents import (
    doc_id,
    filter_by_decisions,
    text_key,
    text_or_empty,
)
from groundswell.llm.ragged import RaggedArray
from groundswell.llm.salting import salted_join
from groundswell.llm.staging import store, materialize_and_count
from groundswell.llm.tiles import (
    SimilarityConfig,
    find_candidate_sets,
    multiply_tiles,
    plan_tiles,
    find_similar_components,
)
from groundswell.llm.words import split_batches, shingle_sets, word_hashes
from groundswell.storage.folders import Folder
from groundswell.storage.workspace import releasing, create_workspace

_MEMBERS_SCHEMA = (
    "doc_id long, text_key long, n_words long, n_shingles long, set_id binary"
)
_CELLS_SCHEMA = "stripe long, bucket long, columns binary, holders binary"
_REDUCED_ROWS_SCHEMA = (
    "set_id binary, shape binary, size long, members binary, rarest array<bigint>"
)


def find_jaccard_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    stripe_words: int = 500_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents with similar shingle sets and return one row for each row of ``docs``.

    Words are compared after ASCII lowercasing, and a text shorter than the shingle width yields one shingle.
    Each task processes about ``stripe_words`` words at a time. The output columns are ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in the connected component), ``n_links`` (the number of
    direct neighbors, including exact duplicates), ``kept`` (true for the smallest id) and ``text_key``.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but comparisons within
    a large cluster of near-duplicates are skipped once it is known to be connected.

    A null text or one without words has no shingles and matches nothing. Duplicate rows match each other and
    get the same keep/drop decision. Null ids sort last, so ``component_id`` is null only if every id in the
    component is null.
    """
    compute_metadata = partial(
        _compute_shingle_metadata, width=similarity.shingle_words
    )
    metadata_df = docs.select(doc_id(), text_key(), text_or_empty()).mapInArrow(
        compute_metadata, _MEMBERS_SCHEMA
    )
    # A unique row id lets even identical rows be distributed across tasks.
    members_df = store(metadata_df.withColumn("row", monotonically_increasing_id()))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")

    with create_workspace(docs.sparkSession, "jaccard") as scratch:
        nonempty_df = members_df.where("n_shingles > 0")
        by_set = nonempty_df.groupBy("set_id")
        set_stats_df = by_set.agg(
            F.min(sort_key).alias("first"),
            count("*").alias("weight"),
            F.max("n_words").alias("words"),
        )
        distinct_sets_df, total_words = materialize_and_count(
            set_stats_df, scratch, col("words")
        )
        duplicate_sets_df = distinct_sets_df.where("weight > 1")
        duplicates_df = salted_join(
            nonempty_df, duplicate_sets_df, "set_id", "weight", scratch=scratch
        )
        texts_df = filter_by_decisions(
            docs.select(doc_id(), text_or_empty()),
            duplicates_df.withColumn("kept", sort_key == col("first")),
            scratch,
        )

        reduced_df = _build_reduced_rows(
            texts_df, max(1, math.ceil(total_words / stripe_words)), similarity
        )
        linked_df = _link_rows(
            reduced_df, distinct_sets_df, similarity, count_links, scratch
        )
        exact_only_df = (
            duplicate_sets_df.join(linked_df, "set_id", "anti")
            .withColumn("n_links", col("weight") - 1)
            .drop("words")
        )
        clustered_df = salted_join(
            nonempty_df,
            linked_df.unionByName(exact_only_df),
            "set_id",
            "weight",
            "left",
        )

    canonical_key = coalesce("first", sort_key)
    decisions_df = clustered_df.unionByName(
        members_df.where("n_shingles = 0"), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (sort_key == canonical_key).alias("kept"),
        "text_key",
    )
    return decisions_df if count_links else decisions_df.drop("n_links")


@releasing
def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping one document per ``find_jaccard_groups`` group with all its columns."""
    return filter_by_decisions(
        docs, find_jaccard_groups(docs, similarity, count_links=False)
    )


def _build_reduced_rows(
    texts: DataFrame, num_stripes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the matrix rows that could have a match, reduced to their shared columns.

    Rows are hash-partitioned into stripes and columns into buckets. Each stripe pre-aggregates its column
    counts, so even an n-gram found in every document shuffles only one count per stripe. Each bucket sums
    the partial counts and returns the shared columns.
    """
    bucket_bits = (num_stripes - 1).bit_length()
    stripe = pmod(xxhash64("text"), lit(num_stripes)).alias("stripe")
    by_stripe = (
        texts.where(col("text").rlike(r"\S")).select(stripe, "text").groupBy("stripe")
    )

    def count_stripe_columns(table: pa.Table) -> pa.Table:
        return _count_columns(
            _build_stripe_shingles(table, similarity),
            bucket_bits,
            table["stripe"][0].as_py(),
        )

    def reduce_stripe_rows(table: pa.Table, shared: pa.Table) -> pa.Table:
        return _reduce_stripe(
            _build_stripe_shingles(table, similarity),
            shared.sort_by("bucket"),
            bucket_bits,
            similarity.ratio,
        )

    shared_columns_df = (
        by_stripe.applyInArrow(count_stripe_columns, _CELLS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_shared_columns, _CELLS_SCHEMA)
    )
    return by_stripe.cogroup(shared_columns_df.groupBy("stripe")).applyInArrow(
        reduce_stripe_rows, _REDUCED_ROWS_SCHEMA
    )


def _link_rows(
    reduced_df: DataFrame,
    distinct_sets_df: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    scratch: Folder,
) -> DataFrame:
    """Return each set that may have a match, with its ``weight``, ``n_links`` and its component's ``first`` document."""
    numerator, denominator = similarity.ratio
    # Two rows with the same signature intersect in exactly their shared columns, stored as eight bytes each.
    meets_threshold = octet_length("members").cast("long") * (
        numerator + denominator
    ) >= 8 * numerator * 2 * col("size")
    rows_df = store(
        reduced_df.withColumns(
            {"node": monotonically_increasing_id(), "coheres": meets_threshold}
        ),
        scratch,
    )
    sets_df = store(
        rows_df.select("set_id", "node", "shape", "coheres").join(
            distinct_sets_df.drop("words"), "set_id"
        ),
        scratch,
    )
    agg_exprs = (
        F.min("node").alias("node"),
        F.min("first").alias("first"),
        F.sum("weight").alias("weight"),
    )
    signatures_df = store(sets_df.groupBy("shape", "coheres").agg(*agg_exprs), scratch)

    representatives_df = store(
        rows_df.drop("set_id", "shape").join(
            signatures_df.select("node", "weight"), "node"
        ),
        scratch,
    )
    candidates_df = find_candidate_sets(
        representatives_df.select("node", "size", explode("rarest").alias("key")),
        scratch,
    )
    if count_links:
        edges_df = store(
            multiply_tiles(
                representatives_df,
                plan_tiles(candidates_df, similarity, scratch),
                similarity,
            ),
            scratch,
        )
        degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
        components_df = degrees_df.join(connected_components(edges_df, scratch), "node")
    else:
        components_df = find_similar_components(
            candidates_df, representatives_df, similarity, scratch
        ).withColumn("links", lit(0))

    matched_df = signatures_df.join(components_df, "node", "left").where(
        "coheres OR label IS NOT NULL"
    )
    labeled_df = store(
        matched_df.withColumn("label", coalesce("label", "node")), scratch
    )
    with_canonical_df = with_component_min(labeled_df, "first", "leader", scratch)
    signature_lookup_df = with_canonical_df.selectExpr(
        "shape", "leader", "links", "weight AS shape_weight"
    )
    assigned_df = salted_join(
        sets_df, signature_lookup_df, "shape", "shape_weight", scratch=scratch
    )
    n_links_expr = (
        "coalesce(links, 0) + if(coheres, shape_weight, weight) - 1 AS n_links"
    )
    return store(
        assigned_df.selectExpr("set_id", "leader AS first", "weight", n_links_expr),
        scratch,
    )


def _compute_shingle_metadata(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = word_hashes(batch["text"])
        sets = shingle_sets(words, width)
        metadata = {
            "n_words": words.sizes,
            "n_shingles": sets.sizes,
            "set_id": _compute_set_ids(sets),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_key": batch["text_key"], **metadata}
        )


def _compute_set_ids(sets: RaggedArray) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def _build_stripe_shingles(
    table: pa.Table, similarity: SimilarityConfig
) -> RaggedArray:
    return shingle_sets(
        word_hashes(table["text"].combine_chunks()), similarity.shingle_words
    )


def _truncate_hashes(shingles: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Truncate each shingle hash to its bucket prefix plus the next 32 bits.

    Counting truncated hashes halves the shuffle size. Collisions only inflate frequencies, so no match is lost.
    """
    return (shingles >> (32 - bucket_bits)).view(np.int64)


def _count_columns(sets: RaggedArray, bucket_bits: int, stripe: int) -> pa.Table:
    columns, frequencies = np.unique(
        _truncate_hashes(sets.values, bucket_bits), return_counts=True
    )
    buckets, bucket_sizes = np.unique(columns >> 32, return_counts=True)
    cells = RaggedArray.of_sizes(columns.astype(np.uint32), bucket_sizes)
    payload = {
        "columns": cells.to_binary(),
        "holders": cells.holding(frequencies.astype(np.uint32)).to_binary(),
    }
    return pa.table(
        {"stripe": np.full(len(buckets), stripe), "bucket": buckets, **payload}
    )


def _find_shared_columns(cells: pa.Table) -> pa.Table:
    columns = RaggedArray.from_binary(cells["columns"], np.uint32)
    inverse_indices = np.unique(columns.values, return_inverse=True)[1]
    totals = np.bincount(
        inverse_indices, RaggedArray.from_binary(cells["holders"], np.uint32).values
    )
    frequencies = columns.holding(
        np.minimum(totals, 2**32 - 1).astype(np.uint32)[inverse_indices]
    )
    is_shared = frequencies.values > 1
    columns = columns.where(is_shared)
    frequencies = frequencies.where(is_shared)
    payload = {"columns": columns.to_binary(), "holders": frequencies.to_binary()}
    return pa.table(
        {"stripe": cells["stripe"], "bucket": cells["bucket"], **payload}
    ).filter(columns.sizes > 0)


def _reduce_stripe(
    sets: RaggedArray, shared: pa.Table, bucket_bits: int, ratio: tuple[int, int]
) -> pa.Table:
    cells = RaggedArray.from_binary(shared["columns"], np.uint32)
    shared_columns = np.append(
        np.repeat(shared["bucket"].to_numpy(), cells.sizes) << 32 | cells.values,
        2**63 - 1,
    )
    shared_counts = np.append(
        RaggedArray.from_binary(shared["holders"], np.uint32).values, 0
    )
    columns = _truncate_hashes(sets.values, bucket_bits)
    indices = np.searchsorted(shared_columns, columns)
    is_shared = shared_columns[indices] == columns
    shared_shingles = sets.where(is_shared)
    frequencies = sets.holding(shared_counts[indices]).where(is_shared)

    numerator, denominator = ratio
    overlap_slack = (
        shared_shingles.sizes
        - (sets.sizes * numerator + denominator - 1) // denominator
    )
    candidate_rows = np.flatnonzero(overlap_slack >= 0)
    reduced_sets = shared_shingles.take(candidate_rows)
    sizes = sets.sizes[candidate_rows]
    prefixes = [
        shared_shingles[row][
            np.argsort(frequencies[row], kind="stable")[: overlap_slack[row] + 1]
        ].view(np.int64)
        for row in candidate_rows
    ]
    return pa.table(
        {
            "set_id": _compute_set_ids(sets.take(candidate_rows)),
            "shape": pa.array(
                map(xxhash.xxh3_128_digest, reduced_sets, sizes.tolist()), pa.binary()
            ),
            "size": sizes,
            "members": reduced_sets.to_binary(),
            "rarest": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )
