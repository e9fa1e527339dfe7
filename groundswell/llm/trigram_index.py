"""An inverted index from trigrams to documents, with SQL functions only.

A posting covers a *block* of 64 consecutive ids as the bits of one number, so posting lists are
intersected and united by bitwise operations.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    try_element_at,
)

from groundswell.llm.documents import doc_id, unique_column_name, text_or_empty
from groundswell.llm.spans import let
from groundswell.llm.staging import materialize_lookup, store
from groundswell.llm.trigram_query import MATCH_ALL, Query, all_of, any_of, trigrams_in
from groundswell.storage.folders import Folder


@dataclass(frozen=True)
class TrigramIndex:
    """Which documents have which lower-case ASCII trigrams.

    Rows that share an id, and null with 0, share their postings. That adds candidates and loses none.

    Attributes:
        postings: rows of ``trigram``, ``block`` and ``bits``.
        vocabulary: the trigrams that were indexed, or none if all were.
    """

    postings: DataFrame
    vocabulary: frozenset[str] | None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        vocabulary: Collection[str] | None = None,
        folder: Folder | None = None,
    ) -> TrigramIndex:
        """Index all trigrams, to serve any later pattern, or at far less cost only those of a vocabulary."""
        lowered = lower(text_or_empty())
        if vocabulary is None:
            present = array_distinct(
                regexp_extract_all(lowered, lit(r"(?=(\p{ASCII}{3}))"), 1)
            )
        else:
            wanted = lit(sorted(vocabulary)).cast("array<string>")
            present = let(
                lowered,
                lambda text: F.filter(wanted, lambda trigram: text.contains(trigram)),
            )
        found = docs.select(
            _block().alias("block"),
            _bit().alias("bit"),
            explode(present).alias("trigram"),
        )
        postings = found.groupBy("trigram", "block").agg(bit_or("bit").alias("bits"))
        # Sorted files let a query skip the postings of other trigrams.
        stored = store(postings.sortWithinPartitions("trigram", "block"), folder)
        return cls(stored, None if vocabulary is None else frozenset(vocabulary))

    def with_candidacy(
        self, docs: DataFrame, queries: Sequence[Query], name: str
    ) -> DataFrame:
        """Add to the indexed documents an array that says for each query whether they may meet it."""
        queries = [self._answerable(query) for query in queries]
        selective = list(
            dict.fromkeys(query for query in queries if query != MATCH_ALL)
        )
        if not selective:
            return docs.withColumn(name, array_repeat(lit(True), len(queries)))

        block = unique_column_name(docs, "block")
        hits = unique_column_name(docs, "hits")
        found = materialize_lookup(
            self._hits(selective).toDF(block, hits), entries=size(hits)
        )

        def may_meet(query: Query) -> Column:
            if query == MATCH_ALL:
                return lit(True)
            return coalesce(
                col(hits)[selective.index(query)].bitwiseAND(_bit()) != 0, lit(False)
            )

        joined = docs.join(found, _block() == col(block), "left")
        return joined.withColumn(name, array(*map(may_meet, queries))).drop(block, hits)

    def _hits(self, queries: Sequence[Query]) -> DataFrame:
        """For each block with a candidate, the bits of the documents that meet each query."""

        def evaluate(query: Query) -> Column:
            if isinstance(query, str):
                return coalesce(try_element_at("lists", lit(query)), lit(0))
            terms = map(evaluate, query.terms)
            return reduce(
                lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b),
                terms,
            )

        needed = self.postings.where(
            col("trigram").isin(sorted(trigrams_in(all_of(queries))))
        )
        lists = map_from_entries(collect_list(struct("trigram", "bits"))).alias("lists")
        hits = (
            needed.groupBy("block")
            .agg(lists)
            .select("block", array(*map(evaluate, queries)).alias("hits"))
        )
        return hits.where(exists("hits", lambda bits: bits != 0))

    def _answerable(self, query: Query) -> Query:
        """The query without its demands for trigrams that were not indexed."""
        if isinstance(query, str):
            return (
                query
                if self.vocabulary is None or query in self.vocabulary
                else MATCH_ALL
            )
        return (all_of if query.needs_all else any_of)(
            map(self._answerable, query.terms)
        )


def _block() -> Column:
    return shiftright(coalesce(doc_id(), lit(0)), 6)


def _bit() -> Column:
    place = coalesce(doc_id(), lit(0)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), place)
