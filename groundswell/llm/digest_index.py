"""A deduplication index of the texts currently in a corpus, supporting inserts and deletes.

Texts are hash-partitioned by digest into buckets of bounded size. Each bucket is stored as one row: a
cuckoo filter of its digests, and its entries with their content. A filter miss proves a digest is new
without a lookup. Hits are verified against the stored content, so false positives never merge texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from groundswell.llm.cuckoo import CuckooFilter
from groundswell.llm.staging import materialize_and_count
from groundswell.llm.words import coalesce_batches
from groundswell.storage.folders import Folder

_COMBINE_BUFFER_BYTES = 2**24
_REPRESENTATIVE_FIELDS = ("n_chars", "doc_id", "row")
_ENTRY_TYPE = pa.struct(
    {
        "digest": pa.int64(),
        "content": pa.binary(),
        **dict.fromkeys([*_REPRESENTATIVE_FIELDS, "copies"], pa.int64()),
    }
)
_BUCKET_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "slots": pa.binary(), "entries": pa.list_(_ENTRY_TYPE)}
)


@dataclass(frozen=True)
class DigestIndex:
    """An immutable snapshot of the index. Updates store a new snapshot and leave this one readable.

    Methods take *records* with a 64-bit ``digest``, the ``content`` used to test equality, and the
    document's ``n_chars``, ``doc_id`` and ``row``. An entry holds the same fields for the representative
    record of its content, plus the number of ``copies`` inserted.

    Attributes:
        table: one row for each bucket in use.
        buckets: the number of buckets that digests are partitioned into.
        size: the number of entries.
        bucket_size: the target number of entries per bucket. The index is rehashed above twice this load.
    """

    table: DataFrame
    buckets: int
    size: int
    bucket_size: int

    @classmethod
    def empty(cls, spark: SparkSession, bucket_size: int = 1024) -> DigestIndex:
        """Create an empty index."""
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in from_arrow_schema(_BUCKET_SCHEMA)
        )
        return cls(spark.range(0).select(*null_columns), 1, 0, bucket_size)

    @classmethod
    def load(cls, folder: Folder) -> DigestIndex:
        """Load an index written by ``save``."""
        return cls(
            (folder / "buckets").read(from_arrow_schema(_BUCKET_SCHEMA)),
            *map(int, folder.read_text("sizes").split()),
        )

    def save(self, folder: Folder) -> None:
        """Write the index into a new folder."""
        (folder / "buckets").write(self.table)
        folder.write_text("sizes", f"{self.buckets} {self.size} {self.bucket_size}")

    def entries(self) -> DataFrame:
        """Return one row for each distinct content in the index."""
        return self.table.select(inline("entries"))

    def insert(self, records: DataFrame, num_records: int | None = None) -> DigestIndex:
        """Upsert records, counting them unless ``num_records`` is given.

        Among duplicates, the representative has the most characters, then the smallest id.
        """
        required_buckets = math.ceil(
            (self.size + (records.count() if num_records is None else num_records))
            / self.bucket_size
        )
        incoming = records.select(
            "digest",
            "content",
            *_REPRESENTATIVE_FIELDS,
            lit(1).cast("long").alias("copies"),
        )
        incoming = incoming.mapInArrow(_combine_duplicates, incoming.schema)
        if required_buckets <= 2 * self.buckets:
            return self._changed(incoming, Bucket.insert)
        resized = DigestIndex(
            self.table.limit(0), required_buckets, 0, self.bucket_size
        )
        return resized._changed(incoming.union(self.entries()), Bucket.insert)

    def delete(self, records: DataFrame) -> DigestIndex:
        """Remove each record's content, including all its copies. Content not in the index is ignored."""
        return self._changed(
            records.select("digest", "content").distinct(), Bucket.delete
        )

    def lookup(self, records: DataFrame) -> DataFrame:
        """Return the entries whose content matches any record. Content is compared only for filter hits."""

        def probe(queries: pa.Table, stored: pa.Table) -> pa.Table:
            if not queries.num_rows or not stored.num_rows:
                return queries.slice(0, 0)
            cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
            return queries.filter(
                [digest in cuckoo_filter for digest in queries["digest"].to_pylist()]
            )

        queries = self._dealt(records.select("digest", "content").distinct())
        filters = self.table.select("bucket", "slots").groupBy("bucket")
        hits = (
            queries.groupBy("bucket")
            .cogroup(filters)
            .applyInArrow(probe, queries.schema)
        )
        return self.entries().join(hits, ["digest", "content"], "semi")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(xxhash64("digest"), lit(self.buckets)))

    def _changed(
        self, changes: DataFrame, operation: Callable[[Bucket, dict], None]
    ) -> DigestIndex:
        def update_bucket(
            key: tuple[pa.Scalar, ...], incoming: pa.Table, stored: pa.Table
        ) -> pa.Table:
            bucket = (
                Bucket(stored["entries"][0].as_py(), stored["slots"][0].as_py())
                if stored.num_rows
                else Bucket([])
            )
            for entry in incoming.drop_columns("bucket").to_pylist():
                operation(bucket, entry)
            return pa.table(
                [[key[0].as_py()], [bytes(bucket.filter)], [bucket.entries()]],
                schema=_BUCKET_SCHEMA,
            )

        cogrouped = (
            self._dealt(changes).groupBy("bucket").cogroup(self.table.groupBy("bucket"))
        )
        table, size = materialize_and_count(
            cogrouped.applyInArrow(update_bucket, from_arrow_schema(_BUCKET_SCHEMA)),
            each=F.size("entries"),
        )
        return DigestIndex(table, self.buckets, size, self.bucket_size)


class Bucket:
    """The mutable, in-memory filter and entries of one bucket, used while a task updates it."""

    def __init__(self, entries: list[dict], slots: bytes | None = None):
        self._stored: dict[int, dict[bytes, dict]] = {}
        for entry in entries:
            self._stored.setdefault(entry["digest"], {})[entry["content"]] = entry
        self.filter = (
            CuckooFilter(slots)
            if slots
            else CuckooFilter.holding(self._stored, capacity=256)
        )

    def entries(self) -> list[dict]:
        """Return all entries in the bucket."""
        return [
            entry
            for by_content in self._stored.values()
            for entry in by_content.values()
        ]

    def insert(self, entry: dict) -> None:
        """Insert an entry, or merge it into the existing entry with the same content."""
        digest = entry["digest"]
        content = entry["content"]
        if not (by_content := self._verified(digest)):
            self._stored[digest] = {content: entry}
            if not self.filter.add(digest):
                self.filter = CuckooFilter.holding(
                    self._stored, 2 * self.filter.capacity
                )
        elif existing := by_content.get(content):
            by_content[content] = min(existing, entry, key=_entry_sort_key) | {
                "copies": existing["copies"] + entry["copies"]
            }
        else:
            by_content[content] = entry

    def delete(self, entry: dict) -> None:
        """Remove the entry with this content, and its digest if no other entry shares it."""
        by_content = self._verified(entry["digest"])
        if by_content.pop(entry["content"], None) and not by_content:
            del self._stored[entry["digest"]]
            self.filter.remove(entry["digest"])

    def _verified(self, digest: int) -> dict[bytes, dict]:
        return self._stored.get(digest, {}) if digest in self.filter else {}


def _entry_sort_key(entry: dict) -> tuple:
    return -entry["n_chars"], entry["doc_id"] is None, entry["doc_id"], entry["row"]


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine duplicates map-side before the shuffle, so that large duplicate groups do not skew a bucket."""
    agg_options = pc.ScalarAggregateOptions(skip_nulls=False)
    for table in coalesce_batches(batches, _COMBINE_BUFFER_BYTES):
        ranked = table.sort_by(
            [("n_chars", "descending"), ("doc_id", "ascending"), ("row", "ascending")]
        )
        groups = ranked.group_by(["digest", "content"], use_threads=False)
        merged = groups.aggregate(
            [
                *((name, "first", agg_options) for name in _REPRESENTATIVE_FIELDS),
                ("copies", "sum"),
            ]
        )
        yield from merged.rename_columns(table.column_names).to_batches()
