"""Tests for the cuckoo filter, the digest index and exact deduplication."""

import hashlib
import random
from collections import defaultdict

import pytest

from groundswell.llm import staging
from groundswell.llm.cuckoo import CuckooFilter
from groundswell.llm.digest_index import Bucket, DigestIndex
from groundswell.llm.exact_dedup import (
    build_digest_records,
    drop_exact_copies,
    exact_groups,
)
from groundswell.llm.jobs import exact_copy_groups
from groundswell.llm.jobs_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_docs_retained,
    to_multiset,
    make_docs_df,
    words,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (21, "a b"),
        (20, "a\tb"),
        (19, "ab"),
        (18, "A b"),
        (17, "a\xa0b"),
        (None, "a\nb"),
    ],
    *[(30, "🎲 é"), (31, "🎲  é"), (40, "cd"), (None, "c d")],
    *((doc_id, "a third of all rows") for doc_id in range(1000, 1300)),
    *((doc_id, f"text {doc_id % 550}") for doc_id in range(2000, 2600)),
]


def group_duplicates(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(words(text))].append((doc_id, text))
    return groups


def entry(digest: int, content: bytes, doc_id: int = 0) -> dict:
    return {
        "digest": digest,
        "content": content,
        "n_chars": 1,
        "doc_id": doc_id,
        "row": 0,
        "copies": 1,
    }


def test_cuckoo_filter_membership_false_positive_rate_and_deletion():
    rng = random.Random(0)
    inserted, absent = (
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in (7500, 50_000)
    )
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.holding(inserted)))
    assert cuckoo_filter.capacity == 8192
    assert all(digest in cuckoo_filter for digest in inserted)
    assert sum(digest in cuckoo_filter for digest in absent) < 25
    for digest in inserted[:5000]:
        cuckoo_filter.remove(digest)
    assert all(digest in cuckoo_filter for digest in inserted[5000:])
    assert sum(digest in cuckoo_filter for digest in inserted[:5000]) < 5


def test_bucket_rebuilds_filter_on_overflow():
    rng, bucket = random.Random(1), Bucket([])
    digests = [rng.getrandbits(63) for _ in range(3000)]
    initial_capacity = bucket.filter.capacity
    for digest in digests * 2:
        bucket.insert(entry(digest, b"same"))
    assert bucket.filter.capacity > 3000 > initial_capacity
    assert sorted(
        (record["digest"], record["copies"]) for record in bucket.entries()
    ) == [(d, 2) for d in sorted(digests)]


def test_hash_collisions_do_not_merge_different_content():
    bucket = Bucket([])
    digest = 7 << 48
    colliding_digest = 7 << 48 | 1 << 40
    bucket.insert(entry(digest, b"one"))
    assert colliding_digest in bucket.filter
    bucket.delete(entry(colliding_digest, b"one"))
    bucket.insert(entry(colliding_digest, b"two"))
    bucket.insert(entry(digest, b"three"))
    bucket.delete(entry(digest, b"one"))
    bucket.insert(entry(digest, b"three", doc_id=-1))
    assert bucket.entries() == [
        entry(digest, b"three", doc_id=-1) | {"copies": 2},
        entry(colliding_digest, b"two"),
    ]


@pytest.mark.parametrize("compare_texts", [False, True])
def test_exact_groups_match_brute_force(spark, compare_texts):
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in group_duplicates(ROWS).items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    actual = exact_groups(make_docs_df(spark, ROWS), compare_texts, bucket_size=64)
    assert to_multiset(actual.drop("text_key").collect()) == to_multiset(expected)


@pytest.mark.parametrize("broadcast_entries", [0, 1000])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_entries):
    monkeypatch.setattr(staging, "BROADCAST_ENTRIES", broadcast_entries)
    docs = make_docs_df(spark, ROWS)
    assert_docs_retained(
        drop_exact_copies(docs),
        docs,
        [group[0] for group in group_duplicates(ROWS).values()],
    )


def test_saved_index_supports_insert_delete_and_lookup(spark, folder):
    def make_records(numbers, id_offset=0):
        return build_digest_records(
            make_docs_df(
                spark, [(id_offset + number, f"text {number}") for number in numbers]
            )
        )

    initial_index = DigestIndex.empty(spark, bucket_size=16).insert(
        make_records(range(20))
    )
    initial_index.insert(make_records(range(10, 200), id_offset=1000)).delete(
        make_records([*range(15), 999])
    ).save(folder / "index")
    index = DigestIndex.load(folder / "index").insert(make_records([3], id_offset=5000))
    assert (initial_index.size, initial_index.buckets, index.size, index.buckets) == (
        20,
        1,
        186,
        14,
    )
    matches = (
        index.lookup(make_records([2, 3, 3, 17, 150, 777]))
        .select("doc_id", "copies")
        .collect()
    )
    assert sorted(matches) == [(17, 2), (1150, 1), (5003, 1)]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(EXACT_DUPLICATE_GROUPS_SQL, medium_dir)
    assert_tables_equal(exact_copy_groups(spark, medium_dir).toArrow(), expected)
