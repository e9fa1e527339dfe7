"""Tests for rendezvous hashing: weighted distribution, stability under resharding and slot assignment."""

import zlib
from collections import Counter

import pytest

from groundswell.llm.jobs import shard_layout
from groundswell.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_of,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_docs_retained,
    make_docs_df,
    read_texts,
)

NUM_KEYS = 60_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (s, n) for s in sizes for n in range(sizes[s])
    )


def test_shard_sizes_are_proportional_to_weights(records):
    counts = dict(
        records.groupBy(shard_of("doc_id", {0: 1, 7: 2, 9: 5})).count().collect()
    )
    assert counts == pytest.approx(
        {0: NUM_KEYS / 8, 7: NUM_KEYS / 4, 9: NUM_KEYS * 5 / 8}, rel=0.03
    )


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        ({0: 1, 1: 3, 2: 1, 3: 1}, "to_shard", 1, 1 / 4),
    ],
    ids=["added", "removed", "heavier"],
)
def test_resharding_minimizes_moved_records(records, after, side, shard, share):
    moved_counts = dict(
        find_moved_records(records, 4, after).groupBy(side).count().collect()
    )
    assert moved_counts == pytest.approx({shard: share * NUM_KEYS}, rel=0.03)


@pytest.mark.usefixtures("many_slices")
def test_slots_are_contiguous_with_edge_case_rows_and_hot_key(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(99, "hot")] * 200,
        *((doc_id, "plain") for doc_id in range(100, 400)),
    ]
    docs = make_docs_df(spark, rows)
    sharded_docs = assign_shards(
        docs.selectExpr("*", "'old' AS shard", "'old' AS slot"), 3
    )
    assert_docs_retained(sharded_docs.drop("shard", "slot"), docs, rows)
    assignments = sharded_docs.select("doc_id", "shard", "slot").collect()
    assert_contiguous_slots(assignments)
    assert len({row[:2] for row in assignments}) == len(
        {row.doc_id for row in assignments}
    )
    assert assign_shards(make_docs_df(spark, []), 3).collect() == []


def test_write_shards_partitions_output_by_shard(spark, records, folder):
    write_shards(records.limit(50), (folder / "shards").path, 2)
    assert (
        spark.read.parquet((folder / "shards").path)
        .where(shard_of("doc_id", 2) == 1)
        .where("shard = 0")
        .isEmpty()
    )
    assert {"shard=0", "shard=1"} <= set((folder / "shards").names())


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_layouts(shards):
    with pytest.raises(ValueError, match="weight"):
        shard_of("doc_id", shards)


def test_job_reports_shard_layout_for_every_document(spark, small_dir):
    actual = shard_layout(spark, small_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_texts(small_dir)
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert_contiguous_slots(actual)
    assert all(row.grown_shard in (row.shard, 8) for row in actual)
    assert {row.grown_shard for row in actual} == set(range(9))
