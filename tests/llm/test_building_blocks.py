"""Tests for the helpers shared by the corpus operators."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from groundswell.llm import staging
from groundswell.llm.components import connected_components
from groundswell.llm.prefix_sums import with_prefix_sums
from groundswell.llm.ragged import RaggedArray
from groundswell.llm.salting import salted_join
from groundswell.llm.tiles import intersection_sizes
from groundswell.llm.words import shingle_sets, word_hashes
from tests import model
from tests.llm.corpus import to_multiset, max_partition_size, shingles


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé \n\t\x0b\xa0\x1c", max_size=30), max_size=6))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(row.tolist())
        for row in shingle_sets(word_hashes(pa.array(["skipped", *texts])[1:]), 5)
    ]
    reference = list(map(shingles, texts))
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]


def test_intersection_sizes_count_rare_and_frequent_elements():
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(30), 10), *rng.sample(range(20_000), 60)} for _ in range(330)
    ]

    def to_ragged_array(rows):
        return RaggedArray.of_sizes(
            np.array([x for row in rows for x in row], np.uint64),
            np.array(list(map(len, rows))),
        )

    left, right = sets[:130], sets[130:]
    assert intersection_sizes(
        to_ragged_array(left), to_ragged_array(right)
    ).tolist() == [[len(a & b) for b in right] for a in left]


def test_connected_components_handles_graph_too_large_for_one_task(spark, folder):
    rng = random.Random(0)
    chain = rng.sample(range(-1000, 1000), 400)
    edges = [
        *pairwise(chain),
        *((leaf, 2**63 - 1) for leaf in range(2000, 2200)),
        (5000, 5001),
        (6000, 6000),
    ]
    rng.shuffle(edges)
    components = defaultdict(set)
    graph = spark.createDataFrame(edges, "node long, other long")
    for node, label in connected_components(graph, folder, 80).collect():
        components[label].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, components.values())) == model.find_components(
        nodes, edges
    ) - {frozenset([6000])}


@pytest.mark.usefixtures("many_slices")
def test_prefix_sums_span_slices_and_support_null_keys(spark):
    df = spark.range(300).selectExpr(
        "id", "if(id % 10 = 0, 'rare', NULL) AS kind", "'kept' AS slice"
    )
    summed = with_prefix_sums(df, ["kind"], ["id"], base=col("id")).collect()
    assert len(summed) == 300
    for row in summed:
        assert row.base == sum(
            other.id for other in summed if other.kind == row.kind and other.id < row.id
        )
        assert row.slice == "kept"


@pytest.mark.usefixtures("shuffled_joins")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, folder, how):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 != 1 THEN id % 5000 END AS key"
    )
    df = spark.range(30_000).selectExpr(
        "id", key_expr, "'own' AS salt", "'own' AS Slices"
    )
    key_counts = (
        df.where("key IS NULL OR key < 4000")
        .groupBy("key")
        .count()
        .withColumn("hashed", lit("own"))
    )
    salted = salted_join(df, key_counts, "key", "count", how, folder)
    unsalted = df.join(key_counts, "key", how)
    assert salted.columns == unsalted.columns
    assert to_multiset(salted.collect()) == to_multiset(unsalted.collect())
    assert max_partition_size(salted) < 6000 < 10_000 < max_partition_size(unsalted)


@pytest.mark.parametrize(("own_size", "megabytes"), [("8m", 8), (None, 2)])
def test_arrow_batches_are_small_unless_session_overrides_limit(
    spark, folder, own_size, megabytes
):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    if own_size:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_size)
    texts = session.range(200, numPartitions=1).selectExpr(
        "repeat(id % 10, 100000) AS text"
    )
    (max_batch_bytes,) = (
        staging.store(texts.mapInArrow(measure_batch_sizes, "size long"), folder)
        .agg(F.max("size"))
        .first()
    )
    assert round(max_batch_bytes / 2**20) == megabytes


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr(staging, "BROADCAST_ENTRIES", 10)
    for size, is_broadcast in ((10, True), (11, False)):
        staging.materialize_lookup(spark.range(size), folder).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == is_broadcast
