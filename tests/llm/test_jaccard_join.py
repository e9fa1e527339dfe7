"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from itertools import combinations

import pytest

from groundswell.llm import jaccard_join, tiles
from groundswell.llm.jaccard_join import find_jaccard_groups
from groundswell.llm.jobs import near_copy_groups
from groundswell.llm.jobs_sql import NEAR_DUPLICATE_GROUPS_SQL
from groundswell.llm.tiles import (
    SimilarityConfig,
    find_candidate_sets,
    plan_tiles,
    find_similar_components,
)
from tests import model
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    are_similar,
    to_multiset,
    apply_random_edits,
    make_docs_df,
    make_random_text,
    shingles,
)


def brute_force_similar_pairs(rows) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    small_set_indices = [
        i for i, shingle_set in enumerate(sets) if len(shingle_set) < 10_000
    ]
    edges = [
        (a, b)
        for a, b in combinations(small_set_indices, 2)
        if are_similar(sets[a], sets[b])
    ]
    expected = []
    for component in model.find_components(range(len(rows)), edges):
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        for member in component:
            degree = sum(member in edge for edge in edges)
            expected.append(
                (
                    rows[member][0],
                    len(sets[member]),
                    min_doc_id,
                    degree,
                    rows[member][0] == min_doc_id,
                )
            )
    return expected


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    story_words = make_random_text("story", 300).split()
    footer = make_random_text("footer", 30)
    texts = [
        *(
            " ".join(make_random_text("edge", 104).split()[:length])
            for length in (104, 84, 67)
        ),
        *(" ".join(story_words[start : start + 100]) for start in range(0, 200, 8)),
        *(
            apply_random_edits(make_random_text("family", 120), seed, seed % 4)
            for seed in range(90)
        ),
        *(f"{make_random_text(seed, seed % 9)}\n{footer}" for seed in range(40)),
        *(f"{make_random_text(seed)}\n{footer}" for seed in range(40, 70)),
        *(
            f"{make_random_text('template', 60)} {make_random_text(seed, seed % 10)}"
            for seed in range(100, 140)
        ),
        *(
            f"{make_random_text('loose template', 60)} {make_random_text(seed, 8)}"
            for seed in range(5)
        ),
        *[
            "Two Words",
            "two\twords",
            "two words more",
            "ÉTÉ",
            "éTÉ",
            "a " * 5,
            "a " * 50,
            "a " * 4,
        ],
    ]
    null_id_rows = [
        (None, apply_random_edits(make_random_text("family", 120), 1, 1)),
        (None, make_random_text("twice") + " more"),
    ]
    return [
        *EDGE_CASE_ROWS,
        *zip(rng.sample(range(100, 999), len(texts)), texts),
        *null_id_rows,
    ]


@pytest.mark.parametrize(
    ("similarity", "stripe_words"),
    [(SimilarityConfig(), 500_000), (SimilarityConfig(block_rows=8), 3000)],
    ids=["whole", "split"],
)
def test_link_counts_and_components_match_brute_force(spark, similarity, stripe_words):
    rows = make_edge_case_corpus()
    actual = (
        find_jaccard_groups(make_docs_df(spark, rows), similarity, stripe_words)
        .drop("text_key")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(brute_force_similar_pairs(rows))


def test_hot_key_is_split_into_bounded_blocks_covering_all_pairs(spark, folder):
    postings = spark.range(2000).selectExpr(
        "id AS node", "10L AS size", "explode(array(-1L, id)) AS key"
    )
    tile_assignments = plan_tiles(
        find_candidate_sets(postings, folder), SimilarityConfig(block_rows=250), folder
    )
    block_pair_counts = tile_assignments.groupBy("block", "other").count().collect()
    assert len(block_pair_counts) == 8 * 8
    assert max(row["count"] for row in block_pair_counts) < 320


@pytest.fixture
def routed(monkeypatch) -> list[int]:
    """Record the input row count of each ``multiply_tiles`` call."""
    counts = []
    original_multiply = tiles.multiply_tiles
    for module in (tiles, jaccard_join):
        monkeypatch.setattr(
            module,
            "multiply_tiles",
            lambda *args: counts.append(args[1].count()) or original_multiply(*args),
        )
    return counts


def test_templated_documents_are_linked_without_pairwise_comparison(spark, routed):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{make_random_text('template')} ', id) AS text"
    )
    assert find_jaccard_groups(docs).select(
        "component_id", "n_links"
    ).distinct().collect() == [(0, 5999)]
    assert routed == [0]


def test_components_match_brute_force_without_link_counting(spark, routed):
    rows = make_edge_case_corpus()
    actual = (
        find_jaccard_groups(
            make_docs_df(spark, rows), SimilarityConfig(block_rows=8), count_links=False
        )
        .drop("text_key")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (*fields, is_kept) for *fields, _, is_kept in brute_force_similar_pairs(rows)
    )
    assert len(routed) == 2


def test_similar_components_prunes_comparisons_within_a_component(
    spark, folder, routed
):
    # Each set has ten elements. Nodes 0 and 1 share the blocking key but are not similar to any other node.
    base_elements_expr = (
        "if(id < 2, transform(sequence(1, 9), n -> 100 * id + n + 10), sequence(1, 9))"
    )
    members_expr = f"unhex(array_join(transform(array_append({base_elements_expr}, 1000 + id), n -> lpad(hex(n), 16, '0')), ''))"
    sets = spark.range(3000).selectExpr(
        "id AS node", "10L AS size", "1 AS weight", f"{members_expr} AS members"
    )
    candidates = find_candidate_sets(
        sets.selectExpr("node", "size", "7L AS key"), folder
    )
    labels = find_similar_components(
        candidates, sets, SimilarityConfig(block_rows=30), folder
    ).collect()
    assert sorted(node for node, _ in labels) == list(range(2, 3000))
    assert len({label for _, label in labels}) == 1
    assert sum(routed) < 5 * 3000


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(NEAR_DUPLICATE_GROUPS_SQL, small_dir)
    assert False in expected["kept"].to_pylist()
    assert_tables_equal(near_copy_groups(spark, small_dir).toArrow(), expected)
