"""Tests for the topic graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from groundswell.graph.centrality import page_rank
from groundswell.graph.communities import detect_communities
from groundswell.graph.components import connected_components
from groundswell.graph.itemsets import find_frequent_itemsets
from groundswell.graph.kins import NeighborCriteria
from groundswell.graph.overlap import TopicOverlaps, find_similar_topics
from groundswell.plans.topic_graph import topic_centrality, topic_communities
from tests import model
from tests.feeds import read_rows

WIDE = 6


@pytest.fixture(scope="module")
def baskets():
    """Generate many small baskets and a few overlapping wide ones that include additional topics."""
    rng = random.Random(0)
    names = [f"t{i}" for i in range(90)]
    small = [
        set(rng.sample(names[start : start + 8], rng.randint(1, 4)))
        for start in rng.choices(range(40), k=90)
    ]
    return small + [set(rng.sample(names, size)) for size in (7, 20, 45, 60)]


@pytest.fixture
def members(folder, baskets):
    return write_basket_members(folder, baskets)


def write_basket_members(folder, baskets):
    rows = [
        (basket_id, topic)
        for basket_id, basket in enumerate(baskets)
        for topic in basket
    ]
    return (folder / "members").write(
        folder.spark.createDataFrame(rows, "basket bigint, topic string")
    )


def group_topics_by_label(pairs) -> dict[str, frozenset]:
    groups = defaultdict(set)
    for topic, label in pairs:
        groups[label].add(topic)
    return {label: frozenset(topics) for label, topics in groups.items()}


def assert_valid_communities(rows, graph):
    total_weight = sum(weights.total() for weights in graph.values())

    def modularity_term(left, right):
        cross_weight = sum(
            weight
            for topic in left
            for other, weight in graph[topic].items()
            if other in right
        )
        degree_fractions = [
            sum(graph[topic].total() for topic in side) / total_weight
            for side in (left, right)
        ]
        return cross_weight / total_weight - np.prod(degree_fractions)

    communities = group_topics_by_label(row[:2] for row in rows)
    assert sorted(row.topic for row in rows) == sorted(graph)
    assert all(
        row[1:] == (min(communities[row.community]), len(communities[row.community]))
        for row in rows
    )
    for topics in communities.values():
        assert model.find_components(
            topics, [(a, b) for a in topics for b in graph[a] if b in topics]
        ) == {topics}
    assert all(
        2 * modularity_term(left, right) <= 0.005
        for left, right in combinations(communities.values(), 2)
    )
    heaviest_edges = [
        (topic, min(weights, key=lambda other: (-weights[other], other)))
        for topic, weights in graph.items()
    ]
    baseline = model.find_components(graph, heaviest_edges)
    assert (
        sum(modularity_term(c, c) for c in communities.values())
        >= sum(modularity_term(c, c) for c in baseline) - 1e-12
    )


@pytest.mark.parametrize("wide_baskets", [0, 20, 150])
def test_similar_topics_and_neighbours_are_exact_with_many_wide_baskets(
    folder, baskets, wide_baskets
):
    rng = random.Random(wide_baskets)
    names = [f"t{i}" for i in range(300)]
    starts = rng.choices(range(260), k=wide_baskets)
    baskets = baskets + [
        set(rng.sample(names[start : start + 40], rng.randint(7, 30)))
        for start in starts
    ]
    overlaps = TopicOverlaps(write_basket_members(folder, baskets), WIDE, block_size=32)
    graph = model.compute_edge_weights(baskets)

    basket_counts = Counter(topic for basket in baskets for topic in basket)
    expected = []
    for topic, weights in graph.items():
        scored = [
            (-n / (basket_counts[topic] + basket_counts[other] - n), other, n)
            for other, n in weights.items()
            if n >= 2
        ]
        expected += [
            (topic, rank, other, n, -score)
            for rank, (score, other, n) in enumerate(sorted(scored)[:5], 1)
        ]
    assert sorted(find_similar_topics(overlaps).collect()) == sorted(expected)
    assert dict(overlaps.neighbour_counts().collect()) == {
        topic: len(weights) for topic, weights in graph.items()
    }


@pytest.mark.parametrize(
    "wide",
    ["array(-1L)", "filter(sequence(-20L, -1L), basket -> hash(id, basket) % 2 = 0)"],
)
def test_candidates_per_topic_are_bounded_with_wide_baskets(spark, wide):
    members_df = spark.range(5000).selectExpr(
        f"explode(array_append({wide}, id div 2)) AS basket", "string(id) AS topic"
    )
    assert (
        TopicOverlaps(members_df)
        .best_link_candidates(NeighborCriteria(5, by_similarity=True))
        .count()
        <= 7 * 5000
    )


def test_page_rank_raises_when_not_converged(members):
    with pytest.raises(ArithmeticError, match="4 steps"):
        page_rank(members, max_steps=4)


def test_page_rank_does_not_broadcast_scores_between_iterations(
    members, stored, capsys
):
    baseline_scores = dict(page_rank(members, tolerance=0.05).collect())
    stored.clear()
    replicated_df = members.selectExpr("*", "explode(sequence(100, 199)) AS n")
    scores_df = page_rank(
        replicated_df.selectExpr(
            "1000 * basket + n AS basket", "concat(n, topic) AS topic"
        ),
        tolerance=0.05,
    )
    scores_df.explain()
    iteration_plans = [plan for plan in stored.values() if "AS moved" in plan]
    assert len(iteration_plans) > 1
    assert not any(
        "Broadcast" in plan for plan in [*iteration_plans, capsys.readouterr().out]
    )
    expected = {
        f"{n}{topic}": score / 100
        for topic, score in baseline_scores.items()
        for n in range(100, 200)
    }
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-9)


def test_frequent_itemsets_are_exact_with_wide_baskets(members, baskets):
    counts = Counter(
        topics
        for basket in baskets
        for n in (2, 3, 4)
        for topics in combinations(sorted(basket), n)
    )
    for min_support in (3, 5):
        itemsets = find_frequent_itemsets(
            members, min_baskets=min_support, wide=WIDE
        ).collect()
        expected = [(topics, n) for topics, n in counts.items() if n >= min_support]
        assert sorted((tuple(topics), n) for topics, n in itemsets) == sorted(expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [f"chain {n:04}" for n in range(600)]
    leaves = [f"leaf {n}" for n in range(300)]
    nodes = [*chain, *leaves, "hub", "alone", "looped"]
    edges = [
        *pairwise(chain),
        *((leaf, "hub") for leaf in leaves),
        ("looped", "looped"),
    ]
    components_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "topic string"),
        spark.createDataFrame(edges, "topic string, other string"),
    )
    assert set(
        group_topics_by_label(components_df.select("topic", "label").collect()).values()
    ) == model.find_components(nodes, edges)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_centrality_solves_page_rank_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    graph = model.compute_edge_weights(model.group_topics(read_rows(data_dir)))
    topics = sorted(graph)
    weights = np.array(
        [[graph[topic][other] for other in topics] for topic in topics], float
    )
    coefficients = np.eye(len(topics)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(topics), 0.15 / len(topics)))
    rows = sorted(topic_centrality(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [(topic, len(graph[topic])) for topic in topics]
    np.testing.assert_allclose([row.score for row in rows], expected, rtol=1e-8)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_communities_are_connected_and_merging_does_not_improve_modularity(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    graph = model.compute_edge_weights(model.group_topics(read_rows(data_dir)))
    assert_valid_communities(topic_communities(spark, data_dir).collect(), graph)


def test_communities_are_valid_with_wide_baskets(members, baskets):
    assert_valid_communities(
        detect_communities(members, wide=WIDE).collect(),
        model.compute_edge_weights(baskets),
    )
