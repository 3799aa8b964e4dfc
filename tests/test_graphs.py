"""Tests comparing graph operators with brute-force reference implementations."""

import itertools
import random
from collections import defaultdict

import pytest

from tallyhouse.operators import distances, shared_groups
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.shared_groups import page_rank
from tallyhouse.sources.scratch import Scratch
from tests.compare import collect_sorted_rows
from tests.datasets import create_dataframe


def build_adjacency(memberships):
    groups = defaultdict(set)
    neighbours = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    for member, group in memberships:
        neighbours[member] |= groups[group] - {member}
    return neighbours


def compute_bfs_distances(source_node, neighbours):
    distance_by_node, frontier = {source_node: 0}, {source_node}
    for depth in itertools.count(1):
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - distance_by_node.keys()
        if not frontier:
            return distance_by_node
        distance_by_node |= dict.fromkeys(frontier, depth)


def generate_overlapping_groups():
    """Return memberships with large overlapping groups, duplicate groups, a hub and isolated nodes."""
    rng = random.Random(5)
    sizes = [30, 20, 20, 12, 9, 7, 6, *(rng.randint(1, 4) for _ in range(40))]
    groups = [rng.sample(range(1, 60), size) for size in sizes]
    groups = [
        *groups,
        groups[1],
        *([0, *group] for group in groups[::2]),
        [100],
        [101],
        [101],
    ]
    return [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]


def assert_exact_page_rank(spark, memberships, iterations=2):
    neighbours = build_adjacency(memberships)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        dangling_mass = sum(
            score for member, score in scores.items() if not neighbours[member]
        )
        scores = {
            member: (0.15 + 0.85 * dangling_mass) / len(scores)
            + 0.85
            * sum(
                scores[neighbour] / len(neighbours[neighbour]) for neighbour in adjacent
            )
            for member, adjacent in neighbours.items()
        }
    with Scratch(spark) as scratch:
        memberships_df = create_dataframe(spark, memberships, "member int, group int")
        result_df = page_rank(memberships_df, scratch, iterations)
        assert collect_sorted_rows(result_df, "member", "neighbours", "score") == [
            (member, len(neighbours[member]), pytest.approx(scores[member], rel=1e-12))
            for member in sorted(scores)
        ]


@pytest.mark.parametrize(
    ("listed", "per_member"), [(0, 1000), (5, 1000), (5, 4), (1000, 1000)]
)
def test_page_rank_is_exact_for_any_large_group_threshold(
    spark, at_scale, monkeypatch, listed, per_member
):
    monkeypatch.setattr(shared_groups, "MAX_LISTED_GROUP", listed)
    monkeypatch.setattr(shared_groups, "MAX_LARGE_GROUPS_PER_MEMBER", per_member)
    assert_exact_page_rank(spark, generate_overlapping_groups())


def test_page_rank_is_exact_for_many_overlapping_large_groups(spark):
    rng = random.Random(6)
    memberships = [
        (member, group)
        for group in range(36)
        for member in rng.sample(range(3000), 300)
    ]
    assert_exact_page_rank(spark, memberships)


@pytest.mark.parametrize(("steps", "listed"), [(3, 0), (200, 20)])
def test_shortest_distances_match_bfs_on_a_long_chain(
    spark, monkeypatch, steps, listed
):
    monkeypatch.setattr(distances, "MAX_LISTED_FRONTIER", listed)
    chain = [
        (200 + member, 1000 + link)
        for link in range(steps)
        for member in (link, link + 1)
    ]
    memberships = [*generate_overlapping_groups(), (200, 3), *chain]
    with Scratch(spark) as scratch:
        memberships_df = create_dataframe(spark, memberships, "member int, group int")
        distances_df = distances.compute_shortest_distances(
            memberships_df, create_dataframe(spark, [(0,)], "member int"), scratch
        )
        assert collect_sorted_rows(distances_df) == sorted(
            compute_bfs_distances(0, build_adjacency(memberships)).items()
        )


def test_connected_components_handle_a_long_chain_and_a_hub(spark):
    chain = random.Random(9).sample(range(1000), 600)
    edges = [*itertools.pairwise(chain), *((5000, leaf) for leaf in range(5001, 5200))]
    edges += [(-1, -2), (-2, -1), (-1, -2), (7000, 7000)]
    with Scratch(spark) as scratch:
        component_rows = collect_sorted_rows(
            connected_components(
                create_dataframe(spark, edges, "a bigint, b bigint"), scratch
            )
        )
    components = defaultdict(set)
    for node, component in component_rows:
        components[component].add(node)
    assert len(component_rows) == 802
    assert sorted(components.values(), key=len) == [
        {-1, -2},
        set(range(5000, 5200)),
        set(chain),
    ]
