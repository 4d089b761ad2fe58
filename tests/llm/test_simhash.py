"""Tests for SimHash fingerprints, exact Hamming radius search and near-duplicate grouping."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    brute_force_components,
    generate_prose,
    simhash,
    add_conflicting_columns,
)
from tests.support import collect_dicts, read_input_rows, table, collect_sorted_tuples
from vacantia.llm import vantage_tree
from vacantia.llm.components import connected_components
from vacantia.llm.queries import simhash_groups
from vacantia.llm.simhash import drop_near_duplicates, near_duplicate_groups


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def generate_fingerprints() -> list[int]:
    """Generate random walks that flip 1-3 bits per step, plus a cluster too dense for a vantage point to split."""
    rng, points = random.Random(5), set()
    for _ in range(300):
        point = rng.getrandbits(64)
        for _ in range(5):
            points.add(
                point := point
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
    return sorted(map(signed, points | {point ^ low_bits for low_bits in range(512)}))


def generate_near_duplicates(count: int, max_flips: int) -> np.ndarray:
    """Generate distinct fingerprints that differ from a base fingerprint in at most ``max_flips`` bits."""
    bit_masks = np.int64(1) << np.random.default_rng(3).integers(
        0, 64, (count, max_flips)
    )
    return np.unique(np.bitwise_or.reduce(bit_masks, axis=1) ^ 0x0123456789ABCDEF)


def shard_members(tree: vantage_tree.ShardTree, points: np.ndarray) -> list[np.ndarray]:
    shards, routed_points = map(np.concatenate, zip(*tree.route(points)))
    return [
        np.searchsorted(points, routed_points[shards == shard])
        for shard in np.unique(shards)
    ]


def within_hamming_distance(radius: int):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= radius


def expected_groups(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    group_by_fingerprint = brute_force_components(
        {value for _, value in fingerprints}, within_hamming_distance(2)
    )
    min_id_by_group = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_group.setdefault(group_by_fingerprint[value], doc_id)
    return Counter(
        (doc_id, value, min_id_by_group.get(group_by_fingerprint[value]))
        for doc_id, value in fingerprints
    )


def partition(assignments: list[tuple]) -> set[frozenset]:
    nodes_by_component = {}
    for node, component in assignments:
        nodes_by_component.setdefault(component, set()).add(node)
    return set(map(frozenset, nodes_by_component.values()))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_vantage_tree_matches_brute_force(radius):
    points = generate_fingerprints()
    group_by_point = brute_force_components(points, within_hamming_distance(radius))
    min_by_group = {group: min(group) for group in set(group_by_point.values())}
    assert vantage_tree.find_component_minima(np.array(points), radius).tolist() == [
        min_by_group[group_by_point[p]] for p in points
    ]


def test_neighbors_share_a_shard_and_shards_are_small():
    points = np.array(generate_fingerprints())
    shards_by_point = {}
    for shards, routed_points in vantage_tree.ShardTree.fit(points[::7], 10, 2).route(
        points
    ):
        for shard, point in zip(shards.tolist(), routed_points.tolist()):
            shards_by_point.setdefault(point, set()).add(shard)
    are_neighbors = within_hamming_distance(2)
    assert all(
        shards_by_point[left] & shards_by_point[right]
        for left, right in combinations(shards_by_point, 2)
        if are_neighbors(left, right)
    )
    assert len(shards_by_point) == len(points)
    assert (
        np.median(
            list(
                Counter(
                    shard
                    for point_shards in shards_by_point.values()
                    for shard in point_shards
                ).values()
            )
        )
        < len(points) / 10
    )


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_all_pairs_within_radius_are_colocated_and_found(radius):
    points = generate_near_duplicates(2500, 3)
    within_radius = (
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= radius
    )
    colocated = np.zeros_like(within_radius)
    actual = np.eye(len(points), dtype=bool)
    for members in shard_members(
        vantage_tree.ShardTree.fit(points[::9], 10, radius), points
    ):
        assert len(set(members)) == len(members)
        colocated[np.ix_(members, members)] = True
    for left, right in vantage_tree._find_pairs_within_radius(points, radius):
        actual[left, right] = actual[right, left] = True
    assert (
        within_radius.sum() > len(points)
        and colocated[within_radius].all()
        and np.array_equal(actual, within_radius)
    )


@pytest.mark.parametrize(
    "points",
    [generate_near_duplicates(60_000, 5), np.arange(1 << 15)],
    ids=["any_bits", "few_bits"],
)
def test_large_near_duplicate_group_is_split_across_shards(points):
    shard_sizes = list(
        map(len, shard_members(vantage_tree.ShardTree.fit(points[::17], 64, 2), points))
    )
    assert max(shard_sizes) < len(points) / 10 and sum(shard_sizes) < 8 * len(points)


def test_components_across_shards_match_brute_force(spark):
    points = generate_fingerprints()
    edges_df = vantage_tree.build_hamming_edges(
        table(spark, "fingerprint bigint", [{"fingerprint": p} for p in points]), 2
    )
    expected = {
        group
        for group in brute_force_components(points, within_hamming_distance(2)).values()
        if len(group) > 1
    }
    assert partition(collect_sorted_tuples(connected_components(edges_df))) == expected


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(999, leaf) for leaf in range(100, 300)]
        + [(7, 6), (-1, -1)]
    )
    edges_df = table(
        spark,
        "one bigint, other bigint",
        [{"one": src, "other": dst} for src, dst in edges],
    )
    expected = {
        frozenset(range(41)),
        frozenset([*range(100, 300), 999]),
        frozenset([-1]),
    }
    assert partition(collect_sorted_tuples(connected_components(edges_df))) == expected


def test_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(spark):
    article = generate_prose(1, 3000)
    duplicate_text = generate_prose(2, 50)
    null_id_text = generate_prose(3, 50)
    rows = [
        (-4, article + " more"),
        (5, article.upper().lower()),
        (None, article),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, "else"),
    ]
    rows += [
        (None, null_id_text),
        (8, generate_prose(4, 90_000)),
        *enumerate(EDGE_CASE_TEXTS, 10),
        *((n, duplicate_text) for n in range(30, 60)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "fingerprint", "key", "_key", "count", "_position"
    )
    expected = expected_groups(rows)
    actual = row_multiset(
        near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert actual == Counter(
        {
            (doc_id, signed(fingerprint), component_id): n
            for (doc_id, fingerprint, component_id), n in expected.items()
        }
    )
    assert (None, signed(simhash(article)), -4) in actual

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_deduped = Counter(
        (doc_id, "mine")
        for doc_id, _, component_id in expected
        if doc_id == component_id
    )
    assert row_multiset(deduped_df, "doc_id", "_position") == expected_deduped


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force(spark, medium_data):
    expected = expected_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_input_rows(medium_data, "documents")
        ]
    )
    actual = collect_sorted_tuples(simhash_groups(spark, medium_data))
    assert actual == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
