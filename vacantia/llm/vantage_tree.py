"""Exact Hamming-radius search over 64-bit fingerprints, using a vantage-point tree.

Each node computes every fingerprint's Hamming distance to its vantage point. The outer branch takes distances above
a threshold, and the inner branch takes distances up to the threshold plus the search radius. By the triangle
inequality, the distances of two neighbouring fingerprints differ by at most the radius, so they share a branch and
no cross-branch comparisons are needed. The top levels of the tree partition fingerprints into overlapping shards;
each task builds the subtree for its own shard.

Near-duplicates of one text are roughly equidistant from any vantage point, so most would land in both branches.
Such dense nodes split the bits into ``radius + 1`` blocks instead. Two neighbouring fingerprints match exactly on
at least one block, so branching on each value of each block keeps every pair together.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.words import hash_uint64

# Unrelated fingerprints are about 32 +/- 4 bits from a vantage point, so a larger radius prunes nothing.
MAX_RADIUS = 4

LEAF_SIZE = 256
MAX_SHARD_SIZE = 1 << 22

# The shard tree is fitted on a sample. The sample affects only shard balance, never which pairs are found.
MAX_SAMPLE = 1 << 19
_SAMPLE_PER_SHARD = 64

_VANTAGE_TRIALS = 4
_BATCHES_PER_MERGE = 64
_NUM_DISTANCES = 65
_BIT_MASKS = np.int64(1) << np.arange(64)

# A split retains about 0.72 of the candidate pairs for unrelated fingerprints. Nodes above this limit are dense.
_MAX_PAIR_FRACTION = 0.8

# Hash buckets per shard's worth of points in a dense node, so that frequent values rarely collide.
_PIECES_PER_SHARD = 8


def _hamming_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count((points ^ others).view(np.uint64))


def _best_split(points: np.ndarray, radius: int) -> tuple[np.int64, int] | None:
    """Return the vantage point and threshold that minimise candidate pairs, or None if too dense to split."""
    vantages = points[
        np.linspace(0, len(points) - 1, _VANTAGE_TRIALS + 2, dtype=int)[1:-1]
    ]
    cum_counts = np.cumsum(
        [
            np.bincount(row, minlength=_NUM_DISTANCES)
            for row in _hamming_distances(points, vantages[:, None])
        ],
        1,
    )
    pair_counts = (
        cum_counts[:, radius:] ** 2
        + (len(points) - cum_counts[:, : _NUM_DISTANCES - radius]) ** 2
    )
    trial, threshold = divmod(int(pair_counts.argmin()), pair_counts.shape[1])
    return (
        (vantages[trial], threshold)
        if pair_counts[trial, threshold] <= _MAX_PAIR_FRACTION * len(points) ** 2
        else None
    )


def _branch_masks(
    points: np.ndarray, vantage, threshold, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks selecting the points in the inner and outer branches."""
    distances = _hamming_distances(points, vantage)
    return distances <= threshold + radius, distances > threshold


def _bit_blocks(points: np.ndarray, radius: int) -> np.ndarray:
    """Return ``radius + 1`` disjoint bit masks, assigning bits round-robin from most to least balanced."""
    imbalance = [
        abs(2 * np.count_nonzero(points & bit) - len(points)) for bit in _BIT_MASKS
    ]
    bits = _BIT_MASKS[np.argsort(imbalance, kind="stable")]
    return np.array(
        [np.bitwise_or.reduce(bits[block :: radius + 1]) for block in range(radius + 1)]
    )


def _duplicate_indices(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each value that occurs more than once."""
    order = np.argsort(values, kind="stable")
    _, starts, counts = np.unique(values[order], return_index=True, return_counts=True)
    return (
        order[start : start + count]
        for start, count in zip(starts[counts > 1], counts[counts > 1])
    )


def _most_frequent(values: np.ndarray) -> np.int64:
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[counts.argmax()]


def _find_pairs_within_radius(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield batches of pairs within ``radius``, as (2, n) arrays of indices into ``points``. Pairs may repeat."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        if len(indices) <= LEAF_SIZE:
            left, right = np.divmod(
                np.flatnonzero(_hamming_distances(values[:, None], values) <= radius),
                len(indices),
            )
            if (is_ordered := left < right).any():
                yield indices[np.stack([left[is_ordered], right[is_ordered]])]
        elif split := _best_split(values, radius):
            stack += [
                indices[branch] for branch in _branch_masks(values, *split, radius)
            ]
        else:
            for mask in _bit_blocks(values, radius):
                stack += [
                    indices[branch] for branch in _duplicate_indices(values & mask)
                ]


def find_component_minima(points: np.ndarray, radius: int) -> np.ndarray:
    """Return the minimum of each point's connected component. ``points`` must be distinct and sorted."""
    roots = np.arange(len(points))
    for batches in batched(
        _find_pairs_within_radius(points, radius), _BATCHES_PER_MERGE
    ):
        pairs = roots[np.concatenate(batches, axis=1)]
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
            pairs = roots[pairs]
    return points[roots]


@dataclass(frozen=True)
class ShardTree:
    """Top levels of the tree, one array entry per node. Children are contiguous from ``first``; leaves are shards.

    A dense node has one child per mask in ``masks``, for points that match the vantage point on that block. Other
    values of the block are hashed into ``pieces`` buckets, each an extra shard. ``pieces`` is 0 for all other nodes.
    """

    vantage: np.ndarray
    bound: np.ndarray
    first: np.ndarray
    pieces: np.ndarray
    masks: np.ndarray
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, samples_per_shard: int, radius: int
    ) -> "ShardTree":
        nodes, all_masks, queue = [], [], deque([sample])
        while queue:
            points, masks = queue.popleft(), np.zeros(radius + 1, np.int64)
            first_child = len(nodes) + len(queue) + 1
            # More than 2 ** radius distinct points vary in every block, so each child is smaller than its parent.
            if len(points) <= max(samples_per_shard, 2**radius):
                nodes.append((0, 0, -1, 0))
            elif split := _best_split(points, radius):
                nodes.append((*split, first_child, 0))
                queue += [
                    points[branch] for branch in _branch_masks(points, *split, radius)
                ]
            else:
                masks = _bit_blocks(points, radius)
                centre = np.bitwise_or.reduce(
                    [_most_frequent(points & mask) for mask in masks]
                )
                nodes.append(
                    (
                        centre,
                        0,
                        first_child,
                        _PIECES_PER_SHARD * len(points) // samples_per_shard,
                    )
                )
                queue += [points[(points ^ centre) & mask == 0] for mask in masks]
            all_masks.append(masks)
        return cls(*np.array(nodes, np.int64).T, np.array(all_masks), radius)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route points to shards, yielding parallel arrays of shard IDs and points one level at a time."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = (nodes >= len(self.first)) | (
                self.first.take(nodes, mode="clip") < 0
            )
            if is_leaf.any():
                yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            is_dense = self.pieces[nodes] > 0
            next_level = [
                *self._by_distance(nodes[~is_dense], points[~is_dense]),
                *self._by_block(nodes[is_dense], points[is_dense]),
            ]
            nodes, points = map(np.concatenate, zip(*next_level))

    def _by_distance(
        self, nodes: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for branch, in_branch in enumerate(
            _branch_masks(points, self.vantage[nodes], self.bound[nodes], self.radius)
        ):
            yield self.first[nodes[in_branch]] + branch, points[in_branch]

    def _by_block(
        self, nodes: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route points by bit block. A bucket's ID is the block's child ID plus a multiple of the node count."""
        for branch, masks in enumerate(self.masks[nodes].T):
            diff_bits = (points ^ self.vantage[nodes]) & masks
            bucket = (
                1
                + hash_uint64(diff_bits.view(np.uint64)).view(np.int64)
                % self.pieces[nodes]
            )
            yield self.first[nodes] + branch + len(self.first) * np.where(
                diff_bits == 0, 0, bucket
            ), points


def _fit_shard_tree(fingerprints: DataFrame, radius: int) -> ShardTree:
    """Fit a tree targeting at least one shard per core, and more if shards would exceed ``MAX_SHARD_SIZE``."""
    count = fingerprints.count()
    shard_size = min(
        max(
            count // fingerprints.sparkSession.sparkContext.defaultParallelism,
            LEAF_SIZE,
        ),
        MAX_SHARD_SIZE,
    )
    sample_modulus = max(shard_size // _SAMPLE_PER_SHARD, count // MAX_SAMPLE + 1)
    sample = (
        fingerprints.filter(F.xxhash64("fingerprint") % sample_modulus == 0)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    return ShardTree.fit(np.sort(sample), max(shard_size // sample_modulus, 1), radius)


def build_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (``one``, ``other``) edges with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values. Each shard links every point to
    the minimum of its component, so a dense cluster produces one edge per point per shard, not one per pair.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the distance must be between 0 and {MAX_RADIUS} bits")
    fingerprints = fingerprints.select("fingerprint")
    tree = _fit_shard_tree(fingerprints, radius)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shards, points in tree.route(batch["fingerprint"].to_numpy()):
                yield pa.record_batch({"shard": shards, "fingerprint": points})

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        minima = find_component_minima(points, radius)
        return pa.table({"one": minima, "other": points}).filter(minima != points)

    sharded_df = fingerprints.mapInArrow(
        assign_shards, "shard bigint, fingerprint bigint"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        build_shard_edges, "one bigint, other bigint"
    )
