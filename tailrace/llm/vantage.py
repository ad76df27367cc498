"""Find all close pairs of 64-bit fingerprints with a vantage-point tree.

Each node splits its fingerprints by Hamming distance to one of them, the vantage point. Those above
a threshold near the median form the outer child, and those up to the threshold plus the search
radius form the inner child. By the triangle inequality, two fingerprints within the radius of each
other differ by at most the radius in that distance, so they share a child and no pairs need to be
compared across children.

The top levels of the tree are fitted on a bounded sample and route every fingerprint to its shards
in one pass and one shuffle. Each task then continues splitting its shard locally. The sample only
affects shard balance: the result is exact for any vantage points and thresholds.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailrace.llm.sampling import uniform

MIN_SHARD_SIZE, MAX_SHARD_SIZE = 5_000, 2_000_000
# Approximate sample size per shard, and the cap on the total sample. These are enough to keep
# shards at their target size for up to about 60 billion distinct fingerprints.
SAMPLE_PER_SHARD, MAX_SAMPLE = 200, 1_000_000

_MIN_SAMPLES_PER_SHARD = 32
_VANTAGE_TRIALS = 8
# Do not split a shard if a child would keep more than this fraction. That only happens for a
# cluster about as wide as the radius, which can contain few distinct fingerprints.
_MAX_CHILD_FRACTION = 0.8
_LEAF_SIZE = 256
# Within a task, a split must leave at most this fraction of the comparisons.
_MAX_WORK_FRACTION = 0.9
# Approximate cost of one fingerprint lookup, measured in comparisons.
_LOOKUP_COST = 16
_COMPARISON_BATCH_SIZE = 2**21


def find_close_pairs(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of fingerprints within Hamming distance ``radius``."""

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        a, b = np.hstack([np.empty((2, 0), int), *_iter_close_pairs(points, radius)])
        return pa.table({"a": points[a], "b": points[b]})

    by_shard = assign_overlapping_shards(fingerprints, radius, shard_size).groupBy(
        "node"
    )
    return by_shard.applyInArrow(find_shard_pairs, "a long, b long").distinct()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as ``find_close_pairs``.

    At most one edge is emitted per shard member.
    """

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        parent = np.arange(len(points))
        for a, b in _iter_close_pairs(points, radius):
            _union_components(parent, a, b)
        non_roots = np.flatnonzero(parent != np.arange(len(points)))
        return pa.table(
            {"a": points[_find_roots(parent, non_roots)], "b": points[non_roots]}
        )

    by_shard = assign_overlapping_shards(fingerprints, radius, shard_size).groupBy(
        "node"
    )
    return by_shard.applyInArrow(find_shard_edges, "a long, b long")


def assign_overlapping_shards(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Assign materialized, distinct fingerprints to tree nodes so every close pair shares a node.

    The default shard size targets one shard per core, within fixed bounds. Larger shards mean
    fewer tree levels, each of which replicates about 20% of the fingerprints at a radius of two.
    """
    total = fingerprints.count()
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    shard_size = shard_size or min(max(total // cores, MIN_SHARD_SIZE), MAX_SHARD_SIZE)
    sample_rate = min(SAMPLE_PER_SHARD / shard_size, MAX_SAMPLE / max(total, 1), 1)
    points = fingerprints.select("fingerprint")
    sample = (
        points.filter(uniform("fingerprint") < sample_rate)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    # Target 20% below the shard size to allow for sampling error.
    leaf_size = max(0.8 * sample_rate * shard_size, _MIN_SAMPLES_PER_SHARD)
    tree = _TopOfTree.fit(np.sort(sample), radius, leaf_size)
    return points.mapInArrow(tree.route, "node long, fingerprint long")


@dataclass(frozen=True)
class _TopOfTree:
    """The top levels of the tree, stored as arrays indexed by node, with the root at index 0.

    ``inner`` holds the index of the inner child, or 0 for a leaf. The outer child is the next node.
    """

    vantages: np.ndarray
    cuts: np.ndarray
    inner: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, leaf_size: float) -> "_TopOfTree":
        nodes, rng = [(0, 0, 0)], np.random.default_rng(0)
        pending = deque([(0, sample.view(np.uint64))])
        while pending and len(nodes) < 2 * MAX_SAMPLE:
            node, points = pending.popleft()
            if len(points) > leaf_size:
                trials = (
                    _split_by_vantage_point(points, radius, rng)
                    for _ in range(_VANTAGE_TRIALS)
                )
                split = min(trials, key=lambda trial: max(trial.shares()))
                if max(split.shares()) <= _MAX_CHILD_FRACTION:
                    nodes[node] = (split.vantage, split.cut, len(nodes))
                    pending += enumerate(
                        [points[split.inner], points[split.outer]], len(nodes)
                    )
                    nodes += [(0, 0, 0)] * 2
        vantages, cuts, inner = np.array(nodes, np.uint64).T
        return cls(vantages, cuts.astype(np.int16), inner.astype(np.int64), radius)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            node = np.zeros(len(points), np.int64)
            while len(points):
                is_leaf = self.inner[node] == 0
                yield pa.record_batch(
                    {"node": node[is_leaf], "fingerprint": points[is_leaf]}
                )
                points, node = points[~is_leaf], node[~is_leaf]
                distance = np.bitwise_count(
                    points.view(np.uint64) ^ self.vantages[node]
                )
                inner = distance <= self.cuts[node] + self.radius
                outer = distance > self.cuts[node]
                points = np.append(points[inner], points[outer])
                node = np.append(self.inner[node[inner]], self.inner[node[outer]] + 1)


class _Split(NamedTuple):
    vantage: int
    cut: int
    inner: np.ndarray
    outer: np.ndarray

    def shares(self) -> tuple[float, float]:
        return self.inner.mean(), self.outer.mean()


def _split_by_vantage_point(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> _Split:
    """Split by a random vantage point, at the threshold that minimizes the larger child's size."""
    vantage = points[rng.integers(len(points))]
    distance = np.bitwise_count(points ^ vantage)
    cum_counts = np.cumsum(np.bincount(distance, minlength=65 + radius))
    cut = int(np.maximum(cum_counts[radius:], len(points) - cum_counts[:65]).argmin())
    return _Split(int(vantage), cut, distance <= cut + radius, distance > cut)


def _iter_close_pairs(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices a < b of close pairs in sorted ``points``. Pairs may repeat across leaves."""
    points = points.view(np.uint64)
    rng = np.random.default_rng(0)
    neighbour_count = sum(math.comb(64, flips) for flips in range(1, radius + 1))
    pending = [np.arange(len(points))]
    while pending:
        indices = pending.pop()
        node_points = points[indices]
        if len(node_points) > _LEAF_SIZE:
            split = _split_by_vantage_point(node_points, radius, rng)
            if sum(fraction**2 for fraction in split.shares()) <= _MAX_WORK_FRACTION:
                pending += [indices[split.inner], indices[split.outer]]
                continue
        search = (
            _find_pairs_by_lookup
            if len(node_points) > _LOOKUP_COST * neighbour_count
            else _find_pairs_brute_force
        )
        for a, b in search(node_points, radius):
            yield indices[a[a < b]], indices[b[a < b]]


def _find_pairs_brute_force(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    step = max(1, _COMPARISON_BATCH_SIZE // len(points))
    for start in range(0, len(points), step):
        is_close = (
            np.bitwise_count(points[start : start + step, None] ^ points[start:])
            <= radius
        )
        a, b = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
        yield start + a, start + b


def _find_pairs_by_lookup(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search a large, dense leaf, such as a cluster of near-duplicates, in near-linear time."""
    bits = [1 << position for position in range(64)]
    for flips in range(1, radius + 1):
        for mask in map(sum, combinations(bits, flips)):
            targets = points ^ np.uint64(mask)
            position = np.searchsorted(
                points[:-1].view(np.int64), targets.view(np.int64)
            )
            matches = np.flatnonzero(points[position] == targets)
            yield matches, position[matches]


def _union_components(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parent, a)
        b = _find_roots(parent, b)
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        np.minimum.at(parent, b, a)


def _find_roots(parent: np.ndarray, indices: np.ndarray) -> np.ndarray:
    while not np.array_equal(parent[indices], ancestors := parent[parent[indices]]):
        parent[indices] = ancestors
    return ancestors
