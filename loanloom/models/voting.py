"""Vectorized batch inference over all trees of a forest.

Scoring time is dominated by the step from a node to its child, so that step is optimized. Values
and thresholds are replaced by their ranks among the forest's thresholds, and each node is
bit-packed into one integer. From high to low bits, the fields are the left child index, the
complement of the threshold rank, and the feature index. Adding a rank above the threshold's carries
into the child index, which selects the adjacent right child. A leaf points to itself and never
carries.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from loanloom.models.trees import Tree, iter_trees

# Chunk size at which the working arrays fit in the CPU cache.
_ROWS_PER_WALK = 12_000

# Filtering out rows that have reached a leaf costs about as much as two traversal steps.
_STEPS_PER_COMPACTION = 6


class RankedTree(NamedTuple):
    """A bit-packed tree with the root first and sibling nodes adjacent."""

    nodes: np.ndarray
    value: np.ndarray


class TreeEnsemble:
    """A forest of ``trees`` over ``width`` features, stored at 16 bytes per node."""

    def __init__(self, trees: Iterable[Tree], width: int):
        trees = list(trees)
        split_keys = np.unique(
            np.concatenate([_distinct_splits(tree) for tree in trees])
        )
        thresholds = split_keys.astype(np.uint32).view(np.float32)
        by_feature = np.split(
            thresholds, (split_keys >> 32).searchsorted(np.arange(1, width))
        )
        self._cuts = [np.sort(values) for values in by_feature]
        self._thresholds = np.unique(thresholds)
        self._ranks = [
            self._thresholds.searchsorted([*split_points, np.nan])
            for split_points in self._cuts
        ]
        self._rank_shift = width.bit_length()
        self._child_shift = self._rank_shift + len(self._thresholds).bit_length()
        self.trees = [self._ranked(trees.pop(0)) for _ in range(len(trees))]

    def votes(self, features: np.ndarray) -> np.ndarray:
        """Sum the leaf values across all trees for each row of a float32 feature matrix."""
        unique_rows, inverse = self.distinct_rows(features)
        return sum(
            tree.value.take(self.leaves(tree, unique_rows)) for tree in self.trees
        ).take(inverse)

    def distinct_rows(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank-encode the rows and deduplicate those that no split distinguishes.

        Returns the unique rows, as input for ``leaves``, and each original row's index into them.
        """
        ranks = np.empty(features.shape, np.min_scalar_type(len(self._thresholds)))
        for i, split_points in enumerate(self._cuts):
            ranks[:, i] = self._ranks[i].take(split_points.searchsorted(features[:, i]))
        key_type = pa.binary(ranks.itemsize * len(self._cuts))
        keys = pa.Array.from_buffers(key_type, len(ranks), [None, pa.py_buffer(ranks)])
        encoded = keys.dictionary_encode()
        inverse = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.intp)
        unique_idx[inverse] = np.arange(len(inverse))
        return (
            ranks.take(unique_idx, axis=0).astype(np.int64) << self._rank_shift,
            inverse,
        )

    def leaves(self, tree: RankedTree, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row produced by ``distinct_rows``."""
        leaf_idx = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), _ROWS_PER_WALK):
            chunk = slice(start, start + _ROWS_PER_WALK)
            leaf_idx[chunk] = self._walk(tree, rows[chunk])
        return leaf_idx

    def left_children(self, nodes: np.ndarray) -> np.ndarray:
        return nodes >> self._child_shift

    def features(self, nodes: np.ndarray) -> np.ndarray:
        return nodes & ((1 << self._rank_shift) - 1)

    def _walk(self, tree: RankedTree, rows: np.ndarray) -> np.ndarray:
        ranks = rows.ravel()
        active_rows = np.arange(len(rows))
        leaf_idx, current = np.zeros((2, len(rows)), np.int64)
        while len(active_rows):
            row_offsets = active_rows * rows.shape[1]
            for _ in range(_STEPS_PER_COMPACTION):
                # Indices are always in range; "wrap" is used only because it is the fastest mode.
                previous = current
                current = tree.nodes.take(current, mode="wrap")
                flat_idx = self.features(current)
                flat_idx += row_offsets
                current += ranks.take(flat_idx, mode="wrap")
                current >>= self._child_shift
            leaf_idx[active_rows] = current
            moved_idx = np.flatnonzero(current != previous)
            active_rows = active_rows.take(moved_idx)
            current = current.take(moved_idx)
        return leaf_idx

    def _ranked(self, tree: Tree) -> RankedTree:
        split_idx = np.flatnonzero(tree.skip >= 0)
        left_idx = 2 * np.arange(len(split_idx)) + 1
        new_idx = np.zeros(len(tree.skip), np.int64)
        new_idx[split_idx + 1], new_idx[split_idx + 1 + tree.skip[split_idx]] = (
            left_idx,
            left_idx + 1,
        )
        rank = self._thresholds.searchsorted(tree.threshold[split_idx])
        nodes = np.arange(len(new_idx)) << self._child_shift
        value = np.empty(len(new_idx))
        packed_splits = ((left_idx + 1) << self._child_shift) - (
            (rank + 1) << self._rank_shift
        )
        nodes[new_idx[split_idx]], value[new_idx] = (
            packed_splits + tree.feature[split_idx],
            tree.value,
        )
        return RankedTree(nodes, value)


def load_ensemble(broadcasts: Sequence[Broadcast], width: int) -> TreeEnsemble:
    """Build the ensemble on first use and cache it on the worker for the broadcasts' lifetime."""
    cache = broadcasts[0].value
    if "voters" not in cache:
        cache["voters"] = TreeEnsemble(iter_trees(broadcasts), width)
    return cache["voters"]


def _distinct_splits(tree: Tree) -> np.ndarray:
    """Return a tree's distinct (feature, threshold) pairs, each packed into one integer."""
    split_keys = (tree.feature.astype(np.int64) << 32) + tree.threshold.view(np.uint32)
    return pa.array(split_keys[tree.skip >= 0]).unique().to_numpy()
