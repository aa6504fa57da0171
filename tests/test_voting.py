"""Rank-based ensemble voting must exactly match comparing feature values with split thresholds."""

import numpy as np
import pytest

from loanloom.models.trees import Tree, find_leaves
from loanloom.models.voting import TreeEnsemble


def make_random_tree(rng, width, thresholds, num_splits):
    def build_subtree(remaining_splits):
        if not remaining_splits:
            return [(0, np.nan, -1, rng.random())]
        left = build_subtree(rng.integers(remaining_splits))
        node = (rng.integers(width), rng.choice(thresholds), len(left), rng.random())
        return [node, *left, *build_subtree(remaining_splits - 1 - len(left) // 2)]

    return Tree(
        *map(np.array, zip(*build_subtree(num_splits)), ("i4", "f4", "i4", "f8"))
    )


@pytest.mark.parametrize(
    "width, cuts, splits", [(1, 1, 0), (4, 2, 9), (16, 300, 900), (700, 5, 90)]
)
def test_votes_match_naive_tree_traversal(width, cuts, splits, monkeypatch):
    monkeypatch.setattr("loanloom.models.voting._ROWS_PER_WALK", 170)
    rng = np.random.default_rng(width)
    thresholds = np.float32([0.0, -0.0, *rng.normal(size=cuts)])
    trees = [
        make_random_tree(rng, width, thresholds, size) for size in (splits, 0, splits)
    ]
    adjacent_floats = [
        np.nextafter(thresholds, np.float32(direction)) for direction in (-9, 9)
    ]
    values = np.concatenate(
        [thresholds, *adjacent_floats, np.float32([np.inf, -np.inf, np.nan])]
    )
    features = rng.choice(values, (500, width))

    expected = sum(tree.value[find_leaves(tree, features)] for tree in trees)
    assert list(TreeEnsemble(trees, width).votes(features)) == list(expected)
    assert len(TreeEnsemble(trees, width).votes(features[:0])) == 0


def test_deduplicates_rows_with_identical_split_outcomes():
    rng = np.random.default_rng(1)
    ensemble = TreeEnsemble([make_random_tree(rng, 2, np.float32([0.5]), 20)], 3)
    unique_rows, inverse_indices = ensemble.distinct_rows(
        rng.random((1000, 3), np.float32)
    )
    assert (len(unique_rows), len(inverse_indices)) == (4, 1000)
