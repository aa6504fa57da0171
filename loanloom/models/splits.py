"""Task-local tree training: feature binning, label histograms and split selection.

A node is identified by its ``path``: the root is 1, and the children of ``p`` are ``2p`` and
``2p + 1``. Feature sampling is seeded by a hash of the path, so a node gets the same split
regardless of which task grows it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np

# ``rows`` and ``positives`` are weighted counts. Bins <= ``cut`` go left; a leaf's ``feature`` is -1.
NODE_DTYPE = np.dtype(
    [(name, "i8") for name in ("tree", "path", "rows", "positives", "feature", "cut")]
)

# At or above this row count, building a node's histograms individually is faster than batching.
_LARGE_NODE_ROWS = 600


class TreeParams(NamedTuple):
    """Training parameters: per-tree seeds, per-feature split points and stopping criteria."""

    seeds: np.ndarray
    cuts: Sequence[np.ndarray]
    max_depth: int
    min_leaf_rows: int


class WeightedSample(NamedTuple):
    """Row indices into the ``bins`` matrix, with their labels and bootstrap weights."""

    bins: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> WeightedSample:
        indices = np.flatnonzero(mask)
        return WeightedSample(self.bins, *(column.take(indices) for column in self[1:]))

    def bins_of(self, features: np.ndarray | int) -> np.ndarray:
        return self.bins.take(self.rows * self.bins.shape[1] + features)


def compute_split_points(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return split points at midpoints between sorted distinct values.

    With more than ``max_bins`` values, each bin targets an equal share of the remaining rows.
    """
    values = values.astype(float)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cum_counts = np.append(0.0, counts.cumsum())
    starts = [0]
    mid_ranks = cum_counts[:-1] + counts / 2
    for bins_left in range(max_bins, 1, -1):
        target = (
            cum_counts[starts[-1]]
            + (cum_counts[-1] - cum_counts[starts[-1]]) / bins_left
        )
        starts.append(
            min(max(mid_ranks.searchsorted(target), starts[-1] + 1), len(midpoints))
        )
    return midpoints[np.unique(starts[1:]) - 1]


def bin_features(features: np.ndarray, params: TreeParams) -> np.ndarray:
    bins = np.empty(features.shape, bin_dtype(params))
    for i, split_points in enumerate(params.cuts):
        bins[:, i] = split_points.searchsorted(features[:, i])
    return bins


def bin_dtype(params: TreeParams) -> np.dtype:
    return np.min_scalar_type(max(map(len, params.cuts)))


def create_nodes(tree_ids: np.ndarray | int, paths: Sequence[int]) -> np.ndarray:
    nodes = np.zeros(len(paths), NODE_DTYPE)
    nodes["tree"], nodes["path"], nodes["feature"] = tree_ids, paths, -1
    return nodes


def sample_features(nodes: np.ndarray, params: TreeParams) -> np.ndarray:
    """Sample sqrt(num_features) features without replacement, returning one column per node."""
    num_features = len(params.cuts)
    state = params.seeds[nodes["tree"]] ^ _splitmix64(nodes["path"].astype(np.uint64))
    sampled = np.empty((math.isqrt(num_features), len(nodes)), np.intp)
    for i, max_index in enumerate(range(num_features - len(sampled), num_features)):
        state = _splitmix64(state)
        candidate = (state % (max_index + 1)).astype(np.intp)
        sampled[i] = np.where(
            (sampled[:i] == candidate).any(axis=0), max_index, candidate
        )
    return sampled


def compute_label_histograms(
    sample: WeightedSample,
    places: np.ndarray | int,
    features: np.ndarray,
    params: TreeParams,
) -> Iterator[np.ndarray]:
    """Yield weighted counts by label, node and bin for each sampled feature.

    ``places`` holds the node index of each row.
    """
    shape = (2, features.shape[1], max(map(len, params.cuts)) + 1)
    hist_offsets = (sample.labels.astype(np.intp) * shape[1] + places) * shape[2]
    row_offsets = sample.rows * sample.bins.shape[1]
    for feature_ids in features:
        hist_idx = hist_offsets + sample.bins.take(
            row_offsets + feature_ids.take(places)
        )
        yield np.bincount(hist_idx, sample.weights, math.prod(shape)).reshape(shape)


def split(
    nodes: np.ndarray,
    features: np.ndarray,
    histograms: Iterable[np.ndarray],
    params: TreeParams,
) -> np.ndarray:
    """Update ``nodes`` in place with the splits of highest Gini gain and return their children.

    Most histograms are sparse. Splitting after an empty bin is equivalent to splitting before it,
    so only non-empty bins are evaluated, concatenated across all nodes.
    """
    children = create_nodes(
        nodes["tree"].repeat(2), (2 * nodes["path"][:, None] + (0, 1)).ravel()
    )
    left = children[::2]
    right = children[1::2]
    best_gains = np.zeros(len(nodes))
    for feature_ids, histogram in zip(features, histograms):
        bin_counts = histogram[0] + histogram[1]
        nonempty = np.flatnonzero(bin_counts > 0)
        node_idx = nonempty // bin_counts.shape[1]
        left_rows, rows = _cumsum_by_node(
            bin_counts.take(nonempty), node_idx, len(nodes)
        )
        left_positives, positives = _cumsum_by_node(
            histogram[1].take(nonempty), node_idx, len(nodes)
        )
        right_rows = rows.take(node_idx) - left_rows
        gains = (
            left_positives * rows.take(node_idx) - positives.take(node_idx) * left_rows
        ) ** 2
        gains /= np.maximum(left_rows * right_rows, 1)
        if params.min_leaf_rows > 1:
            gains[np.minimum(left_rows, right_rows) < params.min_leaf_rows] = 0
        is_better = gains > best_gains.take(node_idx)
        np.maximum.at(best_gains, node_idx, gains)
        best_idx = np.flatnonzero(is_better & (gains == best_gains.take(node_idx)))
        improved, first_idx = np.unique(node_idx.take(best_idx), return_index=True)
        best_idx = best_idx.take(first_idx)
        nodes["feature"][improved], nodes["cut"][improved] = (
            feature_ids[improved],
            nonempty[best_idx] % bin_counts.shape[1],
        )
        left["rows"][improved], left["positives"][improved] = (
            left_rows[best_idx],
            left_positives[best_idx],
        )
    nodes["rows"], nodes["positives"] = rows, positives
    for name in ("rows", "positives"):
        right[name] = nodes[name] - left[name]
    return children[(best_gains > 0).repeat(2)]


def is_splittable(nodes: np.ndarray, params: TreeParams) -> np.ndarray:
    is_impure = (nodes["positives"] > 0) & (nodes["positives"] < nodes["rows"])
    return is_impure & (nodes["path"] < 2**params.max_depth)


def grow_level_wise(
    nodes: np.ndarray, sample: WeightedSample, places: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Grow ``nodes`` level by level and return them with all their descendants.

    ``sample`` must contain all rows of these nodes; ``places`` holds the node index of each row.
    """
    finished = []
    sample = sample._replace(weights=sample.weights.astype(float))
    while len(nodes):
        features = sample_features(nodes, params)
        children = split(
            nodes,
            features,
            compute_label_histograms(sample, places, features, params),
            params,
        )
        can_split = is_splittable(children, params)
        finished += nodes, children[~can_split]
        next_node_idx = np.full(2 * len(nodes), -1)
        next_node_idx[(nodes["feature"] >= 0).repeat(2)] = np.where(
            can_split, can_split.cumsum() - 1, -1
        )
        goes_right = sample.bins_of(nodes["feature"].take(places)) > nodes["cut"].take(
            places
        )
        places = next_node_idx.take(2 * places + goes_right)
        is_active = places >= 0
        nodes = children[can_split]
        sample = sample.where(is_active)
        places = places[is_active]
    return np.concatenate(finished)


def grow_subtree(
    root: np.ndarray, sample: WeightedSample, params: TreeParams
) -> np.ndarray:
    """Grow the subtree at ``root``, returning the nodes of ``grow_level_wise`` in a different order.

    Rows spend most levels in large nodes. Each large node keeps its own row indices and reads bins
    by column, which avoids looking up every row's node and features at every level.
    """
    num_bins = max(map(len, params.cuts)) + 1
    weights = sample.weights.astype(float)
    columns = np.ascontiguousarray(sample.bins.take(sample.rows, axis=0).T)
    hist_idx = (
        columns + sample.labels.astype(np.min_scalar_type(2 * num_bins)) * num_bins
    )
    nodes, node_rows = root, [np.arange(len(weights))]
    finished = []
    small_nodes = []
    small_node_rows = []
    while len(nodes):
        features = sample_features(nodes, params)
        histograms = np.empty((len(features), len(nodes), 2 * num_bins))
        for i, (rows, feature_ids) in enumerate(zip(node_rows, features.T.tolist())):
            row_weights = weights.take(rows)
            histograms[:, i] = [
                np.bincount(hist_idx[f].take(rows), row_weights, 2 * num_bins)
                for f in feature_ids
            ]
        histograms = histograms.reshape(
            len(features), len(nodes), 2, num_bins
        ).swapaxes(1, 2)
        children, child_rows = split(nodes, features, histograms, params), []
        for rows, (feature, split_bin) in zip(
            node_rows, nodes[["feature", "cut"]].tolist()
        ):
            if feature >= 0:
                goes_left = columns[feature].take(rows) <= split_bin
                child_rows += rows.compress(goes_left), rows.compress(~goes_left)
        can_split = is_splittable(children, params)
        is_large = np.array(
            [len(rows) >= _LARGE_NODE_ROWS for rows in child_rows], bool
        )
        finished += nodes, children[~can_split]
        small_nodes.append(children[can_split & ~is_large])
        small_node_rows += compress(child_rows, can_split & ~is_large)
        nodes = children[can_split & is_large]
        node_rows = list(compress(child_rows, can_split & is_large))
    if small_node_rows:
        rows = np.concatenate(small_node_rows)
        bins = sample.bins.take(sample.rows.take(rows), axis=0)
        remaining = WeightedSample(
            bins, np.arange(len(rows)), sample.labels.take(rows), weights.take(rows)
        )
        node_idx = np.arange(len(small_node_rows)).repeat(
            list(map(len, small_node_rows))
        )
        finished.append(
            grow_level_wise(np.concatenate(small_nodes), remaining, node_idx, params)
        )
    return np.concatenate(finished)


def _cumsum_by_node(
    values: np.ndarray, places: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-node cumulative sums and totals. The node indices in ``places`` must be sorted."""
    totals = np.bincount(places, values, num_nodes)
    return values.cumsum() - (totals.cumsum() - totals).take(places), totals


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)
