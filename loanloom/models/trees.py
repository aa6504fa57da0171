"""Flat-array tree representation (20 bytes per node) used to ship trees to scoring tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame

from loanloom.models.records import compressed, decompress_records
from loanloom.sources.task_files import read_file

# Filtering out rows that have reached a leaf costs about as much as one traversal step.
_STEPS_PER_COMPACTION = 4


class Tree(NamedTuple):
    """A decision tree as parallel arrays with one entry per node, in preorder.

    A node's left child directly follows it, and its right child is ``skip`` nodes after that. A
    leaf's ``threshold`` is NaN, so no value goes left, and its ``skip`` of -1 points back to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    skip: np.ndarray
    value: np.ndarray


_PACKED_NODE_DTYPE = np.dtype(
    list(zip(("tree", "id", *Tree._fields), ("i4", "i4", "i4", "f4", "i4", "f8")))
)
_NODE_FIELDS = "id split.featureIndex split.leftCategoriesOrThreshold rightChild prediction".split()
_NODE_COLUMNS = ["treeID", *(f"nodeData.{name}" for name in _NODE_FIELDS)]


def broadcast_trees(nodes: DataFrame, files: Sequence[str] = ()) -> Broadcast:
    """Broadcast the node table of one sub-forest to the executors; see ``iter_trees``.

    If ``files`` is given, tasks read them directly and only the paths go through the driver.
    Otherwise tasks compress and decompress the table, so the driver relays only a few bytes per node.
    """
    sc = nodes.sparkSession.sparkContext
    if files:
        return sc.broadcast({"files": list(files)})

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"part": [compressed(_to_records(batch))]})

    chunks = (
        nodes.select(*_NODE_COLUMNS)
        .mapInArrow(compress_batches, "part binary")
        .collect()
    )
    return sc.broadcast({"parts": [bytes(chunk) for (chunk,) in chunks]})


def iter_trees(broadcasts: Iterable[Broadcast]) -> Iterator[Tree]:
    """Yield trees in order, deserializing one broadcast sub-forest at a time."""
    for broadcast in broadcasts:
        yield from _load_trees(broadcast.value)


def to_tree(nodes: pa.RecordBatch) -> Tree:
    """Build a ``Tree`` from a flattened node table with one column per field."""
    feature = nodes["featureIndex"].to_numpy()
    thresholds = np.full(len(nodes), np.nan)
    thresholds[feature >= 0] = nodes["leftCategoriesOrThreshold"].flatten().to_numpy()
    skip = nodes["rightChild"].to_numpy() - nodes["id"].to_numpy() - 1
    value = nodes["prediction"].to_numpy()
    return Tree(feature.clip(0), _floor_to_float32(thresholds), skip.clip(-1), value)


def to_matrix(features: pa.Array, width: int) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), width)


def find_leaves(
    tree: Tree, features: np.ndarray, roots: Sequence[int] = (0,)
) -> np.ndarray:
    """Return the leaf index for each row of a float32 feature matrix.

    If ``tree`` holds several concatenated trees, each row gets one leaf per entry in ``roots``.
    """
    num_rows, width = features.shape
    values = features.ravel()
    nodes = np.tile(np.intp(roots), num_rows)
    rows = np.arange(len(nodes))
    leaf_idx = np.empty_like(nodes)
    while len(rows):
        row_offsets = rows // len(roots) * width
        for _ in range(_STEPS_PER_COMPACTION):
            goes_left = values.take(
                row_offsets + tree.feature.take(nodes)
            ) <= tree.threshold.take(nodes)
            nodes += 1 + tree.skip.take(nodes) * ~goes_left
        leaf_idx[rows] = nodes
        active_idx = np.flatnonzero(tree.skip.take(nodes) >= 0)
        rows = rows.take(active_idx)
        nodes = nodes.take(active_idx)
    return leaf_idx


def _load_trees(payload: dict) -> list[Tree]:
    """Load trees from a broadcast payload. Files are usually sorted already and skip the sort."""
    if "files" in payload:
        chunks = (chunk for file in payload["files"] for chunk in _read_columns(file))
        tree_ids, node_ids, *columns = map(np.concatenate, zip(*chunks))
    else:
        records = decompress_records(payload["parts"], _PACKED_NODE_DTYPE)
        tree_ids, node_ids, *columns = (
            records[name] for name in _PACKED_NODE_DTYPE.names
        )
    sort_keys = (tree_ids.astype(np.int64) << 32) + node_ids
    if (sort_keys[1:] < sort_keys[:-1]).any():
        order = np.argsort(sort_keys, kind="stable")
        node_ids, *columns = (column[order] for column in (node_ids, *columns))
    roots = np.flatnonzero(node_ids == 0)
    return [
        Tree(*arrays)
        for arrays in zip(*(np.split(column, roots[1:]) for column in columns))
    ]


def _read_columns(path: str) -> Iterator[list[np.ndarray]]:
    reader = pq.ParquetFile(read_file(path))
    for batch in reader.iter_batches(columns=_NODE_COLUMNS, use_threads=False):
        flat_table = pa.table(batch).flatten().flatten()
        flat_table = flat_table.rename_columns(
            [name.split(".")[-1] for name in flat_table.column_names]
        )
        yield from map(_to_columns, flat_table.to_batches())


def _to_columns(nodes: pa.RecordBatch) -> list[np.ndarray]:
    return [nodes["treeID"].to_numpy(), nodes["id"].to_numpy(), *to_tree(nodes)]


def _to_records(nodes: pa.RecordBatch) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(_to_columns(nodes), dtype=_PACKED_NODE_DTYPE))


def _floor_to_float32(thresholds: np.ndarray) -> np.ndarray:
    """Round thresholds down to float32 so that float32 values stay on the same side of a split."""
    nearest = thresholds.astype(np.float32)
    return np.where(
        nearest > thresholds, np.nextafter(nearest, np.float32(-np.inf)), nearest
    )
