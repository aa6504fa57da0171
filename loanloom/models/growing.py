"""Train large decision trees on the executors.

MLlib shuffles a histogram for every node from every partition and builds every node on the driver.
Fully grown trees have millions of nodes, nearly all with only a few rows. Here, only a tree's
*top levels* (the nodes with too many rows for one task) are split using histograms aggregated across
the cluster. Below them, rows are shuffled by tree and *subtree*, and each subtree is trained within
one task. The driver only sees the top levels, and the trees do not depend on where those end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode

from loanloom.models import splits
from loanloom.models.groves import (
    NODE_TABLE_SCHEMA,
    Subforest,
    build_node_table,
    init_node_table,
    generate_tree_seeds,
)
from loanloom.models.records import compressed, decompress_records
from loanloom.models.splits import NODE_DTYPE, TreeParams, WeightedSample
from loanloom.models.trees import to_matrix
from loanloom.operators import sizing
from loanloom.sources.storage import materialize, qualify_path, new_scratch_path
from loanloom.sources.task_files import create_file_atomically

ROWS_PER_BLOCK = 50_000
ROWS_PER_SUBTREE = 250_000

# Caps rows x features, which lowers the row limit of a block or subtree for wide data.
VALUES_PER_TASK = 16_000_000

# Up to this depth, trees have so few nodes that histograms are cheaper than shuffling the rows.
_SHALLOW_DEPTH = 5


def train_subforests(
    subforests: Sequence[Subforest], examples_df: DataFrame, num_rows: int, width: int
) -> None:
    """Train on ``label`` and single-precision ``features``, and set each subforest's ``nodes``.

    Subforests may differ in tree count and depth. Trees with the same seed are identical down to
    the smaller depth, so they are trained only once.
    """
    targets_by_seed: dict[np.uint64, list[tuple[int, int, int]]] = {}
    for i, subforest in enumerate(subforests):
        for tree_id, seed in enumerate(generate_tree_seeds(subforest)):
            targets_by_seed.setdefault(seed, []).append(
                (i, tree_id, subforest.getMaxDepth())
            )
    spark = examples_df.sparkSession
    targets = list(targets_by_seed.values())
    folder = qualify_path(spark, new_scratch_path(spark, "nodes"))
    examples_df = materialize(examples_df, "examples")
    params = TreeParams(
        np.array(list(targets_by_seed)),
        _collect_split_points(examples_df, subforests[0].getMaxBins()),
        max(subforest.getMaxDepth() for subforest in subforests),
        subforests[0].getMinInstancesPerNode(),
    )

    num_blocks = math.ceil(num_rows / min(ROWS_PER_BLOCK, VALUES_PER_TASK / width))
    blocks_df = _build_blocks(examples_df, num_blocks, params).persist()
    try:
        top_nodes, subtree_roots = _grow_top_levels(blocks_df, params)
        top_nodes_by_tree = _group_by_tree(top_nodes)
        fragments_df = spark.createDataFrame(
            pa.table(
                {
                    "tree": list(top_nodes_by_tree),
                    "nodes": [nodes.tobytes() for nodes in top_nodes_by_tree.values()],
                }
            )
        )
        if len(subtree_roots):
            fragments_df = fragments_df.union(
                _grow_subtrees(blocks_df, top_nodes, subtree_roots, params)
            )
        _write_trees(fragments_df, targets, params, folder)
    finally:
        blocks_df.unpersist()
    for i, subforest in enumerate(subforests):
        subforest.numFeatures = width
        subforest.take_nodes(spark, f"{folder}/grove={i}")


def _write_trees(
    fragments_df: DataFrame,
    targets: Sequence[Sequence[tuple[int, int, int]]],
    params: TreeParams,
    folder: str,
) -> None:
    """Assemble each tree and write it once per (subforest, tree id, depth) in its ``targets``.

    Tasks hold the nodes in columnar form, and Spark's writer would convert them to rows. To avoid
    that, each task writes its Parquet files directly if it can access the folder.
    """

    def iter_node_tables(fragments: pa.Table) -> Iterator[tuple[int, int, pa.Table]]:
        full_tree = _deserialize_nodes(fragments["nodes"].to_pylist())
        for subforest_idx, tree_id, depth in targets[fragments["tree"][0].as_py()]:
            nodes = full_tree[full_tree["path"] < 2 ** (depth + 1)]
            nodes["tree"], nodes["feature"][nodes["path"] >= 2**depth] = tree_id, -1
            yield subforest_idx, tree_id, build_node_table(nodes, params.cuts)

    def write_files(fragments: pa.Table) -> pa.Table:
        for subforest_idx, tree_id, nodes in iter_node_tables(fragments):
            sink = pa.BufferOutputStream()
            pq.write_table(nodes, sink, write_statistics=False, store_schema=False)
            create_file_atomically(
                f"{folder}/grove={subforest_idx}/part-{tree_id:05d}.parquet",
                sink.getvalue(),
            )
        return fragments.select(["tree"])[:1]

    def to_node_rows(fragments: pa.Table) -> pa.Table:
        return pa.concat_tables(
            nodes.append_column(
                "grove", pa.array(np.full(len(nodes), subforest_idx, np.int32))
            )
            for subforest_idx, _, nodes in iter_node_tables(fragments)
        )

    grouped_by_tree = (
        fragments_df.withColumn("tree", col("tree").cast("int"))
        .repartitionById(
            min(
                len(targets), sizing.get_default_parallelism(fragments_df.sparkSession)
            ),
            "tree",
        )
        .groupBy("tree")
    )
    if init_node_table(fragments_df.sparkSession, folder):
        grouped_by_tree.applyInArrow(write_files, "tree int").collect()
    else:
        nodes_df = grouped_by_tree.applyInArrow(
            to_node_rows, f"{NODE_TABLE_SCHEMA}, grove int"
        )
        nodes_df.write.parquet(folder, mode="append", partitionBy="grove")


def _collect_split_points(examples_df: DataFrame, max_bins: int) -> list[np.ndarray]:
    def select_split_points(value_counts: pa.Table) -> pa.Table:
        value_counts = value_counts.sort_by("col")
        split_points = splits.compute_split_points(
            value_counts["col"].to_numpy(), value_counts["count"].to_numpy(), max_bins
        )
        return pa.table({"pos": value_counts["pos"][:1], "cuts": [split_points]})

    value_counts_df = (
        examples_df.select(posexplode("features")).groupBy("pos", "col").count()
    )
    split_points_df = value_counts_df.groupBy("pos").applyInArrow(
        select_split_points, "pos int, cuts array<double>"
    )
    return [
        np.array(split_points) for _, split_points in sorted(split_points_df.collect())
    ]


def _build_blocks(
    examples_df: DataFrame, num_blocks: int, params: TreeParams
) -> DataFrame:
    """Bin the examples and hash-partition them into ``num_blocks`` blocks.

    Examples with the same bins and label are aggregated into one weighted row. A block's content
    and order depend only on the values, so sampling is reproducible on any cluster.
    """

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = splits.bin_features(
                to_matrix(batch["features"], len(params.cuts)), params
            )
            key_type = pa.binary(bins.itemsize * len(params.cuts))
            keys = pa.Array.from_buffers(
                key_type, len(bins), [None, pa.py_buffer(bins)]
            )
            yield pa.record_batch(
                {"bins": keys.cast(pa.binary()), "label": batch["label"]}
            )

    def serialize_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("bins", "ascending"), ("label", "ascending")])
        bins = np.frombuffer(
            b"".join(rows["bins"].to_pylist()), splits.bin_dtype(params)
        )
        labels_and_weights = (rows[name].to_numpy() for name in ("label", "count"))
        sample = WeightedSample(
            bins.reshape(len(rows), -1), np.arange(len(rows)), *labels_and_weights
        )
        return pa.table(
            {"block": rows["block"][:1], "sample": [_serialize_sample(sample)]}
        )

    return (
        examples_df.mapInArrow(bin_batches, "bins binary, label int")
        .groupBy("bins", "label")
        .count()
        .withColumn("block", pmod(F.hash("bins"), lit(num_blocks)))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(serialize_block, "block int, sample binary")
    )


def _grow_top_levels(
    blocks_df: DataFrame, params: TreeParams
) -> tuple[np.ndarray, np.ndarray]:
    """Split all trees' large nodes, one level per job; return the top nodes and subtree roots."""
    max_subtree_rows = min(ROWS_PER_SUBTREE, VALUES_PER_TASK // len(params.cuts))
    max_subtree_rows = max_subtree_rows if params.max_depth > _SHALLOW_DEPTH else 0
    top_nodes = np.empty(0, NODE_DTYPE)
    subtree_roots = []
    frontier = splits.create_nodes(
        np.arange(len(params.seeds)), [1] * len(params.seeds)
    )
    while len(frontier):
        level = _split_level(blocks_df, top_nodes, frontier, params).collect()
        nodes = _deserialize_nodes(row.node for row in level)
        children = _deserialize_nodes(row.children for row in level)
        sizes = np.array([size for row in level for size in row.sizes])
        splittable = splits.is_splittable(children, params)
        top_nodes = np.concatenate([top_nodes, nodes, children[~splittable]])
        subtree_roots.append(children[splittable & (sizes <= max_subtree_rows)])
        frontier = children[splittable & (sizes > max_subtree_rows)]
    return top_nodes, np.concatenate(subtree_roots)


def _split_level(
    blocks_df: DataFrame,
    top_nodes: np.ndarray,
    frontier: np.ndarray,
    params: TreeParams,
) -> DataFrame:
    """Split each ``frontier`` node; return the node, its children and their distinct row counts."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree_id, samples_by_path in _iter_bootstrap_samples(
            batches, top_nodes, frontier, params
        ):
            features = splits.sample_features(
                splits.create_nodes(tree_id, list(samples_by_path)), params
            )
            counts = []
            for sample, node_features in zip(samples_by_path.values(), features.T):
                weighted_and_unweighted = sample, sample._replace(weights=None)
                histograms = [
                    list(
                        splits.compute_label_histograms(
                            s, 0, node_features[:, None], params
                        )
                    )
                    for s in weighted_and_unweighted
                ]
                counts.append(np.array(histograms, float).tobytes())
            yield pa.record_batch(
                _node_key_columns(tree_id, samples_by_path) | {"counts": counts}
            )

    def find_best_split(histograms: pa.Table) -> pa.Table:
        node = splits.create_nodes(
            histograms["tree"][0].as_py(), histograms["path"][:1].to_pylist()
        )
        features = splits.sample_features(node, params)
        totals = sum(
            np.frombuffer(counts) for counts in histograms["counts"].to_pylist()
        )
        weighted_counts, distinct_counts = totals.reshape(2, len(features), 2, 1, -1)
        children = splits.split(node, features, weighted_counts, params)
        rows_per_bin = distinct_counts[features[:, 0] == node["feature"]].sum(
            axis=(0, 1, 2)
        )
        sizes = np.array(
            [side.sum() for side in np.split(rows_per_bin, node["cut"] + 1)]
        )
        row = node.tobytes(), children.tobytes(), sizes[: len(children)]
        return pa.table([[value] for value in row], ["node", "children", "sizes"])

    histograms_df = blocks_df.mapInArrow(
        compute_histograms, "tree bigint, path bigint, counts binary"
    )
    schema = "node binary, children binary, sizes array<double>"
    return histograms_df.groupBy("tree", "path").applyInArrow(find_best_split, schema)


def _grow_subtrees(
    blocks_df: DataFrame,
    top_nodes: np.ndarray,
    subtree_roots: np.ndarray,
    params: TreeParams,
) -> DataFrame:
    """Shuffle rows by subtree and train each; return one ``tree``, ``nodes`` row per subtree.

    Subtree sizes are heavily skewed, so they are assigned to tasks round-robin, largest first.
    """
    sorted_roots = subtree_roots[
        np.lexsort(
            [subtree_roots["path"], subtree_roots["tree"], -subtree_roots["rows"]]
        )
    ]
    rank_by_key = {
        key: rank for rank, key in enumerate(sorted_roots[["tree", "path"]].tolist())
    }

    def assign_to_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree_id, samples_by_path in _iter_bootstrap_samples(
            batches, top_nodes, subtree_roots, params
        ):
            chunks = [_serialize_sample(sample) for sample in samples_by_path.values()]
            ranks = np.int32([rank_by_key[tree_id, path] for path in samples_by_path])
            yield pa.record_batch(
                _node_key_columns(tree_id, samples_by_path)
                | {"turn": ranks, "sample": chunks}
            )

    def train_subtree(chunks: pa.Table) -> pa.Table:
        root = splits.create_nodes(
            chunks["tree"][0].as_py(), chunks["path"][:1].to_pylist()
        )
        sample = _deserialize_sample(chunks["sample"].to_pylist(), params)
        nodes = splits.grow_subtree(root, sample, params)
        return pa.table({"tree": chunks["tree"][:1], "nodes": [nodes.tobytes()]})

    num_partitions = max(
        4 * sizing.get_default_parallelism(blocks_df.sparkSession),
        len(subtree_roots) // 16,
    )
    return (
        blocks_df.mapInArrow(
            assign_to_subtrees, "tree bigint, path bigint, turn int, sample binary"
        )
        .repartitionById(num_partitions, "turn")
        .groupBy("turn")
        .applyInArrow(train_subtree, "tree bigint, nodes binary")
    )


def _iter_bootstrap_samples(
    batches: Iterator[pa.RecordBatch],
    top_nodes: np.ndarray,
    target_nodes: np.ndarray,
    params: TreeParams,
) -> Iterator[tuple[int, dict[int, WeightedSample]]]:
    """For each block and tree, yield the bootstrap sample rows that reach each target node."""
    splits_by_tree = _group_by_tree(top_nodes[top_nodes["feature"] >= 0])
    paths_by_tree = {
        tree_id: nodes["path"].tolist()
        for tree_id, nodes in _group_by_tree(target_nodes).items()
    }
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = _deserialize_sample([row["sample"]], params)
        for tree_id, paths in paths_by_tree.items():
            weights = np.random.default_rng(
                [params.seeds[tree_id], row["block"]]
            ).poisson(block.weights)
            samples_by_path = {1: block._replace(weights=weights).where(weights > 0)}
            for _, path, _, _, feature, split_bin in splits_by_tree.get(
                tree_id, top_nodes[:0]
            ).tolist():
                sample = samples_by_path.pop(path)
                goes_left = sample.bins_of(feature) <= split_bin
                samples_by_path[2 * path], samples_by_path[2 * path + 1] = sample.where(
                    goes_left
                ), sample.where(~goes_left)
            yield tree_id, {path: samples_by_path[path] for path in paths}


def _node_key_columns(
    tree_id: int, samples_by_path: Mapping[int, WeightedSample]
) -> dict[str, list[int]]:
    return {"tree": [tree_id] * len(samples_by_path), "path": list(samples_by_path)}


def _group_by_tree(nodes: np.ndarray) -> Mapping[int, np.ndarray]:
    """Group nodes by tree, with parents ordered before their children."""
    nodes = nodes[np.lexsort([nodes["path"], nodes["tree"]])]
    tree_ids, starts = np.unique(nodes["tree"], return_index=True)
    return dict(zip(tree_ids.tolist(), np.split(nodes, starts[1:])))


def _deserialize_nodes(chunks: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(bytearray().join(chunks), NODE_DTYPE)


def _record(bin_dtype: np.dtype, width: int) -> np.dtype:
    return np.dtype([("bins", bin_dtype, (width,)), ("label", "u1"), ("weight", "u4")])


def _serialize_sample(sample: WeightedSample) -> bytes:
    records = np.empty(
        len(sample.rows), _record(sample.bins.dtype, sample.bins.shape[1])
    )
    records["bins"] = sample.bins.take(sample.rows, axis=0)
    records["label"], records["weight"] = sample.labels, sample.weights
    return compressed(records)


def _deserialize_sample(chunks: Sequence[bytes], params: TreeParams) -> WeightedSample:
    records = decompress_records(
        chunks, _record(splits.bin_dtype(params), len(params.cuts))
    )
    bins, labels, weights = (records[name].copy() for name in records.dtype.names)
    return WeightedSample(bins, np.arange(len(records)), labels, weights)
