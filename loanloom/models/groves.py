"""Subforests: groups of trees that are trained together and stored as a node table.

MLlib holds its trees as objects on the driver, at hundreds of bytes per node, and copies them
several times to save, load or broadcast them. Each subforest is therefore written to storage as
soon as it is trained.
"""

from __future__ import annotations

import gc
import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from loanloom.errors import InputError
from loanloom.operators import sizing
from loanloom.session import run_concurrently
from loanloom.sources import storage, task_files

# MLlib converts nodes to rows on the driver when writing; this many nodes use about 50 MB.
NODES_PER_WRITE = 40_000

# Batch the copies, because launching a task takes longer than copying one tree's file.
_FILES_PER_COPY = 16

# MLlib's persisted node schema. Ids are in preorder, and a leaf's child ids are -1.
_NODE_DATA_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)
NODE_TABLE_SCHEMA = f"treeID int, nodeData struct<{_NODE_DATA_SCHEMA}>"


class Subforest(RandomForestRegressor):
    """An MLlib estimator that, once trained or loaded, holds a scratch table of its ``nodes``.

    ``files`` lists the table's files if tasks can access them directly.
    """

    nodes: DataFrame
    numFeatures: int
    files: Sequence[str] = ()

    def grow(self, examples_df: DataFrame) -> int:
        """Fit the trees, write them to the ``nodes`` table and return the total node count."""
        model = self.fit(examples_df)
        self.numFeatures, num_nodes = model.numFeatures, model.totalNumNodes
        if num_nodes <= NODES_PER_WRITE:
            self.nodes = _write_nodes_in_bulk(examples_df.sparkSession, model)
        else:
            self.nodes = _write_nodes_by_tree(examples_df.sparkSession, model)
            # The JVM retains the trees until their Python proxies, which form cycles, are freed.
            del model
            gc.collect()
        return num_nodes

    def take_nodes(self, spark: SparkSession, folder: str) -> None:
        """Use the table in ``folder`` as this subforest's ``nodes``."""
        self.nodes = spark.read.schema(NODE_TABLE_SCHEMA).parquet(folder)
        files = [file.path for file in storage.find(spark, f"{folder}/*.parquet")]
        self.files = files if all(map(task_files.is_visible, files)) else ()

    def chosen_params(self) -> dict:
        return {p.name: self.getOrDefault(p) for p in self.params if self.isSet(p)}

    def store(self, spark: SparkSession, path: str) -> None:
        """Overwrite the nodes in ``path``. The metadata stays empty until the write completes."""
        param_map = self.chosen_params()
        metadata = {
            "uid": self.uid,
            "numFeatures": self.numFeatures,
            "paramMap": param_map,
        }
        storage.write_text(spark, f"{path}/grove.json", "{}")
        self._copy_nodes(spark, f"{path}/data")
        storage.write_text(spark, f"{path}/grove.json", json.dumps(metadata))

    @classmethod
    def restore(cls, spark: SparkSession, path: str, uid: str) -> Subforest:
        """Load a subforest saved by ``store`` or MLlib, copying its nodes so ``path`` is reusable."""
        files = storage.find(spark, f"{path}/grove.json")
        files = files or storage.find(spark, f"{path}/metadata/part-*")
        metadata = json.loads(
            "".join(storage.read_text(spark, file.path) for file in files) or "{}"
        )
        if metadata.get("uid") != uid:
            raise InputError(
                f"{path} is not part of this model; a save was interrupted"
            )
        subforest = cls(**metadata["paramMap"])
        subforest.numFeatures = metadata["numFeatures"]
        subforest.take_nodes(spark, f"{path}/{metadata.get('nodes', 'data')}")
        subforest._copy_nodes(
            spark, scratch_path := storage.new_scratch_path(spark, "nodes")
        )
        subforest.take_nodes(spark, scratch_path)
        return subforest

    def _copy_nodes(self, spark: SparkSession, folder: str) -> None:
        """Overwrite the table in ``folder``. Where possible, tasks copy files without decoding."""
        folder, files = storage.qualify_path(spark, folder), self.files

        def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in batch["id"].to_pylist():
                    content = task_files.read_file(files[i])
                    task_files.create_file_atomically(
                        f"{folder}/part-{i:05d}.parquet", content
                    )
                yield batch

        if files and init_node_table(spark, folder):
            num_tasks = min(
                math.ceil(len(files) / _FILES_PER_COPY),
                sizing.get_default_parallelism(spark),
            )
            spark.range(len(files), numPartitions=num_tasks).mapInArrow(
                copy_files, "id bigint"
            ).collect()
        else:
            self.nodes.write.parquet(folder, mode="overwrite")

    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


class _LazyForestModel(RandomForestRegressionModel):
    """Wrap trees on demand; PySpark wraps them eagerly, which takes thousands of JVM calls."""

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return [DecisionTreeRegressionModel(tree) for tree in self._java_obj.trees()]


def init_node_table(spark: SparkSession, folder: str) -> bool:
    """Reset the qualified ``folder`` to an empty table; return whether tasks can write to it."""
    # Partition the write, because Spark creates a data file for an empty unpartitioned table.
    empty_df = spark.range(0).withColumn("part", col("id"))
    empty_df.write.parquet(folder, mode="overwrite", partitionBy="part")
    return task_files.is_visible(folder)


def generate_tree_seeds(subforest: Subforest) -> np.ndarray:
    return np.random.SeedSequence(subforest.getSeed()).generate_state(
        subforest.getNumTrees(), np.uint64
    )


def build_node_table(nodes: np.ndarray, split_points: Sequence[np.ndarray]) -> pa.Table:
    """Convert complete trees trained in tasks (see ``splits.NODE_DTYPE``) to a node table."""
    depth = np.frexp(nodes["path"])[1]
    preorder_key = (nodes["tree"] << 32) + (nodes["path"] << (32 - depth))
    order = np.lexsort([depth, preorder_key])
    nodes = nodes[order]
    depth = depth[order]
    preorder_key = preorder_key[order]
    tree, feature = nodes["tree"], nodes["feature"]
    indices = np.arange(len(nodes))
    roots = tree.searchsorted(tree)
    is_split = feature >= 0
    left = np.where(is_split, indices + 1, indices)
    right = np.where(
        is_split, preorder_key.searchsorted(preorder_key + (1 << (31 - depth))), indices
    )

    counts = nodes["rows"].astype(float)
    positives = nodes["positives"].astype(float)
    sse = positives * (counts - positives) / counts
    impurity_stats = np.column_stack([counts, positives, positives]).ravel()
    feature_offsets = np.cumsum([0, *map(len, split_points)])
    thresholds = np.concatenate(split_points)[
        (feature_offsets[feature] + nodes["cut"])[is_split]
    ]
    split = _to_struct_array(
        featureIndex=np.int32(feature),
        leftCategoriesOrThreshold=_to_list_array(thresholds, is_split),
        numCategories=np.full(len(nodes), -1, np.int32),
    )
    node_data = _to_struct_array(
        id=np.int32(indices - roots),
        prediction=positives / counts,
        impurity=sse / counts,
        impurityStats=_to_list_array(impurity_stats, np.full(len(nodes), 3)),
        rawCount=np.int64(counts),
        gain=np.where(is_split, (sse - sse[left] - sse[right]).clip(0) / counts, -1),
        leftChild=np.int32(np.where(is_split, left - roots, -1)),
        rightChild=np.int32(np.where(is_split, right - roots, -1)),
        split=split,
    )
    return pa.table({"treeID": np.int32(tree), "nodeData": node_data})


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.int32(np.append(0, lengths.cumsum())), values)


def _write_nodes_in_bulk(spark: SparkSession, model: _LazyForestModel) -> DataFrame:
    path = storage.new_scratch_path(spark, "grove")
    model.write().session(spark).save(path)
    return _read_nodes(spark, path)


def _write_nodes_by_tree(spark: SparkSession, model: _LazyForestModel) -> DataFrame:
    folder = storage.new_scratch_path(spark, "trees")
    trees = model.trees

    def save_tree(tree_id: int) -> str:
        trees[tree_id].write().session(spark).save(f"{folder}/treeID={tree_id}")
        return f"{folder}/treeID={tree_id}/data"

    concurrency = max(1, NODES_PER_WRITE // max(tree.numNodes for tree in trees))
    paths = run_concurrently(spark, save_tree, range(len(trees)), concurrency)
    nodes_df = (
        spark.read.schema(f"{_NODE_DATA_SCHEMA}, treeID int")
        .option("basePath", folder)
        .parquet(*paths)
    )
    return nodes_df.select(
        "treeID", struct(*nodes_df.drop("treeID").columns).alias("nodeData")
    )


def _read_nodes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NODE_TABLE_SCHEMA).parquet(f"{path}/data")
