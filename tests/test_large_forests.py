"""Tests that tasks exchange a large forest's nodes as files, bypassing the driver."""

import pickle

import pytest
from pyspark.sql import DataFrameWriter

from loanloom.models.forest import Forest, ForestSettings, fit_forest
from loanloom.models.trees import broadcast_trees, iter_trees
from loanloom.schemas import LABEL


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr("loanloom.models.forest.MLLIB_ROWS", 0)
    return spark.range(0, 4000, numPartitions=2).selectExpr(
        "id",
        "array(sin(id), cos(3 * id), id % 61, id % 53) AS features",
        f"hash(id) & 1 AS {LABEL}",
    )


def fit_small_forest(df):
    return fit_forest(df, 4, ForestSettings(trees=3, groves=2), ["id"])


def pickled_broadcast_bytes(forest):
    return sum(len(pickle.dumps(broadcast.value)) for broadcast in forest.packed)


def scores(forest, df):
    return sorted(forest.predict(df).select("id", "probability").collect())


def forbid_row_wise_node_writes(monkeypatch):
    original_parquet = DataFrameWriter.parquet

    def guarded_parquet(writer, *args, **kwargs):
        assert "nodeData" not in writer._df.columns
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", guarded_parquet)


def test_nodes_are_broadcast_only_when_tasks_cannot_access_files(rows, monkeypatch):
    forest = fit_small_forest(rows)
    assert pickled_broadcast_bytes(forest) < 2000 < forest.nodes.count()

    monkeypatch.setattr("loanloom.sources.task_files.is_visible", lambda path: False)
    fallback_forest = fit_small_forest(rows)
    assert pickled_broadcast_bytes(fallback_forest) > 2000
    assert scores(fallback_forest, rows) == scores(forest, rows)
    assert sorted(fallback_forest.nodes.collect()) == sorted(forest.nodes.collect())


def test_save_and_load_copy_files_and_remove_stale_trees(
    spark, rows, tmp_path, monkeypatch
):
    full_forest = fit_small_forest(rows)
    model_dir = str(tmp_path / "saved 100%")
    forest = Forest(full_forest.groves[1:])
    expected = sorted(forest.nodes.collect())
    with monkeypatch.context() as patch:
        forbid_row_wise_node_writes(patch)
        full_forest.save(spark, model_dir)
        loaded = Forest.load(spark, model_dir, forest.save(spark, model_dir))
        loaded = Forest.load(spark, model_dir, loaded.save(spark, model_dir))
    assert sorted(loaded.nodes.collect()) == expected
    assert scores(loaded, rows) == scores(forest, rows)

    monkeypatch.setattr("loanloom.sources.task_files.is_visible", lambda path: False)
    rewritten = Forest.load(spark, model_dir, loaded.save(spark, model_dir))
    assert sorted(rewritten.nodes.collect()) == expected


def test_training_tasks_write_one_file_per_tree(rows, monkeypatch):
    forbid_row_wise_node_writes(monkeypatch)
    forest = fit_small_forest(rows)
    assert [len(subforest.files) for subforest in forest.groves] == [2, 1]
    assert forest.nodes.where("id = 0").count() == 3


def test_ordered_tree_files_are_deserialized_without_sorting(rows, monkeypatch):
    subforest = fit_small_forest(rows).groves[0]

    def load_tree_bytes(files):
        trees = iter_trees([broadcast_trees(subforest.nodes, files)])
        return [column.tobytes() for tree in trees for column in tree]

    expected = load_tree_bytes(subforest.files[::-1])
    monkeypatch.setattr("numpy.argsort", None)
    assert load_tree_bytes(subforest.files) == expected
