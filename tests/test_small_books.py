"""Test that small loan books are trained in shared Spark jobs but fitted independently."""

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, count

from loanloom.models.delinquency import DelinquencyModel
from loanloom.models.metrics import accuracy
from loanloom.models.preprocessing import (
    IS_TEST,
    Preprocessing,
    apply_per_group,
    fit_per_group,
)
from loanloom.operators.splitting import stratified_split, stratified_split_per_group
from loanloom.plans import sessions
from loanloom.schemas import LABEL, MEASURES, ROW_IDS
from loanloom.sources.results import read_report, write_report
from loanloom.sources.storage import materialize
from loanloom.sources.task_files import is_supported_filesystem


def test_batched_training_fits_each_small_book_independently(
    spark, tmp_path, monkeypatch
):
    measure_exprs = [
        "double(1)",
        "sin(id) * 1.7e308",
        *(f"id % 2 + sin({n} * id)" for n in range(2, 11)),
    ]
    features_df = spark.range(214).selectExpr(
        "bigint(id < 14) AS run_id",
        *(f"id AS {name}" for name in ROW_IDS),
        *(
            f"{expr} AS {name}"
            for expr, name in zip(measure_exprs, MEASURES, strict=True)
        ),
        "elt(int(id % 3 + 1), 'F', 'f', 'M') AS gender",
        "IF(id > 100, 'married', 'single') AS marital_status",
        f"int(id % 2) AS {LABEL}",
    )
    features_df = materialize(features_df, "features")
    runs_df = features_df.groupBy("run_id").agg(count("*").alias("wide_rows"))
    runs_df = runs_df.selectExpr("*", "double(run_id) AS low", "double(9) AS high")
    write_report(spark, f"{tmp_path}/models/0", "stale")
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    trained_runs = sessions._train_runs(runs_df, features_df, str(tmp_path)).collect()

    split_df = stratified_split_per_group(features_df, "run_id")
    preprocessed_df = apply_per_group(
        split_df, fit_per_group(split_df, "run_id"), "run_id"
    )
    batched_rows = {row.account_row: row for row in preprocessed_df.collect()}
    assert sorted(run.run_id for run in trained_runs) == [0, 1]
    for run in trained_runs:
        model_dir = f"{tmp_path}/models/{run.run_id}"
        single_run_df = stratified_split(features_df.where(col("run_id") == run.run_id))
        expected = Preprocessing.fit(single_run_df)
        model = DelinquencyModel.load(spark, model_dir)
        for row in expected.apply(single_run_df).collect():
            assert batched_rows[row.account_row].split_name == row.split_name
            assert batched_rows[row.account_row].features == pytest.approx(row.features)
        assert model.preprocessing.feature_names == expected.feature_names
        for name in MEASURES:
            assert model.preprocessing.scaler[name] == pytest.approx(
                tuple(expected.scaler[name])
            )
        assert (model.forest.tree_count, model.preprocessing.bounds) == (
            100,
            (run.run_id, 9),
        )
        holdout_accuracy = accuracy(model.score(single_run_df.where(IS_TEST)))
        assert (holdout_accuracy.rows, holdout_accuracy.share) == (
            run.test_rows,
            run.accuracy,
        )
        assert read_report(spark, model_dir) == run.report


def test_hadoop_only_filesystems_are_unsupported_for_task_writes():
    assert is_supported_filesystem("file:/shared/models")
    assert not is_supported_filesystem("viewfs://cluster/models")
