"""Tests that a forest need not fit in driver memory and still matches MLlib's predictions."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from loanloom.models.forest import ForestSettings, fit_forest, model_input
from loanloom.schemas import LABEL


def test_low_memory_driver_fits_subforests_sequentially_and_matches_mllib(
    spark, monkeypatch
):
    df = spark.range(300).selectExpr(
        "id",
        "array(sin(id), cos(id), id % 7 / 10, 1) AS features",
        f"int(id % 5 = 0) AS {LABEL}",
    )
    vectors_df = df.withColumn("_vector", array_to_vector(model_input()))
    estimators = []
    predictions = []
    importances = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(estimator, train_df):
        assert all(hasattr(previous, "nodes") for previous in estimators)
        estimators.append(estimator)
        model = original_fit(estimator, train_df)
        predictions.append(
            [
                row.prediction
                for row in model.transform(vectors_df).orderBy("id").collect()
            ]
        )
        importances.append(model.featureImportances.toArray())
        return model

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    monkeypatch.setattr("loanloom.operators.sizing.driver_heap_bytes", lambda spark: 1)
    monkeypatch.setattr("loanloom.models.groves.NODES_PER_WRITE", 1)
    forest = fit_forest(df, 4, ForestSettings(trees=4, groves=2), ["id"])

    scored = forest.predict(df).orderBy("id").collect()
    np.testing.assert_allclose(
        [row.probability for row in scored], np.mean(predictions, 0), atol=1e-12
    )
    np.testing.assert_allclose(
        forest.importances(), np.mean(importances, 0), atol=1e-12
    )
