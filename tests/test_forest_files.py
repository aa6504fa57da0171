"""Tests for forest persistence, which copies tables without building trees on the driver."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from loanloom.models.forest import Forest


def test_loads_subforest_saved_by_mllib(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "array(double(id)) AS features", "double(id > 25) AS label"
    )
    train_df = df.withColumn("_vector", array_to_vector("features"))
    mllib_model = RandomForestRegressor(featuresCol="_vector", numTrees=3, seed=1).fit(
        train_df
    )
    mllib_model.save(f"{tmp_path}/grove-0")
    scored_df = Forest.load(spark, str(tmp_path), [mllib_model.uid]).predict(df)
    expected = [row.prediction for row in mllib_model.transform(train_df).collect()]
    assert [row.probability for row in scored_df.collect()] == pytest.approx(expected)
