"""The random forest has no exact expected output, so tests rely on invariants and holdout data."""

import numpy as np
import pandas as pd
import pytest
from loanloom.models import metrics
from loanloom.models.forest import (
    ROWS_PER_PARTITION,
    ForestSettings,
    num_training_partitions,
)
from loanloom.operators.splitting import stratified_sample
from loanloom.schemas import LABEL, ROW_IDS
from loanloom.sources.tables import create_small_df
from tests.comparing import assert_rows_equal


def score_probabilities(model, df):
    return model.score(df).select(*ROW_IDS, "split_name", "probability")


def test_stratified_sample_caps_row_count_and_is_uniform_within_each_label(spark):
    df = spark.range(1_000_001).selectExpr("id", f"int(id % 50 = 7) AS {LABEL}")
    assert (
        stratified_sample(df, ForestSettings().max_fit_rows, ["id"]).count()
        == 1_000_000
    )
    ids_by_label = stratified_sample(df, 10_000, ["id"]).toPandas().groupby(LABEL).id
    assert list(ids_by_label.size()) == [9800, 200]
    assert list(ids_by_label.mean()) == pytest.approx([500_000] * 2, rel=0.15)


@pytest.mark.parametrize("rows", [1, 10**5, 10**7, 10**10])
def test_rows_per_training_partition_are_bounded(rows):
    assert rows / num_training_partitions(rows) <= ROWS_PER_PARTITION


@pytest.mark.parametrize(
    "share, text", [(29 / 32, "0.9062"), (3 / 32, "0.0938"), (1, "1.0000")]
)
def test_format_report_rounds_half_to_even(share, text):
    assert metrics.format_report(share) == f"The accuracy of the model was: {text}"


def test_metrics_on_known_scores(spark):
    scored_df = create_small_df(
        spark,
        [
            ("F", 1, 1.0, 1),
            ("F", 1, 0.5, 0),
            ("F", 0, 0.55, 1),
            ("M", 0, 0.0, 0),
            ("X", 1, None, None),
        ],
        f"gender string, {LABEL} int, probability double, prediction int",
    )
    test_df = scored_df.where("prediction IS NOT NULL")
    assert metrics.accuracy(test_df) == (4, 2)
    assert_rows_equal(
        metrics.threshold_curve(test_df, step=50),
        [
            (0, 2, 2, 2, 1, 2 / 3, 1, 0.75),
            (50, 2, 2, 1, 1, 0.5, 0.5, 0.5),
            (100, 2, 2, 0, 0, None, 0, 0.5),
        ],
    )
    assert_rows_equal(
        metrics.calibration(test_df),
        [
            (0, 1, 0, 0, 0, 0),
            (5, 2, 1, 0.525, 0.5, (0.25 + 0.3025) / 2),
            (9, 1, 1, 1, 1, 0),
        ],
    )
    assert_rows_equal(
        metrics.errors_by_group(scored_df, ["gender"]).drop("column_name"),
        [
            ("F", 3, 2, 3, 2, 1, 1, 1 / 3),
            ("M", 1, 0, 1, 0, 0, 0, 1),
            ("X", 1, 1, 0, 0, 0, 0, None),
        ],
    )
