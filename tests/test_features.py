import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from loanloom.errors import InputError
from loanloom.models.preprocessing import Preprocessing
from loanloom.operators.columns import drop_columns
from loanloom.operators.encoding import (
    MAX_LEVELS,
    fit_levels,
    has_unseen_level,
    one_hot_encode,
)
from loanloom.operators.labelling import Bounds, label_delays_per_group
from loanloom.operators.scaling import fit_scaler, standardize
from loanloom.operators.splitting import train_quotas
from loanloom.plans import features, features_sql, links, statistics
from loanloom.schemas import LABEL, MEASURES, PAYMENTS, ROW_IDS
from loanloom.sources.tables import conform_to_schema, create_small_df
from tests import books
from tests.comparing import assert_rows_equal, fetch_sql_rows


def test_null_join_keys_match_but_null_counterpart_keys_are_unlinked(spark, tmp_path):
    tables = {
        "loan_relations": books.relations((8, None), (None, 20)),
        "loan_accounts": [
            {"account_key": None},
            {"account_key": 20},
            {"account_key": 0},
        ],
        "persons": [{"person_key": None}, {"person_key": 8}, {"person_key": 0}],
    }
    data_dir = books.write_tables(tmp_path, tables)
    keys = ("person_key", "account_key")
    assert_rows_equal(links.linked_accounts(spark, data_dir).select(*keys), [(8, None)])
    assert_rows_equal(links.linked_persons(spark, data_dir).select(*keys), [(None, 20)])


@pytest.mark.parametrize("delays", [(5.0, 5.0), (None, math.nan), (-math.inf, 3.0)])
def test_undefined_delay_scale_yields_no_positive_labels(spark, tmp_path, delays):
    labels_df = features.rescaled_delay_labels(
        spark, books.write_tables(tmp_path, books.loans(*delays))
    )
    assert_rows_equal(labels_df.select("scaled_delay", LABEL), [(None, 0), (None, 0)])


def test_delay_equal_to_threshold_is_labelled_negative(spark):
    accounts_df = spark.range(1, 1001).selectExpr(
        "id AS book",
        "id AS row_ord",
        "explode(array(0D, 6D * id, 7D * id)) AS delay_days",
    )
    labelled_df = label_delays_per_group(accounts_df, ["book"])
    assert labelled_df.where(f"{LABEL} != int(delay_days = 7 * book)").isEmpty()


def test_error_lists_missing_columns(spark):
    df = spark.range(1).selectExpr(
        "id AS row_ord", "id AS account_key", "id AS CAPITAL_AMOUNT"
    )
    with pytest.raises(InputError, match="capital_amount, payinterest, payexpenses"):
        conform_to_schema(df, PAYMENTS)
    with pytest.raises(InputError, match="delay"):
        drop_columns(df, ["delay"])


def test_rerun_overwrites_feature_table(spark, small_dir, tmp_path):
    output = str(tmp_path / "out")
    features.labelled_feature_table(spark, small_dir, output)
    features.labelled_feature_table(
        spark, books.write_tables(tmp_path, books.loans(1, 2)), output
    )
    stored_df = spark.read.parquet(f"{output}/features")
    assert stored_df.count() == 2
    assert not {"delay_days", "scaled_delay"} & set(stored_df.columns)


@pytest.mark.parametrize(
    "train, test, expected",
    [
        ([1, 2, 3], 4, [-1.224745, 0, 1.224745, 2.449490]),
        ([5, 5, 5], 7, [0, 0, 0, 2]),
        ([0.1, 0.1, 0.1], 0.1, [0, 0, 0, 0]),
    ],
)
def test_scaler_uses_population_stddev_of_train_rows(spark, train, test, expected):
    records = [*((float(x), True) for x in train), (float(test), False)]
    df = create_small_df(spark, records, "x double, is_train boolean")
    scaled_df = standardize(df, fit_scaler(df, ["x"], "is_train"))
    assert [row.x for row in scaled_df.collect()] == pytest.approx(expected, abs=1e-6)


def test_one_hot_drops_first_level_and_ignores_unseen_levels(spark):
    levels = {"a": ["F", "M", "m", "é"], "b": ["only"]}
    df = create_small_df(spark, [(a, "only") for a in "FMmé?"], "a string, b string")
    assert_rows_equal(
        one_hot_encode(df, levels).select("a", "indicators", has_unseen_level(levels)),
        [
            ("F", [0, 0, 0], False),
            ("M", [1, 0, 0], False),
            ("m", [0, 1, 0], False),
            ("é", [0, 0, 1], False),
            ("?", [0, 0, 0], True),
        ],
    )


def test_high_cardinality_category_raises_instead_of_truncating(spark):
    with pytest.raises(InputError, match="different values"):
        fit_levels(
            spark.range(MAX_LEVELS + 1).selectExpr("string(id) AS gender"), ["gender"]
        )


def test_standardized_inputs_match_numpy(spark, odd_dir, tmp_path):
    rows = features.standardized_train_test(spark, odd_dir, str(tmp_path)).collect()
    vectors = {
        row[:4]: row[4] for row in fetch_sql_rows(odd_dir, features_sql.FEATURE_VECTORS)
    }
    assert Counter(row[:4] for row in rows) == Counter(vectors.keys())

    raw_features = np.array([vectors[row[: len(ROW_IDS)]] for row in rows])
    measures = raw_features[:, : len(MEASURES)]
    train = measures[[row.split_name == "train" for row in rows]]
    scaled = [[row[name] for name in MEASURES] for row in rows]
    np.testing.assert_allclose(
        scaled, (measures - train.mean(0)) / train.std(0), atol=1e-9
    )
    assert [row.indicators for row in rows] == raw_features[:, len(MEASURES) :].tolist()

    train_label_counts = Counter(
        row[LABEL] for row in rows if row.split_name == "train"
    )
    assert train_label_counts == train_quotas(Counter(row[LABEL] for row in rows))
    saved = Preprocessing.load(spark, str(tmp_path))
    assert [moments.mean for moments in saved.scaler.values()] == pytest.approx(
        train.mean(0)
    )
    assert saved.bounds == Bounds(-4, 66)


@pytest.mark.parametrize("infinite_loan", [0, 9])
@pytest.mark.parametrize(
    "job",
    [
        features.standardized_train_test,
        features.frozen_preprocessing,
        statistics.feature_moments,
    ],
)
def test_scaling_infinite_measure_raises(spark, tmp_path, job, infinite_loan):
    balances = [-math.inf if n == infinite_loan else n for n in range(10)]
    timestamps = [datetime(2024, month, 1) for month in range(1, 11)]
    tables = books.loans(*[0, 9] * 5, total_balance=balances, recorded_at=timestamps)
    with pytest.raises(InputError, match="total_balance"):
        job(spark, books.write_tables(tmp_path, tables))
