import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loanloom.errors import SplitError
from loanloom.operators.splitting import (
    can_split,
    assign_random_key_order,
    stratified_split,
    train_quotas,
)
from loanloom.plans import audits, features, features_sql
from loanloom.sources.tables import create_small_df
from tests.comparing import assert_rows_equal, fetch_sql_rows


@pytest.mark.parametrize(
    "counts, quotas",
    [
        ({0: 900, 1: 100}, {0: 720, 1: 80}),
        ({0: 8, 1: 3}, {0: 6, 1: 2}),
        ({1: 6, 0: 6}, {0: 5, 1: 4}),
        ({1: 2}, {1: 1}),
    ],
)
def test_train_quotas(counts, quotas):
    assert train_quotas(counts) == quotas


@pytest.mark.parametrize("counts", [{}, {0: 1}, {0: 99, 1: 1}, {0: 3, 1: 2}])
def test_infeasible_splits_raise_split_error(counts):
    with pytest.raises(SplitError):
        train_quotas(counts)


@settings(database=None)
@given(st.integers(3, 10**18), st.integers(3, 10**18))
def test_train_quotas_are_exact_at_any_size(negatives, positives):
    total = negatives + positives
    train_size = total - math.ceil(Fraction(total, 5))
    quotas = train_quotas({0: negatives, 1: positives})
    assert sum(quotas.values()) == train_size
    assert abs(quotas[1] - Fraction(positives * train_size, total)) <= Fraction(1, 2)


def test_can_split_is_consistent_with_train_quotas(spark):
    def is_splittable(total, positives):
        try:
            return bool(train_quotas(+Counter({0: total - positives, 1: positives})))
        except SplitError:
            return False

    sizes = [
        (total, positives) for total in range(13) for positives in range(total + 1)
    ]
    result_df = create_small_df(spark, sizes, "n bigint, p bigint").select(
        "*", can_split(col("n"), col("p"))
    )
    assert_rows_equal(result_df, [(*size, is_splittable(*size)) for size in sizes])


def collect_test_split(df, seed=42):
    split_df = stratified_split(df, "label", ["id", "other"], seed=seed)
    return sorted(split_df.where("split_name = 'test'").select("id", "label").collect())


def test_split_is_exact_and_independent_of_partitioning_and_partition_size(
    spark, settings
):
    df = spark.range(100_001).selectExpr(
        "id", "bigint(NULL) AS other", "int(id % 10 = 3) AS label"
    )
    test_rows = collect_test_split(df)
    assert Counter(row.label for row in test_rows) == {0: 18_001, 1: 2_000}
    assert sum(row.id < 50_000 for row in test_rows) == pytest.approx(10_000, rel=0.03)
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256b"}):
        assert collect_test_split(df.repartition(5, "label")) == test_rows
    assert collect_test_split(df, seed=7) != test_rows


def test_split_job_assigns_every_feature_row_exactly_once(spark, odd_dir):
    split_df = features.stratified_split(spark, odd_dir)
    expected = [
        (*row[:4], row[-1])
        for row in fetch_sql_rows(odd_dir, features_sql.LABELLED_FEATURE_TABLE)
    ]
    assert_rows_equal(split_df.drop("split_name"), expected)
    train_counts_df = (
        split_df.where("split_name = 'train'").groupBy("target_variable").count()
    )
    assert_rows_equal(
        train_counts_df, train_quotas(Counter(row[-1] for row in expected)).items()
    )


def test_leakage_audit_counts_test_rows_of_accounts_seen_in_training(spark, odd_dir):
    account_by_row = {
        row[0]: row[1]
        for row in fetch_sql_rows(odd_dir, features_sql.RESCALED_DELAY_LABELS)
    }
    split_rows = features.stratified_split(spark, odd_dir).collect()
    train_accounts = {
        account_by_row[row.account_row]
        for row in split_rows
        if row.split_name == "train"
    }
    expected = []
    for label in (0, 1):
        test_accounts = [
            account_by_row[row.account_row]
            for row in split_rows
            if row[-2:] == (label, "test")
        ]
        leaked_accounts = [
            account for account in test_accounts if account in train_accounts
        ]
        counts = (
            len(test_accounts),
            len(leaked_accounts),
            len(set(test_accounts)),
            len(set(leaked_accounts)),
        )
        expected.append((label, *counts, len(leaked_accounts) / len(test_accounts)))
    assert_rows_equal(audits.split_leakage_audit(spark, odd_dir), expected)


def test_empty_input_raises_split_error(spark, empty_dir):
    with pytest.raises(SplitError):
        features.stratified_split(spark, empty_dir)


def test_random_key_order_is_contiguous_and_independent_of_partitioning(spark, cramped):
    df = spark.range(900).selectExpr("nullif(id % 300, 7) AS key")
    rank_by_key = dict(assign_random_key_order(df, "key").collect())
    assert None in rank_by_key
    assert sorted(rank_by_key.values()) == list(range(1, 301))
    assert (
        dict(assign_random_key_order(df.repartition(3), "key").collect()) == rank_by_key
    )
