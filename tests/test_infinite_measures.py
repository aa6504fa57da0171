"""Tests that only infinities in feature rows are reported and finite input skips aggregation."""

import math

from loanloom.plans import features
from tests import books


def find_infinite_with_payments(spark, directory, *payments):
    data_dir = books.write_tables(
        directory, {**books.loans(0, 100), "loan_payments": payments}
    )
    return features.find_infinite_measures(features.load_linked_book(spark, data_dir))


def test_finite_input_skips_per_account_aggregation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(features, "with_summaries", None)
    payment = {"account_key": 1, "capital_amount": 1e308, "payinterest": math.nan}
    assert find_infinite_with_payments(spark, tmp_path, payment) == []


def test_reports_infinite_values_only_for_linked_records(spark, tmp_path):
    linked = {"account_key": 1, "payinterest": -math.inf}
    unlinked = {"account_key": 9, "capital_amount": math.inf}
    assert find_infinite_with_payments(spark, tmp_path, linked, unlinked) == [
        "payinterest"
    ]
