"""End-to-end tests: jobs must not rewrite executor-trained trees or send them via the driver."""

import pytest

from loanloom.models.forest import ForestSettings
from loanloom.plans.resumable import resume_stopped_run
from loanloom.streaming import scoring
from tests import books
from tests.comparing import assert_rows_equal
from tests.test_large_forests import forbid_row_wise_node_writes

SMALL_FOREST_SETTINGS = ForestSettings(trees=25, groves=2)


@pytest.fixture(autouse=True)
def large_forest(monkeypatch):
    monkeypatch.setattr("loanloom.models.forest.MLLIB_ROWS", 0)
    monkeypatch.setattr("loanloom.models.trees.compressed", None)
    forbid_row_wise_node_writes(monkeypatch)


@pytest.fixture
def data_dir(tmp_path):
    delays = [0, 100] * 30
    tables = books.loans(
        *delays, **dict.fromkeys(("overdue_expenses", "total_balance"), delays)
    )
    tables["loan_payments"] = [{"account_key": n} for n in range(60)]
    return books.write_tables(tmp_path / "in", tables)


def test_resumed_run_saves_large_forest_and_reports_tree_count(spark, data_dir):
    stages_df = resume_stopped_run(spark, data_dir).where("attempt = 2")
    report = "The accuracy of the model was: 1.0000"
    assert_rows_equal(
        stages_df, [("model", 4, 2, 100, None), ("report", 5, 2, 1, report)]
    )


def test_payment_stream_is_scored_with_large_forest(spark, data_dir):
    scores_df = scoring.stream_payment_scoring(spark, data_dir)
    assert_rows_equal(
        scores_df.select("account_key", "prediction"), [(n, n % 2) for n in range(60)]
    )


def test_model_refresh_publishes_large_forest(spark, data_dir):
    history_df = scoring.stream_model_refresh(
        spark, data_dir, settings=SMALL_FOREST_SETTINGS
    )
    assert_rows_equal(history_df.drop("report"), [(0, 60, 12, 1.0, 0, None)])
