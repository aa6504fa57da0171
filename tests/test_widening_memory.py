"""The wide join must not broadcast a table that does not fit in driver memory."""

from loanloom.operators import sizing
from loanloom.operators.widening import build_feature_table
from loanloom.plans.features import load_linked_book
from loanloom.plans.features_sql import LABELLED_FEATURE_TABLE
from loanloom.schemas import FEATURE_COLUMNS
from tests.comparing import assert_matches_sql
from tests.test_query_plans import get_query_plan


def test_feature_table_avoids_broadcast_with_small_driver_heap(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "driver_heap_bytes", lambda _: 10_000)
    features_df = build_feature_table(load_linked_book(spark, odd_dir)).select(
        *FEATURE_COLUMNS
    )
    assert_matches_sql(features_df, odd_dir, LABELLED_FEATURE_TABLE)
    assert "BroadcastExchange" not in get_query_plan(features_df, capsys)
