"""Test broadcast limits: a table that is small on disk may not fit in driver memory once hashed."""

import pytest

from loanloom.operators import sizing
from loanloom.operators.joins import null_safe_join, skew_join
from loanloom.sources.storage import materialize
from tests.comparing import assert_rows_equal
from tests.test_query_plans import get_query_plan


@pytest.mark.parametrize("how", ["inner", "semi"])
def test_skew_join_broadcasts_only_if_lookup_fits_in_driver_memory(
    spark, monkeypatch, capsys, how
):
    left_df = materialize(
        spark.range(900).selectExpr("id AS row_ord", "nullif(id, 7) AS key"), "rows"
    )
    lookup_df = materialize(
        spark.range(600).selectExpr("nullif(id, 9) AS key", "id AS value"), "table"
    )
    assert "BroadcastExchange" in get_query_plan(
        skew_join(left_df, lookup_df, ["key"], how), capsys
    )

    monkeypatch.setattr(
        sizing,
        "driver_heap_bytes",
        lambda _: 50 * sizing.estimate_size_bytes(lookup_df),
    )
    joined_df = skew_join(left_df, lookup_df, ["key"], how)
    assert_rows_equal(
        joined_df, null_safe_join(left_df, lookup_df, ["key"], how).collect()
    )
    assert "BroadcastExchange" not in get_query_plan(
        joined_df, capsys
    ) + get_query_plan(joined_df.select("key"), capsys)
