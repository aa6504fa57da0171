import math

import numpy as np
import pytest

from loanloom.plans import statistics
from tests import books
from tests.comparing import fetch_sql_rows


def test_correlation_is_numerically_stable_and_null_for_degenerate_columns(
    spark, tmp_path
):
    offsets = [1.0, 2.0, 3.0, 7.0]
    tables = books.loans(
        *(0, 0, 9, 9),
        total_balance=[1e13 + x for x in offsets],
        overdue_expenses=[0.1] * 4,
        collateral_amount=[1, 2, 3, math.inf],
    )
    correlations_df = statistics.feature_correlations(
        spark, books.write_tables(tmp_path, tables)
    )
    (non_null_row,) = correlations_df.where("correlation IS NOT NULL").collect()
    assert non_null_row[:2] == ("target_variable", "total_balance")
    assert non_null_row.correlation == pytest.approx(
        np.corrcoef(offsets, [0, 0, 1, 1])[0, 1]
    )


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write payments for far more accounts than a sketch can hold.

    Account frequencies fall both above and below the heavy-hitter thresholds.
    """
    output_dir = tmp_path_factory.mktemp("crowded")
    spark.range(400_000, numPartitions=12).selectExpr(
        "id AS row_ord",
        """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN NULL
                WHEN id % 10 = 2 THEN -2 - bigint(sqrt(pmod(hash(id), 5000)))
                ELSE pmod(hash(id), 150000) END AS account_key""",
        *(f"1D AS {name}" for name in ("capital_amount", "payinterest", "payexpenses")),
        "timestampadd(MINUTE, nullif(id, 7), TIMESTAMP_NTZ '2023-11-30 23:59:00') AS paid_at",
    ).write.parquet(f"{output_dir}/loan_payments.parquet")
    return str(output_dir)


@pytest.fixture(params=["crowded_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_heavy_account_estimates_are_within_error_bound(spark, data_dir):
    exact_counts = dict(
        fetch_sql_rows(
            data_dir, "SELECT account_key, count(*) FROM loan_payments GROUP BY 1"
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = statistics.approx_heavy_accounts(spark, data_dir).collect()
    assert {key for key, count in exact_counts.items() if count > 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for key, total_rows, estimate in heavy_hitters:
        assert total_rows == total
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_paying_account_estimates_are_within_error_bound(spark, data_dir):
    monthly_keys = fetch_sql_rows(
        data_dir,
        """SELECT date_trunc('month', paid_at)::DATE, list(account_key) FROM loan_payments
           WHERE account_key IS NOT NULL AND paid_at IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    estimates = sorted(
        statistics.approx_monthly_paying_accounts(spark, data_dir).collect()
    )
    cumulative_keys = set()
    for row, (month, keys) in zip(estimates, monthly_keys, strict=True):
        cumulative_keys.update(keys)
        assert (row.month_start, row.payment_rows) == (month, len(keys))
        assert row.paying_accounts == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        assert row.accounts_to_date == pytest.approx(
            len(cumulative_keys), rel=0.05, abs=2
        )
