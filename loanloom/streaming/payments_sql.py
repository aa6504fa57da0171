"""DuckDB SQL equivalents of the final payment totals."""

from loanloom.plans.links_sql import LINKED_PAYMENTS, nan_to_null
from loanloom.schemas import PAYMENTS

_AMOUNT_SUMS = ", ".join(
    f"coalesce(sum({nan_to_null(name)}), 0) AS {name}" for name in PAYMENTS.numbers
)

ACCOUNT_PAYMENT_TOTALS = f"""
SELECT account_key, person_key, count(*) AS payment_rows, {_AMOUNT_SUMS}, max(paid_at) AS last_paid_at
FROM ({LINKED_PAYMENTS}) JOIN (SELECT row_ord, paid_at FROM loan_payments) USING (row_ord)
GROUP BY account_key, person_key
"""

DAILY_REPAYMENTS = f"""
SELECT paid_at::DATE AS paid_on, count(*) AS payment_rows,
       count(*) FILTER (recorded_at > paid_at + INTERVAL 24 HOURS) AS late_rows, {_AMOUNT_SUMS}
FROM (SELECT * FROM loan_payments
      QUALIFY payment_ref IS NULL OR row_ord = min(row_ord) OVER (PARTITION BY payment_ref))
GROUP BY paid_on
"""
