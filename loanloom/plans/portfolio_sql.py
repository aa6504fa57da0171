"""DuckDB SQL for the portfolio reports."""

from loanloom.plans.features_sql import (
    JOINED_ROWS,
    LABELLED_ACCOUNTS,
    LABELLED_FEATURE_TABLE,
)
from loanloom.plans.links_sql import ONE_TO_ONE_LINK, nan_to_null

PERSON_ACCOUNT_PAIRS = """
SELECT DISTINCT person_key, account_key FROM loan_relations
WHERE person_key IS NOT NULL AND account_key IS NOT NULL
"""

_DELINQUENCY_RATE_AGGS = """
count(*) AS wide_rows, count(*) FILTER (target_variable = 1) AS positive_rows,
avg(target_variable) AS positive_rate, count(DISTINCT account_row) AS account_rows,
count(DISTINCT account_row) FILTER (target_variable = 1) AS positive_account_rows
"""

DELINQUENCY_BY_REPAY_FREQUENCY = f"""
SELECT repay_frequency, {_DELINQUENCY_RATE_AGGS} FROM ({LABELLED_FEATURE_TABLE}) GROUP BY repay_frequency
"""

DELINQUENCY_BY_DEMOGRAPHICS = f"""
SELECT gender, marital_status, {_DELINQUENCY_RATE_AGGS} FROM ({LABELLED_FEATURE_TABLE})
GROUP BY CUBE (gender, marital_status) HAVING count(*) > 0
"""

DELAY_BAND_EXPOSURE = f"""
SELECT CASE WHEN scaled_delay IS NULL THEN -1
            ELSE len([edge FOR edge IN [30, 60, 90, 120, 150, 180] IF scaled_delay > edge])
       END::INTEGER AS band,
       count(*) AS account_rows, min(delay_days) AS min_delay, max(delay_days) AS max_delay,
       sum(coalesce(total_balance, 0)) AS total_balance,
       sum(coalesce(overdue_expenses, 0)) AS overdue_expenses,
       sum(coalesce(collateral_amount, 0)) AS collateral_amount,
       sum(greatest(coalesce(total_balance, 0) - coalesce(collateral_amount, 0), 0))
           AS uncovered_balance
FROM ({LABELLED_ACCOUNTS}) GROUP BY band
"""

LABEL_THRESHOLD_SENSITIVITY = f"""
WITH verdicts AS (
    SELECT basis, threshold, account_row, target_variable,
           coalesce(IF(basis = 'raw', delay_days, scaled_delay), 0) > threshold AS positive
    FROM (SELECT basis, unnest([30, 60, 90, 120, 150, 180]) AS threshold
          FROM (VALUES ('rescaled'), ('raw')) bases(basis))
    LEFT JOIN ({JOINED_ROWS}) ON true)
SELECT basis, threshold, count(*) FILTER (positive) AS positive_rows,
       count(DISTINCT account_row) FILTER (positive) AS positive_account_rows,
       count(*) FILTER (positive) / nullif(count(account_row), 0) AS positive_rate,
       count(*) FILTER (positive::INTEGER <> target_variable) AS changed_rows
FROM verdicts GROUP BY basis, threshold
"""

PERSON_EXPOSURE = f"""
WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY account_key) AS holders FROM ({PERSON_ACCOUNT_PAIRS})),
balances AS (
    SELECT account_key, {nan_to_null("total_balance")} AS balance FROM loan_accounts
    QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY row_ord) = 1),
held AS (
    SELECT person_key, count(*) AS held_accounts, count(*) FILTER (holders > 1) AS shared_accounts,
           coalesce(sum(balance), 0) AS held_balance
    FROM pairs LEFT JOIN balances USING (account_key) GROUP BY person_key),
linked AS (SELECT person_key, balance FROM ({ONE_TO_ONE_LINK}) JOIN balances USING (account_key)),
saved AS (
    SELECT person_key, sum({nan_to_null("accounting_balance")}) AS deposits
    FROM deposit_accounts GROUP BY person_key)
SELECT held.*, coalesce(balance, 0) AS linked_balance, coalesce(deposits, 0) AS deposit_balance
FROM held LEFT JOIN linked USING (person_key) LEFT JOIN saved USING (person_key)
"""
