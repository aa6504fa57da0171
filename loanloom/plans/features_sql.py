"""DuckDB SQL reference implementations of the feature jobs, which compute the full wide join."""

from loanloom.plans.links_sql import (
    LINKED_ACCOUNTS,
    LINKED_DEPOSITS,
    LINKED_PAYMENTS,
    LINKED_PERSONS,
    nan_to_null,
)
from loanloom.schemas import ACCOUNT_MEASURES, DEPOSITS, MEASURES, PAYMENTS

ROW_ID_COLUMNS = "account_row, deposit_row, payment_row, person_row"
IS_BEFORE_CUTOFF = "coalesce(recorded_at < TIMESTAMP '2024-07-01', false)"
IMPUTED_CATEGORIES = """coalesce(marital_status, 'single') AS marital_status,
       coalesce(gender, 'M') AS gender"""


def format_columns(template: str, columns=MEASURES) -> str:
    """Build a select list by substituting each column name for ``{0}`` in ``template``."""
    return ", ".join(template.format(name) for name in columns)


def _category_levels_sql(table: str) -> str:
    return f"""
SELECT list_sort(list(DISTINCT gender)) AS genders,
       list_sort(list(DISTINCT marital_status)) AS statuses
FROM {table}
"""


_ONE_HOT_ENCODING = """[(gender = level)::INTEGER FOR level IN genders[2:]]
    || [(marital_status = level)::INTEGER FOR level IN statuses[2:]]"""

LABELLED_ACCOUNTS = f"""
SELECT *, coalesce(scaled_delay > 180, false)::INTEGER AS target_variable
FROM (SELECT *, {nan_to_null("((delay_days - low) / (high - low)) * 210")} AS scaled_delay
      FROM (SELECT *, min(delay_days) OVER () AS low, max(delay_days) OVER () AS high
            FROM ({LINKED_ACCOUNTS})))
"""

DELAY_BOUNDS = f"""
SELECT count(*) AS account_rows, count(*) - count(delay_days) AS missing_delays,
       min(delay_days) AS min_delay, max(delay_days) AS max_delay,
       min(delay_days) + (max(delay_days) - min(delay_days)) * 6 / 7 AS cutoff_days
FROM ({LINKED_ACCOUNTS})
"""

RESCALED_DELAY_LABELS = f"""
SELECT row_ord, account_key, delay_days, scaled_delay, target_variable FROM ({LABELLED_ACCOUNTS})
"""

JOINED_ROWS = f"""
SELECT a.row_ord AS account_row, d.row_ord AS deposit_row, p.row_ord AS payment_row,
       r.row_ord AS person_row, a.account_key, scaled_delay, {format_columns("{0}")},
       marital_status, gender, delay_days, target_variable
FROM ({LABELLED_ACCOUNTS}) a
LEFT JOIN ({LINKED_DEPOSITS}) d ON a.account_key IS NOT DISTINCT FROM d.account_key
LEFT JOIN ({LINKED_PAYMENTS}) p ON a.account_key IS NOT DISTINCT FROM p.account_key
LEFT JOIN ({LINKED_PERSONS}) r ON a.account_key IS NOT DISTINCT FROM r.account_key
"""

WIDE_ACCOUNT_ROWS = (
    f"SELECT * EXCLUDE (delay_days, target_variable) FROM ({JOINED_ROWS})"
)

LABELLED_FEATURE_TABLE = f"""
SELECT {ROW_ID_COLUMNS}, account_key, {format_columns("coalesce({0}, 0) AS {0}")}, {IMPUTED_CATEGORIES}, target_variable
FROM ({JOINED_ROWS})
"""

DATED_FEATURE_ROWS = f"""
SELECT f.*, {nan_to_null("a.delay_days")} AS delay_days, {IS_BEFORE_CUTOFF} AS is_earlier
FROM ({LABELLED_FEATURE_TABLE}) f JOIN loan_accounts a ON f.account_row = a.row_ord
"""

ACCOUNT_LEVEL_FEATURES = f"""
WITH d AS (SELECT account_key, count(*) AS deposit_rows, {format_columns("sum({0}) AS {0}", DEPOSITS.numbers)}
           FROM ({LINKED_DEPOSITS}) GROUP BY account_key),
p AS (SELECT account_key, count(*) AS payment_rows, {format_columns("sum({0}) AS {0}", PAYMENTS.numbers)}
      FROM ({LINKED_PAYMENTS}) GROUP BY account_key),
r AS (SELECT * FROM ({LINKED_PERSONS})
      QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY row_ord) = 1)
SELECT a.row_ord AS account_row, a.account_key,
       {format_columns("coalesce({0}, 0) AS {0}", ACCOUNT_MEASURES)},
       {format_columns("coalesce({0}, 0) AS {0}", ("deposit_rows", *DEPOSITS.numbers))},
       {format_columns("coalesce({0}, 0) AS {0}", ("payment_rows", *PAYMENTS.numbers))},
       {IMPUTED_CATEGORIES}, target_variable
FROM ({LABELLED_ACCOUNTS}) a
LEFT JOIN d ON a.account_key IS NOT DISTINCT FROM d.account_key
LEFT JOIN p ON a.account_key IS NOT DISTINCT FROM p.account_key
LEFT JOIN r ON a.account_key IS NOT DISTINCT FROM r.account_key
"""

CATEGORY_LEVELS = f"""
WITH features AS ({LABELLED_FEATURE_TABLE}),
levels AS (
    SELECT column_name, level_name, count(*) AS wide_rows,
           row_number() OVER (PARTITION BY column_name ORDER BY level_name) - 1 AS level_no
    FROM features UNPIVOT (level_name FOR column_name IN (gender, marital_status))
    GROUP BY column_name, level_name)
SELECT column_name, level_name, level_no::INTEGER AS level_no, wide_rows,
       CASE WHEN level_no > 0 THEN column_name || '_' || level_name END AS indicator_name,
       CASE WHEN level_no > 0
            THEN 10 + count(*) FILTER (level_no > 0) OVER (ORDER BY column_name, level_name)
       END::INTEGER AS feature_no
FROM levels
"""

FEATURE_VECTORS = f"""
WITH feature_rows AS ({LABELLED_FEATURE_TABLE}), levels AS ({_category_levels_sql("feature_rows")})
SELECT {ROW_ID_COLUMNS}, [{format_columns("{0}")}] || ({_ONE_HOT_ENCODING})::DOUBLE[] AS features, target_variable
FROM feature_rows, levels
"""

FROZEN_PREPROCESSING = f"""
WITH features AS ({DATED_FEATURE_ROWS}),
earlier AS (SELECT * FROM features WHERE is_earlier),
levels AS ({_category_levels_sql("earlier")}),
fitted AS (
    SELECT min(delay_days) AS low, max(delay_days) AS high, {format_columns("avg({0}) AS mean_{0}")},
           {format_columns("IF(min({0}) = max({0}), 1, stddev_pop({0})) AS divisor_{0}")}
    FROM earlier HAVING count(*) > 0)
SELECT {ROW_ID_COLUMNS}, coalesce(((delay_days - low) / nullif(high - low, 0)) * 210, 0) AS scaled_delay,
       {format_columns("({0} - mean_{0}) / divisor_{0} AS {0}")}, {_ONE_HOT_ENCODING} AS indicators,
       NOT (list_contains(genders, gender) AND list_contains(statuses, marital_status))
           AS has_unseen_level
FROM features, levels, fitted WHERE NOT is_earlier
"""
