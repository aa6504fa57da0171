"""DuckDB SQL reference implementations of the data quality checks."""

from loanloom.operators.widening import SIDE_COLUMNS
from loanloom.plans.features_sql import JOINED_ROWS
from loanloom.plans.links_sql import nan_to_null, nan_to_null_columns
from loanloom.schemas import ACCOUNTS, DEPOSITS, PAYMENTS, PERSONS, Extract


def _imputation_audit_sql(side: str, column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count(*) - count({side}_row) AS absent_rows,
       count({side}_row) - count({column}) AS missing_rows, count({column}) AS present_rows,
       (count(*) - count({column})) / nullif(count(*), 0) AS filled_share
FROM joined
"""


def _column_profile_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
       count(*) - count(x) AS missing_rows, count(*) FILTER (x = 0) AS zero_rows,
       count(*) FILTER (x < 0) AS negative_rows, count(DISTINCT x) AS distinct_values,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value
FROM (SELECT {nan_to_null(column)} AS x FROM {table})
"""


def _key_conflicts_sql(extract: Extract) -> str:
    (key,) = extract.keys
    value_columns = sorted(extract.numbers + extract.texts)
    select_list = nan_to_null_columns(*extract.numbers) or ", ".join(extract.texts)
    conflict_exprs = ", ".join(
        f"IF(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in value_columns
    )
    return f"""
SELECT '{extract.table}' AS table_name, {key} AS key_value, count(*) AS record_count,
       min(row_ord) AS first_row, max(row_ord) AS last_row,
       count(DISTINCT [{", ".join(value_columns)}]) AS variant_count,
       [name FOR name IN [{conflict_exprs}] IF name IS NOT NULL] AS differing_columns
FROM (SELECT row_ord, {key}, {select_list} FROM {extract.table} WHERE {key} IS NOT NULL)
GROUP BY {key} HAVING count(*) > 1
"""


JOIN_FANOUT_BY_ACCOUNT = f"""
SELECT account_key, count(DISTINCT account_row) AS account_rows,
       count(DISTINCT deposit_row) AS deposit_rows, count(DISTINCT payment_row) AS payment_rows,
       count(DISTINCT person_row) AS person_rows, count(*) AS wide_rows,
       count(*) / sum(count(*)) OVER () AS wide_share
FROM ({JOINED_ROWS}) GROUP BY account_key
"""

IMPUTATION_AUDIT = f"WITH joined AS MATERIALIZED ({JOINED_ROWS})" + "UNION ALL".join(
    [_imputation_audit_sql("account", "scaled_delay")]
    + [
        _imputation_audit_sql(side, name)
        for side, names in SIDE_COLUMNS.items()
        for name in names
    ]
)

INPUT_COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_sql(extract.table, name)
    for extract in (ACCOUNTS, DEPOSITS, PAYMENTS)
    for name in extract.numbers
)

REPEATED_KEY_CONFLICTS = (
    _key_conflicts_sql(ACCOUNTS) + "UNION ALL" + _key_conflicts_sql(PERSONS)
)
