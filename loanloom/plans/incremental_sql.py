"""DuckDB SQL for the incremental jobs, fully recomputing the pre- and post-merge states."""

from loanloom.plans.features_sql import (
    ROW_ID_COLUMNS,
    IS_BEFORE_CUTOFF,
    LABELLED_FEATURE_TABLE,
)
from loanloom.plans.links_sql import (
    ONE_TO_ONE_LINK,
    one_to_one_link_sql,
    nan_to_null_columns,
)
from loanloom.schemas import ACCOUNTS, EXTRACTS

UPSERT_ACCOUNT_RECORDS = f"""
SELECT account_key, row_ord, {nan_to_null_columns(*ACCOUNTS.numbers)},
       CASE WHEN {IS_BEFORE_CUTOFF} THEN 'unchanged'
            WHEN bool_or({IS_BEFORE_CUTOFF}) OVER (PARTITION BY account_key) THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM loan_accounts WHERE account_key IS NOT NULL
QUALIFY row_number()
        OVER (PARTITION BY account_key ORDER BY recorded_at DESC NULLS LAST, row_ord DESC) = 1
"""

INCREMENTAL_LINK_MERGE = f"""
SELECT row_ord, person_key, account_key, IF(count(*) = 2, 'kept', min(kind)) AS change_kind
FROM (SELECT *, 'removed' AS kind FROM ({one_to_one_link_sql(f"loan_relations WHERE {IS_BEFORE_CUTOFF}")})
      UNION ALL
      SELECT *, 'added' FROM ({ONE_TO_ONE_LINK}))
GROUP BY row_ord, person_key, account_key
"""

_PRE_CUTOFF_CTES = ", ".join(
    f"{extract.table} AS (SELECT * FROM main.{extract.table} WHERE {IS_BEFORE_CUTOFF})"
    for extract in EXTRACTS
)

INCREMENTAL_FEATURE_REFRESH = f"""
WITH labels AS (
    SELECT account_row, max(old_label) AS old_label, max(new_label) AS new_label
    FROM (SELECT {ROW_ID_COLUMNS}, target_variable AS old_label, NULL AS new_label
          FROM (WITH {_PRE_CUTOFF_CTES} {LABELLED_FEATURE_TABLE})
          UNION ALL
          SELECT {ROW_ID_COLUMNS}, NULL, target_variable FROM ({LABELLED_FEATURE_TABLE}))
    GROUP BY {ROW_ID_COLUMNS})
SELECT account_row, count(old_label) AS rows_before, count(new_label) AS rows_after,
       count(*) - count(old_label) AS inserted_rows, count(*) - count(new_label) AS deleted_rows,
       count(*) FILTER (old_label <> new_label) AS relabelled_rows
FROM labels GROUP BY account_row
"""
