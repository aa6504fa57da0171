"""DuckDB SQL for the holder network jobs."""

from loanloom.plans.features_sql import LABELLED_ACCOUNTS
from loanloom.plans.portfolio_sql import PERSON_ACCOUNT_PAIRS

_EDGE_CTES = f"""
pairs AS MATERIALIZED ({PERSON_ACCOUNT_PAIRS}),
steps AS MATERIALIZED (
    SELECT DISTINCT a.account_key, b.account_key AS next_key
    FROM pairs a JOIN pairs b USING (person_key))
"""

BORROWER_GROUPS = f"""
WITH RECURSIVE {_EDGE_CTES},
reach AS (
    SELECT account_key, account_key AS origin FROM steps
    GROUP BY account_key HAVING account_key = min(next_key)
    UNION
    SELECT next_key, origin FROM reach JOIN steps USING (account_key) WHERE origin < next_key),
members AS (SELECT account_key, min(origin) AS group_key FROM reach GROUP BY account_key),
sizes AS (
    SELECT group_key, count(DISTINCT account_key) AS group_accounts,
           count(DISTINCT person_key) AS group_persons
    FROM members JOIN pairs USING (account_key) GROUP BY group_key)
SELECT account_key, group_key, group_accounts, group_persons
FROM members JOIN sizes USING (group_key)
"""

DELINQUENCY_DISTANCE = f"""
WITH RECURSIVE {_EDGE_CTES},
reached(account_key, hops, nearest_account_key) USING KEY (account_key) AS (
    SELECT DISTINCT account_key, 0, account_key FROM ({LABELLED_ACCOUNTS})
    WHERE target_variable = 1 AND account_key IS NOT NULL
    UNION ALL
    SELECT next_key, min(hops) + 1, min(nearest_account_key)
    FROM reached JOIN steps USING (account_key)
    WHERE next_key NOT IN (SELECT account_key FROM recurring.reached)
    GROUP BY next_key)
SELECT account_key, hops, nearest_account_key
FROM (SELECT DISTINCT account_key FROM pairs) LEFT JOIN reached USING (account_key)
"""
