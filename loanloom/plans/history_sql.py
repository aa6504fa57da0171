"""DuckDB SQL for the label history, recomputing the link and labels for each month."""

from loanloom.plans.links_sql import nan_to_null

LABEL_HISTORY = f"""
WITH months AS (
    SELECT day, row_number() OVER (ORDER BY day) AS n, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT date_trunc('month', recorded_at)::DATE AS day FROM loan_relations
          UNION SELECT date_trunc('month', recorded_at)::DATE FROM loan_accounts)
    WHERE day IS NOT NULL
), link AS (
    SELECT * FROM (
        SELECT * FROM months, loan_relations WHERE next_day IS NULL OR recorded_at < next_day
        QUALIFY row_number() OVER (PARTITION BY n, account_key ORDER BY row_ord) = 1)
    QUALIFY row_number() OVER (PARTITION BY n, person_key ORDER BY row_ord) = 1
), linked AS (
    SELECT n, day, next_day, a.row_ord AS account_row, a.account_key, person_key,
           {nan_to_null("delay_days")} AS delay, min(delay) OVER (PARTITION BY n) AS low,
           max(delay) OVER (PARTITION BY n) AS high
    FROM loan_accounts a JOIN link l ON a.account_key IS NOT DISTINCT FROM l.account_key
    WHERE person_key IS NOT NULL AND (next_day IS NULL OR a.recorded_at < next_day)
), labelled AS (
    SELECT *,
           {nan_to_null("((delay - low) / (high - low)) * 210")} AS scaled,
           coalesce(scaled > 180, false)::INTEGER AS label,
           n - row_number() OVER (PARTITION BY account_row, person_key, label ORDER BY n) AS stretch
    FROM linked
)
SELECT account_row, min(day) AS valid_from, arg_max_null(next_day, n) AS valid_to, account_key,
       person_key, label AS target_variable
FROM labelled GROUP BY account_row, account_key, person_key, label, stretch
"""
