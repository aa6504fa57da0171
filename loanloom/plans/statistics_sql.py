"""DuckDB SQL equivalents of the exact statistics, computed over the fully joined feature table."""

from itertools import combinations

from loanloom.plans.features_sql import (
    DATED_FEATURE_ROWS,
    LABELLED_FEATURE_TABLE,
    format_columns,
)
from loanloom.schemas import LABEL, MEASURES

_FEATURES_CTE = f"WITH features AS MATERIALIZED ({LABELLED_FEATURE_TABLE})"

FEATURE_MOMENTS = _FEATURES_CTE + "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS wide_rows, avg({name}) AS mean_value,
       IF(min({name}) = max({name}), 0, stddev_pop({name})) AS deviation,
       IF(min({name}) = max({name}), 1, stddev_pop({name})) AS divisor,
       min({name}) AS min_value, max({name}) AS max_value
FROM features
""" for name in MEASURES)

FEATURE_CORRELATIONS = _FEATURES_CTE + "UNION ALL".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS wide_rows,
       IF(min({a}) < max({a}) AND min({b}) < max({b}) AND bool_and(isfinite({a} + {b})),
          corr({a}, {b}), NULL) AS correlation
FROM features
""" for a, b in combinations(sorted((*MEASURES, LABEL)), 2))

FEATURE_QUANTILES = f"""
{_FEATURES_CTE},
ranked AS (
    SELECT target_variable, column_name, quantile_value, count(*) OVER same AS wide_rows,
           row_number() OVER (same ORDER BY quantile_value) AS place
    FROM features UNPIVOT (quantile_value FOR column_name IN ({format_columns("{0}")}))
    WINDOW same AS (PARTITION BY target_variable, column_name))
SELECT target_variable, column_name, percent_point, wide_rows, quantile_value
FROM (SELECT *, unnest([1, 5, 25, 50, 75, 95, 99]) AS percent_point FROM ranked)
WHERE place = ceil(wide_rows * percent_point / 100)
"""


def _divergence_sql(base_condition: str, base: str, other: str, metric: str) -> str:
    return f"""
WITH features AS MATERIALIZED (SELECT *, {base_condition} AS is_base FROM ({DATED_FEATURE_ROWS})),
inputs AS (
    SELECT unnest([{format_columns("'{0}'")}, 'gender', 'marital_status']) AS column_name,
           count(*) FILTER (is_base) AS base_rows,
           count(*) FILTER (NOT is_base) AS other_rows
    FROM features),
measures AS (
    SELECT column_name, x, is_base FROM features UNPIVOT (x FOR column_name IN ({format_columns("{0}")}))),
edges AS (
    SELECT column_name, list(DISTINCT x) AS edges
    FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY x) AS place,
                 count(*) OVER (PARTITION BY column_name) AS n
          FROM measures WHERE is_base)
    WHERE list_contains([ceil(k * n / 10) FOR k IN range(1, 10)], place)
    GROUP BY column_name),
binned AS (
    SELECT column_name, len([edge FOR edge IN edges IF edge < x])::VARCHAR AS bin, is_base
    FROM measures JOIN edges USING (column_name)
    UNION ALL
    SELECT column_name, bin, is_base
    FROM features UNPIVOT (bin FOR column_name IN (gender, marital_status))),
shares AS (
    SELECT column_name, greatest(count(*) FILTER (is_base) / base_rows, 0.0001) AS p,
           greatest(count(*) FILTER (NOT is_base) / other_rows, 0.0001) AS q
    FROM binned JOIN inputs USING (column_name) WHERE base_rows > 0 AND other_rows > 0
    GROUP BY column_name, bin, base_rows, other_rows),
compared AS (
    SELECT column_name, count(*)::INTEGER AS bin_count, sum((q - p) * ln(q / p)) AS divergence
    FROM shares GROUP BY column_name)
SELECT column_name, base_rows AS {base}, other_rows AS {other}, bin_count, divergence AS {metric}
FROM inputs LEFT JOIN compared USING (column_name)
"""


FEATURE_DRIFT = _divergence_sql(
    "is_earlier", "earlier_rows", "newer_rows", "stability_index"
)

FEATURE_INFORMATION_VALUE = _divergence_sql(
    "target_variable = 0", "negative_rows", "positive_rows", "information_value"
)
