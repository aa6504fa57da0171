"""DuckDB SQL for the link jobs."""

from loanloom.schemas import ACCOUNTS, DEPOSITS, PAYMENTS, PERSONS, Extract


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN in ``expr`` with NULL.

    NaN is matched as a string because DuckDB optimizes ``isnan`` away based on Parquet statistics.
    """
    return f"IF(contains(({expr})::VARCHAR, 'nan'), NULL, {expr})"


def nan_to_null_columns(*columns: str) -> str:
    return ", ".join(f"{nan_to_null(name)} AS {name}" for name in columns)


def one_to_one_link_sql(relations_source: str) -> str:
    return f"""
SELECT row_ord, person_key, account_key
FROM (SELECT * FROM {relations_source}
      QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY row_ord) = 1)
QUALIFY row_number() OVER (PARTITION BY person_key ORDER BY row_ord) = 1
"""


def _get_link_keys(extract: Extract) -> tuple[str, str]:
    (join_key,) = extract.keys
    return join_key, "person_key" if join_key == "account_key" else "account_key"


def _linked_extract_sql(extract: Extract) -> str:
    join_key, partner_key = _get_link_keys(extract)
    value_columns = nan_to_null_columns(*extract.numbers) or ", ".join(extract.texts)
    return f"""
SELECT t.row_ord, t.{join_key}, l.{partner_key}, {value_columns}
FROM {extract.table} t JOIN ({ONE_TO_ONE_LINK}) l ON t.{join_key} IS NOT DISTINCT FROM l.{join_key}
WHERE l.{partner_key} IS NOT NULL
"""


def _link_coverage_sql(extract: Extract) -> str:
    join_key, partner_key = _get_link_keys(extract)
    return f"""
SELECT '{extract.table}' AS table_name, count(*) AS total_rows,
       count(l.{partner_key}) AS kept_rows,
       count(l.row_ord) - count(l.{partner_key}) AS null_partner_rows,
       count(r.known) - count(l.row_ord) AS lost_rows,
       count(*) - count(r.known) AS unknown_rows,
       count(*) - count(t.{join_key}) AS null_key_rows
FROM {extract.table} t
LEFT JOIN ({ONE_TO_ONE_LINK}) l ON t.{join_key} IS NOT DISTINCT FROM l.{join_key}
LEFT JOIN (SELECT DISTINCT {join_key}, true AS known FROM loan_relations) r
       ON t.{join_key} IS NOT DISTINCT FROM r.{join_key}
"""


FIRST_HOLDER_PER_ACCOUNT = """
SELECT account_key, row_ord, person_key, holder_role,
       count(*) OVER (PARTITION BY account_key) AS relation_rows
FROM loan_relations
QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY row_ord) = 1
"""

ONE_TO_ONE_LINK = one_to_one_link_sql("loan_relations")
LINKED_ACCOUNTS = _linked_extract_sql(ACCOUNTS)
LINKED_DEPOSITS = _linked_extract_sql(DEPOSITS)
LINKED_PAYMENTS = _linked_extract_sql(PAYMENTS)
LINKED_PERSONS = _linked_extract_sql(PERSONS)

LINK_COVERAGE_BY_TABLE = "UNION ALL".join(
    map(_link_coverage_sql, (ACCOUNTS, DEPOSITS, PAYMENTS, PERSONS))
)

LINK_LOSS_AUDIT = """
WITH by_account AS (
    SELECT *, min(row_ord) OVER (PARTITION BY account_key) AS account_first FROM loan_relations),
by_person AS (
    SELECT *, min(row_ord) FILTER (row_ord = account_first) OVER (PARTITION BY person_key)
              AS person_first
    FROM by_account),
traced AS (
    SELECT *, CASE WHEN row_ord <> account_first THEN 'account_taken'
                   WHEN row_ord <> person_first THEN 'person_taken' ELSE 'linked' END AS outcome
    FROM by_person)
SELECT row_ord, person_key, account_key, outcome,
       CASE outcome WHEN 'account_taken' THEN account_first
                    WHEN 'person_taken' THEN person_first END AS winner_row,
       bool_or(outcome = 'linked') OVER (PARTITION BY account_key) AS account_in_link,
       bool_or(outcome = 'linked') OVER (PARTITION BY person_key) AS person_in_link
FROM traced
"""

LINK_COMPLETION_ROUNDS = """
WITH RECURSIVE states AS (
    SELECT row_ord, person_key, account_key, 0 AS round_no, false AS linked FROM loan_relations
    UNION ALL
    SELECT row_ord, person_key, account_key, round_no + 1, won
    FROM (SELECT *, coalesce(row_ord = min(row_ord) FILTER (leads)
                                       OVER (PARTITION BY person_key), false) AS won
          FROM (SELECT *, row_ord = min(row_ord) OVER (PARTITION BY account_key) AS leads
                FROM states WHERE NOT linked))
    QUALIFY won OR NOT (bool_or(won) OVER (PARTITION BY account_key)
                        OR bool_or(won) OVER (PARTITION BY person_key)))
SELECT row_ord, person_key, account_key, round_no FROM states WHERE linked
"""
