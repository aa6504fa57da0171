"""Jobs that build the person-account link, join extracts to it and audit the dropped rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loanloom.operators.joins import null_safe_join, skew_join
from loanloom.operators.linking import (
    LINK_COLUMNS,
    attach_key,
    build_link,
    build_maximal_link,
    keep_first,
)
from loanloom.schemas import (
    ACCOUNTS,
    DEPOSITS,
    EXTRACTS,
    PAYMENTS,
    PERSONS,
    RELATIONS,
    Extract,
)
from loanloom.sources.storage import materialize
from loanloom.sources.tables import load_book, load_extract

PARTNER_KEYS = {"account_key": "person_key", "person_key": "account_key"}


def first_holder_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first relation record in file order, with its relation count."""
    relations = load_extract(spark, data_dir, RELATIONS, "holder_role")
    first_holders = keep_first(relations, ["account_key"], count_as="relation_rows")
    return first_holders.select(
        "account_key", "row_ord", "person_key", "holder_role", "relation_rows"
    )


def one_to_one_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate relations to at most one account per person and one person per account."""
    return build_link(load_extract(spark, data_dir, RELATIONS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account records that have a linked person, with that person's key."""
    return _load_linked_extract(spark, data_dir, ACCOUNTS)


def linked_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposits of linked persons, with each owner's loan account key."""
    return _load_linked_extract(spark, data_dir, DEPOSITS)


def linked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments of linked accounts with the person key, salting skewed account keys."""
    return _load_linked_extract(spark, data_dir, PAYMENTS)


def linked_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person records that have a linked loan account, with that account's key."""
    return _load_linked_extract(spark, data_dir, PERSONS)


def link_completion_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the link to a maximal matching to recover loans dropped by deduplication."""
    return build_maximal_link(load_extract(spark, data_dir, RELATIONS))


def link_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation record's link outcome and, if dropped, the record that took precedence.

    A record is dropped if an earlier one has the same account ('account_taken') or, after
    deduplicating by account, an earlier one has the same person ('person_taken').
    """
    relations = load_extract(spark, data_dir, RELATIONS)
    first_holders = materialize(keep_first(relations, ["account_key"]), "first-holders")
    persons = first_holders.groupBy("person_key").agg(
        F.min("row_ord").alias("person_first")
    )
    persons = materialize(persons, "linked-persons")
    accounts = skew_join(first_holders, persons, ["person_key"]).selectExpr(
        "account_key",
        "row_ord AS account_first",
        "row_ord = person_first AS account_in_link",
    )
    joined = skew_join(
        skew_join(relations, accounts, ["account_key"]), persons, ["person_key"], "left"
    )
    return joined.selectExpr(
        *LINK_COLUMNS,
        """CASE WHEN row_ord > account_first THEN 'account_taken'
                WHEN row_ord > person_first THEN 'person_taken'
                ELSE 'linked' END AS outcome""",
        """CASE WHEN row_ord > account_first THEN account_first
                WHEN row_ord > person_first THEN person_first END AS winner_row""",
        "account_in_link",
        "person_first IS NOT NULL AS person_in_link",
    )


def link_coverage_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each extract by link outcome.

    A row is kept, linked to a null partner key, dropped by one-to-one deduplication, or missing
    from the relations. Rows are pre-aggregated by key, so only distinct keys are joined.
    """
    book = load_book(spark, data_dir)
    link = materialize(build_link(book.relations), "link")
    coverage_dfs = (
        _compute_link_coverage(df, extract, book.relations, link)
        for extract, df in zip(EXTRACTS, book)
        if extract is not RELATIONS
    )
    return reduce(DataFrame.union, coverage_dfs)


def _compute_link_coverage(
    df: DataFrame, extract: Extract, relations: DataFrame, link: DataFrame
) -> DataFrame:
    (join_key,) = extract.keys
    linked_keys = link.selectExpr(
        join_key,
        f"IF({PARTNER_KEYS[join_key]} IS NULL, 'null_partner', 'kept') AS fate",
    )
    relation_keys = relations.select(join_key).distinct()
    key_outcomes = null_safe_join(
        relation_keys, linked_keys, [join_key], "left"
    ).fillna({"fate": "lost"})
    key_counts = df.groupBy(join_key).agg(count("*").alias("key_rows"))
    conditions = {
        "total_rows": "true",
        "kept_rows": "fate = 'kept'",
        "null_partner_rows": "fate = 'null_partner'",
        "lost_rows": "fate = 'lost'",
        "unknown_rows": "fate IS NULL",
        "null_key_rows": f"{join_key} IS NULL",
    }
    return null_safe_join(key_counts, key_outcomes, [join_key], "left").selectExpr(
        f"'{extract.table}' AS table_name",
        *(
            f"coalesce(sum(key_rows) FILTER (WHERE {condition}), 0) AS {name}"
            for name, condition in conditions.items()
        ),
    )


def _load_linked_extract(
    spark: SparkSession, data_dir: str, extract: Extract
) -> DataFrame:
    (join_key,) = extract.keys
    df = load_extract(spark, data_dir, extract)
    linked = attach_key(
        df, one_to_one_link(spark, data_dir), join_key, PARTNER_KEYS[join_key]
    )
    return linked.select(
        "row_ord", join_key, PARTNER_KEYS[join_key], *extract.numbers, *extract.texts
    )
