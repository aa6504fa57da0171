"""Build the one-to-one link between people and loan accounts, and join it to the extracts.

All key comparisons are null-safe. ``group_cols`` lists extra key columns that separate multiple
loan books within the same DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

from loanloom.operators.joins import skew_join
from loanloom.sources.storage import materialize

LINK_COLUMNS = ("row_ord", "person_key", "account_key")


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = "row_ord",
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_col``.

    If ``count_as`` is given, each key's row count is added under that name. ``order_col`` must be
    unique within a key. This uses an aggregation rather than a window, so each task reduces a hot
    key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [expr(f"min_by({name}, {order_col}) AS {name}") for name in value_cols]
    if count_as is None:
        return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
    counted_df = df.groupBy(*keys).agg(*agg_exprs, F.count("*").alias(count_as))
    return counted_df.select(*df.columns, count_as)


def build_link(relations_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate relations by account and then by person, keeping the first row each time.

    This is not a maximum matching: an account whose first holder already has an earlier account
    is dropped, even if another of its holders is unmatched.
    """
    first_holders_df = keep_first(
        relations_df.select(*group_cols, *LINK_COLUMNS), [*group_cols, "account_key"]
    )
    return keep_first(first_holders_df, [*group_cols, "person_key"])


def build_maximal_link(relations_df: DataFrame) -> DataFrame:
    """Build a maximal matching by repeatedly linking the unmatched people and accounts.

    ``round_no`` is the iteration that produced a pair; the first is equivalent to ``build_link``.
    Each iteration processes only the remaining rows and links at least one, so the loop terminates.
    """
    unmatched_df = relations_df.select(*LINK_COLUMNS)
    link_dfs = []
    for round_no in count(1):
        link_df = materialize(build_link(unmatched_df), "link")
        link_dfs.append(link_df.withColumn("round_no", lit(round_no)))
        for key in ("account_key", "person_key"):
            unmatched_df = skew_join(unmatched_df, link_df.select(key), [key], "anti")
        unmatched_df = materialize(unmatched_df, "free-relations")
        if unmatched_df.isEmpty():
            return reduce(DataFrame.unionByName, link_dfs)


def drop_unlinked(df: DataFrame, key: str) -> DataFrame:
    """Drop rows where the linked ``key`` is null."""
    return df.where(isnotnull(key))


def attach_key(
    df: DataFrame,
    link_df: DataFrame,
    join_key: str,
    linked_key: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``linked_key`` by joining to ``link_df`` on ``join_key``, dropping unmatched rows."""
    lookup_df = drop_unlinked(link_df, linked_key).select(
        *group_cols, join_key, linked_key
    )
    return skew_join(df, lookup_df, [*group_cols, join_key])


def attach_person(
    df: DataFrame, link_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the linked ``person_key`` to account or payment rows."""
    return attach_key(df, link_df, "account_key", "person_key", group_cols)


def attach_account(
    df: DataFrame, link_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the linked ``account_key`` to deposit or person rows."""
    return attach_key(df, link_df, "person_key", "account_key", group_cols)
