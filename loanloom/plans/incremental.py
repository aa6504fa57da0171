"""Incremental jobs that merge a batch into stored tables and report the changes.

Each job loads the records from before ``cutover`` as the initial state and merges the rest as a
new batch. To merge batches as they arrive, use ``loanloom.operators.stores`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from loanloom.functions.periods import DEFAULT_CUTOVER, is_before_cutover
from loanloom.operators.linking import LINK_COLUMNS
from loanloom.operators.stores import AccountStore, FeatureStore, LinkStore
from loanloom.schemas import ACCOUNTS, RELATIONS, LoanBook, get_key_type
from loanloom.sources.storage import resolve_output_folder
from loanloom.sources.tables import load_book, load_extract
from loanloom.sources.versioned import CHANGE_COLUMN


def upsert_account_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutover: str = DEFAULT_CUTOVER,
) -> DataFrame:
    """Upsert a batch and return each loan's latest record as inserted, updated or unchanged."""
    records = load_extract(spark, data_dir, ACCOUNTS, "recorded_at")
    store = AccountStore(
        spark, resolve_output_folder(spark, output), get_key_type(records)
    )
    store.merge(records.where(is_before_cutover(cutover)))
    changes = store.merge(records.where(~is_before_cutover(cutover)))
    change_kinds = changes.select("account_key", CHANGE_COLUMN)
    current = store.accounts.read().join(change_kinds, "account_key", "left")
    change_kind_expr = f"coalesce({CHANGE_COLUMN}, 'unchanged') AS change_kind"
    return current.selectExpr(
        "account_key", "row_ord", *ACCOUNTS.numbers, change_kind_expr
    )


def incremental_link_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutover: str = DEFAULT_CUTOVER,
) -> DataFrame:
    """Merge a batch into the one-to-one link and return the kept, added and removed pairs."""
    relations = load_extract(spark, data_dir, RELATIONS, "recorded_at")
    store = LinkStore(
        spark, resolve_output_folder(spark, output), get_key_type(relations)
    )
    store.merge(relations.where(is_before_cutover(cutover)))
    changes = store.merge(relations.where(~is_before_cutover(cutover)))
    unchanged = store.link.read().join(changes, "row_ord", "anti")
    return unchanged.selectExpr(*LINK_COLUMNS, "'kept' AS change_kind").union(
        changes.selectExpr(
            *LINK_COLUMNS, f"IF({CHANGE_COLUMN} = 'deleted', 'removed', 'added')"
        )
    )


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutover: str = DEFAULT_CUTOVER,
) -> DataFrame:
    """Merge a batch and count inserted, deleted and relabelled feature rows per account record."""
    book = load_book(spark, data_dir, "recorded_at")
    store = FeatureStore(
        spark, resolve_output_folder(spark, output), get_key_type(book.relations)
    )
    store.merge(LoanBook(*(df.where(is_before_cutover(cutover)) for df in book)))
    features_before = store.features.read()
    changes = store.merge(
        LoanBook(*(df.where(~is_before_cutover(cutover)) for df in book))
    )
    tagged = (
        changes.select("account_row", CHANGE_COLUMN)
        .union(features_before.selectExpr("account_row", "'before'"))
        .union(store.features.read().selectExpr("account_row", "'after'"))
    )
    count_columns = {
        "before": "rows_before",
        "after": "rows_after",
        "inserted": "inserted_rows",
        "deleted": "deleted_rows",
        "updated": "relabelled_rows",
    }
    return tagged.groupBy("account_row").agg(
        *(
            count_if(col(CHANGE_COLUMN) == tag).alias(name)
            for tag, name in count_columns.items()
        )
    )
