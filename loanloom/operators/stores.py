"""Versioned tables that are updated incrementally, one batch at a time.

These are shared by batch and streaming jobs. Each ``merge`` depends only on its input and the state
before ``version``, so it is safe to retry after a failure, and it writes only changed rows. Stored
rows are looked up by the keys that the batch affects. ``key_type`` is the SQL type of those keys.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from loanloom.operators.joins import null_safe_join, skew_join
from loanloom.operators.labelling import Bounds, compute_column_bounds, label_delays
from loanloom.operators.linking import LINK_COLUMNS, attach_person, keep_first
from loanloom.operators.widening import build_feature_table, build_linked_book
from loanloom.schemas import (
    ACCOUNTS,
    EXTRACTS,
    LABEL,
    MEASURES,
    RELATIONS,
    ROW_IDS,
    LoanBook,
)
from loanloom.session import run_concurrently
from loanloom.sources.storage import materialize, scratch_scope
from loanloom.sources.tables import create_small_df
from loanloom.sources.versioned import CHANGE_COLUMN, VersionedTable


class AccountStore:
    """The latest record for each loan account, plus a quarantine table for null-key records."""

    def __init__(self, spark: SparkSession, base_path: str, key_type: str = "bigint"):
        schema = f"row_ord bigint, {ACCOUNTS.keyed_by(key_type).schema}, recorded_at timestamp_ntz"
        self.accounts = VersionedTable(
            spark, f"{base_path}/accounts", schema, ["account_key"]
        )
        self.quarantine = VersionedTable(
            spark, f"{base_path}/quarantine", schema, ["row_ord"]
        )

    def merge(self, batch_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert the latest record per account and return the inserted or updated rows.

        A null ``recorded_at`` is treated as oldest, and ties go to the higher ``row_ord``.
        """
        version = self.accounts.next_version() if version is None else version
        self.quarantine.append_new(version, batch_df.where("account_key IS NULL"))
        recency = struct("recorded_at", "row_ord")
        existing_df = self.accounts.matching(batch_df, version)
        upserts_df = (
            batch_df.where("account_key IS NOT NULL")
            .groupBy("account_key")
            .agg(
                F.max(struct("recorded_at", "row_ord", *ACCOUNTS.numbers)).alias(
                    "latest"
                )
            )
            .select("account_key", "latest.*")
            .join(
                existing_df.select("account_key", recency.alias("stored")),
                "account_key",
                "left",
            )
            .where(isnull("stored") | (recency > col("stored")))
            .withColumn(
                CHANGE_COLUMN, expr("IF(stored IS NULL, 'inserted', 'updated')")
            )
        )
        return self.accounts.merge(version, upserts_df)


class LinkStore:
    """The one-to-one link, maintained from relation records that may arrive out of order.

    Each account's first holder is also stored, because a late-arriving record can reassign an
    account, allowing its previous holder to link to an account that was dropped earlier.
    ``holders`` indexes those rows by account and ``held`` indexes them by person.
    """

    def __init__(self, spark: SparkSession, base_path: str, key_type: str = "bigint"):
        schema = f"row_ord bigint, {RELATIONS.keyed_by(key_type).schema}"
        self.holders = VersionedTable(
            spark, f"{base_path}/holders", schema, ["account_key"]
        )
        self.held = VersionedTable(
            spark, f"{base_path}/held", schema, ["row_ord"], "person_key"
        )
        self.link = VersionedTable(
            spark, f"{base_path}/link", schema, ["row_ord"], "person_key"
        )

    def merge(self, relations_df: DataFrame, version: int | None = None) -> DataFrame:
        """Relink people who gain or lose an account and return the inserted and deleted pairs."""
        version = self.link.next_version() if version is None else version
        candidates_df = keep_first(relations_df.select(*LINK_COLUMNS), ["account_key"])
        existing_df = self.holders.matching(relations_df, version).selectExpr(
            "account_key", "row_ord AS old_row", "person_key AS old_person"
        )
        joined_df = null_safe_join(candidates_df, existing_df, ["account_key"], "left")
        upserts_df = materialize(
            joined_df.where("old_row IS NULL OR row_ord < old_row"), "takeovers"
        )
        deletes_df = upserts_df.where("old_row IS NOT NULL").selectExpr(
            "old_row", "old_person", "account_key", "'deleted'"
        )
        self.holders.upsert(version, upserts_df)
        inserts_df = upserts_df.selectExpr(
            *LINK_COLUMNS, f"'inserted' AS {CHANGE_COLUMN}"
        )
        affected_df = self.held.merge(version, inserts_df.union(deletes_df))
        relinked_df = keep_first(
            self.held.matching(affected_df, version + 1), ["person_key"]
        )
        return self.link.revise(
            version, self.link.matching(affected_df, version), relinked_df
        )

    def of_accounts(self, accounts_df: DataFrame, before: int) -> DataFrame:
        """Return the materialized link pairs for the ``account_key`` values in ``accounts_df``."""
        holders_df = materialize(self.holders.matching(accounts_df, before), "holders")
        linked_df = holders_df.join(
            self.link.matching(holders_df, before), "row_ord", "semi"
        )
        return materialize(linked_df, "link")


class FeatureStore:
    """The feature table, together with the extracts, link and delays it is derived from."""

    def __init__(self, spark: SparkSession, base_path: str, key_type: str = "bigint"):
        def create_table(
            name: str, columns_ddl: str, lookup_key: str
        ) -> VersionedTable:
            schema = f"row_ord bigint, {columns_ddl}"
            return VersionedTable(
                spark, f"{base_path}/{name}", schema, ["row_ord"], lookup_key
            )

        self.spark = spark
        self.links = LinkStore(spark, base_path, key_type)
        self.extracts = [
            create_table(
                extract.table, extract.keyed_by(key_type).schema, *extract.keys
            )
            for extract in EXTRACTS[1:]
        ]
        self.accounts, self.deposits, self.payments, self.persons = self.extracts
        self.delays = create_table(
            "delays", f"account_key {key_type}, delay_days double", "account_key"
        )
        self.extremes = VersionedTable(
            spark, f"{base_path}/extremes", "delay_days double", []
        )
        fields = [
            *(f"{name} bigint" for name in ROW_IDS),
            f"account_key {key_type}",
            *(f"{name} double" for name in MEASURES),
            f"marital_status string, gender string, {LABEL} int",
        ]
        self.features = VersionedTable(
            spark, f"{base_path}/features", ", ".join(fields), ROW_IDS, "account_key"
        )

    def bounds(self, before: int | None = None) -> Bounds:
        """Return the delay bounds used to compute the stored labels."""
        return compute_column_bounds(self.extremes.read(before))

    def merge(self, batch: LoanBook, version: int | None = None) -> DataFrame:
        """Ingest new rows from the five extracts and return the feature rows that changed.

        An account is fully recomputed only if it has new account, deposit or person rows, a new
        link, or a label that flips because the delay bounds changed. In the common case of an
        account with only new payments, just those are joined. Previously ingested rows are ignored.
        """
        version = self.features.next_version() if version is None else version
        load_tasks = [
            partial(self.links.merge, batch.relations, version),
            *(
                partial(table.append_new, version, df)
                for table, df in zip(self.extracts, batch[1:])
            ),
        ]
        with scratch_scope(self.spark):
            delta = LoanBook(*run_concurrently(self.spark, call, load_tasks))
            is_initial_load = self.extremes.read(version).isEmpty()
            return (
                self._build(delta, version)
                if is_initial_load
                else self._refresh(delta, version)
            )

    def _build(self, delta: LoanBook, version: int) -> DataFrame:
        """Run the initial load without lookups: this batch is the whole book, and usually the largest."""
        book = build_linked_book(delta, delta.relations)
        change_type = lit("inserted")
        delays_df = book.account.withColumnRenamed("account_row", "row_ord")
        self.delays.merge(version, delays_df.withColumn(CHANGE_COLUMN, change_type))
        self._store_bounds(book.bounds, version)
        return self.features.merge(
            version, build_feature_table(book).withColumn(CHANGE_COLUMN, change_type)
        )

    def _refresh(self, delta: LoanBook, version: int) -> DataFrame:
        next_version = version + 1
        changed_keys_df = _distinct_account_keys(delta.relations, delta.accounts)
        bounds, relabelled_df = self._move_bounds(changed_keys_df, version)
        person_keys_df = delta.deposits.select("person_key").union(
            delta.persons.select("person_key")
        )
        rebuild_keys_df = _distinct_account_keys(
            changed_keys_df,
            relabelled_df,
            self.links.link.matching(person_keys_df, next_version),
        )
        affected_keys_df = _distinct_account_keys(rebuild_keys_df, delta.payments)

        link_df = self.links.of_accounts(affected_keys_df, next_version)
        book = LoanBook(
            link_df,
            self.accounts.matching(link_df, next_version),
            self.deposits.matching(link_df, next_version),
            self.payments.matching(rebuild_keys_df, version).unionByName(
                delta.payments
            ),
            self.persons.matching(link_df, next_version),
        )
        # Feature rows without a payment are replaced as soon as their account receives one.
        rebuild_flags_df = rebuild_keys_df.withColumn("is_rebuilt", lit(True))
        existing_df = self.features.matching(affected_keys_df, version)
        stale_df = skew_join(
            existing_df, rebuild_flags_df, ["account_key"], "left", ", ".join(ROW_IDS)
        )
        stale_df = stale_df.where("is_rebuilt OR payment_row IS NULL")
        return self.features.revise(
            version,
            stale_df,
            build_feature_table(build_linked_book(book, link_df, bounds)),
        )

    def _move_bounds(
        self, changed_keys_df: DataFrame, version: int
    ) -> tuple[Bounds, DataFrame]:
        """Update the changed accounts' linked delays; return the new bounds and the relabelled rows.

        The full delays table is scanned only if a bound changes or a record at a bound is unlinked.
        """
        link_df = self.links.of_accounts(changed_keys_df, version + 1)
        linked_df = attach_person(self.accounts.matching(link_df, version + 1), link_df)
        changes_df = self.delays.revise(
            version, self.delays.matching(changed_keys_df, version), linked_df
        )
        old_bounds = self.bounds(version)
        if changes_df.where(
            col("delay_days").isin(*old_bounds) & (col(CHANGE_COLUMN) == "deleted")
        ).isEmpty():
            bounds = compute_column_bounds(
                self.extremes.read(version).union(changes_df.select("delay_days"))
            )
        else:
            bounds = compute_column_bounds(self.delays.read(version + 1))
        self._store_bounds(bounds, version)
        if bounds == old_bounds:
            return bounds, changes_df.limit(0)
        old_labels_df = label_delays(
            self.delays.read(version + 1), old_bounds
        ).withColumnRenamed(LABEL, "old")
        return bounds, label_delays(old_labels_df, bounds).where(f"{LABEL} != old")

    def _store_bounds(self, bounds: Bounds, version: int) -> None:
        self.extremes.replace(
            version, create_small_df(self.spark, zip(bounds), self.extremes.schema)
        )


def _distinct_account_keys(*dfs: DataFrame) -> DataFrame:
    keys_df = reduce(DataFrame.union, (df.select("account_key") for df in dfs))
    return materialize(keys_df.distinct(), "account-keys")
