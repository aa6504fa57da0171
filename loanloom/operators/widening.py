"""Join the five extracts into the feature table.

Each account record is left-joined to every deposit, payment and person record of its account; a
side with no match contributes one row of nulls. The train/test split, scaling and accuracy are all
based on these joined rows, not on accounts. Jobs that only aggregate them should use
``loanloom.operators.weighting``, which gives the same results without materializing the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from loanloom.operators import joins, sizing
from loanloom.operators.columns import drop_columns, fill_missing
from loanloom.operators.labelling import (
    Bounds,
    compute_column_bounds,
    label_delays,
    label_delays_per_group,
)
from loanloom.operators.linking import attach_account, attach_person, build_link
from loanloom.schemas import ACCOUNT_MEASURES, DEPOSITS, PAYMENTS, PERSONS, LoanBook
from loanloom.sources.storage import materialize

# The model inputs that each side of the join contributes.
SIDE_COLUMNS = {
    "account": ACCOUNT_MEASURES,
    "deposit": DEPOSITS.numbers,
    "payment": PAYMENTS.numbers,
    "person": PERSONS.texts,
}
SIDES = tuple(SIDE_COLUMNS)


@dataclass(frozen=True)
class LinkedBook:
    """The four join sides of the feature table, each with join ``keys`` and a ``<side>_row`` ID.

    ``account`` holds the linked, labelled account records. Its extra columns pass through to the
    feature table, and filtering it filters the table. ``payment`` is not joined to the link table:
    the join with ``account`` drops unlinked payments anyway, so this avoids a shuffle of the
    largest table.
    """

    account: DataFrame
    deposit: DataFrame
    payment: DataFrame
    person: DataFrame
    keys: tuple[str, ...] = ("account_key",)
    bounds: Bounds | None = None

    @property
    def sides(self) -> dict[str, DataFrame]:
        return {side: getattr(self, side) for side in SIDES}

    def narrowed(self, account_keys: DataFrame, payments: DataFrame) -> LinkedBook:
        """Return a copy filtered to the distinct ``account_keys``, using the given ``payments``."""
        sides = {
            side: joins.skew_join(
                self.sides[side], account_keys, self.keys, "semi", f"{side}_row"
            )
            for side in ("account", "deposit", "person")
        }
        return replace(
            self, payment=_select_side_columns(payments, "payment", self.keys), **sides
        )


def build_linked_book(
    book: LoanBook,
    link: DataFrame | None = None,
    bounds: Bounds | None = None,
    scope: Sequence[str] = (),
) -> LinkedBook:
    """Link and label a loan book, separately for each group of the ``scope`` columns if given.

    Reuses a precomputed ``link`` table or previously fitted ``bounds`` when provided.
    """
    if link is None:
        link = materialize(build_link(book.relations, scope), "link")
    accounts = materialize(
        attach_person(book.accounts, link, scope).drop("person_key"), "accounts"
    )
    if scope and bounds is None:
        accounts = label_delays_per_group(accounts, scope)
    else:
        bounds = bounds or compute_column_bounds(accounts)
        accounts = label_delays(accounts, bounds)
    keys = (*scope, "account_key")
    return LinkedBook(
        account=accounts.withColumnRenamed("row_ord", "account_row"),
        deposit=_select_side_columns(
            attach_account(book.deposits, link, scope), "deposit", keys
        ),
        payment=_select_side_columns(book.payments, "payment", keys),
        person=_select_side_columns(
            attach_account(book.persons, link, scope), "person", keys
        ),
        keys=keys,
        bounds=bounds,
    )


def fanout_sql(*excluded_sides: str) -> str:
    """Return the SQL expression for an account's join fan-out, ignoring ``excluded_sides``."""
    return " * ".join(
        f"greatest({side}_rows, 1)" for side in SIDES if side not in excluded_sides
    )


def fan_out(book: LinkedBook) -> DataFrame:
    """Return each linked account's ``<side>_rows`` counts and its join fan-out, ``wide_rows``."""
    return _count_rows_per_key(book).where("account_rows > 0")


def join_wide(book: LinkedBook) -> DataFrame:
    """Join each account record to every combination of its deposit, payment and person records.

    All three joins use the same key, so each side is shuffled once. Skew is measured by output
    rows per account rather than input rows: adaptive query execution (AQE) sees only the latter,
    and cannot split the right side of a left join.
    """
    side_sizes = ", ".join(
        f"named_struct('size', {side}_rows, 'side', '{side}')" for side in SIDES
    )
    largest_side = (
        f"IF(account_rows = 0, 'unlinked', greatest({side_sizes}).side) AS _largest"
    )
    key_stats = _count_rows_per_key(book).selectExpr(
        *book.keys, "wide_rows", largest_side
    )
    hot_keys = joins.find_hot_keys(key_stats, "wide_rows")
    if hot_keys is not None:
        return _salted_join(book, hot_keys)
    spark = key_stats.sparkSession
    is_small = sizing.fits_in_one_task_per_core(
        book.account
    ) and sizing.fits_in_one_task_per_core(book.payment)
    num_partitions = (
        sizing.get_default_parallelism(spark)
        if is_small
        else sizing.get_shuffle_partitions(spark)
    )
    return _join_sides(book.sides, book.keys, num_partitions)


def build_feature_table(book: LinkedBook) -> DataFrame:
    """Build the wide join, impute missing values and drop the label's source delay columns."""
    return drop_columns(fill_missing(join_wide(book)), ["delay_days", "scaled_delay"])


def _count_rows_per_key(book: LinkedBook) -> DataFrame:
    """Count each side's rows per key in a single aggregation, so only one small shuffle runs."""
    tagged = [
        book.sides[side].selectExpr(*book.keys, f"{i} AS _n")
        for i, side in enumerate(SIDES)
    ]
    count_exprs = (
        expr(f"count_if(_n = {i}) AS {side}_rows") for i, side in enumerate(SIDES)
    )
    key_counts = reduce(DataFrame.union, tagged).groupBy(*book.keys).agg(*count_exprs)
    return key_counts.withColumn("wide_rows", expr(fanout_sql()))


def _select_side_columns(df: DataFrame, side: str, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"row_ord AS {side}_row", *keys, *SIDE_COLUMNS[side])


def _join_sides(
    sides: dict[str, DataFrame], keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Left-join the other sides to the accounts, with payments last as they fan out the most.

    Accounts are explicitly repartitioned to pin the task count. AQE would otherwise coalesce
    partitions based on input size, and the output is many times larger. A side too large for the
    driver to broadcast gets a sort-merge join hint, however small its files are.
    """
    accounts = sides["account"]
    wide = accounts.repartition(
        num_partitions, *joins.null_safe_key_exprs(accounts, keys)
    )
    for df in (sides["person"], sides["deposit"], sides["payment"]):
        df = df if sizing.is_safe_to_broadcast(df) else df.hint("merge")
        wide = joins.null_safe_join(wide, df, keys, "left")
    return wide


def _salted_join(book: LinkedBook, hot_keys: DataFrame) -> DataFrame:
    """Join by salting each hot account's largest side and replicating its other sides per salt.

    Hot keys with no account record would not match, so their rows are dropped before the shuffle.
    """
    salted_keys = [*book.keys, joins.SALT_COLUMN]
    sides = {}
    for side, df in book.sides.items():
        row_salt = array(joins.row_salt(f"{side}_row"))
        salts = when(col("_largest") == side, row_salt).otherwise(joins.all_salts())
        annotated = joins.with_salt_counts(df, hot_keys, book.keys).where(
            "NOT _largest <=> 'unlinked'"
        )
        salted = annotated.withColumn(joins.SALT_COLUMN, explode(salts))
        sides[side] = salted.drop(
            "_slices", *(() if side == "account" else ("_largest",))
        )
    wide = _join_sides(
        sides, salted_keys, sizing.get_shuffle_partitions(hot_keys.sparkSession)
    )

    # Drop salt buckets with no rows from the largest side; they would look like unmatched rows.
    is_empty_bucket = " OR ".join(
        f"(_largest <=> '{side}' AND {side}_row IS NULL)" for side in SIDES
    )
    return wide.where(f"NOT ({is_empty_bucket})").drop("_largest", joins.SALT_COLUMN)
