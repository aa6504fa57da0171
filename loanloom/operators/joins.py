"""Null-safe equi-joins, with salting for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from loanloom.operators import sizing

SALT_COLUMN = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality and return the key columns once. Assumes few rows per key."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "row_ord",
    counted_in: str | None = None,
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join of ``skewed_df`` to ``lookup_df``.

    Hot keys (those with more rows than one task should handle) are salted with the hash of
    ``spread_by``, an expression that distinguishes rows within a key, and their few ``lookup_df``
    rows are replicated for each salt. Detecting hot keys takes one pre-aggregated pass over the
    key columns. That pass is skipped if ``lookup_df`` can be broadcast, if ``skewed_df`` fits in
    one task, or if ``lookup_df`` already has per-key row counts in the column ``counted_in``.

    Spark estimates size from the compressed bytes of the columns in use, so it could end up
    hashing millions of keys on the driver. A sort-merge join is therefore forced unless one side
    is also small in memory.
    """
    hot_keys_df = None
    is_lookup_small = sizing.is_safe_to_broadcast(lookup_df)
    can_broadcast = is_lookup_small or (
        how == "inner" and sizing.is_safe_to_broadcast(skewed_df)
    )

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return null_safe_join(
            left, right if can_broadcast else right.hint("merge"), on, how
        )

    if not (is_lookup_small or sizing.fits_in_one_task(skewed_df)):
        if counted_in:
            hot_keys_df = find_hot_keys(lookup_df.select(*keys, counted_in), counted_in)
        else:
            hot_keys_df = find_hot_keys(
                skewed_df.groupBy(*keys).agg(count("*").alias("_rows")), "_rows"
            )
    if hot_keys_df is None:
        return join(skewed_df, lookup_df, keys)
    salted_df = with_salt_counts(skewed_df, hot_keys_df, keys).withColumn(
        SALT_COLUMN, row_salt(spread_by)
    )
    replicated_df = with_salt_counts(lookup_df, hot_keys_df, keys).withColumn(
        SALT_COLUMN, explode(all_salts())
    )
    return join(
        salted_df.drop("_slices"), replicated_df.drop("_slices"), [*keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def find_hot_keys(key_counts_df: DataFrame, count_col: str) -> DataFrame | None:
    """Return the keys whose ``count_col`` exceeds the per-task limit, or None if there are none.

    ``_slices`` holds each key's salt count. The result is capped at the two largest keys per
    shuffle partition: any further key holds less than half an average partition and needs no
    salting. The keys are collected once and embedded in the plan as a literal, so every consumer
    sees the same set.
    """
    spark = key_counts_df.sparkSession
    max_rows_per_task = sizing.rows_per_task(spark)
    max_hot_keys = 2 * sizing.get_shuffle_partitions(spark)
    hot_keys_df = (
        key_counts_df.where(col(count_col) > max_rows_per_task)
        .orderBy(desc(count_col))
        .limit(max_hot_keys)
        .withColumn(
            "_slices",
            expr(
                f"int(least(ceil({count_col} / {max_rows_per_task}), {4 * max_hot_keys}))"
            ),
        )
        .drop(count_col)
    )
    hot_keys_json = ",".join(
        row for (row,) in hot_keys_df.select(to_json(struct("*"))).collect()
    )
    if not hot_keys_json:
        return None
    hot_keys_array = from_json(lit(f"[{hot_keys_json}]"), ArrayType(hot_keys_df.schema))
    return spark.range(1, numPartitions=1).select(inline(hot_keys_array))


def with_salt_counts(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_slices`` from the bounded ``find_hot_keys`` result, defaulting to 1 for other keys."""
    return null_safe_join(df, broadcast(hot_keys_df), keys, "left").fillna(
        {"_slices": 1}
    )


def row_salt(spread_by: str) -> Column:
    """Return a deterministic salt for each row, so a retried task assigns the same value."""
    return expr(f"int(pmod(xxhash64({spread_by}), _slices))")


def all_salts() -> Column:
    return expr("sequence(0, _slices - 1)")


def null_safe_key_exprs(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return non-null expressions that are equal exactly when ``keys`` are equal or both null.

    A null-safe join shuffles on the same expressions, so it can reuse a partitioning on them.
    """
    key_exprs = []
    for key in keys:
        field = df.schema[key]
        if field.nullable:
            default_value = lit(
                "" if field.dataType.typeName() == "string" else 0
            ).cast(field.dataType)
            key_exprs += [coalesce(col(key), default_value), isnull(key)]
        else:
            key_exprs.append(col(key))
    return key_exprs
