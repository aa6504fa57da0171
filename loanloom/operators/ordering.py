"""Running aggregates and exact quantiles over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, spark_partition_id

from loanloom.operators.joins import null_safe_join
from loanloom.sources.storage import materialize

PARTITION_COLUMN = "_part"


def partition_by_range(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition the rows by ``order_cols`` and add the partition ID as ``_part``.

    Range boundaries are sampled, so the result is materialized to give every reader the same ones.
    """
    partitioned_df = df.repartitionByRange(*order_cols).withColumn(
        PARTITION_COLUMN, spark_partition_id()
    )
    return materialize(partitioned_df, "ranges")


def running_sum(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    exprs: Mapping[str, str],
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each name and SQL expression in ``exprs``.

    ``partitioned_df`` must have a ``_part`` column that increases with ``order_cols`` within each
    group; see ``partition_by_range``.
    """

    def add_offset(local_sum: Column, offset: Column) -> Column:
        return coalesce(local_sum + offset, local_sum, offset)

    return _running_aggregate(
        partitioned_df, group_cols, order_cols, exprs, F.sum, add_offset
    )


def running_max(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    exprs: Mapping[str, str],
) -> DataFrame:
    """Like ``running_sum``, but compute the cumulative maximum, ignoring nulls."""
    return _running_aggregate(
        partitioned_df, group_cols, order_cols, exprs, F.max, greatest
    )


def _running_aggregate(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    exprs: Mapping[str, str],
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine a window within each partition with the aggregate of the group's earlier partitions.

    The only window that spans a whole group processes just one row per partition.
    """
    partition_aggs_df = partitioned_df.groupBy(*group_cols, PARTITION_COLUMN).agg(
        *(agg_fn(F.expr(expr)).alias(name) for name, expr in exprs.items())
    )
    prefix_window = (
        Window.partitionBy(*group_cols)
        .orderBy(PARTITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = partition_aggs_df.select(
        *group_cols,
        PARTITION_COLUMN,
        *(agg_fn(name).over(prefix_window).alias(f"_before_{name}") for name in exprs),
    )
    local_window = (
        Window.partitionBy(*group_cols, PARTITION_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: combine_fn(
            agg_fn(F.expr(expr)).over(local_window), col(f"_before_{name}")
        )
        for name, expr in exprs.items()
    }
    # Only a group that continues from an earlier partition has a prefix: at most one row per partition.
    prefix_df = prefix_df.dropna(
        how="all", subset=[f"_before_{name}" for name in exprs]
    )
    joined_df = null_safe_join(
        partitioned_df, broadcast(prefix_df), [*group_cols, PARTITION_COLUMN], "left"
    )
    return joined_df.withColumns(running_cols).drop(
        *(f"_before_{name}" for name in exprs)
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group without sorting the group in a single task."""
    partitioned_df = partition_by_range(df, *group_cols, *order_cols)
    return running_sum(partitioned_df, group_cols, order_cols, {output_col: "1"}).drop(
        PARTITION_COLUMN
    )


def with_ranks(
    counts_df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add the rank range of each distinct value of a frequency table within its group.

    ``counts_df`` has one row per group and ``value``, with its frequency in ``count_col``. Each
    value occupies positions ``rows_below + 1 .. rows_through`` out of ``group_rows``. Group totals
    are broadcast, so groups can be of any size but must be few (e.g. one per table column).
    """
    partitioned_df = partition_by_range(counts_df, *group_cols, "value")
    totals_df = partitioned_df.groupBy(*group_cols).agg(
        F.sum(count_col).alias("group_rows")
    )
    ranked_df = running_sum(
        partitioned_df, group_cols, ["value"], {"rows_through": count_col}
    ).drop(PARTITION_COLUMN)
    ranked_df = ranked_df.withColumn(
        "rows_below", F.expr(f"rows_through - {count_col}")
    )
    return null_safe_join(ranked_df, broadcast(totals_df), group_cols)


def contains_position(position: str) -> str:
    """Return a SQL predicate matching the ``with_ranks`` row that covers a 1-based position."""
    return f"(({position}) BETWEEN rows_below + 1 AND rows_through)"
