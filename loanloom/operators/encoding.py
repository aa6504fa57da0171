"""One-hot encoding and feature vector assembly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    expr,
    lit,
    size,
    sort_array,
    transform,
)

from loanloom.errors import InputError
from loanloom.schemas import CATEGORIES, MEASURES

# Each level adds a feature to every row. Higher cardinality indicates free text in a category column.
MAX_LEVELS = 10_000

Levels = Mapping[str, Sequence[str]]


def fit_levels(
    df: DataFrame, columns: Sequence[str] = CATEGORIES, max_levels: int = MAX_LEVELS
) -> Levels:
    """Return the distinct values of each categorical column, sorted by code point.

    Nulls must already be filled. Raises ``InputError`` rather than collecting more than
    ``max_levels`` values in total.
    """
    distinct_df = df.unpivot([], list(columns), "column_name", "value").distinct()
    level_rows = distinct_df.take(max_levels + 1)
    if len(level_rows) > max_levels:
        raise InputError(
            f"{', '.join(columns)} have more than {max_levels} different values"
        )
    return {
        column: sorted(value for name, value in level_rows if name == column)
        for column in columns
    }


def indicator_names(levels: Levels) -> list[str]:
    """Return ``<column>_<level>`` for each level, dropping the first level of each column."""
    return [
        f"{column}_{level}" for column, values in levels.items() for level in values[1:]
    ]


def one_hot_encode(df: DataFrame, levels: Levels) -> DataFrame:
    """Add ``indicators``, a 0/1 array ordered as ``indicator_names``. Unseen values encode as zeros.

    A single array is used because levels may differ only by case, while column names may not.
    """
    indicator_arrays = [expr("CAST(array() AS array<int>)")]
    for column, values in levels.items():
        if len(values) > 1:
            indicator_arrays.append(_indicator_array(col(column), values[1:]))
    return df.withColumn("indicators", concat(*indicator_arrays))


def collect_levels(column: str) -> Column:
    """Return the aggregate equivalent of ``fit_levels`` for a column, to fit many small groups."""
    return sort_array(collect_set(column))


def one_hot_encode_per_group(df: DataFrame, levels: Mapping[str, Column]) -> DataFrame:
    """Like ``one_hot_encode``, but each row holds its group's levels from ``collect_levels``."""

    def encode_column(column: str, values: Column) -> Column:
        encoded_levels = F.slice(values, 2, size(values))
        return transform(
            encoded_levels, lambda level: (level == col(column)).cast("int")
        )

    return df.withColumn(
        "indicators", concat(*(encode_column(*item) for item in levels.items()))
    )


def has_unseen_level(levels: Levels) -> Column:
    """Return a predicate for rows with any categorical value missing from ``levels``."""
    has_unseen = lit(False)
    for column, values in levels.items():
        has_unseen = has_unseen | ~col(column).isin(list(values))
    return has_unseen


def assemble_features(
    df: DataFrame, measures: Sequence[str | Column] = MEASURES
) -> DataFrame:
    """Add the ``features`` array, containing only the measures followed by ``indicators``."""
    indicators = col("indicators").cast("array<double>")
    return df.withColumn("features", concat(array(*measures), indicators))


def _indicator_array(value: Column, levels: Sequence[str]) -> Column:
    """Slice a constant ``0 .. 0 1 0 .. 0`` array, so generated code does not grow with the levels."""
    num_levels = len(levels)
    pattern = expr(
        f"concat(array_repeat(0, {num_levels - 1}), array(1), array_repeat(0, {num_levels}))"
    )
    position = array_position(lit(list(levels)), value).cast("int")
    return F.slice(pattern, num_levels + 1 - position, num_levels)
