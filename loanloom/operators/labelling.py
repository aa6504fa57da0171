"""Compute the delinquency label.

The label is relative. It does not mean "180 days late" but "in the top seventh of the delay
range of the linked accounts", so a single outlier can leave almost no positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, try_divide, when

from loanloom.operators.joins import skew_join

# Delays are min-max scaled to 0..DELAY_SCALE; a loan above DELAY_THRESHOLD is labelled delinquent.
DELAY_SCALE = 210
DELAY_THRESHOLD = 180


class Bounds(NamedTuple):
    """The minimum and maximum of a column; both are None if it has no non-null values."""

    low: float | None
    high: float | None


def compute_column_bounds(df: DataFrame, column: str = "delay_days") -> Bounds:
    return Bounds(*df.agg(F.min(column), F.max(column)).first())


def minmax_rescale(
    value: Column, low: Column, high: Column, target_max: float = DELAY_SCALE
) -> Column:
    """Rescale ``low..high`` to ``0..target_max``, returning null if undefined (e.g. equal bounds).

    The division must come first: multiplying by ``target_max / range`` rounds differently and
    flips the label of delays that are exactly on the threshold.
    """
    return nanvl(
        try_divide(value - low, high - low) * target_max, lit(None).cast("double")
    )


def threshold_label(
    value: Column, threshold: Column | float = DELAY_THRESHOLD
) -> Column:
    """Return 1 if ``value`` is strictly above the threshold, and 0 otherwise or if it is null."""
    return when(value > threshold, 1).otherwise(0)


def label_delays(accounts_df: DataFrame, bounds: Bounds) -> DataFrame:
    """Add ``scaled_delay`` and ``target_variable`` using the given delay bounds."""
    low, high = (lit(bound).cast("double") for bound in bounds)
    return _with_delay_labels(accounts_df, low, high)


def label_delays_per_group(
    accounts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like ``label_delays``, but compute separate bounds for each loan book in ``group_cols``."""
    bounds_df = accounts_df.groupBy(*group_cols).agg(
        F.min("delay_days").alias("_low"), F.max("delay_days").alias("_high")
    )
    joined_df = skew_join(accounts_df, bounds_df, group_cols)
    return _with_delay_labels(joined_df, col("_low"), col("_high")).drop(
        "_low", "_high"
    )


def _with_delay_labels(accounts_df: DataFrame, low: Column, high: Column) -> DataFrame:
    scaled_df = accounts_df.withColumn(
        "scaled_delay", minmax_rescale(col("delay_days"), low, high)
    )
    return scaled_df.withColumn("target_variable", threshold_label(col("scaled_delay")))
