"""Population stability index (PSI) of each model input between two loan cohorts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, ln

from loanloom.operators.ordering import with_ranks
from loanloom.operators.weighting import RowWeights
from loanloom.operators.widening import LinkedBook
from loanloom.schemas import CATEGORIES, MEASURES
from loanloom.sources.tables import create_small_df

NUM_BINS = 10

# Lower bound on bin proportions, which keeps the logarithm defined for empty bins.
MIN_PROPORTION = 0.0001


def compare_cohorts(book: LinkedBook, is_base: Column) -> DataFrame:
    """Compute the PSI of each input between the feature rows of base accounts and all others.

    Measures are binned at the exact deciles of the base rows, categories by value. With p and q the
    proportions of ``base_rows`` and ``other_rows`` in a bin, ``divergence`` is the sum of
    ``(q - p) * ln(q / p)`` over the ``bin_count`` bins. Both columns are null if a cohort is empty.
    """
    cohort_book = replace(book, account=book.account.withColumn("is_base", is_base))
    weights = RowWeights(cohort_book, ["is_base"])
    cohort_sizes = dict(weights.totals().collect())
    base_count = cohort_sizes.get(True, 0)
    other_count = cohort_sizes.get(False, 0)
    inputs_df = create_small_df(
        book.account.sparkSession,
        [(name, base_count, other_count) for name in (*MEASURES, *CATEGORIES)],
        "column_name string, base_rows bigint, other_rows bigint",
    )
    if not (base_count and other_count):
        return inputs_df.selectExpr(
            "*", "int(NULL) AS bin_count", "double(NULL) AS divergence"
        )

    decile = expr(f"least(rows_below * {NUM_BINS} DIV group_rows, {NUM_BINS - 1})")
    measure_bins_df = (
        with_ranks(_count_by_value(weights.values(MEASURES)), ["column_name"], "base")
        .groupBy("column_name", decile.cast("string").alias("value"))
        .agg(F.sum("base").alias("base"), F.sum("other").alias("other"))
    )
    bins_df = measure_bins_df.unionByName(_count_by_value(weights.values(CATEGORIES)))
    p = greatest(col("base") / base_count, lit(MIN_PROPORTION))
    q = greatest(col("other") / other_count, lit(MIN_PROPORTION))
    psi_df = bins_df.groupBy("column_name").agg(
        count("*").cast("int").alias("bin_count"),
        F.sum((q - p) * ln(q / p)).alias("divergence"),
    )
    return inputs_df.join(psi_df, "column_name")


def _count_by_value(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy("column_name", "value").agg(
        expr("sum(IF(is_base, wide_rows, 0)) AS base"),
        expr("sum(IF(is_base, 0, wide_rows)) AS other"),
    )
