"""Feature distribution statistics and sketch-based aggregates of the payment table."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    to_date,
    trunc,
)

from loanloom.functions.periods import DEFAULT_CUTOVER, is_before_cutover
from loanloom.operators.divergence import compare_cohorts
from loanloom.operators.ordering import contains_position, with_ranks
from loanloom.operators.scaling import raise_if_infinite
from loanloom.operators.weighting import (
    PooledMoments,
    RowWeights,
    compute_pooled_moments,
)
from loanloom.plans.features import load_linked_book
from loanloom.schemas import LABEL, MEASURES, PAYMENTS
from loanloom.sources.tables import load_extract, create_small_df

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Frequent-items sketches that track this many keys have an error below 0.05% of all rows. A
# threshold of 0.15% therefore returns every account above 0.2% and none below 0.1%.
MAX_TRACKED_ACCOUNTS = 8192
MIN_HEAVY_HITTER_SHARE = 0.0015


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's scaling statistics, as used by a model trained on all feature rows."""
    pooled = compute_pooled_moments(load_linked_book(spark, data_dir), MEASURES)
    raise_if_infinite(
        [name for name, moments in pooled.moments.items() if not moments.is_finite]
    )
    records = []
    for name in MEASURES:
        stats = pooled.moments.get(name)
        values = (
            (stats.mean, stats.deviation, stats.divisor, stats.low, stats.high)
            if stats
            else (None,) * 5
        )
        records.append((name, pooled.wide_rows, *values))
    return create_small_df(
        spark,
        records,
        "column_name string, wide_rows bigint, mean_value double, deviation double, "
        "divisor double, min_value double, max_value double",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the measures and the label; null if undefined."""
    columns = sorted((*MEASURES, LABEL))
    pairs = list(combinations(columns, 2))
    pooled = compute_pooled_moments(load_linked_book(spark, data_dir), columns, pairs)
    return create_small_df(
        spark,
        [
            (a, b, pooled.wide_rows, _compute_correlation(pooled, a, b))
            for a, b in pairs
        ],
        "column_a string, column_b string, wide_rows bigint, correlation double",
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each measure over the feature rows, grouped by label.

    Callers should allow for a rank error of 0.1%. The result is currently exact, because ranking
    the weighted source values is cheaper than feeding the joined rows to a sketch.
    """
    group_cols = [LABEL, "column_name"]
    counts = RowWeights(load_linked_book(spark, data_dir), [LABEL]).value_counts(
        MEASURES
    )
    contains_rank = contains_position("(group_rows * point + 99) DIV 100")
    return with_ranks(counts, group_cols, "wide_rows").selectExpr(
        *group_cols,
        f"explode(filter(array{PERCENTILES}, point -> {contains_rank})) AS percent_point",
        "group_rows AS wide_rows",
        "value AS quantile_value",
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutover: str = DEFAULT_CUTOVER
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between earlier and newer loans.

    Measures are binned at the deciles of the earlier rows, categories by value. As a rule of
    thumb, an index above 0.25 calls for retraining.
    """
    book = load_linked_book(spark, data_dir, "recorded_at")
    renames = {
        "base_rows": "earlier_rows",
        "other_rows": "newer_rows",
        "divergence": "stability_index",
    }
    return compare_cohorts(book, is_before_cutover(cutover)).withColumnsRenamed(renames)


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's information value (IV) for delinquency, without training a model.

    Measures are binned at the deciles of the negative class. As a rule of thumb, a value below
    0.02 is not predictive, and one above 0.5 should be checked for label leakage.
    """
    renames = {
        "base_rows": "negative_rows",
        "other_rows": "positive_rows",
        "divergence": "information_value",
    }
    divergences = compare_cohorts(load_linked_book(spark, data_dir), col(LABEL) == 0)
    return divergences.withColumnsRenamed(renames)


def approx_monthly_paying_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying accounts, per month and cumulatively.

    Only one HyperLogLog sketch per task and month is shuffled. The cumulative union then
    processes one row per calendar month.
    """
    payments = load_extract(spark, data_dir, PAYMENTS, "paid_at")
    monthly_sketches = (
        payments.where("account_key IS NOT NULL AND paid_at IS NOT NULL")
        .groupBy(trunc(to_date("paid_at"), "month").alias("month_start"))
        .agg(
            count("*").alias("payment_rows"),
            hll_sketch_agg("account_key", SKETCH_BITS).alias("payers"),
        )
    )
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "month_start",
        "payment_rows",
        hll_sketch_estimate("payers").alias("paying_accounts"),
        hll_sketch_estimate(hll_union_agg("payers").over(cumulative_window)).alias(
            "accounts_to_date"
        ),
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (accounts with over 0.2% of all payments) without shuffling the payments.

    Accounts just below that share may also be returned. All null keys count as one account.
    """
    payments = load_extract(spark, data_dir, PAYMENTS)
    total_rows = payments.count()
    # Merge the sketches in groups so that no task receives one from every input split.
    sketches = payments.groupBy(spark_partition_id() % 256).agg(
        expr(
            f"approx_top_k(account_key, {MAX_TRACKED_ACCOUNTS}, {MAX_TRACKED_ACCOUNTS}) AS frequent"
        )
    )
    return (
        sketches.select(inline("frequent"))
        .groupBy(col("item").alias("account_key"))
        .agg(
            lit(total_rows).cast("bigint").alias("total_rows"),
            F.sum("count").alias("estimated_rows"),
        )
        .where(col("estimated_rows") > total_rows * MIN_HEAVY_HITTER_SHARE)
    )


def _compute_correlation(pooled: PooledMoments, col_a: str, col_b: str) -> float | None:
    moments = [pooled.moments.get(name) for name in (col_a, col_b)]
    if not all(stats and stats.is_finite and stats.deviation for stats in moments):
        return None
    correlation = (
        pooled.covariances[col_a, col_b] / moments[0].deviation / moments[1].deviation
    )
    return None if math.isnan(correlation) else max(-1.0, min(1.0, correlation))
