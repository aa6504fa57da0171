"""Reproducible random splits with exact sizes.

Rows are ordered by a seeded hash of their IDs, so a split does not depend on the input's storage
layout or partitioning, or on task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from loanloom.errors import SplitError
from loanloom.operators import sizing
from loanloom.operators.ordering import number_rows
from loanloom.schemas import LABEL, ROW_IDS

SEED = 42
TEST_FRACTION = Fraction(1, 5)

_HASH_BITS = 60
_BITS_PER_PASS = 12

# Maps per-label row counts to the number of rows to select for each label.
QuotaFn = Callable[[Mapping[int, int]], Mapping[int, int]]


def train_quotas(
    counts: Mapping[int, int], test_share: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Return the number of training rows for each label, given per-label row counts.

    The test size is rounded up. Training rows are allocated proportionally using the largest
    remainder method, with ties going to the lower label.
    """
    total = sum(counts.values())
    test_size = math.ceil(total * test_share)
    train_size = total - test_size
    if total == 0:
        raise SplitError("There are no rows to split")
    if min(counts.values()) < 2:
        raise SplitError(
            "A label with a single row cannot be on both sides of the split"
        )
    if min(train_size, test_size) < len(counts):
        raise SplitError(f"{total} rows are too few to split {len(counts)} labels")
    return _allocate_quotas(counts, train_size)


def _allocate_quotas(counts: Mapping[int, int], places: int) -> dict[int, int]:
    total = sum(counts.values())
    quotas = {label: count * places // total for label, count in counts.items()}
    labels_by_remainder = sorted(
        counts, key=lambda label: (-(counts[label] * places % total), label)
    )
    for label in labels_by_remainder[: places - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def can_split(
    row_count: Column, positive_count: Column, test_share: Fraction = TEST_FRACTION
) -> Column:
    """Return whether ``train_quotas`` accepts the given total and positive (label 1) row counts."""
    negative_count = row_count - positive_count
    num_labels = least(positive_count, lit(1)) + least(negative_count, lit(1))
    test_size = ceil(row_count * test_share.numerator / test_share.denominator)
    has_enough_rows = least(test_size, row_count - test_size) >= num_labels
    return (
        (row_count > 0)
        & (positive_count != 1)
        & (negative_count != 1)
        & has_enough_rows
    )


def draw(id_columns: Sequence[str] = ROW_IDS, seed: int = SEED) -> Column:
    """Return a uniform hash below ``2 ** 60`` that depends only on the seed and the integer IDs."""
    return shiftrightunsigned(
        xxhash64(lit(seed), *_null_safe_hash_inputs(id_columns)), 64 - _HASH_BITS
    )


def stratified_split(
    df: DataFrame,
    label_col: str = LABEL,
    id_columns: Sequence[str] = ROW_IDS,
    test_share: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``, assigning exactly the ``train_quotas`` of each label to 'train'.

    The full input is never sorted or shuffled. Histograms of the row hashes narrow the search for
    each label's last training row by a factor of 4,096 per pass over the ID columns; rows are then
    compared with that cutoff. ``df`` is scanned several times, so it should be materialized.
    """
    quota_fn = partial(train_quotas, test_share=test_share)
    is_train = _within_quota_condition(df, quota_fn, label_col, id_columns, seed)
    return df.withColumn("split_name", when(is_train, "train").otherwise("test"))


def stratified_split_per_group(df: DataFrame, group_col: str) -> DataFrame:
    """Like ``stratified_split``, per group. Each group must pass ``can_split`` and fit in one task."""
    group_window = Window.partitionBy(group_col)
    total = F.count("*").over(group_window)
    negative_count = total - F.sum(LABEL).over(group_window)
    row_number = F.row_number().over(
        group_window.orderBy(LABEL, draw(), *_null_safe_hash_inputs(ROW_IDS))
    )
    train_size = total - ceil(
        total * TEST_FRACTION.numerator / TEST_FRACTION.denominator
    )
    # With two labels, the largest remainder method is equivalent to rounding half up.
    negative_quota = floor((2 * negative_count * train_size + total) / (2 * total))
    cutoff = when(col(LABEL) == 0, negative_quota).otherwise(
        negative_count + train_size - negative_quota
    )
    return df.withColumn(
        "split_name", when(row_number <= cutoff, "train").otherwise("test")
    )


def stratified_sample(
    df: DataFrame, size: int, id_columns: Sequence[str] = ROW_IDS, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, stratified as for a split. ``df`` must have at least that many."""
    return df.where(
        _within_quota_condition(
            df, partial(_allocate_quotas, places=size), LABEL, id_columns, seed
        )
    )


def assign_random_key_order(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Return the distinct ``key`` values, including null, with a random 1-based rank in ``place``."""
    keys_df = df.select(key).distinct().withColumn("_draw", xxhash64(lit(seed), key))
    return number_rows(keys_df, [], ["_draw", key], "place").drop("_draw")


class _CutoffBucket(NamedTuple):
    """The hash bucket containing a label's last selected row, and that row's rank within it."""

    bucket: int
    size: int
    rank: int


def _within_quota_condition(
    df: DataFrame,
    quota_fn: QuotaFn,
    label_col: str,
    id_columns: Sequence[str],
    seed: int,
) -> Column:
    """Return a predicate selecting each label's lowest-hash rows, up to the label's quota."""
    sort_key = array(draw(id_columns, seed), *_null_safe_hash_inputs(id_columns))
    sort_keys_df = df.select(
        col(label_col).alias("label"),
        draw(id_columns, seed).alias("draw"),
        sort_key.alias("ticket"),
    )
    return _any_of(
        (col(label_col) == label) & (sort_key <= lit(cutoff).cast("array<bigint>"))
        for label, cutoff in _find_cutoff_sort_keys(sort_keys_df, quota_fn).items()
    )


def _find_cutoff_sort_keys(
    sort_keys_df: DataFrame, quota_fn: QuotaFn
) -> dict[int, list[int]]:
    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _compute_histograms(sort_keys_df, shift)
    ranks = quota_fn({label: sum(h.values()) for label, h in histograms.items()})
    max_rows_per_task = sizing.rows_per_task(sort_keys_df.sparkSession)
    while True:
        cutoffs = {
            label: _find_cutoff_bucket(histograms[label], rank)
            for label, rank in ranks.items()
            if rank
        }
        ranks = {label: cutoff.rank for label, cutoff in cutoffs.items()}
        sort_keys_df = sort_keys_df.where(
            _any_of(
                (col("label") == label) & (shiftright("draw", shift) == cutoff.bucket)
                for label, cutoff in cutoffs.items()
            )
        )
        if shift == 0 or all(
            cutoff.size <= max_rows_per_task for cutoff in cutoffs.values()
        ):
            break
        shift -= _BITS_PER_PASS
        histograms = _compute_histograms(sort_keys_df, shift)

    rank = F.row_number().over(Window.partitionBy("label").orderBy("ticket"))
    is_cutoff = _any_of(
        (col("label") == label) & (col("rank") == n) for label, n in ranks.items()
    )
    return dict(
        sort_keys_df.withColumn("rank", rank)
        .where(is_cutoff)
        .select("label", "ticket")
        .collect()
    )


def _compute_histograms(
    sort_keys_df: DataFrame, shift: int
) -> dict[int, dict[int, int]]:
    """Count rows per label and hash bucket, collecting at most 4,096 counts for each label."""
    histograms: dict[int, dict[int, int]] = {}
    counts_df = sort_keys_df.groupBy("label", shiftright("draw", shift)).count()
    for label, bucket, size in counts_df.collect():
        histograms.setdefault(label, {})[bucket] = size
    return histograms


def _find_cutoff_bucket(histogram: Mapping[int, int], rank: int) -> _CutoffBucket:
    for bucket, size in sorted(histogram.items()):
        if rank <= size:
            return _CutoffBucket(bucket, size, rank)
        rank -= size
    raise SplitError("The rows changed while they were being split")


def _null_safe_hash_inputs(id_columns: Sequence[str]) -> list[Column]:
    """Replace null IDs with -1, since hashing skips nulls and would shift the remaining IDs."""
    return [expr(f"coalesce(bigint({name}), -1)") for name in id_columns]


def _any_of(conditions) -> Column:
    return reduce(or_, conditions, lit(False))
