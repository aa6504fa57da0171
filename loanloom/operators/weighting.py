"""Compute feature table statistics without materializing the table.

Within an account, the feature table is the Cartesian product of four join sides. Each source row
therefore appears once per combination of the other three sides, and the sides are independent.
Weighting each source row by that fan-out gives exact statistics at a cost proportional to the
input size, regardless of the size of the join output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first

from loanloom.operators.columns import fill_missing
from loanloom.operators.joins import null_safe_join, skew_join, null_safe_key_exprs
from loanloom.operators.scaling import Moments
from loanloom.operators.widening import SIDES, LinkedBook, fanout_sql, fan_out
from loanloom.sources.storage import materialize


class RowWeights:
    """Frequency weights: the number of feature rows each source row appears in, per cohort.

    ``cohort_columns`` are low-cardinality columns of the account side, such as the label.
    """

    def __init__(self, book: LinkedBook, cohort_columns: Sequence[str] = ()):
        counts = fan_out(book).drop("wide_rows")
        if cohort_columns:
            cohort_counts = book.account.groupBy(*book.keys, *cohort_columns).agg(
                count("*").alias("account_rows")
            )
            counts = null_safe_join(
                cohort_counts, counts.drop("account_rows"), book.keys
            )
        self._book = book
        self._cohort = tuple(cohort_columns)
        self._counts = materialize(counts, "row-counts")

    def rows(self, side: str, *count_columns: str) -> DataFrame:
        """Return a side's rows with the ``wide_rows`` weight and requested ``<side>_rows`` counts.

        An account with no rows on this side gets a single null-padded row.
        """
        keys = self._book.keys
        weight_exprs = (
            *keys,
            *self._cohort,
            *count_columns,
            f"{fanout_sql(side)} AS wide_rows",
        )
        join_keys = (*keys, *self._cohort) if side == "account" else keys
        weights = self._counts.selectExpr(*weight_exprs)
        matched = skew_join(
            self._book.sides[side], weights, join_keys, spread_by=f"{side}_row"
        )
        if side == "account":
            return matched
        unmatched = self._counts.where(f"{side}_rows = 0").selectExpr(*weight_exprs)
        return matched.unionByName(unmatched, allowMissingColumns=True)

    def totals(self) -> DataFrame:
        """Return the total ``wide_rows`` per cohort."""
        wide_rows = F.expr(f"sum({fanout_sql()}) AS wide_rows")
        return self._counts.groupBy(*self._cohort).agg(wide_rows)

    def values(self, columns: Sequence[str]) -> DataFrame:
        """Impute and unpivot same-typed columns to ``column_name``, ``value`` and ``wide_rows``."""
        id_columns = [*self._cohort, "wide_rows"]
        unpivoted = [
            fill_missing(self.rows(side)).unpivot(
                id_columns, side_columns, "column_name", "value"
            )
            for side, side_columns in _group_columns_by_side(
                self._book, columns
            ).items()
            if side_columns
        ]
        return reduce(DataFrame.unionByName, unpivoted)

    def value_counts(self, columns: Sequence[str]) -> DataFrame:
        """Sum the weights from ``values`` per cohort, column and distinct value."""
        grouped = self.values(columns).groupBy(*self._cohort, "column_name", "value")
        return grouped.agg(F.sum("wide_rows").alias("wide_rows"))


def with_summaries(
    book: LinkedBook, aggregates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the account records with ``wide_rows`` and a summary of every other side.

    A summary consists of ``<side>_rows`` and the side's aliased SQL ``aggregates``, which are null
    if the side has no rows. Each side is pre-aggregated before the shuffle, and the joins between
    summaries reuse the partitioning from the aggregation.
    """
    key_exprs = [
        expr.alias(f"_key_{i}")
        for i, expr in enumerate(null_safe_key_exprs(book.account, book.keys))
    ]
    key_aliases = [f"_key_{i}" for i in range(len(key_exprs))]
    summaries = book.account.groupBy(*key_exprs).agg(
        *(first(key).alias(key) for key in book.keys)
    )
    for side in SIDES[1:]:
        agg_exprs = (f"count(*) AS {side}_rows", *aggregates.get(side, ()))
        summary = book.sides[side].groupBy(*key_exprs).agg(*map(F.expr, agg_exprs))
        summaries = summaries.join(summary, key_aliases, "left").fillna(
            {f"{side}_rows": 0}
        )
    accounts = skew_join(
        book.account, summaries.drop(*key_aliases), book.keys, spread_by="account_row"
    )
    return accounts.withColumn("wide_rows", F.expr(fanout_sql("account")))


@dataclass(frozen=True)
class PooledMoments:
    """Moments and population covariances over all feature rows; empty if there are no rows."""

    wide_rows: int
    moments: Mapping[str, Moments]
    covariances: Mapping[tuple[str, str], float]


def compute_pooled_moments(
    book: LinkedBook, columns: Sequence[str], pairs: Sequence[tuple[str, str]] = ()
) -> PooledMoments:
    """Compute the moments of the imputed ``columns`` and the covariances of the given ``pairs``.

    By the law of total covariance, a pair's covariance is the covariance of its means per account
    record plus the mean within-record covariance. The latter is zero unless both columns come from
    deposits or both from payments. Values are mean-centered in a second pass to avoid losing
    precision on large balances.
    """
    pairs = [*((name, name) for name in columns), *pairs]
    account_moments = materialize(
        _compute_account_moments(book, columns, pairs), "record-moments"
    )

    def column_or_default(name: str, default: str) -> str:
        return name if name in account_moments.columns else default

    global_stats = account_moments.selectExpr(
        "sum(wide_rows) AS wide_rows",
        *(
            f"""array({_weighted_mean_sql(name)}, min({column_or_default(f"low_{name}", name)}),
                      max({column_or_default(f"high_{name}", name)})) AS {name}"""
            for name in columns
        ),
    ).first()
    if global_stats.wide_rows is None:
        return PooledMoments(0, {}, {})

    centered = account_moments.withColumns(
        {name: col(name) - global_stats[name][0] for name in columns}
    )
    covariance_terms = (
        f"{a} * {b} + {column_or_default(f'within_{a}_{b}', '0')}" for a, b in pairs
    )
    covariances = dict(
        zip(
            pairs,
            centered.selectExpr(*map(_weighted_mean_sql, covariance_terms)).first(),
        )
    )
    moments = {}
    for name in columns:
        mean, min_value, max_value = global_stats[name]
        moments[name] = Moments.of(mean, covariances[name, name], min_value, max_value)
    return PooledMoments(global_stats.wide_rows, moments, covariances)


def _compute_account_moments(
    book: LinkedBook, columns: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the mean, min, max and covariances of the other sides' columns per account record.

    A side with no rows is treated as a single row of zeros.
    """
    columns_by_side = _group_columns_by_side(book, columns)
    accounts = book.account.select(
        "account_row", *book.keys, *columns_by_side.pop("account")
    )
    aggregates = {}
    for side, side_columns in columns_by_side.items():
        aggregates[side] = [
            f"{agg_func}(coalesce({name}, 0)) AS {prefix}{name}"
            for name in side_columns
            for prefix, agg_func in (("", "avg"), ("low_", "min"), ("high_", "max"))
        ] + [
            f"covar_pop(coalesce({a}, 0), coalesce({b}, 0)) AS within_{a}_{b}"
            for a, b in pairs
            if a in side_columns and b in side_columns
        ]
    summarized = with_summaries(replace(book, account=accounts), aggregates)
    return summarized.drop("account_row", *book.keys).fillna(0)


def _weighted_mean_sql(value: str) -> str:
    return f"sum(wide_rows * ({value})) / sum(wide_rows)"


def _group_columns_by_side(
    book: LinkedBook, columns: Sequence[str]
) -> dict[str, list[str]]:
    return {
        side: [name for name in columns if name in df.columns]
        for side, df in book.sides.items()
    }
