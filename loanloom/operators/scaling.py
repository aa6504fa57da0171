"""Standardization with the population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation, so plain aggregates are used instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, stddev_pop, struct, when

from loanloom.errors import InputError
from loanloom.schemas import MEASURES

# Dividing by this power of two is exact, and makes any double small enough to square without overflow.
_OVERFLOW_SCALE_FACTOR = 2.0**600


class Moments(NamedTuple):
    """Mean, population standard deviation, minimum and maximum of one measure."""

    mean: float
    deviation: float
    low: float
    high: float

    @classmethod
    def of(cls, mean: float, variance: float, low: float, high: float) -> Moments:
        """Build moments, treating ``low == high`` as constant despite rounding in the variance."""
        if low == high:
            return cls(low, 0.0, low, high)
        return cls(mean, math.sqrt(variance), low, high)

    @property
    def divisor(self) -> float:
        """The standard deviation, or 1 for a constant measure so that it is only centred."""
        return self.deviation or 1.0

    @property
    def is_finite(self) -> bool:
        return math.isfinite(self.low) and math.isfinite(self.high)


Scaler = Mapping[str, Moments]


def raise_if_infinite(infinite_cols: Sequence[str]) -> None:
    """Raise ``InputError`` if any columns are listed, as infinite values cannot be standardized."""
    if infinite_cols:
        raise InputError(f"Infinite values in: {', '.join(infinite_cols)}")


def fit_scaler(
    df: DataFrame, columns: Sequence[str] = MEASURES, where: str = "true"
) -> Scaler:
    """Compute the moments of the imputed ``columns`` over rows matching ``where``, in one pass.

    The same pass checks every row for infinite values, since every row will be scaled. Columns
    whose sums overflow are scaled down and refitted in a second pass.
    """
    agg_exprs = []
    for name in columns:
        stat_exprs = (
            f"{agg_fn}(IF({where}, {name}, NULL))"
            for agg_fn in ("avg", "var_pop", "min", "max")
        )
        agg_exprs.append(f"array(max(abs({name})), {', '.join(stat_exprs)}) AS {name}")
    stats = df.selectExpr(*agg_exprs).first()
    raise_if_infinite([name for name in columns if stats[name][0] == math.inf])
    if any(None in stats[name] for name in columns):
        raise InputError("There are no rows to fit the scaling on")
    scaler = {name: Moments.of(*stats[name][1:]) for name in columns}
    if overflow_cols := [
        name for name, m in scaler.items() if not math.isfinite(m.mean + m.deviation)
    ]:
        downscaled_df = df.withColumns(
            {name: col(name) / _OVERFLOW_SCALE_FACTOR for name in overflow_cols}
        )
        for name, moments in fit_scaler(downscaled_df, overflow_cols, where).items():
            mean = moments.mean * _OVERFLOW_SCALE_FACTOR
            stddev = moments.deviation * _OVERFLOW_SCALE_FACTOR
            scaler[name] = scaler[name]._replace(mean=mean, deviation=stddev)
    return scaler


def moments_agg(column: str, where: str = "true") -> Column:
    """Return the ``fit_scaler`` moments of a finite column as an aggregate, for per-group fitting."""
    value = when(expr(where), col(column))
    low, high = F.min(value), F.max(value)
    is_finite = F.abs(avg(value) + stddev_pop(value)) < math.inf
    mean, stddev = (
        when(is_finite, agg_fn(value)).otherwise(
            agg_fn(value / _OVERFLOW_SCALE_FACTOR) * _OVERFLOW_SCALE_FACTOR
        )
        for agg_fn in (avg, stddev_pop)
    )
    return struct(
        when(low == high, low).otherwise(mean).alias("mean"),
        when(low == high, 0.0).otherwise(stddev).alias("deviation"),
        low.alias("low"),
        high.alias("high"),
    )


def standardize_column_by_group(column: str, moments: Column) -> Column:
    """Like ``standardize_column``, but use the ``moments_agg`` struct of each row's group."""
    value = col(column)
    divisor = when(moments.deviation == 0, 1.0).otherwise(moments.deviation)
    range_overflows = moments.high - moments.low == math.inf
    return when(range_overflows, value / divisor - moments.mean / divisor).otherwise(
        (value - moments.mean) / divisor
    )


def standardize_column(column: str, moments: Moments) -> Column:
    if math.isinf(moments.high - moments.low):
        return col(column) / moments.divisor - moments.mean / moments.divisor
    return (col(column) - moments.mean) / moments.divisor


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each fitted column with its standardized value."""
    return df.withColumns(
        {name: standardize_column(name, moments) for name, moments in scaler.items()}
    )
