"""Helpers for selecting columns, dropping columns and filling missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.errors import InputError
from loanloom.schemas import CATEGORY_DEFAULTS, MEASURES


def require_columns(
    available: Sequence[str], required: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` listing all ``required`` columns missing from ``source``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{source} lacks the required columns: {', '.join(missing)}")


def project(
    df: DataFrame, columns: Sequence[str], source: str = "the input"
) -> DataFrame:
    """Select exactly ``columns``. Names are case-sensitive."""
    require_columns(df.columns, columns, source)
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``. Unlike ``DataFrame.drop``, raise on a typo so the column cannot leak."""
    require_columns(df.columns, columns, "the input")
    return df.drop(*columns)


def fill_categories(
    df: DataFrame, defaults: Mapping[str, str] = CATEGORY_DEFAULTS
) -> DataFrame:
    """Fill nulls in the categorical columns present in ``df``."""
    fill_values = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def fill_numeric(
    df: DataFrame, columns: Sequence[str] = MEASURES, value: float = 0.0
) -> DataFrame:
    """Fill null and NaN in the ``columns`` present in ``df``, leaving key columns unchanged."""
    return df.fillna(value, subset=[name for name in columns if name in df.columns])


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill missing values in every model input column with its default."""
    return fill_numeric(fill_categories(df))
