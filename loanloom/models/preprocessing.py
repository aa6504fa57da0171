"""Preprocessing state fitted before the random forest, which can be saved and reapplied."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from loanloom.operators.encoding import (
    MAX_LEVELS,
    Levels,
    assemble_features,
    fit_levels,
    indicator_names,
    collect_levels,
    one_hot_encode,
    one_hot_encode_per_group,
)
from loanloom.operators.labelling import Bounds
from loanloom.operators.scaling import (
    Moments,
    Scaler,
    fit_scaler,
    moments_agg,
    standardize,
    standardize_column,
    standardize_column_by_group,
)
from loanloom.schemas import CATEGORIES, MEASURES
from loanloom.sources.storage import read_text, write_text

IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"


@dataclass(frozen=True)
class Preprocessing:
    """Fitted category levels, scaler and delay bounds. Mapping order determines feature order."""

    levels: Levels
    scaler: Scaler
    bounds: Bounds | None = None

    @classmethod
    def fit(
        cls,
        split_df: DataFrame,
        bounds: Bounds | None = None,
        max_levels: int = MAX_LEVELS,
    ) -> Preprocessing:
        """Fit the levels on all rows of a split feature table and the scaler on train rows only."""
        levels = fit_levels(split_df, max_levels=max_levels)
        return cls(levels, fit_scaler(split_df, where=IS_TRAIN), bounds)

    @property
    def feature_names(self) -> list[str]:
        return [*self.scaler, *indicator_names(self.levels)]

    @property
    def feature_sources(self) -> list[str]:
        """The source column of each feature in the feature table."""
        return [
            *self.scaler,
            *(name for name, values in self.levels.items() for _ in values[1:]),
        ]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Standardize the measures in place and add ``indicators``."""
        return one_hot_encode(standardize(df, self.scaler), self.levels)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the model input column ``features``, leaving the other columns unchanged."""
        scaled_cols = [
            standardize_column(name, moments) for name, moments in self.scaler.items()
        ]
        return assemble_features(one_hot_encode(df, self.levels), scaled_cols).drop(
            "indicators"
        )

    def to_dict(self) -> dict:
        return {
            "feature_names": self.feature_names,
            "levels": {name: list(values) for name, values in self.levels.items()},
            "scaler": {
                name: moments._asdict() for name, moments in self.scaler.items()
            },
            "bounds": self.bounds and self.bounds._asdict(),
        }

    @classmethod
    def from_dict(cls, data: dict) -> Preprocessing:
        scaler = {name: Moments(**moments) for name, moments in data["scaler"].items()}
        return cls(data["levels"], scaler, data["bounds"] and Bounds(**data["bounds"]))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Overwrite ``<directory>/preprocessing.json``."""
        text = json.dumps(self.to_dict(), indent=2)
        write_text(spark, f"{directory}/preprocessing.json", text)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Preprocessing:
        return cls.from_dict(
            json.loads(read_text(spark, f"{directory}/preprocessing.json"))
        )


def fit_per_group(split_df: DataFrame, group_col: str) -> DataFrame:
    """Fit preprocessing per group, returning one row of ``levels`` and ``scaler`` for each."""
    return split_df.groupBy(group_col).agg(
        struct(*(collect_levels(name).alias(name) for name in CATEGORIES)).alias(
            "levels"
        ),
        struct(*(moments_agg(name, IS_TRAIN).alias(name) for name in MEASURES)).alias(
            "scaler"
        ),
    )


def apply_per_group(df: DataFrame, fitted_df: DataFrame, group_col: str) -> DataFrame:
    """Apply each group's fitted preprocessing. Groups missing from ``fitted_df`` are dropped."""
    df = df.join(fitted_df.select(group_col, "levels", "scaler"), group_col)
    encoded_df = one_hot_encode_per_group(
        df, {name: col("levels")[name] for name in CATEGORIES}
    )
    scaled_cols = [
        standardize_column_by_group(name, col("scaler")[name]) for name in MEASURES
    ]
    return assemble_features(encoded_df, scaled_cols).drop(
        "indicators", "levels", "scaler"
    )
