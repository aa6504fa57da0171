"""The delinquency model: a random forest bundled with its fitted preprocessing."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.forest import Forest, ForestSettings, fit_forests
from loanloom.models.preprocessing import IS_TRAIN, Preprocessing
from loanloom.operators.labelling import Bounds
from loanloom.sources import storage


@dataclass(frozen=True)
class DelinquencyModel:
    """The fitted preprocessing and forest needed to score a feature table."""

    preprocessing: Preprocessing
    forest: Forest

    @classmethod
    def fit(
        cls,
        split_df: DataFrame,
        bounds: Bounds | None = None,
        settings: ForestSettings = ForestSettings(),
    ) -> DelinquencyModel:
        """Fit on the feature rows whose ``split_name`` is 'train'."""
        preprocessing = Preprocessing.fit(split_df, bounds, settings.max_levels)
        return cls.fit_behind(preprocessing, split_df, settings)

    @classmethod
    def fit_behind(
        cls, preprocessing: Preprocessing, split_df: DataFrame, settings: ForestSettings
    ) -> DelinquencyModel:
        """Fit only the forest, reusing ``preprocessing`` to compare settings on the same split."""
        return cls.fit_each_behind(preprocessing, split_df, [settings])[0]

    @classmethod
    def fit_each_behind(
        cls,
        preprocessing: Preprocessing,
        split_df: DataFrame,
        variants: Sequence[ForestSettings],
    ) -> list[DelinquencyModel]:
        """Like ``fit_behind``, but fit several tree counts and depths at once."""
        train_df = preprocessing.apply(split_df.where(IS_TRAIN))
        forests = fit_forests(train_df, len(preprocessing.feature_names), variants)
        return [cls(preprocessing, forest) for forest in forests]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns to a feature table."""
        return self.forest.predict(self.preprocessing.apply(df))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Overwrite ``<folder>/model``. The metadata lists the subforests and is written last."""
        if self.preprocessing.bounds is None:
            raise ValueError(
                "A model cannot be saved without the delay bounds of its labels"
            )
        metadata = {
            "groves": self.forest.save(spark, f"{folder}/model"),
            "preprocessing": self.preprocessing.to_dict(),
        }
        storage.write_text(
            spark, _metadata_path(folder), json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DelinquencyModel:
        metadata = json.loads(storage.read_text(spark, _metadata_path(folder)))
        forest = Forest.load(spark, f"{folder}/model", metadata["groves"])
        return cls(Preprocessing.from_dict(metadata["preprocessing"]), forest)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return any(file.size for file in storage.find(spark, _metadata_path(folder)))


def _metadata_path(folder: str) -> str:
    return f"{folder}/model/model.json"
