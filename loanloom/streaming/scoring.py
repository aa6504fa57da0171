"""Streaming jobs for model scoring and retraining."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from loanloom.errors import SplitError
from loanloom.models.delinquency import DelinquencyModel
from loanloom.models.forest import ForestSettings, with_prediction
from loanloom.models.metrics import accuracy, format_report
from loanloom.models.preprocessing import IS_TEST
from loanloom.operators.splitting import stratified_split
from loanloom.operators.stores import FeatureStore
from loanloom.operators.widening import LinkedBook, build_feature_table
from loanloom.plans.features import load_linked_book, build_split_features
from loanloom.schemas import EXTRACTS, LABEL, PAYMENTS, ROW_IDS, LoanBook, get_key_type
from loanloom.session import run_concurrently
from loanloom.sources.storage import materialize, resolve_output_folder
from loanloom.sources.tables import create_small_df
from loanloom.sources.versioned import CHANGE_COLUMN, VersionedTable
from loanloom.streaming.runner import (
    Pace,
    run_foreach_batch,
    read_extract_stream,
    union_streams,
)

log = logging.getLogger(__name__)


def stream_payment_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Score a loan's risk each time one of its payments arrives, appending to ``scores``.

    A model is trained only if none is saved in ``output``, so a restart scores with the same
    model. The other four extracts are treated as static while the job runs.
    """
    output = resolve_output_folder(spark, output)
    book = load_linked_book(spark, data_dir)
    static_sides = {
        side: materialize(book.sides[side], side) for side in ("deposit", "person")
    }
    book = replace(book, **static_sides)
    if not DelinquencyModel.is_saved(spark, output):
        DelinquencyModel.fit(build_split_features(book), book.bounds).save(
            spark, output
        )
    model = DelinquencyModel.load(spark, output)
    scores = VersionedTable(
        spark,
        f"{output}/scores",
        f"payment_row bigint, account_key bigint, wide_rows bigint, {LABEL} int, "
        "probability double, prediction int",
        ["payment_row"],
    )

    def score_batch(payments: DataFrame, version: int) -> None:
        scores.append(
            version, score_payments(materialize(payments, "payments"), book, model)
        )

    run_foreach_batch(
        read_extract_stream(spark, data_dir, PAYMENTS, pace), score_batch, output, pace
    )
    return scores.read()


def score_payments(
    payments: DataFrame, book: LinkedBook, model: DelinquencyModel
) -> DataFrame:
    """Score each payment of a linked loan with the mean probability over its feature rows."""
    account_keys = materialize(
        payments.select("account_key").distinct(), "account-keys"
    )
    features_df = build_feature_table(book.narrowed(account_keys, payments))
    return with_prediction(
        model.score(features_df)
        .groupBy("payment_row", "account_key")
        .agg(
            count("*").alias("wide_rows"),
            F.max(LABEL).alias(LABEL),
            avg("probability").alias("probability"),
        )
    )


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = Pace(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Retrain whenever a micro-batch changes the feature table, and list the published versions.

    New feature rows are first scored by the current model version, which was not trained on them.
    This gives each version a ``live_accuracy`` in addition to its holdout ``accuracy``.
    """
    output = resolve_output_folder(spark, output)
    streams = {
        extract.table: read_extract_stream(spark, data_dir, extract, pace)
        for extract in EXTRACTS
    }
    events = union_streams(streams)
    refresher = ModelRefresher(spark, output, settings, get_key_type(events))
    run_foreach_batch(events, refresher.merge, output, pace)
    return refresher.history()


class ModelRefresher:
    """Maintains a feature store, the model versions trained on it, and their scores for new rows."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: ForestSettings, key_type: str
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.store = FeatureStore(spark, folder, key_type)
        self.versions = VersionedTable(
            spark,
            f"{folder}/versions",
            "model_version bigint, wide_rows bigint, test_rows bigint, accuracy double, "
            "report string",
            ["model_version"],
        )
        self.scores = VersionedTable(
            spark,
            f"{folder}/scores",
            f"{' bigint, '.join(ROW_IDS)} bigint, model_version bigint, {LABEL} int, "
            "probability double, prediction int",
            [*ROW_IDS, "model_version"],
        )

    def merge(self, events: DataFrame, version: int) -> None:
        """Score the new rows with the current model while the next one is trained.

        The new model is published by appending it to ``versions``, only after both steps finish.
        """
        batch_book = LoanBook(
            *(events.where(col("source") == extract.table) for extract in EXTRACTS)
        )
        changes = self.store.merge(batch_book, version)
        if changes.isEmpty():
            return
        inserted_df = changes.where(f"{CHANGE_COLUMN} = 'inserted'")
        steps = partial(self._score, inserted_df, version), partial(
            self._retrain, version
        )
        _, version_record = run_concurrently(self.spark, call, steps)
        if version_record is not None:
            self.versions.append(
                version,
                create_small_df(self.spark, [version_record], self.versions.schema),
            )

    def model_folder(self, model_version: int) -> str:
        return f"{self.folder}/models/{model_version}"

    def history(self) -> DataFrame:
        live_metrics = (
            self.scores.read()
            .groupBy("model_version")
            .agg(
                count("*").alias("scored_rows"),
                expr(f"avg(int(prediction = {LABEL})) AS live_accuracy"),
            )
        )
        return (
            self.versions.read()
            .join(live_metrics, "model_version", "left")
            .fillna({"scored_rows": 0})
        )

    def _score(self, inserted_df: DataFrame, version: int) -> None:
        (model_version,) = (
            self.versions.read(version).agg(F.max("model_version")).first()
        )
        if model_version is not None:
            scored_df = DelinquencyModel.load(
                self.spark, self.model_folder(model_version)
            ).score(inserted_df)
            self.scores.append(
                version, scored_df.withColumn("model_version", lit(model_version))
            )

    def _retrain(self, version: int) -> tuple | None:
        """Train and save a model. Return its ``versions`` record, or None if the split fails."""
        features_df = materialize(self.store.features.read(version + 1), "features")
        try:
            split_df = stratified_split(features_df)
        except SplitError as error:
            log.warning("No model for micro-batch %d: %s", version, error)
            return None
        model = DelinquencyModel.fit(
            split_df, self.store.bounds(version + 1), self.settings
        )
        holdout = accuracy(model.score(split_df.where(IS_TEST)))
        model.save(self.spark, self.model_folder(version))
        return (
            version,
            features_df.count(),
            holdout.rows,
            holdout.share,
            format_report(holdout.share),
        )
