"""A model pipeline that checkpoints each stage so it can resume after an interruption."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.delinquency import DelinquencyModel
from loanloom.models.forest import ForestSettings
from loanloom.models.metrics import accuracy, format_report
from loanloom.models.preprocessing import IS_TEST
from loanloom.operators.labelling import Bounds
from loanloom.operators.linking import build_link
from loanloom.operators.splitting import stratified_split
from loanloom.operators.widening import build_feature_table, build_linked_book
from loanloom.schemas import EXTRACTS
from loanloom.sources import storage
from loanloom.sources.results import read_report, write_report
from loanloom.sources.tables import load_book, create_small_df

STAGES = ("link", "features", "split", "model", "report")


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop a run after the split stage, resume it and report which attempt built each stage."""
    output = storage.resolve_output_folder(spark, output)
    ResumableRun(spark, data_dir, output).run(stop_after="split")
    resumed_run = ResumableRun(spark, data_dir, output)
    resumed_run.run()
    return resumed_run.stages()


class ResumableRun:
    """A single attempt at a run whose stages are checkpointed in ``output``.

    A stage is complete if the ``basis`` fingerprint in its checkpoint under ``stages/`` is up to
    date. The fingerprint covers the input files and settings for the first stage, and the previous
    checkpoint for the others. A checkpoint is cleared before its stage runs and written afterwards,
    so partial output is never used, and changed input or a rebuilt stage invalidates all
    downstream stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        settings: ForestSettings = ForestSettings(),
    ):
        self.spark = spark
        self.output = output
        self.settings = settings
        self._book = load_book(spark, data_dir)
        table_paths = [f"{data_dir}/{extract.table}.parquet" for extract in EXTRACTS]
        input_files = [
            storage.find(spark, path + suffix)
            for path in table_paths
            for suffix in ("", "/*")
        ]
        self._input_basis = _fingerprint([input_files, repr(settings)])

    def run(self, stop_after: str = STAGES[-1]) -> None:
        """Build the incomplete stages up to and including ``stop_after``."""
        attempt = len(storage.find(self.spark, f"{self.output}/attempts/[0-9]*")) + 1
        storage.write_text(
            self.spark, f"{self.output}/attempts/{attempt}", self._input_basis
        )
        checkpoints = self._complete_records()
        builders: dict[str, Callable[[], None]] = {
            "link": self._build_link,
            "features": self._build_features,
            "split": self._build_split,
            "model": self._build_model,
            "report": self._build_report,
        }
        for stage in STAGES[len(checkpoints) : STAGES.index(stop_after) + 1]:
            storage.write_text(self.spark, self._record_path(stage), "{}")
            builders[stage]()
            checkpoints.append({"attempt": attempt, "basis": self._basis(checkpoints)})
            storage.write_text(
                self.spark, self._record_path(stage), json.dumps(checkpoints[-1])
            )

    def report(self) -> str | None:
        """Return the report, or None unless all stages are complete for the current input."""
        is_finished = len(self._complete_records()) == len(STAGES)
        return read_report(self.spark, self.output) if is_finished else None

    def stages(self) -> DataFrame:
        """Return each completed stage with the attempt that built it and its output size."""
        rows = []
        for stage_no, (stage, checkpoint) in enumerate(
            zip(STAGES, self._complete_records()), 1
        ):
            report = self.report() if stage == "report" else None
            rows.append(
                (
                    stage,
                    stage_no,
                    checkpoint["attempt"],
                    self._item_count(stage),
                    report,
                )
            )
        schema = (
            "stage string, stage_no int, attempt int, item_count bigint, report string"
        )
        return create_small_df(self.spark, rows, schema)

    def _build_link(self) -> None:
        storage.write_table(build_link(self._book.relations), self.output, "link")

    def _build_features(self) -> None:
        linked_book = build_linked_book(self._book, self._table("link"))
        storage.write_table(build_feature_table(linked_book), self.output, "features")
        storage.write_text(
            self.spark, f"{self.output}/bounds.json", json.dumps(linked_book.bounds)
        )

    def _build_split(self) -> None:
        storage.write_table(
            stratified_split(self._table("features")), self.output, "split"
        )

    def _build_model(self) -> None:
        bounds = Bounds(
            *json.loads(storage.read_text(self.spark, f"{self.output}/bounds.json"))
        )
        model = DelinquencyModel.fit(self._table("split"), bounds, self.settings)
        model.save(self.spark, self.output)

    def _build_report(self) -> None:
        holdout_accuracy = accuracy(
            self._model().score(self._table("split").where(IS_TEST))
        )
        write_report(self.spark, self.output, format_report(holdout_accuracy.share))

    def _item_count(self, stage: str) -> int:
        if stage == "model":
            return self._model().forest.tree_count
        if stage == "report":
            return len(read_report(self.spark, self.output).splitlines())
        return self._table(stage).count()

    def _table(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/{stage}")

    def _model(self) -> DelinquencyModel:
        return DelinquencyModel.load(self.spark, self.output)

    def _complete_records(self) -> list[dict]:
        checkpoints: list[dict] = []
        for stage in STAGES:
            path = self._record_path(stage)
            text = (
                storage.read_text(self.spark, path)
                if storage.exists(self.spark, path)
                else ""
            )
            try:
                checkpoint = json.loads(text)
            except json.JSONDecodeError:
                break
            if checkpoint.get("basis") != self._basis(checkpoints):
                break
            checkpoints.append(checkpoint)
        return checkpoints

    def _basis(self, upstream_checkpoints: list[dict]) -> str:
        return (
            _fingerprint(upstream_checkpoints[-1])
            if upstream_checkpoints
            else self._input_basis
        )

    def _record_path(self, stage: str) -> str:
        return f"{self.output}/stages/{stage}.json"


def _fingerprint(value: object) -> str:
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()
