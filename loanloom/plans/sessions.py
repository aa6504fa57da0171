"""End-to-end multi-tenant pipeline: train a model for each run from uploads and run requests."""

from __future__ import annotations

import logging
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, when

from loanloom.errors import InputError
from loanloom.models.delinquency import DelinquencyModel
from loanloom.models.forest import ForestSettings
from loanloom.models.metrics import accuracy, format_report
from loanloom.models.preprocessing import IS_TEST
from loanloom.models.small_books import TRAINED, train_small_books
from loanloom.operators import sizing
from loanloom.operators.joins import skew_join
from loanloom.operators.labelling import Bounds
from loanloom.operators.requests import (
    FILE_ID_COLUMNS,
    find_latest_file_versions,
    parse_requests,
)
from loanloom.operators.splitting import can_split, stratified_split
from loanloom.operators.uploads import filter_stored_files
from loanloom.operators.widening import build_feature_table, build_linked_book
from loanloom.schemas import EXTRACTS, LABEL, MEASURES, LoanBook
from loanloom.session import run_concurrently
from loanloom.sources.results import publish_results, write_report
from loanloom.sources.storage import (
    materialize,
    resolve_output_folder,
    new_scratch_path,
    scratch_scope,
    write_table,
)
from loanloom.sources.tables import read_table, create_small_df
from loanloom.sources.uploaded_csv import ParsedUploads

log = logging.getLogger(__name__)

_MAX_CONCURRENT_RUNS = 64
_RUNS_PER_BATCH = 1024

# Concurrent runs keep the cluster busy, so one sub-forest is enough. Cardinality is not capped.
_FOREST_SETTINGS = ForestSettings(groves=1, max_levels=2**30)


def session_model_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model for each run request on the files uploaded in its session.

    Requests that resolve to the same five files share one run, identified by their lowest id. All
    runs are linked, joined and labelled together, with ``run_id`` as an extra join key. Each then
    gets its own train/test split, category levels, scaling and forest, saved with its report in
    ``models/<run_id>``. Small runs are trained together in shared Spark jobs, large ones in
    separate jobs. Results are published to ``results``.

    A request that cannot be served gets an error status instead of failing the others:
    'bad_request', 'missing_files', 'bad_input' or 'too_few_rows'.
    """
    output = resolve_output_folder(spark, output)
    with scratch_scope(spark):
        inputs = (
            read_table(spark, data_dir, name)
            for name in ("run_requests", "upload_files")
        )
        responses = write_table(_process_requests(*inputs, output), output, "answers")
    publish_results(responses.where("status = 'ok'"), output)
    return responses


def _process_requests(
    request_log: DataFrame, uploads: DataFrame, output: str
) -> DataFrame:
    requests = _assign_run_ids(request_log, uploads)
    run_files = requests.where("request_id = run_id").select(
        "run_id", explode(array(*FILE_ID_COLUMNS)).alias("file_id")
    )
    parsed = ParsedUploads(
        uploads.join(run_files.select("file_id").distinct(), "file_id", "semi")
    )
    invalid_files = skew_join(
        run_files, parsed.faulty_files(), ["file_id"], "semi", "run_id"
    )
    valid_files = materialize(
        run_files.join(invalid_files, "run_id", "anti"), "run-files"
    )

    book = LoanBook(
        *(
            _join_records_to_runs(parsed.table(extract), valid_files)
            for extract in EXTRACTS
        )
    )
    linked = build_linked_book(book, scope=["run_id"])
    features = materialize(build_feature_table(linked), "features")
    bounds = linked.account.groupBy("run_id").agg(
        F.min("delay_days").alias("low"), F.max("delay_days").alias("high")
    )
    runs = valid_files.select("run_id").distinct().join(bounds, "run_id", "left")
    runs = materialize(_validate_runs(runs, features), "runs")
    outcomes = runs.join(
        _train_runs(runs.where("outcome = 'ok'"), features, output), "run_id", "left"
    )
    outcomes = outcomes.withColumn(
        "outcome", expr("IF(outcome = 'ok' AND report IS NULL, 'bad_input', outcome)")
    )

    return skew_join(requests, outcomes, ["run_id"], "left", "request_id").selectExpr(
        "request_id",
        "session_id",
        "computation_id",
        """CASE WHEN status != 'valid' THEN 'bad_request' WHEN NOT is_ready THEN 'missing_files'
                ELSE coalesce(outcome, 'bad_input') END AS status""",
        "IF(outcome = 'bad_input', NULL, wide_rows) AS wide_rows",
        "IF(outcome = 'bad_input', NULL, positive_rows) AS positive_rows",
        "test_rows",
        "accuracy",
        "report AS result",
    )


def _assign_run_ids(request_log: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return parsed requests with their five file ids and, if valid and ready, a ``run_id``."""
    file_versions = find_latest_file_versions(
        request_log, filter_stored_files(uploads.drop("file_text"))
    )
    requests = parse_requests(request_log).join(
        file_versions, ["request_id", "session_id"]
    )
    requests = materialize(requests, "requests")
    runs = (
        requests.where("status = 'valid' AND is_ready")
        .groupBy("status", *FILE_ID_COLUMNS)
        .agg(F.min("request_id").alias("run_id"))
    )
    return skew_join(requests, runs, ["status", *FILE_ID_COLUMNS], "left", "request_id")


def _join_records_to_runs(records: DataFrame, run_files: DataFrame) -> DataFrame:
    numbered = records.withColumnRenamed("record_no", "row_ord")
    return skew_join(numbered, run_files, ["file_id"]).drop("session_id", "file_id")


def _validate_runs(runs: DataFrame, features: DataFrame) -> DataFrame:
    """Add each run's row counts and the preliminary ``outcome`` derived from them."""
    max_abs_expr = f"greatest({', '.join(f'abs({name})' for name in MEASURES)})"
    counts = features.groupBy("run_id").agg(
        count("*").alias("wide_rows"),
        F.sum(LABEL).alias("positive_rows"),
        expr(f"count_if({max_abs_expr} = double('Infinity')) AS infinite_rows"),
    )
    outcome = (
        when(col("infinite_rows") > 0, "bad_input")
        .when(can_split(col("wide_rows"), col("positive_rows")), "ok")
        .otherwise("too_few_rows")
    )
    runs_with_counts = runs.join(counts, "run_id", "left").fillna(0, counts.columns)
    return runs_with_counts.withColumn("outcome", outcome)


def _train_runs(runs: DataFrame, features: DataFrame, output: str) -> DataFrame:
    """Train and save each run's model; return its ``test_rows``, ``accuracy`` and ``report``."""
    small_results = train_small_books(
        runs, features, f"{output}/models", _FOREST_SETTINGS
    )
    large_runs = materialize(runs.join(small_results, "run_id", "anti"), "large-runs")
    if large_runs.isEmpty():
        return small_results
    return small_results.union(
        _train_runs_distributed(
            large_runs, features.join(large_runs, "run_id", "semi"), output
        )
    )


def _train_runs_distributed(
    runs: DataFrame, features: DataFrame, output: str
) -> DataFrame:
    """Train each run across the cluster, several runs concurrently.

    Each run reads only its own partition of the features. Runs are fetched and their results
    written in batches, so driver memory does not grow with the number of runs. A run that fails
    on invalid input is omitted from the result.
    """
    spark = runs.sparkSession
    features_path = new_scratch_path(spark, "by-run")
    results_path = new_scratch_path(spark, "trained")
    features.hint("rebalance", "run_id").write.parquet(
        features_path, partitionBy="run_id"
    )
    schema = features.drop("run_id").schema

    def train(run: Row) -> tuple | None:
        run_features = spark.read.schema(schema).parquet(
            f"{features_path}/run_id={run.run_id}"
        )
        try:
            return run.run_id, *_train_run(
                run_features, run, f"{output}/models/{run.run_id}"
            )
        except InputError as error:
            log.warning("Run %d failed: %s", run.run_id, error)
            return None

    create_small_df(spark, [], TRAINED).write.parquet(results_path)
    for batch in batched(runs.toLocalIterator(), _RUNS_PER_BATCH):
        results = run_concurrently(
            spark,
            train,
            batch,
            min(sizing.get_default_parallelism(spark), _MAX_CONCURRENT_RUNS),
        )
        create_small_df(spark, filter(None, results), TRAINED).write.parquet(
            results_path, mode="append"
        )
    return spark.read.schema(TRAINED).parquet(results_path)


def _train_run(features: DataFrame, run: Row, folder: str) -> tuple[int, float, str]:
    spark = features.sparkSession
    split = stratified_split(features)
    model = DelinquencyModel.fit(split, Bounds(run.low, run.high), _FOREST_SETTINGS)
    test_accuracy = accuracy(model.score(split.where(IS_TEST)))
    report = format_report(test_accuracy.share)
    model.save(spark, folder)
    write_report(spark, folder, report)
    return test_accuracy.rows, test_accuracy.share, report
