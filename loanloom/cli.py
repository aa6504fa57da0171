"""Run the loan delinquency jobs from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.periods import DEFAULT_CUTOVER
from loanloom.models.forest import ForestSettings
from loanloom.plans.ingest import land_batch
from loanloom.plans.model_runs import run_model, score_extracts, serve_run
from loanloom.plans.resumable import ResumableRun
from loanloom.session import build_session
from loanloom.sources.csv_files import read_book
from loanloom.sources.results import read_result, write_result
from loanloom.sources.storage import scratch_scope, write_table
from loanloom.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        arguments.command(spark, arguments)


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train on a directory of the five CSV extracts and save the model, report and result."""
    loan_book = read_book(spark, arguments.source, arguments.key_type)
    summary = run_model(
        loan_book, arguments.output, _build_forest_settings(arguments)
    ).first()
    write_result(spark, arguments.output, arguments.computation_id, summary.report)
    print(json.dumps(read_result(spark, arguments.output)))


def _serve_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Like run, but first ingest the extracts into OUTPUT/tables for downstream jobs."""
    paths = (arguments.source, arguments.output)
    serve_run(
        spark,
        *paths,
        arguments.computation_id,
        arguments.key_type,
        _build_forest_settings(arguments),
    )
    print(json.dumps(read_result(spark, arguments.output)))


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score a directory of CSV extracts with a previous run's model and write to OUTPUT/scores."""
    paths = (arguments.run_folder, arguments.source, arguments.output)
    score_extracts(spark, *paths, arguments.key_type)


def _ingest_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Validate a directory of CSV extracts and ingest them into the tables other jobs read."""
    land_batch(spark, arguments.source, arguments.data_dir, arguments.key_type).show(
        truncate=False
    )


def _resume_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train on ingested tables, checkpointing each stage. Rerun to resume after an interruption."""
    run = ResumableRun(
        spark, arguments.data_dir, arguments.output, _build_forest_settings(arguments)
    )
    run.run()
    print(run.report())


def _job_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job by name, such as plans.audits.imputation_audit, and write to OUTPUT/result."""
    module_name, _, job_name = arguments.name.rpartition(".")
    job: Callable[..., DataFrame] = getattr(
        importlib.import_module(f"loanloom.{module_name}"), job_name
    )
    available_options = {
        "output": arguments.output,
        "pace": Pace(arguments.files_per_batch, arguments.interval),
        "cutover": arguments.cutover,
    }
    options = {
        key: available_options[key]
        for key in inspect.signature(job).parameters
        if key in available_options
    }
    write_table(
        job(spark, arguments.data_dir, **options), arguments.output, "result"
    ).show()


def _build_forest_settings(arguments: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        **{name: getattr(arguments, name) for name in vars(ForestSettings())}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional, metavar=positional.upper())
        return subparser

    run_parser = add_command("run", _run_command, "source", "output")
    score_parser = add_command("score", _score, "source", "run_folder", "output")
    serve_parser = add_command("serve", _serve_command, "source", "output")
    land_parser = add_command("land", _ingest_command, "source", "data_dir")
    resume_parser = add_command("resume", _resume_command, "data_dir", "output")
    job_parser = add_command("job", _job_command, "name", "data_dir", "output")

    for command_parser in (run_parser, serve_parser):
        command_parser.add_argument(
            "--computation-id", help="stored in the result record"
        )
    job_parser.add_argument(
        "--cutover", default=DEFAULT_CUTOVER, help="first day of the newer period"
    )
    job_parser.add_argument(
        "--files-per-batch", type=int, help="size of a stream's micro-batches"
    )
    job_parser.add_argument(
        "--interval", help="keep a stream polling, such as every '5 minutes'"
    )
    for csv_command_parser in (run_parser, serve_parser, score_parser, land_parser):
        csv_command_parser.add_argument(
            "--text-keys",
            action="store_const",
            dest="key_type",
            const="string",
            default="bigint",
            help="keys are not numbers",
        )
    for training_parser in (run_parser, serve_parser, resume_parser):
        for name, default in vars(ForestSettings()).items():
            option = f"--{name.replace('_', '-')}"
            training_parser.add_argument(
                option, type=int, default=default, help=f"default: {default}"
            )
    return parser
