import json
import math
from collections import Counter
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pytest

from loanloom.errors import InputError, SplitError
from loanloom.models.delinquency import DelinquencyModel
from loanloom.models.metrics import accuracy
from loanloom.operators.splitting import train_quotas
from loanloom.plans import sessions
from loanloom.plans.features_sql import LABELLED_FEATURE_TABLE
from loanloom.plans.sessions import session_model_runs
from loanloom.plans.uploads_sql import RUN_REQUEST_READINESS
from loanloom.schemas import ACCOUNTS, FEATURE_COLUMNS, LABEL
from loanloom.session import run_concurrently
from tests import books
from tests.brute_force import parse_body, parse_uploaded_files, read_table_rows
from tests.comparing import assert_rows_equal, fetch_sql_rows


def run_single_request(files, data_dir):
    """Return the status and feature rows for one request's five files, processed in isolation."""
    if any(file.status != "clean" for file in files):
        return "bad_input", None
    tables = {
        file.extract.table: [record["values"] for record in file.records]
        for file in files
    }
    rows = fetch_sql_rows(books.write_tables(data_dir, tables), LABELLED_FEATURE_TABLE)
    rows = pd.DataFrame(rows, columns=FEATURE_COLUMNS)
    try:
        train_quotas(Counter(rows[LABEL]))
    except SplitError:
        return "too_few_rows", rows
    return "ok", rows


def test_each_request_matches_an_isolated_run(spark, medium_dir, tmp_path):
    output_dir = tmp_path / "out"
    responses = {
        row.request_id: row
        for row in session_model_runs(spark, medium_dir, str(output_dir)).collect()
    }
    model_dirs = {int(path.name): path for path in (output_dir / "models").iterdir()}
    files = parse_uploaded_files(medium_dir)
    bodies = {
        row["request_id"]: row["request_body"]
        for row in read_table_rows(medium_dir, "run_requests")
    }
    assert responses.keys() == bodies.keys()

    results_by_files = {}
    rows_by_run = {}
    model_correct = 0
    baseline_correct = 0
    for request_id, session_id, *file_ids, is_ready in fetch_sql_rows(
        medium_dir, RUN_REQUEST_READINESS
    ):
        body_status, computation_id = parse_body(bodies[request_id])
        status = "bad_request" if body_status != "valid" else "missing_files"
        rows = None
        if body_status == "valid" and is_ready:
            status, rows = run_single_request(
                [files[n] for n in file_ids], tmp_path / "alone"
            )
        row_counts = (None, None) if rows is None else (len(rows), rows[LABEL].sum())
        response = responses[request_id]
        assert response[1:6] == (session_id, computation_id, status, *row_counts)
        if status != "ok":
            assert response[6:] == (None, None, None)
            continue
        assert response.test_rows == math.ceil(len(rows) / 5)
        assert (
            response.result == f"The accuracy of the model was: {response.accuracy:.4f}"
        )
        assert (
            results_by_files.setdefault(tuple(file_ids), response.result)
            == response.result
        )
        model_correct += response.accuracy * response.test_rows
        baseline_correct += (
            rows[LABEL].value_counts(normalize=True).max() * response.test_rows
        )
        if request_id in model_dirs:
            assert (
                model_dirs[request_id] / "accuracy.txt"
            ).read_text() == response.result
            rows_by_run[request_id] = rows

    def compute_accuracy(run_id):
        model = DelinquencyModel.load(spark, str(model_dirs[run_id]))
        return accuracy(
            model.score(spark.createDataFrame(pa.table(rows_by_run[run_id])))
        ).share

    assert min(run_concurrently(spark, compute_accuracy, model_dirs)) >= 0.8
    assert len(model_dirs) == len(results_by_files)
    assert model_correct > baseline_correct


@pytest.fixture
def service_dir(tmp_path):
    """Write synthetic sessions based on the worked example, some deliberately malformed."""
    example = books.WORKED_EXAMPLE
    name = ACCOUNTS.file_name
    extreme_payments = "12,1,1,1\n" * 17_000 + "12,1e308,1,1\n" * 10
    files_by_session = {
        1: example,
        2: {
            **example,
            "payment_typed.csv": example["payment_typed.csv"] + extreme_payments,
        },
        3: {**example, name: example[name].replace("2.5", "2.5%")},
        4: {**example, name: example[name].replace("2.5", "1e999")},
        5: {**example, name: ",".join(ACCOUNTS.columns)},
        6: {name: example[name]},
    }
    noon = datetime(2024, 1, 1, 12)
    files = [
        (session_id, *file)
        for session_id, texts in files_by_session.items()
        for file in texts.items()
    ]
    uploads = [
        dict(
            file_id=n,
            session_id=session_id,
            batch_no=1,
            received_at=noon,
            file_name=name,
            file_text=text,
        )
        for n, (session_id, name, text) in enumerate(files)
    ]
    session_bodies = [
        *((n, f'{{"ID": {n}}}') for n in files_by_session),
        (1, '{"ID": null}'),
        (1, "{}"),
    ]
    requests = [
        dict(request_id=n, session_id=session_id, received_at=noon, request_body=body)
        for n, (session_id, body) in enumerate(session_bodies, 1)
    ]
    return books.write_tables(
        tmp_path / "in", {"upload_files": uploads, "run_requests": requests * 2}
    )


def test_failures_are_isolated_and_large_finite_amounts_are_accepted(
    spark, service_dir, tmp_path, cramped
):
    responses_df = session_model_runs(spark, service_dir, str(tmp_path))
    assert_rows_equal(
        responses_df.select(
            "request_id", "status", "wide_rows", "positive_rows", "test_rows"
        ),
        [
            (1, "ok", 11, 3, 3),
            (2, "ok", 17_021, 17_013, 3405),
            (3, "bad_input", None, None, None),
            (4, "bad_input", None, None, None),
            (5, "too_few_rows", 0, 0, None),
            (6, "missing_files", None, None, None),
            (7, "ok", 11, 3, 3),
            (8, "bad_request", None, None, None),
        ],
    )
    for run_id in (1, 2):
        model = DelinquencyModel.load(spark, f"{tmp_path}/models/{run_id}")
        assert (model.forest.tree_count, model.preprocessing.bounds) == (100, (10, 80))
    lines = [
        line
        for part_file in tmp_path.glob("results/*.json")
        for line in part_file.read_text().splitlines()
    ]
    published_ids = Counter(json.loads(line)["computation_ID"] for line in lines)
    assert published_ids == {"1": 1, "2": 1, None: 1}


def test_training_failure_does_not_affect_other_runs(spark, service_dir, monkeypatch):
    original_train_run = sessions._train_run

    def fail_second_run(features_df, run, output_dir):
        if run.run_id == 2:
            raise InputError("made-up failure")
        return original_train_run(features_df, run, output_dir)

    monkeypatch.setattr(sessions, "_train_run", fail_second_run)
    responses_df = session_model_runs(spark, service_dir).where("request_id <= 2")
    assert_rows_equal(
        responses_df.select("status", "wide_rows"), [("ok", 11), ("bad_input", None)]
    )


def test_no_requests_returns_empty_result(spark, empty_dir):
    assert session_model_runs(spark, empty_dir).isEmpty()
