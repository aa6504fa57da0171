"""Streaming results must match batch results regardless of arrival order, batching or failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from loanloom.plans.links_sql import ONE_TO_ONE_LINK
from loanloom.streaming import (
    loans,
    loans_sql,
    payments,
    payments_sql,
    service,
    service_sql,
)
from loanloom.streaming.runner import Pace
from tests import books
from tests.brute_force import read_table_rows
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.failures import crash_after_first_commit
from tests.watching import files_opened

# Maps each job to its reference SQL query and its streaming source tables.
STREAMS = {
    loans.stream_one_to_one_link: (ONE_TO_ONE_LINK, ["loan_relations"]),
    loans.stream_delinquency_watchlist: (
        loans_sql.DELINQUENCY_WATCHLIST,
        ["loan_accounts"],
    ),
    payments.stream_account_payment_totals: (
        payments_sql.ACCOUNT_PAYMENT_TOTALS,
        ["loan_payments"],
    ),
    payments.stream_daily_repayments: (
        payments_sql.DAILY_REPAYMENTS,
        ["loan_payments"],
    ),
    service.stream_upload_landing: (service_sql.UPLOAD_LANDING, ["upload_files"]),
    service.stream_run_triggers: (
        service_sql.RUN_TRIGGERS,
        ["upload_files", "run_requests"],
    ),
}

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_single_run_matches_batch_result(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, STREAMS[job][0])


@parametrize_streams
def test_handles_out_of_order_data_across_restart_and_crash(
    spark, tmp_path, monkeypatch, job
):
    sql, stream_sources = STREAMS[job]
    tables = books.make_edge_case_tables(seed=11)
    tables["loan_accounts"].append(
        {"row_ord": 1000, "account_key": 5, "delay_days": 76.0}
    )
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    books.write_tables(
        data_dir, {name: tables[name] for name in tables if name not in stream_sources}
    )

    def write_batches(*batch_indices):
        for i in batch_indices:
            books.write_tables(
                data_dir,
                {name: tables[name][i::4] for name in stream_sources},
                f"late-{i}",
            )

    write_batches(0)
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, sql)
    write_batches(1)
    with crash_after_first_commit(monkeypatch):
        job(spark, data_dir, output_dir)
    write_batches(2, 3)
    assert_matches_sql(
        job(spark, data_dir, output_dir, Pace(files_per_batch=1)), data_dir, sql
    )


def test_processing_time_trigger_updates_watchlist_while_running(spark, tmp_path):
    tables = books.loans(0, 70, 700)
    *initial_accounts, outlier = tables["loan_accounts"]
    data_dir = books.write_tables(
        tmp_path, {**tables, "loan_accounts": initial_accounts}
    )
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="1 second")
        future = pool.submit(
            loans.stream_delinquency_watchlist, spark, data_dir, pace=trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            books.write_tables(
                data_dir, {"loan_accounts": [{**outlier, "row_ord": 3}]}, "late"
            )
            # Wait twice: a trigger that started before the file existed can unblock the first call.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result(), [(3, 2, 2, 700, 210)])


@pytest.mark.parametrize(
    "job",
    [payments.stream_daily_repayments, service.stream_upload_landing],
    ids=["days", "files"],
)
def test_single_row_batch_skips_most_compacted_files(
    spark, medium_dir, tmp_path, settings, monkeypatch, job
):
    sql, (table_name,) = STREAMS[job]
    late_row, *initial_rows = read_table_rows(medium_dir, table_name)
    data_dir = books.write_tables(tmp_path / "in", {table_name: initial_rows})
    output_dir = tmp_path / "out"
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "6k"}):
        job(spark, data_dir, str(output_dir))
        compacted_files = set(output_dir.glob("*/*-compacted/*/*.parquet"))
        books.write_tables(data_dir, {table_name: [late_row]}, "late")
        with files_opened(monkeypatch) as files_per_read:
            result_df = job(spark, data_dir, str(output_dir))
    # Exclude the last two reads, which load the result: the base part and the delta.
    assert (
        0
        < len(compacted_files & set().union(*files_per_read[:-2]))
        <= len(compacted_files) / 8
    )
    assert_matches_sql(result_df, data_dir, sql)


def test_correction_removes_empty_day_and_retracts_large_amount_exactly(
    spark, tmp_path
):
    def make_payment(row_ord, ref, day, amount):
        paid_at = datetime(2024, 1, day)
        return dict(
            row_ord=row_ord, payment_ref=ref, paid_at=paid_at, capital_amount=amount
        )

    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    batches = {
        "first": [
            make_payment(7, "a", 1, 1e300),
            make_payment(8, "b", 1, 0.25),
            make_payment(9, "c", 2, 5),
        ],
        "second": [
            make_payment(1, "a", 3, 1),
            make_payment(2, "c", 3, 2),
            make_payment(10, "b", 4, 9),
        ],
    }
    for batch_name, rows in batches.items():
        books.write_tables(data_dir, {"loan_payments": rows}, batch_name)
        daily_df = payments.stream_daily_repayments(spark, data_dir, output_dir)
    totals_df = daily_df.selectExpr("day(paid_on)", "payment_rows", "capital_amount")
    assert_rows_equal(totals_df, [(1, 1, 0.25), (3, 2, 3)])
