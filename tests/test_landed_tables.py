"""Tests that downstream jobs give the same results on CSV-ingested tables as on the originals."""

import csv
from concurrent.futures import ThreadPoolExecutor

import pytest

from loanloom.errors import InputError
from loanloom.plans import (
    incremental,
    incremental_sql,
    links,
    links_sql,
    statistics,
    statistics_sql,
)
from loanloom.plans.ingest import land_batch
from loanloom.schemas import EXTRACTS
from loanloom.streaming import loans, loans_sql, payments, payments_sql
from tests import books
from tests.brute_force import read_table_rows
from tests.comparing import assert_matches_sql


def land_as_tables(spark, data_dir, work_dir, key_type="bigint", format_key=str):
    (work_dir / "csv").mkdir()
    for extract in EXTRACTS:
        rows = sorted(
            read_table_rows(data_dir, extract.table), key=lambda row: row.pop("row_ord")
        )
        with open(
            work_dir / "csv" / extract.file_name, "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, rows[0])
            writer.writeheader()
            for row in rows:
                keys = {
                    key: format_key(row[key])
                    for key in extract.keys
                    if row[key] is not None
                }
                writer.writerow(row | keys)
    land_batch(spark, str(work_dir / "csv"), str(work_dir / "tables"), key_type)
    return str(work_dir / "tables")


def test_ingestion_preserves_timestamps_references_and_roles(
    spark, small_dir, tmp_path
):
    landed_dir = land_as_tables(spark, small_dir, tmp_path)
    daily_repayments_df = payments.stream_daily_repayments(spark, landed_dir)
    assert_matches_sql(daily_repayments_df, small_dir, payments_sql.DAILY_REPAYMENTS)
    drift_df = statistics.feature_drift(spark, landed_dir)
    assert_matches_sql(drift_df, small_dir, statistics_sql.FEATURE_DRIFT)
    holders_df = links.first_holder_per_account(spark, landed_dir).drop("row_ord")
    expected_sql = (
        f"SELECT * EXCLUDE (row_ord) FROM ({links_sql.FIRST_HOLDER_PER_ACCOUNT})"
    )
    assert_matches_sql(holders_df, small_dir, expected_sql)


def test_incremental_and_streaming_jobs_preserve_string_keys(spark, odd_dir, tmp_path):
    landed_dir = land_as_tables(
        spark, odd_dir, tmp_path, "string", lambda key: f"{'Kk0'[key % 3]}{key // 3}"
    )
    sql_by_job = {
        incremental.incremental_feature_refresh: incremental_sql.INCREMENTAL_FEATURE_REFRESH,
        incremental.upsert_account_records: incremental_sql.UPSERT_ACCOUNT_RECORDS,
        loans.stream_one_to_one_link: links_sql.ONE_TO_ONE_LINK,
        loans.stream_delinquency_watchlist: loans_sql.DELINQUENCY_WATCHLIST,
        payments.stream_account_payment_totals: payments_sql.ACCOUNT_PAYMENT_TOTALS,
    }
    with ThreadPoolExecutor() as pool:
        results = pool.map(lambda job: job(spark, landed_dir), sql_by_job)
    for result, sql in zip(results, sql_by_job.values()):
        assert_matches_sql(result, landed_dir, sql)


def test_streaming_job_error_lists_missing_columns(spark, tmp_path):
    land_batch(
        spark, books.write_files(tmp_path / "in", books.WORKED_EXAMPLE), str(tmp_path)
    )
    with pytest.raises(InputError, match="payment_ref, paid_at, recorded_at"):
        payments.stream_daily_repayments(spark, str(tmp_path))
