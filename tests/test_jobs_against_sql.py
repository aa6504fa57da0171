"""Every job that SQL can state, compared with DuckDB on ordinary, odd and empty tables."""

from concurrent.futures import ThreadPoolExecutor

from loanloom.plans import (
    audits,
    audits_sql,
    features,
    features_sql,
    history,
    history_sql,
    incremental,
    incremental_sql,
    links,
    links_sql,
    networks,
    networks_sql,
    portfolio,
    portfolio_sql,
    statistics,
    statistics_sql,
    uploads,
    uploads_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    links.first_holder_per_account: links_sql.FIRST_HOLDER_PER_ACCOUNT,
    links.one_to_one_link: links_sql.ONE_TO_ONE_LINK,
    links.linked_accounts: links_sql.LINKED_ACCOUNTS,
    links.linked_deposits: links_sql.LINKED_DEPOSITS,
    links.linked_payments: links_sql.LINKED_PAYMENTS,
    links.linked_persons: links_sql.LINKED_PERSONS,
    links.link_completion_rounds: links_sql.LINK_COMPLETION_ROUNDS,
    links.link_loss_audit: links_sql.LINK_LOSS_AUDIT,
    links.link_coverage_by_table: links_sql.LINK_COVERAGE_BY_TABLE,
    features.delay_bounds: features_sql.DELAY_BOUNDS,
    features.rescaled_delay_labels: features_sql.RESCALED_DELAY_LABELS,
    features.wide_account_rows: features_sql.WIDE_ACCOUNT_ROWS,
    features.labelled_feature_table: features_sql.LABELLED_FEATURE_TABLE,
    features.account_level_features: features_sql.ACCOUNT_LEVEL_FEATURES,
    features.category_levels: features_sql.CATEGORY_LEVELS,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.frozen_preprocessing: features_sql.FROZEN_PREPROCESSING,
    history.backfill_label_history: history_sql.LABEL_HISTORY,
    portfolio.delinquency_by_repay_frequency: portfolio_sql.DELINQUENCY_BY_REPAY_FREQUENCY,
    portfolio.delinquency_by_demographics: portfolio_sql.DELINQUENCY_BY_DEMOGRAPHICS,
    portfolio.delay_band_exposure: portfolio_sql.DELAY_BAND_EXPOSURE,
    portfolio.label_threshold_sensitivity: portfolio_sql.LABEL_THRESHOLD_SENSITIVITY,
    portfolio.person_exposure: portfolio_sql.PERSON_EXPOSURE,
    audits.join_fanout_by_account: audits_sql.JOIN_FANOUT_BY_ACCOUNT,
    audits.imputation_audit: audits_sql.IMPUTATION_AUDIT,
    audits.input_column_profile: audits_sql.INPUT_COLUMN_PROFILE,
    audits.repeated_key_conflicts: audits_sql.REPEATED_KEY_CONFLICTS,
    statistics.feature_moments: statistics_sql.FEATURE_MOMENTS,
    statistics.feature_correlations: statistics_sql.FEATURE_CORRELATIONS,
    statistics.approx_feature_quantiles: statistics_sql.FEATURE_QUANTILES,
    statistics.feature_drift: statistics_sql.FEATURE_DRIFT,
    statistics.feature_information_value: statistics_sql.FEATURE_INFORMATION_VALUE,
    networks.borrower_groups: networks_sql.BORROWER_GROUPS,
    networks.delinquency_distance: networks_sql.DELINQUENCY_DISTANCE,
    uploads.admit_upload_files: uploads_sql.ADMIT_UPLOAD_FILES,
    uploads.land_upload_batches: uploads_sql.LAND_UPLOAD_BATCHES,
    uploads.run_request_readiness: uploads_sql.RUN_REQUEST_READINESS,
    incremental.upsert_account_records: incremental_sql.UPSERT_ACCOUNT_RECORDS,
    incremental.incremental_link_merge: incremental_sql.INCREMENTAL_LINK_MERGE,
    incremental.incremental_feature_refresh: incremental_sql.INCREMENTAL_FEATURE_REFRESH,
}


def check_all_jobs(spark, data_dir, subtests):
    """The jobs are mostly waiting on tables this small, so several run at a time."""

    def check(job):
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])

    with ThreadPoolExecutor(6) as pool:
        outcomes = {job: pool.submit(check, job) for job in reversed(SQL_BY_JOB)}
    for job, outcome in outcomes.items():
        with subtests.test(job.__name__):
            outcome.result()


def test_on_ordinary_tables(spark, small_dir, subtests):
    check_all_jobs(spark, small_dir, subtests)


def test_on_odd_tables_with_hot_keys_salted(spark, odd_dir, cramped, subtests):
    check_all_jobs(spark, odd_dir, subtests)


def test_on_empty_tables(spark, empty_dir, subtests):
    check_all_jobs(spark, empty_dir, subtests)
