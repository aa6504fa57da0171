"""Ingestion jobs for uploads and run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.requests import find_latest_file_versions, parse_requests
from loanloom.operators.uploads import (
    LANDING_KEYS,
    validate_extensions,
    build_upload_responses,
    get_latest_files,
    validate_upload_batches,
    filter_stored_files,
)
from loanloom.sources.storage import materialize, resolve_output_folder
from loanloom.sources.tables import read_table
from loanloom.sources.versioned import VersionedTable


def admit_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each uploaded file's name ends in ``.csv`` (case-insensitive)."""
    files = validate_extensions(read_table(spark, data_dir, "upload_files"))
    return files.select("file_id", "file_name", "extension", "is_admitted")


def land_upload_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each upload batch's accepted files in ``landing`` and return one response per batch."""
    landing = get_landing_table(spark, resolve_output_folder(spark, output))
    return land_uploads(read_table(spark, data_dir, "upload_files"), landing)


def get_landing_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the landing table for all sessions. File names are column values, never paths."""
    schema = "session_id bigint, file_name string, file_id bigint, file_text string"
    return VersionedTable(spark, f"{folder}/landing", schema, LANDING_KEYS)


def land_uploads(uploads: DataFrame, landing: VersionedTable) -> DataFrame:
    """Upsert complete upload batches into the landing table and return the responses.

    Validation and deduplication use only names and ids. File contents are fetched last, and only
    for files newer than the stored version, so replaying the same batches writes nothing.
    """
    validated = materialize(
        validate_upload_batches(uploads.drop("file_text")), "screened-files"
    )
    existing = landing.matching(validated).selectExpr(
        *LANDING_KEYS, "file_id AS landed_id"
    )
    newer_files = (
        get_latest_files(validated.where("is_stored"))
        .join(existing, list(LANDING_KEYS), "left")
        .where("landed_id IS NULL OR file_id > landed_id")
    )
    newer_files = materialize(newer_files.select("file_id"), "newer-files")
    if not newer_files.isEmpty():
        landing.upsert(
            landing.next_version(), uploads.join(newer_files, "file_id", "semi")
        )
    return build_upload_responses(validated, landing.matching(validated))


def parse_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run request's computation ID and status: valid, missing ID or malformed body."""
    return parse_requests(read_table(spark, data_dir, "run_requests"))


def run_request_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the session's latest version of each required file as of each run request."""
    stored_files = filter_stored_files(
        read_table(spark, data_dir, "upload_files").drop("file_text")
    )
    return find_latest_file_versions(
        read_table(spark, data_dir, "run_requests"), stored_files
    )
