"""Apply the upload service's validation and storage rules to its logs.

A session uploads files in batches, numbered by ``batch_no``. A batch's files are stored in
``file_id`` order up to the first invalid file name. A later file overwrites an earlier one with
the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    lower,
    substring_index,
    when,
)

from loanloom.operators.joins import skew_join
from loanloom.schemas import EXTRACTS

UPLOAD_BATCH_KEYS = ("session_id", "batch_no")
LANDING_KEYS = ("session_id", "file_name")
REQUIRED_FILES = tuple(extract.file_name for extract in EXTRACTS)

# Response messages for an upload request.
NO_FILES_MESSAGE = "No files uploaded"
INVALID_FILES_MESSAGE = "Invalid file(s) uploaded"
RECEIVED_MESSAGE = "File received"


def validate_extensions(
    files: DataFrame, extensions: Sequence[str] = ("csv",)
) -> DataFrame:
    """Add ``extension`` (lowercased text after the last dot) and the ``is_admitted`` flag."""
    file_name = col("file_name")
    extension = when(
        file_name.contains("."), lower(substring_index(file_name, ".", -1))
    )
    is_allowed = coalesce(col("extension").isin(list(extensions)), lit(False))
    return files.withColumn("extension", extension).withColumn(
        "is_admitted", is_allowed
    )


def validate_upload_batches(uploads: DataFrame) -> DataFrame:
    """Add ``rejected_file_id`` (the batch's first invalid file) and the ``is_stored`` flag.

    A row with a null file name represents an empty batch; it is neither stored nor rejected.
    """
    files = validate_extensions(uploads)
    rejections = (
        files.where("file_name IS NOT NULL AND NOT is_admitted")
        .groupBy(*UPLOAD_BATCH_KEYS)
        .agg(F.min("file_id").alias("rejected_file_id"))
    )
    is_stored = expr("is_admitted AND coalesce(file_id < rejected_file_id, true)")
    validated = skew_join(
        files, rejections, UPLOAD_BATCH_KEYS, "left", spread_by="file_id"
    )
    return validated.select(
        *uploads.columns, "rejected_file_id", is_stored.alias("is_stored")
    )


def filter_stored_files(uploads: DataFrame) -> DataFrame:
    """Return the uploads that were stored, including those later overwritten."""
    return validate_upload_batches(uploads).where("is_stored").select(*uploads.columns)


def get_latest_files(stored_files: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` and the ``version_count`` per session and file name."""
    return stored_files.groupBy(*LANDING_KEYS).agg(
        F.max("file_id").alias("file_id"), count("*").alias("version_count")
    )


def build_upload_responses(
    validated_uploads: DataFrame, latest_files: DataFrame
) -> DataFrame:
    """Return each batch's response message and its counts of sent, stored and current files."""
    current_files = latest_files.selectExpr("file_id", "true AS is_current")
    batches = (
        validated_uploads.join(current_files, "file_id", "left")
        .groupBy(*UPLOAD_BATCH_KEYS)
        .agg(
            count("file_name").alias("files_sent"),
            count_if("is_stored").alias("files_stored"),
            count("is_current").alias("files_current"),
            F.min("rejected_file_id").alias("rejected_file_id"),
        )
    )
    message = (
        when(col("files_sent") == 0, NO_FILES_MESSAGE)
        .when(isnotnull("rejected_file_id"), INVALID_FILES_MESSAGE)
        .otherwise(RECEIVED_MESSAGE)
    )
    return batches.select(
        *UPLOAD_BATCH_KEYS,
        message.alias("message"),
        *batches.columns[len(UPLOAD_BATCH_KEYS) :],
    )
