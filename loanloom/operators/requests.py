"""Parse run requests, resolve their input file versions and compute when they can start."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from loanloom.functions.json_text import (
    has_member,
    is_json,
    may_hit_parser_limit,
    get_member_text,
    parse_members,
)
from loanloom.operators.joins import skew_join
from loanloom.operators.ordering import partition_by_range, running_max
from loanloom.operators.uploads import REQUIRED_FILES
from loanloom.sources.storage import materialize

# Columns holding the file version that a request uses for each of the REQUIRED_FILES.
FILE_ID_COLUMNS = (
    "relation_file_id",
    "account_file_id",
    "deposit_file_id",
    "payment_file_id",
    "person_file_id",
)


def parse_requests(log_df: DataFrame) -> DataFrame:
    """Return one row per request, with its ``log_rows``, ``status`` and ``computation_id``.

    A request is 'valid' if its body is a JSON object with an ``ID`` member of any value. Other
    JSON is 'no_id' and anything else is 'bad_json'. Bodies are parsed before deduplication, so
    they are never shuffled. Only bodies that may exceed the limits of Spark's JSON parser are
    reparsed in Python.
    """
    body = col("request_body")
    status = when(~is_json(body), "bad_json").when(has_member(body, "ID"), "valid")
    needs_reparse = may_hit_parser_limit(
        body, col("status") == "bad_json", col("computation_id")
    )
    parsed_df = (
        log_df.withColumn("status", status.otherwise("no_id"))
        .withColumn(
            "computation_id",
            when(col("status") == "valid", get_member_text(body, "ID")),
        )
        .withColumn("body", when(needs_reparse, body))
        .select("request_id", "session_id", "status", "computation_id", "body")
    )
    parsed_df = materialize(parsed_df, "parsed")
    if not (reparse_df := parsed_df.where("body IS NOT NULL")).isEmpty():
        parsed_df = parsed_df.where("body IS NULL").union(
            reparse_df.mapInArrow(_reparse_batches, parsed_df.schema)
        )
    return (
        parsed_df.groupBy("request_id", "session_id", "status", "computation_id")
        .agg(count("*").alias("log_rows"))
        .select("request_id", "session_id", "log_rows", "status", "computation_id")
    )


def _reparse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parse_body(body: str) -> dict:
        members = parse_members(body)
        if members is None or "ID" not in members:
            return {
                "status": "bad_json" if members is None else "no_id",
                "computation_id": None,
            }
        raw_id = members["ID"]
        if raw_id.startswith('"'):
            # An unpaired surrogate cannot be encoded, so replace it with "?" as Spark does.
            return {
                "status": "valid",
                "computation_id": json.loads(raw_id).encode(errors="replace"),
            }
        return {
            "status": "valid",
            "computation_id": None if raw_id == "null" else raw_id,
        }

    for batch in batches:
        rows = [row | parse_body(row["body"]) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def distinct_requests(log_df: DataFrame) -> DataFrame:
    return log_df.select("request_id", "session_id", "received_at").distinct()


def find_latest_file_versions(
    log_df: DataFrame, stored_files_df: DataFrame
) -> DataFrame:
    """Return the latest version of each required file as of each request, plus ``is_ready``.

    This as-of join is a running maximum over each session's timeline of uploads and requests.
    It never builds request-file pairs, and a large session's timeline is split across tasks.
    """
    uploads_df = stored_files_df.where(
        col("file_name").isin(*REQUIRED_FILES)
    ).selectExpr(
        "session_id",
        "received_at",
        "file_id",
        *(
            f"IF(file_name = '{name}', file_id, NULL) AS {column}"
            for name, column in zip(REQUIRED_FILES, FILE_ID_COLUMNS)
        ),
    )
    events_df = uploads_df.unionByName(
        distinct_requests(log_df), allowMissingColumns=True
    )
    # Nulls sort first, so a request comes after any uploads with the same timestamp.
    order_cols = ("received_at", "request_id", "file_id")
    timeline_df = partition_by_range(events_df, "session_id", *order_cols)
    latest_df = running_max(
        timeline_df,
        ["session_id"],
        order_cols,
        {name: name for name in FILE_ID_COLUMNS},
    )
    is_ready = " AND ".join(f"{name} IS NOT NULL" for name in FILE_ID_COLUMNS)
    return latest_df.where("request_id IS NOT NULL").selectExpr(
        "request_id", "session_id", *FILE_ID_COLUMNS, f"{is_ready} AS is_ready"
    )


def compute_release_times(
    requests_df: DataFrame, stored_files_df: DataFrame
) -> DataFrame:
    """Compute the earliest time each request can run, once its session has all required files.

    The status is 'immediate' if the files were present when the request arrived, 'delayed' if they
    arrived later, and 'waiting' while any is missing.
    """
    sessions_df = (
        stored_files_df.where(col("file_name").isin(*REQUIRED_FILES))
        .groupBy("session_id", "file_name")
        .agg(F.min("received_at").alias("first_at"))
        .groupBy("session_id")
        .agg(
            count("*").cast("int").alias("files_present"),
            expr(
                f"IF(count(*) = {len(REQUIRED_FILES)}, max(first_at), NULL) AS ready_at"
            ),
        )
    )
    return skew_join(
        requests_df, sessions_df, ["session_id"], "left", "request_id"
    ).selectExpr(
        "request_id",
        "session_id",
        "coalesce(files_present, 0) AS files_present",
        """CASE WHEN ready_at <= received_at THEN 'immediate'
                WHEN ready_at > received_at THEN 'delayed' ELSE 'waiting' END AS status""",
        "IF(ready_at <= received_at, received_at, ready_at) AS released_at",
    )
