"""Incrementally maintain upload folders and run requests from the streaming service logs.

The files of one upload call can arrive in different micro-batches, and a late-arriving file with
an invalid name invalidates the files sent after it. The logs are therefore persisted, and each
micro-batch recomputes the sessions it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loanloom.operators.requests import distinct_requests, compute_release_times
from loanloom.operators.uploads import (
    LANDING_KEYS,
    validate_extensions,
    get_latest_files,
    filter_stored_files,
)
from loanloom.sources.storage import materialize, resolve_output_folder
from loanloom.sources.versioned import VersionedTable, compute_changes
from loanloom.streaming.runner import (
    Pace,
    run_foreach_batch,
    union_streams,
    read_table_stream,
)

_UPLOAD_SCHEMA = "file_id bigint, session_id bigint, batch_no int, received_at timestamp_ntz, file_name string"
_REQUEST_SCHEMA = "request_id bigint, session_id bigint, received_at timestamp_ntz"


def stream_upload_landing(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream uploads into the landing table and return each session's files with size and checksum."""
    output = resolve_output_folder(spark, output)
    store = UploadStore(spark, output)
    uploads = read_table_stream(spark, data_dir, "upload_files", store.log.schema, pace)
    run_foreach_batch(uploads, store.merge, output, pace)
    return store.landing.read().selectExpr(
        *LANDING_KEYS,
        "file_id",
        "version_count",
        "bigint(octet_length(coalesce(file_text, ''))) AS size_bytes",
        "sha2(coalesce(file_text, ''), 256) AS sha256",
    )


class UploadStore:
    """Stores the upload log and a landing table with the latest version and content of each file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = VersionedTable(
            spark,
            f"{folder}/log",
            f"{_UPLOAD_SCHEMA}, file_text string",
            ["file_id"],
            "session_id",
        )
        self.landing = VersionedTable(
            spark,
            f"{folder}/landing",
            "session_id bigint, file_name string, file_id bigint, version_count bigint, "
            "file_text string",
            LANDING_KEYS,
        )

    def merge(self, uploads: DataFrame, version: int) -> None:
        """Append a micro-batch to the upload log and merge its changes into the landing table.

        The content of rejected files is never stored. Content from earlier micro-batches is read
        only for the rare session in which a late-arriving file changes an earlier file's entry.
        """
        admitted_text = when(col("is_admitted"), col("file_text"))
        batch_uploads = self.log.append(
            version, validate_extensions(uploads).withColumn("file_text", admitted_text)
        )
        new_entries = get_latest_files(
            filter_stored_files(
                self.log.matching(batch_uploads, version + 1).drop("file_text")
            )
        )
        old_entries = self.landing.matching(batch_uploads, version).drop("file_text")
        changes = materialize(
            compute_changes(old_entries, new_entries, LANDING_KEYS), "entries"
        )
        earlier_uploads = self.log.matching(
            changes.join(batch_uploads, "file_id", "anti"), version
        )
        file_texts = batch_uploads.unionByName(earlier_uploads).select(
            "file_id", "file_text"
        )
        self.landing.merge(version, changes.join(file_texts, "file_id"))


def stream_run_triggers(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Hold each run request until its session has the five required files, then release it."""
    output = resolve_output_folder(spark, output)
    streams = {
        name: read_table_stream(spark, data_dir, name, schema, pace)
        for name, schema in (
            ("upload_files", _UPLOAD_SCHEMA),
            ("run_requests", _REQUEST_SCHEMA),
        )
    }
    queue = RunQueue(spark, output)
    run_foreach_batch(union_streams(streams), queue.merge, output, pace)
    return queue.triggers.read()


class RunQueue:
    """Stores the upload and request logs, plus one ``triggers`` row per waiting or released request."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, schema: str, key: str) -> VersionedTable:
            return VersionedTable(
                spark, f"{folder}/{name}", schema, [key], "session_id"
            )

        self.uploads = make_table("uploads", _UPLOAD_SCHEMA, "file_id")
        self.requests = make_table("requests", _REQUEST_SCHEMA, "request_id")
        self.triggers = make_table(
            "triggers",
            "request_id bigint, session_id bigint, files_present int, status string, "
            "released_at timestamp_ntz",
            "request_id",
        )

    def merge(self, events: DataFrame, version: int) -> None:
        uploads = self.uploads.append(version, events.where("source = 'upload_files'"))
        requests = distinct_requests(events.where("source = 'run_requests'"))
        requests = self.requests.append_new(version, requests)
        affected_sessions = (
            uploads.select("session_id").union(requests.select("session_id")).distinct()
        )
        affected_sessions = materialize(affected_sessions, "sessions")
        new_triggers = compute_release_times(
            self.requests.matching(affected_sessions, version + 1),
            filter_stored_files(self.uploads.matching(affected_sessions, version + 1)),
        )
        self.triggers.revise(
            version, self.triggers.matching(affected_sessions, version), new_triggers
        )
