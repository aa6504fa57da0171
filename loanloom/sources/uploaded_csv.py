"""Parse CSV extracts from an upload log, where each row holds a whole file in ``file_text``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from loanloom.functions import csv_text
from loanloom.operators.sizing import repartition_if_small
from loanloom.schemas import EXTRACTS, Extract
from loanloom.sources.records import required_columns, parse_records
from loanloom.sources.storage import materialize

FILE_COLUMNS = ("session_id", "file_id", "file_name")

# Large files are distributed across tasks in chunks of this many records.
_CHUNK_SIZE = 4096


def with_headers(
    uploads: DataFrame, extracts: Sequence[Extract] = EXTRACTS
) -> DataFrame:
    """Filter uploads to the file names of ``extracts`` and add ``header`` and ``required``."""
    required_cases = " ".join(
        f"WHEN '{e.file_name}' THEN array{e.columns}" for e in extracts
    )
    files = uploads.where(col("file_name").isin([e.file_name for e in extracts]))
    return files.withColumn(
        "header", expr(csv_text.first_record("file_text"))
    ).selectExpr(
        *FILE_COLUMNS,
        "file_text",
        f"{csv_text.column_names('header')} AS header",
        f"CASE file_name {required_cases} END AS required",
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Report the missing and extra header columns of each uploaded extract."""
    return (
        with_headers(uploads)
        .selectExpr(
            "file_id",
            "file_name",
            "size(header) AS field_count",
            "sort_array(array_except(required, header)) AS missing_columns",
            "sort_array(array_except(header, required)) AS extra_columns",
        )
        .withColumn("is_usable", size("missing_columns") == 0)
    )


def read_records(
    uploads: DataFrame, extracts: Sequence[Extract] = EXTRACTS
) -> DataFrame:
    """Return one typed row per record, numbered by ``record_no``; see ``parse_records``."""
    return _parse_headers_and_records(uploads, extracts).where("record_no > 0")


class ParsedUploads:
    """Uploaded extracts, parsed in one pass and routed to five typed tables and a quarantine.

    A record is quarantined if it has extra fields or an unparseable key or number, or if its file
    is missing a required column.
    """

    def __init__(self, uploads: DataFrame):
        table_cases = " ".join(
            f"WHEN file_name = '{e.file_name}' THEN '{e.table}'" for e in EXTRACTS
        )
        routed_df = (
            _parse_headers_and_records(uploads, EXTRACTS)
            .withColumn("reason", expr("IF(is_usable, problem, 'missing_columns')"))
            .selectExpr(
                *FILE_COLUMNS,
                "is_usable",
                "record_no",
                *required_columns(EXTRACTS),
                "reason",
                "IF(reason IS NULL, NULL, record) AS record",
                f"""CASE WHEN record_no = 0 THEN 'files' WHEN reason IS NOT NULL THEN 'quarantine'
                         {table_cases} END AS destination""",
            )
        )
        self._rows = materialize(routed_df, "records", "destination")

    def files(self) -> DataFrame:
        return self._bound_for("files").select("file_id", "file_name", "is_usable")

    def table(self, extract: Extract) -> DataFrame:
        records = self._bound_for(extract.table)
        return records.select("session_id", "file_id", "record_no", *extract.columns)

    def quarantine(self) -> DataFrame:
        return self._bound_for("quarantine").select(
            *FILE_COLUMNS, "record_no", "reason", "record"
        )

    def faulty_files(self) -> DataFrame:
        """Return the ``file_id`` of every file with a missing column or a quarantined record."""
        unusable_files = self.files().where("NOT is_usable").select("file_id")
        return unusable_files.union(self.quarantine().select("file_id")).distinct()

    def _bound_for(self, destination: str) -> DataFrame:
        return self._rows.where(col("destination") == destination)


def _parse_headers_and_records(
    uploads: DataFrame, extracts: Sequence[Extract]
) -> DataFrame:
    """Return the typed records, plus a record 0 for every file, even an empty one.

    Column positions are resolved once per file. A large log is then parsed without a shuffle. In a
    small log a single file can dominate the workload, so its records are repartitioned.
    """
    columns = required_columns(extracts)
    position_exprs = (
        f"IF(array_contains(required, '{name}'), int(array_position(header, '{name}')), 0) - 1"
        f" AS _at_{name}"
        for name in columns
    )
    files = with_headers(repartition_if_small(uploads, "file_id"), extracts).selectExpr(
        *FILE_COLUMNS,
        "file_text",
        "size(header) AS _width",
        "size(array_except(required, header)) = 0 AS is_usable",
        *position_exprs,
    )
    explode_expr = (
        f"posexplode_outer({csv_text.records('file_text')}) AS (record_no, record)"
    )
    records = (
        files.selectExpr("*", explode_expr)
        .drop("file_text")
        .withColumn("record_no", expr("bigint(coalesce(record_no, 0))"))
    )
    records = repartition_if_small(
        records, "file_id", expr(f"record_no DIV {_CHUNK_SIZE}")
    )
    parsed_df = parse_records(
        records, extracts, {name: f"_at_{name}" for name in columns}, "_width"
    )
    return parsed_df.drop("_width", *(f"_at_{name}" for name in columns))
