"""Jobs that ingest CSV extracts into typed tables and report validation errors to senders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline_outer,
    isnotnull,
    lit,
    struct,
    to_json,
)

from loanloom.errors import InputError
from loanloom.operators.joins import skew_join
from loanloom.operators.ordering import number_rows
from loanloom.operators.uploads import (
    LANDING_KEYS,
    INVALID_FILES_MESSAGE,
    NO_FILES_MESSAGE,
    REQUIRED_FILES,
    validate_extensions,
    filter_stored_files,
)
from loanloom.schemas import ACCOUNTS, EXTRACTS, PERSONS, Extract
from loanloom.session import run_concurrently
from loanloom.sources import storage
from loanloom.sources.csv_files import read_book, read_extract
from loanloom.sources.tables import read_table, create_small_df
from loanloom.sources.uploaded_csv import ParsedUploads, check_headers, read_records
from loanloom.sources.versioned import VersionedTable


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded extract's header against its required columns to detect schema drift."""
    return check_headers(read_table(spark, data_dir, "upload_files"))


def read_person_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded person extracts into typed records, numbered in file order."""
    records = read_records(read_table(spark, data_dir, "upload_files"), [PERSONS])
    return records.select("file_id", "record_no", *PERSONS.columns)


def read_account_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded account extracts and flag malformed records."""
    records = read_records(read_table(spark, data_dir, "upload_files"), [ACCOUNTS])
    is_malformed = isnotnull("problem").alias("is_malformed")
    return records.select("file_id", "record_no", *ACCOUNTS.columns, is_malformed)


def unreadable_upload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unparseable key or numeric field with its file, record number and column."""
    records = read_records(read_table(spark, data_dir, "upload_files"))
    # Use an outer explode so Spark does not duplicate the parsing logic in a pushed-down filter.
    invalid_fields = records.select("*", inline_outer("unreadable")).where(
        "reason IS NOT NULL"
    )
    return invalid_fields.select(
        "file_id",
        "record_no",
        "column_name",
        "session_id",
        "file_name",
        "raw_value",
        "reason",
    )


def ingest_uploaded_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all uploaded extracts into five typed tables and return a per-file load report."""
    store = IngestStore(spark, storage.resolve_output_folder(spark, output))
    store.ingest(read_table(spark, data_dir, "upload_files"))
    return store.report()


def replaced_upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept, added and removed records between each re-upload and the file it overwrote.

    Valid records are compared by their typed values, including duplicates, so differences in
    formatting or column order are ignored. ``is_same`` also requires the same record order.
    """
    uploads = read_table(spark, data_dir, "upload_files")
    files = filter_stored_files(uploads.drop("file_text")).where(
        col("file_name").isin(*REQUIRED_FILES)
    )
    versions = number_rows(
        files.select("file_id", *LANDING_KEYS), LANDING_KEYS, ["file_id"], "n"
    )
    previous_versions = versions.selectExpr(
        *LANDING_KEYS, "n + 1 AS n", "file_id AS previous_file_id"
    )
    version_pairs = versions.join(previous_versions, [*LANDING_KEYS, "n"])
    version_pairs = storage.materialize(
        version_pairs.select("file_id", *LANDING_KEYS, "previous_file_id"), "pairs"
    )
    unpivoted_pairs = version_pairs.selectExpr(
        "file_id AS pair",
        "stack(2, previous_file_id, 0, file_id, 1) AS (file_id, is_new)",
    )
    records = _serialize_valid_records(uploads.join(unpivoted_pairs, "file_id", "semi"))
    changes = (
        skew_join(records, unpivoted_pairs, ["file_id"], spread_by="place")
        .groupBy("pair", "record", "place")
        .agg(expr("sum(1 - is_new) AS old"), expr("sum(is_new) AS new"))
        .groupBy("pair", "record")
        .agg(
            *map(
                expr, ("sum(old) AS old", "sum(new) AS new", "min(old = new) AS stays")
            )
        )
        .groupBy(col("pair").alias("file_id"))
        .agg(
            expr("sum(least(old, new)) AS kept_records"),
            expr("sum(greatest(new - old, 0)) AS added_records"),
            expr("sum(greatest(old - new, 0)) AS removed_records"),
            F.min("stays").alias("is_same"),
        )
    )
    return version_pairs.join(changes, "file_id", "left").fillna(0).fillna(True)


def _serialize_valid_records(uploads: DataFrame) -> DataFrame:
    """Materialize valid records as JSON, numbered within each file in the ``place`` column."""

    def to_canonical_json(extract: Extract) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0.
        numeric_cols = ((col(name) + 0.0).alias(name) for name in extract.numbers)
        record_json = to_json(struct(*extract.keys, *numeric_cols, *extract.texts))
        return parsed.table(extract).select(
            "file_id", "record_no", record_json.alias("record")
        )

    parsed = ParsedUploads(uploads)
    records = reduce(DataFrame.union, map(to_canonical_json, EXTRACTS))
    return storage.materialize(
        number_rows(records, ["file_id"], ["record_no"], "place"), "records"
    )


class IngestStore:
    """Store for five typed tables, a quarantine for bad records and a ledger of ingested files."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, columns_ddl: str) -> VersionedTable:
            schema = (
                f"session_id bigint, file_id bigint, record_no bigint, {columns_ddl}"
            )
            return VersionedTable(
                spark, f"{folder}/{name}", schema, ["file_id", "record_no"]
            )

        self.spark = spark
        self.tables = {
            extract: make_table(extract.table, extract.schema) for extract in EXTRACTS
        }
        self.quarantine = make_table(
            "quarantine", "file_name string, reason string, record string"
        )
        ledger_schema = "file_id bigint, file_name string, is_usable boolean"
        self.ledger = VersionedTable(
            spark, f"{folder}/files", ledger_schema, ["file_id"]
        )

    def ingest(self, uploads: DataFrame) -> None:
        """Ingest the files that are not yet in the ledger.

        The ledger is written last, so an interrupted run is retried under the same version.
        """
        version = self.ledger.next_version()
        parsed = ParsedUploads(
            uploads.join(self.ledger.matching(uploads), "file_id", "anti")
        )
        writes = [
            (table, parsed.table(extract)) for extract, table in self.tables.items()
        ]
        writes.append((self.quarantine, parsed.quarantine()))
        run_concurrently(
            self.spark, lambda write: write[0].append(version, write[1]), writes
        )
        self.ledger.append(version, parsed.files())

    def report(self) -> DataFrame:
        """Return each file's status with its record and null counts from the stored tables."""
        metric_dfs = [
            self.quarantine.read().selectExpr("file_id", "0 AS loaded", "0 AS nulls")
        ]
        for extract, table in self.tables.items():
            null_count_expr = " + ".join(
                f"int({name} IS NULL)" for name in extract.columns
            )
            metric_dfs.append(
                table.read().selectExpr(
                    "file_id", "1 AS loaded", f"{null_count_expr} AS nulls"
                )
            )
        counts = (
            reduce(DataFrame.unionByName, metric_dfs)
            .groupBy("file_id")
            .agg(
                count("*").alias("record_count"),
                F.sum("loaded").alias("loaded_records"),
                F.sum(1 - col("loaded")).alias("quarantined_records"),
                F.sum("nulls").alias("null_cells"),
            )
        )
        status_expr = """CASE WHEN NOT is_usable THEN 'missing_columns'
                         WHEN quarantined_records > 0 THEN 'malformed' ELSE 'clean' END AS status"""
        files = self.ledger.read().join(counts, "file_id", "left").fillna(0)
        return files.selectExpr(
            "file_id", "file_name", status_expr, *counts.columns[1:]
        )


def convert_extract(
    spark: SparkSession, path: str, extract: Extract, output: str
) -> DataFrame:
    """Convert one CSV extract of any size to a typed table with a ``record_no`` column.

    The whole file is validated before the existing table is overwritten.
    """
    with storage.scratch_scope(spark):
        df = read_extract(spark, path, extract).withColumnRenamed(
            "row_ord", "record_no"
        )
        return storage.write_table(
            storage.materialize(df, "checked"), output, extract.table
        )


def land_batch(
    spark: SparkSession, source_dir: str, data_dir: str, key_type: str = "bigint"
) -> DataFrame:
    """Convert a folder of the five CSV extracts into the input tables for the other jobs.

    Optional columns (timestamps, payment references and holder roles) are kept when present. Keys
    stay strings if ``key_type`` is 'string'. Nothing is written unless every file name in the
    folder is valid and all five extracts can be parsed. Returns the record count per file.
    """
    file_names = [
        (entry.path.rpartition("/")[2],)
        for entry in storage.find(spark, f"{source_dir}/*")
    ]
    if not file_names:
        raise InputError(NO_FILES_MESSAGE)
    rejected = validate_extensions(
        create_small_df(spark, file_names, "file_name string")
    ).where("NOT is_admitted")
    if (first_rejected := rejected.first()) is not None:
        raise InputError(f"{INVALID_FILES_MESSAGE}: {first_rejected.file_name}")

    def write_extract(extract_and_df: tuple[Extract, DataFrame]) -> DataFrame:
        extract, df = extract_and_df
        return storage.write_table(df, data_dir, f"{extract.table}.parquet").select(
            lit(extract.file_name).alias("file_name"),
            lit(extract.table).alias("table_name"),
            count("*").alias("record_count"),
        )

    with storage.scratch_scope(spark):
        book = read_book(spark, source_dir, key_type, with_optional=True)
        return reduce(
            DataFrame.unionByName,
            run_concurrently(spark, write_extract, zip(EXTRACTS, book)),
        )
