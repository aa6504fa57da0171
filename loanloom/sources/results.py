"""Read and write run outputs: the accuracy report and a result record for each request."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources import storage

# External callers depend on this report file name and result record schema.
REPORT_FILE = "accuracy.txt"
RECORD_SCHEMA = "request_id bigint, computation_ID string, result string"


def write_report(spark: SparkSession, folder: str, report: str) -> None:
    """Overwrite the folder's report file with a one-sentence report and no trailing newline."""
    storage.write_text(spark, f"{folder}/{REPORT_FILE}", report)


def read_report(spark: SparkSession, folder: str) -> str:
    return storage.read_text(spark, f"{folder}/{REPORT_FILE}")


def write_result(
    spark: SparkSession, folder: str, computation_id: str | None, report: str
) -> None:
    """Overwrite ``result.json``, the result record of a run with a single caller."""
    record = {"computation_ID": computation_id, "result": report}
    storage.write_text(spark, f"{folder}/result.json", json.dumps(record))


def read_result(spark: SparkSession, folder: str) -> dict:
    return json.loads(storage.read_text(spark, f"{folder}/result.json"))


def publish_results(results: DataFrame, folder: str) -> DataFrame:
    """Append a JSON record to ``<folder>/results`` for each request not yet published.

    Expects ``request_id``, ``computation_id`` and ``result`` columns. Returns all published
    records.
    """
    spark = results.sparkSession
    path = f"{folder}/results"
    reader = spark.read.schema(RECORD_SCHEMA)
    records = results.selectExpr(
        "request_id", "computation_id AS computation_ID", "result"
    )
    if storage.exists(spark, path):
        records = records.join(
            reader.json(path).select("request_id"), "request_id", "anti"
        )
    records.write.json(path, mode="append", ignoreNullFields=False)
    return reader.json(path).withColumnRenamed("computation_ID", "computation_id")
