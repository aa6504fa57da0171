"""Read tables as streams and process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loanloom.operators.columns import require_columns
from loanloom.schemas import Extract, get_key_type
from loanloom.sources.storage import scratch_scope
from loanloom.sources.tables import conform_to_schema, read_table


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    ``files_per_batch`` limits the size of a micro-batch. With an ``interval`` such as
    ``"5 minutes"`` the job polls until stopped; otherwise it processes available files and exits.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str, pace: Pace
) -> DataFrame:
    """Stream the files arriving in ``<data_dir>/<table>.parquet`` with the given ``schema``.

    Spark silently reads missing columns as null, so the table's columns are validated at startup.
    """
    if (existing_df := _read_table_if_present(spark, data_dir, table)) is not None:
        require_columns(existing_df.columns, StructType.fromDDL(schema).names, table)
    reader = spark.readStream.schema(schema)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # Use a glob pattern so the source can also be a single file; a plain path must be a folder.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def read_extract_stream(
    spark: SparkSession, data_dir: str, extract: Extract, pace: Pace, **extra_cols: str
) -> DataFrame:
    """Read an extract as a stream, with ``extra_cols`` given as ``name="type"``.

    Key columns are read as strings if the files present at startup have string keys.
    """
    if (
        existing_df := _read_table_if_present(spark, data_dir, extract.table)
    ) is not None:
        extract = extract.keyed_by(get_key_type(existing_df))
    fields = [
        "row_ord bigint",
        extract.schema,
        *(f"{name} {dtype}" for name, dtype in extra_cols.items()),
    ]
    stream = read_table_stream(spark, data_dir, extract.table, ", ".join(fields), pace)
    return conform_to_schema(stream, extract, *extra_cols)


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams so they share one checkpoint, tagging each row with its ``source``."""
    tagged_streams = (
        stream.withColumn("source", lit(name)) for name, stream in streams.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )


def run_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    output: str,
    pace: Pace,
) -> None:
    """Call ``batch_fn(batch_df, version)`` for each micro-batch, checkpointing under ``output``."""

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with scratch_scope(stream.sparkSession):
            batch_fn(batch_df, version)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_table_if_present(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame | None:
    """Read the table's current contents, or return None if its folder is empty."""
    try:
        return read_table(spark, data_dir, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None
