"""Readers for the loan book and service logs, stored as Parquet tables under one folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.operators.columns import project
from loanloom.schemas import EXTRACTS, Extract, LoanBook
from loanloom.session import run_concurrently


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def conform_to_schema(df: DataFrame, extract: Extract, *extra_cols: str) -> DataFrame:
    """Select ``row_ord``, the required columns and ``extra_cols``, converting NaN to null.

    Spark orders NaN above every number, so a remaining NaN would become the maximum delay.
    """
    columns = ("row_ord", *extract.columns, *extra_cols)
    return project(df, columns, extract.table).selectExpr(
        *(
            (
                f"nanvl(double({name}), double(NULL)) AS {name}"
                if name in extract.numbers
                else name
            )
            for name in columns
        )
    )


def load_extract(
    spark: SparkSession, data_dir: str, extract: Extract, *extra_cols: str
) -> DataFrame:
    return conform_to_schema(
        read_table(spark, data_dir, extract.table), extract, *extra_cols
    )


def load_book(spark: SparkSession, data_dir: str, *extra_cols: str) -> LoanBook:
    """Load all five extracts, each with its required columns plus ``extra_cols``."""
    return LoanBook(
        *run_concurrently(
            spark,
            lambda extract: load_extract(spark, data_dir, extract, *extra_cols),
            EXTRACTS,
        )
    )


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
