"""Helpers for reading documents and filtering them by row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, struct, unhex

from loanloom.operators import sizing
from loanloom.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if needed to use all cores."""
    return sizing.repartition_if_small(read_table(spark, data_dir, "documents"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key(content: Column | None = None) -> Column:
    """Hash id and content into a 16-byte key that distinguishes rows with duplicate or null ids."""
    doc_id = coalesce(col("doc_id").cast("long").cast("string"), lit(""))
    return unhex(
        md5(concat_ws(":", doc_id, text_or_empty() if content is None else content))
    )


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, key: Column | None = None, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``key`` matches a ``row_key`` in ``keys_df``.

    If ``once`` is set, rows are also deduplicated by key. Input columns are wrapped in a struct
    during the semi join so their names cannot collide with the join key.
    """
    key = row_key() if key is None else key
    keyed_df = docs.select(key.alias("row_key"), struct("*").alias("row"))
    if once:
        keyed_df = keyed_df.dropDuplicates(["row_key"])
    return keyed_df.join(keys_df.select("row_key"), "row_key", "semi").select("row.*")
