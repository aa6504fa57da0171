"""Shuffle and scratch cleanup that limits an operator's disk usage to that of its largest step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.storage import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each step, and the block's scratch tables on exit.

    Steps exchange data through materialized tables, so a completed shuffle is never needed for
    recovery.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def compute_and_persist(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``compute`` inside ``working_space`` and persist only its result to the shared folder."""
    path = new_scratch_path(spark, purpose)
    with working_space(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
