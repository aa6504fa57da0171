"""Size estimates and thresholds for partitioning and broadcasting.

Task sizing is derived from ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` and
``spark.sql.shuffle.partitions``, so tuning those for a cluster tunes the library too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# Approximate in-memory size of one feature row.
ROW_BYTES = 256

# The driver builds a hash table for each broadcast, about 20 times the compressed file size. It
# holds several at once, so each is limited to 1/16 of the heap.
_HEAP_BYTES_PER_BROADCAST_BYTE = 20 * 16


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    raw_value = spark.conf.get(name).strip()
    if raw_value.startswith("-"):
        return -1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        raw_value
    )


def get_target_partition_bytes(spark: SparkSession) -> int:
    return _get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def rows_per_task(spark: SparkSession) -> int:
    return max(1, get_target_partition_bytes(spark) // ROW_BYTES)


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def driver_heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a stored table, far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_in_one_task(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_target_partition_bytes(df.sparkSession)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast ``df`` in a join."""
    threshold = _get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return estimate_size_bytes(df) <= threshold


def is_safe_to_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is broadcastable and its hash table fits in driver memory."""
    max_broadcast_bytes = (
        driver_heap_bytes(df.sparkSession) // _HEAP_BYTES_PER_BROADCAST_BYTE
    )
    return is_broadcastable(df) and estimate_size_bytes(df) <= max_broadcast_bytes


def fits_in_one_task_per_core(df: DataFrame) -> bool:
    """Return whether ``df`` fits in one target-sized partition per core."""
    spark = df.sparkSession
    return estimate_size_bytes(df) <= get_default_parallelism(
        spark
    ) * get_target_partition_bytes(spark)


def repartition_if_small(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Repartition a small input across all cores before an expensive per-row step.

    A large input already has enough partitions and is returned unchanged.
    """
    return (
        df.repartition(get_default_parallelism(df.sparkSession), *columns)
        if fits_in_one_task_per_core(df)
        else df
    )
