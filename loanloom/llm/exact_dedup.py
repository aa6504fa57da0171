"""Exact deduplication in Spark SQL, using an extendible hash index on shared storage.

An index consists of two Parquet tables under one path. ``directory`` maps each value of a hash
key's low-order bits to a bucket. ``entries`` has one row per document, ordered by bucket and key.
Distinct texts with the same key form a collision chain, and ``link`` is the position in that chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    dense_rank,
    explode,
    least,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from loanloom.llm.documents import (
    filter_by_row_keys,
    row_key,
    select_texts,
    text_or_empty,
)
from loanloom.llm.scratch import working_space
from loanloom.operators import sizing
from loanloom.operators.joins import (
    find_hot_keys,
    skew_join,
    row_salt,
    with_salt_counts,
)
from loanloom.sources.storage import materialize, new_scratch_path

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")

_ENTRY_BYTES = 64
_MIN_BUCKET_BYTES = 64 << 10
_MAX_BROADCAST_SLOTS = 1 << 21


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces."""
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def mark_duplicates(
    docs: DataFrame,
    path: str | None = None,
    bucket_bytes: int | None = None,
    key_bits: int = 64,
) -> DataFrame:
    """Index ``docs`` at ``path``, which must not exist yet, and return each row's duplicate group.

    Texts are duplicates if their normalised bytes are equal, regardless of length; null counts as
    empty. ``keep_id`` is the smallest id in the group and ``group_size`` is its row count. Exactly
    one row per group is marked ``kept``, even if rows are identical, and null ids sort last.
    Empty input produces an empty index.

    ``bucket_bytes`` is the size at which a bucket is split, by default a quarter of the target
    partition size. Fewer ``key_bits`` cause more hash collisions but never change the result.
    """
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "copies")
    capacity = bucket_bytes or max(
        sizing.get_target_partition_bytes(spark) // 4, _MIN_BUCKET_BYTES
    )
    keyed_df = _with_hash_key(docs, key_bits)
    with working_space(spark):
        key_size = F.sum(octet_length("content") + _ENTRY_BYTES).alias("load")
        key_sizes_df = materialize(keyed_df.groupBy("key").agg(key_size), "loads")
        directory_df = _grow_directory(key_sizes_df, capacity).withColumn(
            "key_bits", lit(key_bits)
        )
        directory_df.write.parquet(f"{path}/directory")
        bucketed_df = _assign_buckets(keyed_df, spark.read.parquet(f"{path}/directory"))
        entries_df = _merge_salted_chains(
            materialize(
                _build_salted_chains(_salt_hot_keys(bucketed_df, key_sizes_df)),
                "chains",
            )
        )
        entries_df.write.parquet(f"{path}/entries")
    return (
        spark.read.schema(entries_df.schema)
        .parquet(f"{path}/entries")
        .select(*RESULT_COLUMNS)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``mark_duplicates`` marks as ``kept``, with all their input columns."""
    kept_keys_df = (
        mark_duplicates(docs)
        .where("kept")
        .select(row_key(col("text_sha256")).alias("row_key"))
    )
    return filter_by_row_keys(
        docs, kept_keys_df, row_key(sha2(normalised_text(), 256)), once=True
    )


def find_duplicates(docs: DataFrame, path: str) -> DataFrame:
    """Look up each row of a new batch in an existing index and return its ``keep_id``, or null.

    The index does not store texts, so hash collisions are resolved by comparing SHA-256 digests.
    """
    spark = docs.sparkSession
    directory_df = spark.read.parquet(f"{path}/directory")
    join_keys = ["bucket", "key", "text_sha256"]
    probes_df = _assign_buckets(
        _with_hash_key(docs, directory_df.first().key_bits), directory_df
    )
    probes_df = probes_df.withColumn("text_sha256", sha2("content", 256)).select(
        "doc_id", *join_keys
    )
    canonical_df = (
        spark.read.parquet(f"{path}/entries")
        .where("kept")
        .select(*join_keys, "keep_id")
    )
    return skew_join(
        materialize(probes_df, "probes"), canonical_df, join_keys, "left", "doc_id"
    ).drop(*join_keys)


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    df = select_texts(docs).select("doc_id", normalised_text().alias("content"))
    return df.withColumn("key", shiftrightunsigned(xxhash64("content"), 64 - key_bits))


def _directory_slot(num_slots: int) -> Column:
    return col("key").bitwiseAND(num_slots - 1).alias("slot")


def _grow_directory(key_sizes_df: DataFrame, capacity: int) -> DataFrame:
    """Double the directory until no bucket exceeds ``capacity``.

    The initial global depth is the minimum required by the total size. Each doubling duplicates
    every slot: overflowing buckets split in two, and all other slot pairs still share a bucket.
    Splitting cannot separate duplicates, so each key's size is capped at an eighth of ``capacity``.
    """
    capped_size = F.sum(least("load", lit(max(capacity // 8, 1)))).alias("fill")
    global_depth = (
        (key_sizes_df.agg(capped_size).first().fill or 0) // capacity
    ).bit_length()
    directory_df = key_sizes_df.sparkSession.range(1 << global_depth).select(
        col("id").alias("slot"),
        col("id").alias("bucket"),
        lit(global_depth).alias("local_depth"),
    )
    while True:
        overflow_df = (
            key_sizes_df.groupBy(_directory_slot(1 << global_depth))
            .agg(capped_size)
            .where(col("fill") > capacity)
        )
        overflow_df = materialize(overflow_df, "overfull")
        if overflow_df.isEmpty():
            return directory_df
        needs_split = col("fill").isNotNull()
        doubled_df = directory_df.join(overflow_df, "slot", "left").withColumn(
            "slot", explode(array("slot", col("slot") + (1 << global_depth)))
        )
        directory_df = doubled_df.select(
            "slot",
            when(needs_split, col("slot")).otherwise(col("bucket")).alias("bucket"),
            (col("local_depth") + needs_split.cast("int")).alias("local_depth"),
        )
        global_depth += 1


def _assign_buckets(df: DataFrame, directory_df: DataFrame) -> DataFrame:
    num_slots = directory_df.count()
    slot_buckets_df = directory_df.select("slot", "bucket")
    df = df.withColumn("slot", _directory_slot(num_slots))
    if num_slots <= _MAX_BROADCAST_SLOTS:
        return df.join(broadcast(slot_buckets_df), "slot", "left")
    return skew_join(df, slot_buckets_df, ["slot"], "left", "doc_id")


def _salt_hot_keys(df: DataFrame, key_sizes_df: DataFrame) -> DataFrame:
    """Salt keys that have too many duplicates for a single task to compare."""
    hot_keys_df = find_hot_keys(
        key_sizes_df.select("key", (col("load") / sizing.ROW_BYTES).alias("rows")),
        "rows",
    )
    df = (
        df.withColumn("_slices", lit(1))
        if hot_keys_df is None
        else with_salt_counts(df, hot_keys_df, ["key"])
    )
    return df.withColumns(
        {"slice": row_salt("doc_id"), "is_shared": col("_slices") > 1}
    )


def _build_collision_chains(
    df: DataFrame, partition_cols: list[str], row_count: Column
) -> DataFrame:
    """Group each key's rows by content and rank the distinct texts to form its collision chain."""
    content_window = Window.partitionBy(*partition_cols, "content").orderBy(
        col("doc_id").asc_nulls_last()
    )
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "keep_id": F.min("doc_id").over(unbounded_window),
            "group_size": F.sum(row_count).over(unbounded_window),
            "kept": row_number().over(content_window) == 1,
        }
    ).withColumn(
        "link",
        dense_rank().over(Window.partitionBy(*partition_cols).orderBy("content")),
    )


def _build_salted_chains(df: DataFrame) -> DataFrame:
    """Build collision chains per bucket and salt. This is the only shuffle of all the texts."""
    chains_df = _build_collision_chains(
        df.repartition("bucket", "slice"), ["bucket", "slice", "key"], lit(1)
    )
    return chains_df.withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(col("is_shared") & col("kept"), col("content")),
        }
    ).select("bucket", "key", "link", *RESULT_COLUMNS, "slice", "is_shared", "content")


def _merge_salted_chains(chains_df: DataFrame) -> DataFrame:
    """Merge each salted key's partial chains, using one row per distinct text from each salt."""
    salted_df = chains_df.where("is_shared").withColumnsRenamed(
        {"link": "own", "kept": "leads"}
    )
    representatives_df = _build_collision_chains(
        salted_df.where("leads").repartition("key"), ["key"], col("group_size")
    )
    join_keys = ["key", "slice", "own"]
    merged_df = (
        salted_df.select(*join_keys, "bucket", "doc_id", "leads", "text_sha256")
        .join(
            representatives_df.select(
                *join_keys, "link", "keep_id", "group_size", "kept"
            ),
            join_keys,
        )
        .withColumn("kept", col("kept") & col("leads"))
    )
    columns = ("bucket", "key", "link", *RESULT_COLUMNS)
    return (
        chains_df.where("NOT is_shared")
        .select(*columns)
        .union(merged_df.select(*columns))
    )
