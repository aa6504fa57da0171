"""Crash-safe, versioned Parquet tables that support appends and upserts.

Each change is written to its own folder, numbered by the delivery or micro-batch that produced it,
and is committed only once its marker file exists. A job computes version *n* from the versions
before *n*, so retries are idempotent: they overwrite the same folder, with no loss or duplication.

Write cost scales with the size of the change, and lookup cost with the number of keys: a segment
too large for one task is partitioned into hash buckets, which ``matching`` prunes. Once there are
more than ``MAX_PARTS`` segments, the newest are compacted into one, skipping older segments that
are much larger. The commit marker lists the active segments; unreferenced folders can be left to
the storage lifecycle policy. Only a single writer is supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from loanloom.operators import sizing
from loanloom.operators.joins import null_safe_join, skew_join
from loanloom.sources import storage

MAX_PARTS = 16
CHANGE_COLUMN = "change"
_COMMIT_MARKER = "_COMMITTED"

# Caps the bucket IDs that a read collects; buckets of larger segments span several tasks each.
_MAX_BUCKETS = 1 << 16


class _TableSegment(NamedTuple):
    """A folder of rows. If ``overrides`` is set, they replace or delete rows of older segments."""

    folder: str
    overrides: bool
    size: int
    buckets: int = 1


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ, with ``change`` set to 'inserted', 'updated' or 'deleted'.

    A deleted row keeps its old values.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    old_df = old_df.select(*keys, struct(*value_cols).alias("_old"))
    new_df = new_df.select(*keys, struct(*value_cols).alias("_new"))
    return (
        null_safe_join(new_df, old_df, keys, "full")
        .where("NOT _new <=> _old")
        .selectExpr(
            *keys,
            *(f"coalesce(_new, _old).{name} AS {name}" for name in value_cols),
            f"IF(_old IS NULL, 'inserted', IF(_new IS NULL, 'deleted', 'updated')) AS {CHANGE_COLUMN}",
        )
    )


class VersionedTable:
    """A table at ``path`` with the DDL ``schema``, unique on ``keys`` under null-safe equality.

    ``found_by`` is the lookup column and defaults to the first key. Its value must never change
    for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        found_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names
        self.found_by = found_by or [*self.keys, *self.columns][0]

    def next_version(self) -> int:
        return max(self._markers(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._resolve(self._parts(before))

    def matching(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows whose ``found_by`` value is in ``lookup_df``, ideally a materialized table."""
        parts, bucket_ids = self._parts(before), None
        if not parts:
            return self._resolve(parts)
        lookup_col = col(self.found_by).cast(self._fields[self.found_by].dataType)
        lookup_keys = lookup_df.select(lookup_col).distinct()
        if (max_buckets := max(part.buckets for part in parts)) > 1:
            bucket_ids = [
                row[0]
                for row in lookup_keys.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        df = self._resolve(parts, bucket_ids)
        return skew_join(df, lookup_keys, [self.found_by], "semi", ", ".join(self.keys))

    def append(self, version: int, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. Their keys must not already exist."""
        return self._commit(version, self._conform(df), self._parts(version))

    def append_new(self, version: int, df: DataFrame) -> DataFrame:
        """Append and return only the rows whose keys are not yet in the table."""
        existing_keys = self.matching(df, version).select(*self.keys)
        return self.append(
            version, null_safe_join(df, existing_keys, self.keys, "anti")
        )

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table contents with ``df``."""
        self._commit(version, self._conform(df), [])

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert the rows, replacing existing rows with the same key."""
        self.merge(version, df.withColumn(CHANGE_COLUMN, lit("upserted")))

    def revise(self, version: int, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Merge and return the changes from stored ``old_df`` to ``new_df``; see ``compute_changes``."""
        return self.merge(
            version,
            compute_changes(self._conform(old_df), self._conform(new_df), self.keys),
        )

    def merge(self, version: int, changes: DataFrame) -> DataFrame:
        """Delete the rows whose ``change`` is 'deleted', upsert the others, and return both."""
        return self._commit(
            version, self._conform(changes, CHANGE_COLUMN), self._parts(version)
        )

    def _commit(
        self, version: int, df: DataFrame, previous_parts: list[_TableSegment]
    ) -> DataFrame:
        folder = f"{version:010d}-change"
        stored_df = storage.write_table(df, self.path, folder)
        parts = [
            *previous_parts,
            _TableSegment(
                folder,
                CHANGE_COLUMN in df.columns,
                sizing.estimate_size_bytes(stored_df),
            ),
        ]
        if num_to_compact := self._due_for_compaction(parts):
            retained_parts = parts[:-num_to_compact]
            parts = [
                *retained_parts,
                self._compact(
                    parts[-num_to_compact:],
                    f"{version:010d}-compacted",
                    not retained_parts,
                ),
            ]
        storage.write_text(
            self.spark, f"{self.path}/{folder}/{_COMMIT_MARKER}", json.dumps(parts)
        )
        return stored_df

    def _due_for_compaction(self, parts: Sequence[_TableSegment]) -> int:
        """Return how many of the newest segments to compact into one."""
        if len(parts) <= MAX_PARTS:
            return int(parts[-1].size > sizing.get_target_partition_bytes(self.spark))
        start = len(parts) - 2
        while start and parts[start - 1].size <= 2 * sum(
            part.size for part in parts[start:]
        ):
            start -= 1
        return len(parts) - start

    def _compact(
        self, parts: Sequence[_TableSegment], folder: str, is_oldest: bool
    ) -> _TableSegment:
        """Rewrite segments as one, keeping tombstones while an older segment may hold their rows."""
        overrides = not is_oldest and any(part.overrides for part in parts)
        df = self._latest(parts) if overrides else self._resolve(parts)
        total_bytes = sum(part.size for part in parts)
        num_buckets = min(
            1
            << (
                total_bytes // sizing.get_target_partition_bytes(self.spark)
            ).bit_length(),
            _MAX_BUCKETS,
        )
        if num_buckets > 1:
            bucketed_df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
                "rebalance", "bucket"
            )
            writer = bucketed_df.write.partitionBy("bucket")
        else:
            writer = df.hint("rebalance").write
        writer.parquet(f"{self.path}/{folder}", mode="overwrite")
        return _TableSegment(
            folder,
            overrides,
            storage.size(self.spark, f"{self.path}/{folder}"),
            num_buckets,
        )

    def _bucket(self, num_buckets: int) -> Column:
        """Return the bucket ID. Counts are powers of two, so it maps to any smaller count by modulo."""
        return pmod(xxhash64(self.found_by), lit(num_buckets))

    def _markers(self) -> dict[int, str]:
        markers = storage.find(self.spark, f"{self.path}/*-change/{_COMMIT_MARKER}")
        return {
            int(m.path.split("/")[-2].split("-")[0]): m.path for m in markers if m.size
        }

    def _parts(self, before: int | None = None) -> list[_TableSegment]:
        """Return the active segments, oldest first."""
        markers = self._markers()
        versions = [
            version for version in markers if before is None or version < before
        ]
        manifest = (
            storage.read_text(self.spark, markers[max(versions)]) if versions else "[]"
        )
        return [_TableSegment(*fields) for fields in json.loads(manifest)]

    def _resolve(
        self, parts: Sequence[_TableSegment], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Merge segments on read. The oldest is the largest, so it is only anti-joined on changed keys."""
        if not any(part.overrides for part in parts[1:]):
            return self._load(parts, bucket_ids).drop(CHANGE_COLUMN)
        changes = self._latest(parts[1:], bucket_ids)
        base_df = self._load(parts[:1], bucket_ids)
        unchanged_df = null_safe_join(
            base_df, changes.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(
            changes.where(f"NOT {CHANGE_COLUMN} <=> 'deleted'")
        ).drop(CHANGE_COLUMN)

    def _latest(
        self, parts: Sequence[_TableSegment], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest change for each key in the given segments."""
        if len(parts) == 1:
            return self._load(parts, bucket_ids)
        part_dfs = (
            self._load([p], bucket_ids).withColumn("_order", lit(i))
            for i, p in enumerate(parts)
        )
        value_cols = [
            name for name in (*self.columns, CHANGE_COLUMN) if name not in self.keys
        ]
        return (
            reduce(DataFrame.unionByName, part_dfs)
            .groupBy(*self.keys)
            .agg(*(expr(f"max_by({name}, _order) AS {name}") for name in value_cols))
        )

    def _load(
        self, parts: Sequence[_TableSegment], bucket_ids: Collection[int] | None
    ) -> DataFrame:
        paths = []
        for part in parts:
            folder = f"{self.path}/{part.folder}"
            if bucket_ids is None or part.buckets == 1:
                paths.append(folder)
            else:
                target_buckets = {
                    str(bucket_id % part.buckets) for bucket_id in bucket_ids
                }
                bucket_dirs = storage.find(self.spark, f"{folder}/bucket=*")
                paths += [
                    entry.path
                    for entry in bucket_dirs
                    if entry.path.rpartition("=")[2] in target_buckets
                ]
        if not paths:
            null_exprs = (
                f"string(NULL) AS {name}" for name in (*self.columns, CHANGE_COLUMN)
            )
            return self._conform(
                self.spark.range(0).selectExpr(*null_exprs), CHANGE_COLUMN
            ).limit(0)
        reader = self.spark.read.schema(f"{self.schema}, {CHANGE_COLUMN} string")
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._fields
        )
        return df.selectExpr(*casts, *extra_cols)
