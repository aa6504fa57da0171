"""Pack documents into training sequences using hierarchical best-fit bin packing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from loanloom.errors import InputError
from loanloom.llm.scratch import compute_and_persist
from loanloom.llm.tokenizing import ID_TYPE
from loanloom.sources.storage import materialize


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split only those longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A document with null or empty
    ``ids`` produces one piece containing just ``end_id``. Duplicate rows and rows with a null
    ``doc_id`` are processed like any other.
    """
    token_bytes = ID_TYPE.itemsize
    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(end_id.to_bytes(token_bytes, "little"))
    )
    starts = sequence(lit(1), F.length("ids"), lit(capacity * token_bytes))
    pieces = transform(
        starts, lambda start: substring("ids", start, capacity * token_bytes)
    )
    return (
        encoded.select("doc_id", terminated_ids.alias("ids"))
        .select("doc_id", posexplode(pieces).alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (F.length("ids") / token_bytes).cast("long").alias("length"),
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    group_items: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing those columns if present.

    Pieces are hash-partitioned into groups of up to about ``group_items``, and each group is packed
    with best-fit decreasing. Bins filled to ``fill_threshold`` are final. The rest become the items
    of the next level, where sibling groups are merged, until one group remains or packing stops
    improving. A task holds at most one group at a time, and the iterations use only piece lengths,
    not token data.

    Ties in length are broken by a hash of ``doc_id`` and ``piece``, so the pieces that share a
    sequence do not depend on input partitioning or order. Empty input returns no rows. Raises
    ``InputError`` if a ``length`` is null or outside ``1..capacity``.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    indexed = unassigned.select(
        monotonically_increasing_id().alias("item"), struct("*").alias("row")
    )
    materialized = materialize(indexed, "pieces")
    items = materialized.select(
        "item",
        col("row.length").cast("long").alias("length"),
        xxhash64("row.doc_id", "row.piece", "row.length").alias("draw"),
    )
    assignments = compute_and_persist(
        pieces.sparkSession,
        "places",
        lambda: _assign_bins(items, capacity, fill_threshold, group_items),
    )
    return materialized.join(assignments, "item").select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(members.alias("members"))
        .select(
            "sequence_id",
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
            aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset in it. A bin's id is the index of its first item."""
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        best_fit = bisect_left(open_bins, (length, -1))
        free_space, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, index)
        )
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def _assign_bins(
    items: DataFrame, capacity: int, fill_threshold: float, group_items: int
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of every item."""
    is_valid_length = col("length").between(1, capacity)
    item_count, valid_count = items.agg(count("*"), count_if(is_valid_length)).first()
    if valid_count < item_count:
        raise InputError(
            f"{item_count - valid_count} pieces have a length outside 1..{capacity}"
        )
    items, levels = _salt_duplicate_pieces(items), []
    while True:
        # Use a power of two so that each group at the next level is a union of current groups.
        num_groups = 1 << (max(item_count - 1, 0) // group_items).bit_length()
        levels.append(materialize(_pack_groups(items, num_groups, capacity), "level"))
        is_underfull = (col("item") == col("bin")) & (
            col("load") < fill_threshold * capacity
        )
        items = (
            levels[-1]
            .where(is_underfull)
            .select("item", col("load").alias("length"), "draw")
        )
        if num_groups == 1 or (remaining_count := items.count()) > 0.99 * item_count:
            break
        item_count = remaining_count
    assignments = levels.pop().select("item", "bin", "offset")
    for level in reversed(levels):
        assignments = level.join(
            assignments.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )
    return assignments


def _salt_duplicate_pieces(items: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash of duplicate pieces so that they do not skew a single group."""
    duplicate_hashes = materialize(
        items.groupBy("draw").count().where("count > 1"), "repeats"
    )
    salted_hash = when(col("count").isNull(), col("draw")).otherwise(
        xxhash64("draw", "item")
    )
    return items.join(duplicate_hashes, "draw", "left").select(
        "item", "length", salted_hash.alias("draw")
    )


def _pack_groups(items: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        lengths = group["length"].to_pylist()
        bins, offsets = pack_best_fit(lengths, capacity)
        loads = {
            bin_id: offset + size
            for bin_id, offset, size in zip(bins, offsets, lengths)
        }
        return pa.table(
            {
                "item": group["item"],
                "draw": group["draw"],
                "bin": group["item"].take(bins),
                "offset": offsets,
                "load": [loads[bin_id] for bin_id in bins],
            }
        )

    grouped = items.withColumn("group", pmod("draw", lit(num_groups))).groupBy("group")
    schema = "item long, draw long, bin long, offset long, load long"
    return grouped.applyInArrow(pack_group, schema)
