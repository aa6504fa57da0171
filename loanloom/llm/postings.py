"""Generate near-duplicate candidates with an inverted-index join on MinHash signatures.

Each shingle set (a ``node``) is indexed by its tokens, the (coordinate, value) pairs of its
signature. Two nodes are candidates if they collide in at least ``min_matches`` posting lists.

*Prefix filtering.* With posting lists ordered by length, such a pair must collide within the first
``NUM_PERMUTATIONS - min_matches + 1`` lists of both nodes. Only these short lists are joined on.

*Tiling.* Posting lists are never expanded into all pairs. Each node is first compared only with the
list's pivot, which connects a cluster of near-duplicates in linear time. Nodes that share a pivot
but are still unconnected are then compared in tiles of bounded size, so no pair is missed.

*MergeSkip.* Within a tile, all of a node's posting lists are merged with MergeSkip (Li, Lu and Lu,
2008), which skips entries that cannot reach ``min_matches``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.llm.minhash import NUM_PERMUTATIONS
from loanloom.operators.joins import skew_join
from loanloom.sources.storage import materialize

_VALUE_RANGE = 1 << 15
_CANDIDATE_SCHEMA = pa.schema(
    {"tile": pa.int64(), "node": pa.int64(), "partners": pa.list_(pa.int64())}
)


def compute_prefixes(shingle_sets: DataFrame, min_matches: int) -> DataFrame:
    """Return the sets that could match another, with ``prefix``, ``centrality`` and ``values``.

    A token unique to one set counts towards the prefix length but is omitted from the prefix.
    Centrality increases with the lengths of a node's posting lists, so it is highest for the text
    of which the others are variants. ``values`` holds the truncated signature values.
    """
    postings = shingle_sets.select("node", explode("signature").alias("token"))
    list_lengths = materialize(
        postings.groupBy("token").agg(_list_length()).where("length > 1"), "lists"
    )
    rank = col("length") * NUM_PERMUTATIONS + col("token") % NUM_PERMUTATIONS
    node_ranks = (
        skew_join(
            postings, list_lengths, ["token"], spread_by="node", counted_in="length"
        )
        .select("node", rank.alias("rank"))
        .repartition("node")
        .groupBy("node")
        .agg(collect_list("rank").alias("ranks"), F.sum("rank").alias("centrality"))
        .where(size("ranks") >= min_matches)
    )
    prefix_ranks = F.slice(sort_array("ranks"), 1, size("ranks") - min_matches + 1)
    prefix = transform(
        prefix_ranks, lambda r: get("signature", (r % NUM_PERMUTATIONS).cast("int"))
    )
    # 15 bits per value are enough to count matches: truncation can only add rare false collisions.
    values = transform(
        "signature", lambda t: (shiftright(t, 7) % _VALUE_RANGE).cast("short")
    )
    nodes = shingle_sets.join(node_ranks, "node").withColumns(
        {"prefix": prefix, "values": values}
    )
    return nodes.drop("ranks", "signature")


def assign_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` (most central node) of each posting list in its prefix.

    Lists containing the same nodes have the same pivot, so they are processed only once downstream.
    """
    postings = nodes.select("node", "centrality", explode("prefix").alias("token"))
    # The fractional hash term breaks ties consistently across posting lists.
    pivot_score = col("centrality") + pmod(F.hash("node"), lit(4096)) / 4096
    pivots = postings.groupBy("token").agg(
        max_by("node", pivot_score).alias("pivot"), _list_length()
    )
    pivots = materialize(pivots.where("length > 1"), "pivots")
    joined = skew_join(
        postings, pivots, ["token"], spread_by="node", counted_in="length"
    )
    return joined.where("node != pivot").select("pivot", "node").distinct()


def build_pivot_tiles(pivot_assignments: DataFrame, tile_nodes: int) -> DataFrame:
    """Build tiles in which each pivot probes the nodes assigned to it."""
    pivot_sizes = materialize(
        pivot_assignments.groupBy("pivot").agg(_list_length()), "crowds"
    )
    return (
        skew_join(
            pivot_assignments,
            pivot_sizes,
            ["pivot"],
            spread_by="node",
            counted_in="length",
        )
        .groupBy("pivot", _chunk_id(ceil(col("length") / tile_nodes)))
        .agg(collect_list("node").alias("others"))
        .select("pivot", array("pivot").alias("probes"), "others")
    )


def with_singleton_components(nodes: DataFrame) -> DataFrame:
    """Put each node in its own component with no pivots, for the first ``find_candidate_pairs``."""
    return nodes.withColumns(
        {"component": col("node"), "pivots": array().cast("array<long>")}
    )


def collect_node_pivots(
    pivot_assignments: DataFrame, node_components: DataFrame
) -> DataFrame:
    """Return one row per ``node`` with its ``pivots`` and its ``component``."""
    nodes = pivot_assignments.groupBy("node").agg(collect_list("pivot").alias("pivots"))
    return with_components(nodes, node_components)


def build_remaining_tiles(node_pivots: DataFrame, tile_nodes: int) -> DataFrame:
    """Build tiles covering all node pairs that share a pivot but not a component.

    ``node_pivots`` is the output of ``collect_node_pivots``. Each pivot's largest component is only
    probed and never probes. The nodes of the minor components (``stray_chunks``) are split into
    chunks that probe each other and the largest component's chunks, which are numbered after them.
    """
    pivot_assignments = node_pivots.select(
        "node", "component", explode("pivots").alias("pivot")
    )
    component_sizes = (
        pivot_assignments.groupBy("pivot", "component").count().groupBy("pivot")
    )
    pivot_stats = component_sizes.agg(
        max_by("component", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / tile_nodes).alias("stray_chunks"),
        ceil(F.max("count") / tile_nodes).alias("main_chunks"),
        F.sum("count").alias("length"),
    )
    pivot_stats = materialize(pivot_stats.where("stray_chunks > 0"), "mixed")
    num_minor_chunks = col("stray_chunks")
    chunk = col("chunk")
    in_largest = col("component") == col("largest")
    chunk_id = when(
        in_largest, num_minor_chunks + _chunk_id(col("main_chunks"))
    ).otherwise(_chunk_id(num_minor_chunks))
    chunks = (
        skew_join(
            pivot_assignments,
            pivot_stats,
            ["pivot"],
            spread_by="node",
            counted_in="length",
        )
        .groupBy("pivot", "stray_chunks", "main_chunks", chunk_id.alias("chunk"))
        .agg(collect_list("node").alias("nodes"))
    )
    chunks = materialize(chunks, "chunks")
    probe_side = chunks.where(chunk < num_minor_chunks).select(
        "pivot",
        chunk.alias("row"),
        explode(sequence(chunk, num_minor_chunks + col("main_chunks") - 1)).alias(
            "column"
        ),
        col("nodes").alias("probes"),
    )
    index_side = chunks.select(
        "pivot",
        explode(sequence(lit(0), least(chunk, num_minor_chunks - 1))).alias("row"),
        chunk.alias("column"),
        col("nodes").alias("others"),
    )
    return probe_side.join(index_side, ["pivot", "row", "column"]).drop("row", "column")


def with_components(nodes: DataFrame, node_components: DataFrame) -> DataFrame:
    """Add each node's ``component``. A node without edges forms its own component."""
    joined = nodes.join(node_components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def find_candidate_pairs(
    tiles: DataFrame, nodes: DataFrame, min_matches: int, percent: int
) -> DataFrame:
    """Count collisions per tile and return ``tile``, ``node`` and its candidate ``partners``.

    Every partner also has its own row in the tile. ``percent`` is the minimum similarity. A pair is
    skipped if both nodes are in the same ``component`` or their ``pivots`` share an id lower than
    the tile's pivot.
    """
    tiles_with_ids = materialize(
        tiles.withColumn("tile", monotonically_increasing_id()), "tiles"
    )
    members = tiles_with_ids.withColumn(
        "node", explode(array_union("probes", "others"))
    ).select(
        "tile",
        "pivot",
        "node",
        array_contains("probes", col("node")).alias("is_probe"),
        array_contains("others", col("node")).alias("is_listed"),
    )
    earlier_pivots = F.filter("pivots", lambda pivot: pivot < col("pivot")).alias(
        "earlier"
    )
    member = struct(
        "node", "is_probe", "is_listed", "component", "size", "values", earlier_pivots
    )
    grouped = members.join(nodes, "node").repartition("tile").groupBy("tile")

    def find_batch_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_id, members in zip(
                batch["tile"].to_pylist(), _unpack_tiles(batch["members"])
            ):
                if candidates := _find_tile_candidates(members, min_matches, percent):
                    columns = [
                        [tile_id] * len(candidates),
                        list(candidates),
                        list(candidates.values()),
                    ]
                    yield pa.record_batch(columns, schema=_CANDIDATE_SCHEMA)

    schema = "tile long, node long, partners array<long>"
    return grouped.agg(collect_list(member).alias("members")).mapInArrow(
        find_batch_candidates, schema
    )


def merge_skip(
    entries: np.ndarray, list_bases: np.ndarray, places: list[int], min_matches: int
) -> Iterator[int]:
    """Yield the positions in ``places`` that occur in at least ``min_matches`` posting lists.

    ``places`` must be ascending. ``entries`` is sorted and encodes each posting as its list's base
    offset plus its position. Bases are spaced further apart than any position, and the last entry
    is a sentinel larger than all others. No position before the ``min_matches``-th smallest list
    head can qualify, so all lists skip ahead to it.
    """
    cursor = 0
    while cursor < len(places):
        heads = (
            entries[np.searchsorted(entries, list_bases + places[cursor])] - list_bases
        )
        skip_to = int(np.partition(heads, min_matches - 1)[min_matches - 1])
        if skip_to == places[cursor]:
            yield skip_to
        cursor = bisect_left(places, skip_to, cursor + 1)


def _list_length() -> Column:
    return count("*").alias("length")


def _chunk_id(num_chunks: Column) -> Column:
    return pmod(xxhash64("node"), num_chunks)


def _unpack_tiles(tiles: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    members = tiles.flatten()
    offsets = tiles.offsets.to_numpy()
    columns = {
        field.name: column.to_numpy(zero_copy_only=False)
        for field, column in zip(members.type, members.flatten())
    }
    for start, end in pairwise(offsets - offsets[0]):
        yield {name: column[start:end] for name, column in columns.items()}


def _find_eligible_pairs(tile: dict[str, np.ndarray], percent: int) -> np.ndarray:
    """Return a mask of this tile's unresolved (probe, indexed node) pairs with compatible sizes."""
    nodes, sizes, components, earlier_pivots = (
        tile[n] for n in ("node", "size", "component", "earlier")
    )
    _, pivot_indices = np.unique(np.concatenate(earlier_pivots), return_inverse=True)
    pivot_membership = np.zeros(
        (len(nodes), pivot_indices.max(initial=0) + 1), np.float32
    )
    pivot_membership[
        np.repeat(np.arange(len(nodes)), list(map(len, earlier_pivots))), pivot_indices
    ] = 1
    large_enough = 100 * sizes >= percent * sizes[:, None]
    # When a chunk is compared with itself, only the node with the lower id in each pair probes.
    should_probe = tile["is_probe"][:, None] & (
        ~tile["is_listed"][:, None] | (nodes[:, None] < nodes)
    )
    is_unresolved = (components[:, None] != components) & (
        pivot_membership @ pivot_membership.T == 0
    )
    return (should_probe & is_unresolved & large_enough & large_enough.T)[
        :, tile["is_listed"]
    ]


def _find_tile_candidates(
    tile: dict[str, np.ndarray], min_matches: int, percent: int
) -> dict[int, list[int]]:
    is_eligible = _find_eligible_pairs(tile, percent)
    indexed_nodes = tile["node"][tile["is_listed"]]
    if not is_eligible.any():
        return {}
    list_bases = (
        np.stack(tile["values"]) + np.arange(NUM_PERMUTATIONS) * _VALUE_RANGE
    ) * len(indexed_nodes)
    postings = list_bases[tile["is_listed"]] + np.arange(len(indexed_nodes))[:, None]
    entries = np.sort(np.append(postings, list_bases.max() + len(indexed_nodes)))
    candidates: dict[int, list[int]] = {}
    for probe in np.flatnonzero(is_eligible.any(axis=1)):
        positions = np.flatnonzero(is_eligible[probe]).tolist()
        if matched_positions := list(
            merge_skip(entries, list_bases[probe], positions, min_matches)
        ):
            candidates[int(tile["node"][probe])] = indexed_nodes[
                matched_positions
            ].tolist()
    return {
        partner: [] for partners in candidates.values() for partner in partners
    } | candidates
