"""Near-duplicate detection: generate MinHash candidates, then verify exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    first,
    monotonically_increasing_id,
    struct,
    when,
)

from loanloom.llm import postings
from loanloom.llm.components import UnionFind, components
from loanloom.llm.documents import filter_by_row_keys, row_key, select_texts
from loanloom.llm.minhash import (
    compute_match_threshold,
    extract_shingles,
    compute_signatures,
)
from loanloom.llm.scratch import compute_and_persist
from loanloom.operators import sizing
from loanloom.operators.joins import skew_join
from loanloom.sources.storage import materialize


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
    tile_nodes: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at least
    ``percent``. ``component_id`` is the smallest id in a document's connected component, and the
    document with that id is marked ``kept``. There are no false positives; a pair exactly at the
    threshold is missed with probability at most ``miss_rate``. Each task compares about
    ``tile_nodes`` sets against as many others.

    Null or blank texts have no shingles and match nothing. Duplicate rows get identical results.
    Rows with a null id are matched as usual, but ``component_id`` is null only if the component has
    no other id. Empty input returns no rows.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must lie in 1..100 and shingle_words be positive")

    def mark_rows() -> DataFrame:
        signatures = materialize(compute_signatures(docs, shingle_words), "sketches")
        shingle_sets = materialize(_deduplicate_shingle_sets(signatures), "sets")
        min_matches = compute_match_threshold(percent / 100, miss_rate)
        node_components = _find_components(
            docs, shingle_sets, shingle_words, percent, min_matches, tile_nodes
        )
        return _assign_component_ids(signatures, shingle_sets, node_components)

    return compute_and_persist(docs.sparkSession, "near-copies", mark_rows)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return one row per component: the document with the smallest id, with all its columns."""
    return filter_by_row_keys(
        docs,
        mark_near_duplicates(docs, shingle_words, percent).where("kept"),
        once=True,
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign one ``node`` id per distinct shingle set, so exact duplicates are processed once."""
    return (
        signatures.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_components(
    docs: DataFrame,
    shingle_sets: DataFrame,
    width: int,
    percent: int,
    min_matches: int,
    tile_nodes: int,
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has at least one edge."""
    nodes = materialize(
        postings.compute_prefixes(shingle_sets.drop("digest", "first_id"), min_matches),
        "nodes",
    )
    pivot_assignments = materialize(postings.assign_pivots(nodes), "around")

    def generate_candidates(tiles: DataFrame, labelled_nodes: DataFrame) -> DataFrame:
        return materialize(
            postings.find_candidate_pairs(tiles, labelled_nodes, min_matches, percent),
            "proposed",
        )

    tiles = postings.build_pivot_tiles(pivot_assignments, tile_nodes)
    texts = _materialize_node_texts(
        docs,
        nodes,
        generate_candidates(tiles, postings.with_singleton_components(nodes)),
    )
    pivot_edges = _verify_candidates(texts.where("tile IS NOT NULL"), width, percent)
    initial_components = components(pivot_edges)
    node_pivots = materialize(
        postings.collect_node_pivots(pivot_assignments, initial_components), "standing"
    )
    candidates = generate_candidates(
        postings.build_remaining_tiles(node_pivots, tile_nodes),
        nodes.join(node_pivots, "node"),
    )
    remaining_edges = _verify_candidates(_join_texts(candidates, texts), width, percent)
    return (
        initial_components
        if remaining_edges.isEmpty()
        else components(pivot_edges.union(remaining_edges))
    )


def _materialize_node_texts(
    docs: DataFrame, nodes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Materialize each node's ``text`` once per candidate tile, or once with a null tile if none.

    This avoids a join in the first verification pass. ``is_first`` flags one row per node.
    """
    first_tiles = candidates.groupBy("node").agg(F.min("tile").alias("first_tile"))
    node_keys = nodes.select("node", "row_key").join(first_tiles, "node", "left")
    node_tiles = node_keys.join(candidates, "node", "left").selectExpr(
        "*", "tile <=> first_tile AS is_first"
    )
    texts = select_texts(docs).select(row_key().alias("row_key"), "text")
    return materialize(
        texts.join(node_tiles, "row_key").drop("row_key", "first_tile"), "texts"
    )


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to candidates, shuffling only the needed texts if the node ids can be broadcast."""
    node_texts = texts.where("is_first").select("node", "text")
    candidate_nodes = materialize(candidates.select("node").distinct(), "needed")
    if sizing.is_broadcastable(candidate_nodes):
        node_texts = node_texts.join(candidate_nodes, "node", "semi")
    return candidates.join(node_texts, "node")


def _verify_candidates(candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Materialize the verified edges. Each text is shuffled once per tile, not once per pair."""
    member = struct("node", "partners", col("text").cast("binary").alias("text"))
    tiles = candidates.groupBy("tile").agg(collect_set(member).alias("members"))
    verify = partial(_verify_batches, width=width, percent=percent)
    return materialize(tiles.mapInArrow(verify, "node long, neighbour long"), "links")


def _verify_batches(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for tile in batch["members"]
            for edge in _find_similar_pairs(tile.as_py(), width, percent)
        ]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"node": endpoints[:, 0], "neighbour": endpoints[:, 1]})


def _find_similar_pairs(
    members: list[dict], width: int, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate pairs that meet the threshold, skipping those already connected in the tile.

    Shingles are mapped to tile-local integer ids, so sets are compact and compared without hashing.
    """
    shingle_ids = {}
    id_counter = count()
    shingle_sets = {}
    for member in members:
        shingles = extract_shingles(member["text"], width)
        shingle_sets[member["node"]] = np.fromiter(
            map(shingle_ids.setdefault, shingles, id_counter), np.uint32
        )
    shingle_mask = np.zeros(next(id_counter), bool)
    union_find = UnionFind()
    for member in members:
        node = member["node"]
        shingle_mask[shingle_sets[node]] = True
        for partner in member["partners"]:
            if union_find.find(node) != union_find.find(partner):
                overlap = np.count_nonzero(shingle_mask[shingle_sets[partner]])
                if 100 * overlap >= percent * (
                    len(shingle_sets[node]) + len(shingle_sets[partner]) - overlap
                ):
                    union_find.union(node, partner)
                    yield node, partner
        shingle_mask[shingle_sets[node]] = False


def _assign_component_ids(
    signatures: DataFrame, shingle_sets: DataFrame, node_components: DataFrame
) -> DataFrame:
    members = postings.with_components(
        shingle_sets.select("digest", "node", "first_id"), node_components
    )
    members = materialize(members, "members")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("least_id"), F.count("*").alias("members")
    )
    ids_by_digest = skew_join(
        members,
        materialize(component_ids, "names"),
        ["component"],
        "inner",
        "node",
        "members",
    )
    ids_by_digest = materialize(ids_by_digest.select("digest", "least_id"), "named")
    component_id = when(col("size") > 0, col("least_id")).otherwise(col("doc_id"))
    return skew_join(
        signatures.drop("signature"), ids_by_digest, ["digest"], "left", "row_key"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        "row_key",
    )
