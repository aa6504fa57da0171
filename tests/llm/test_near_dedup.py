from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from loanloom.llm import minhash, near_dedup, postings, queries
from loanloom.llm.components import components
from loanloom.sources.storage import materialize
from loanloom.sources.tables import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpora import (
    mutate_text,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

MATCH_THRESHOLD = minhash.compute_match_threshold(0.8, 1e-6)


def make_near_duplicate_clusters():
    """Build a tight cluster, a borderline cluster, a transitive chain, and pairs at the threshold."""
    texts = [mutate_text(generate_text(1, 200), n, 2) for n in range(30)]
    texts += [mutate_text(generate_text(2, 100), n, 1 + n % 8) for n in range(40)]
    texts += [
        " ".join(f"w{n}" for n in range(start, start + 60))
        for start in range(0, 100, 5)
    ]
    texts += ["a b c d e", "A b c d e f", "p q r s", "p q r s t", "ONE", "No  ID"]
    return list(enumerate(texts, 100))


def build_nodes(spark, rows):
    signatures_df = minhash.compute_signatures(
        make_documents_df(spark, rows), 2
    ).withColumn("node", col("doc_id"))
    signatures_df = materialize(signatures_df, "sets")
    nodes = materialize(
        postings.compute_prefixes(signatures_df, MATCH_THRESHOLD), "nodes"
    )
    return signatures_df, nodes, materialize(postings.assign_pivots(nodes), "around")


def test_marks_clusters_and_edge_case_rows_with_small_tiles(spark, cramped):
    rows = [*make_near_duplicate_clusters(), *make_edge_case_rows()]
    marked = near_dedup.mark_near_duplicates(
        make_documents_df(spark, rows), shingle_words=2, tile_nodes=6
    )
    assert_rows_equal(marked.drop("row_key"), find_near_duplicate_groups(rows, 2))


def test_drop_near_duplicates_keeps_blank_texts_and_one_copy_of_duplicate_row(spark):
    text = generate_text(1, 200)
    retained_rows = [(1, text), (3, None), (4, None), (5, " "), (None, "no id")]
    docs = make_documents_df(
        spark,
        [*retained_rows, (1, text), (2, mutate_text(text, 0, 1)), (None, text.upper())],
    )
    assert_rows_equal(
        near_dedup.drop_near_duplicates(docs),
        make_documents_df(spark, retained_rows).collect(),
    )


def test_handles_empty_input(spark):
    assert_rows_equal(near_dedup.mark_near_duplicates(make_documents_df(spark, [])), [])


def test_candidates_are_exactly_the_pairs_meeting_match_threshold(spark):
    signatures_df, nodes, pivot_assignments = build_nodes(
        spark, make_near_duplicate_clusters()
    )
    singletons = postings.with_singleton_components(nodes)
    node_pivots = postings.collect_node_pivots(
        pivot_assignments, singletons.select("node", "component")
    )
    rounds = [
        (postings.build_pivot_tiles(pivot_assignments, 7), singletons),
        (
            postings.build_remaining_tiles(node_pivots, 7),
            nodes.join(node_pivots, "node"),
        ),
    ]
    candidates = [
        row
        for inputs in rounds
        for row in postings.find_candidate_pairs(*inputs, MATCH_THRESHOLD, 1).collect()
    ]
    signatures = {row.node: set(row.signature) for row in signatures_df.collect()}
    assert {
        frozenset((row.node, partner)) for row in candidates for partner in row.partners
    } == {
        frozenset((a, b))
        for a, b in combinations(signatures, 2)
        if len(signatures[a] & signatures[b]) >= MATCH_THRESHOLD
    }


def test_large_cluster_needs_few_comparisons_per_member(spark):
    _, nodes, pivot_assignments = build_nodes(
        spark, [(n, mutate_text(generate_text(1, 200), n, 2)) for n in range(600)]
    )
    assert (
        postings.build_pivot_tiles(pivot_assignments, 128)
        .agg(F.sum(size("others")))
        .first()[0]
        < 3 * 600
    )
    connected = postings.collect_node_pivots(
        pivot_assignments, nodes.selectExpr("node", "0 AS component")
    )
    assert postings.build_remaining_tiles(connected, 128).isEmpty()


def test_texts_without_common_shingles_are_never_paired(spark):
    rows = [
        (n, " ".join(f"{n // 2}-{word}" for word in range(60 + n % 2)))
        for n in range(200)
    ]
    _, _, pivot_assignments = build_nodes(spark, rows)
    assert {(row.pivot // 2, row.node // 2) for row in pivot_assignments.collect()} == {
        (n, n) for n in range(100)
    }


def test_signature_match_counts_have_binomial_mean_and_variance():
    rng = np.random.default_rng(0)
    match_counts = [
        np.sum(minhash.signature(hashes[:90]) == minhash.signature(hashes[10:]))
        for hashes in rng.integers(0, 2**64, (4000, 100), np.uint64)
    ]
    assert np.mean(match_counts) == pytest.approx(128 * 0.8, rel=0.005)
    assert np.var(match_counts) == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert min(match_counts) >= MATCH_THRESHOLD


def test_merges_connected_components_across_tasks(spark):
    edges = [(n, n + 2) for n in range(20)]
    components_df = components(
        create_small_df(spark, edges, "node long, neighbour long"), links_per_task=8
    )
    assert_rows_equal(
        components_df.selectExpr("node", "component % 2"),
        [(n, n % 2) for n in range(22)],
    )
    assert components_df.select("component").distinct().count() == 2


def test_near_dedup_query_matches_reference(spark, small_dir):
    expected = find_near_duplicate_groups(read_stored_rows(small_dir), 2)
    assert_rows_equal(queries.near_copy_groups(spark, small_dir), expected)
