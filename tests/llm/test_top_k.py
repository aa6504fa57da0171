import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from loanloom.llm import queries, top_k
from loanloom.llm.queries_sql import NEAREST_EMBEDDINGS
from loanloom.sources.tables import create_small_df
from tests.comparing import assert_matches_sql, assert_rows_equal

SHAPES = st.tuples(st.integers(1, 70), st.integers(1, 4))


def vectors(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit("x") for name in ("shard", "block", "score", "rank")}
    )


def brute_force_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id, query_vector in quantized.items():
        scores = [
            (-sum(map(int.__mul__, query_vector, quantized[n])), n)
            for n in quantized
            if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@settings(deadline=None)
@given(values=arrays(float, SHAPES, elements=st.integers(-3, 3)), k=st.integers(1, 6))
def test_threshold_top_k_is_exact_with_ties(values, k):
    indices = np.arange(len(values))
    rounds = top_k.threshold_top_k(values, values, indices, k)
    actual = sorted(
        pair
        for query_ids, neighbour_ids, _ in rounds
        for pair in zip(query_ids, neighbour_ids)
    )
    ranked = np.argsort(-values @ values.T, kind="stable")
    assert actual == sorted(
        (n, other) for n in indices for other in ranked[n][ranked[n] != n][:k]
    )


def test_threshold_top_k_stops_early_when_no_unseen_candidate_can_qualify():
    values = np.repeat(np.arange(1000.0), 3).reshape(-1, 3)
    ((_, neighbour_ids, depth),) = top_k.threshold_top_k(
        np.ones((1, 3)), values, np.array([-1]), 2
    )
    assert list(neighbour_ids) == [998, 999]
    assert depth < 1000


def test_search_handles_edge_case_vectors_across_shards(spark):
    rng = np.random.default_rng(3)
    valid_rows = list(enumerate(rng.normal(0, 0.05, (60, 5)).tolist(), -5))
    valid_rows += [(n, [0.1] * 5) for n in range(100, 130)]
    valid_rows += [
        (200, []),
        (201, [-1e-30]),
        (202, [0.5] * 300),
        (203, [1e13, 0.3, -0.7]),
    ]
    invalid_rows = [
        (300, None),
        (301, [None, 1.0]),
        (302, [math.nan]),
        (303, [-math.inf]),
    ]
    df = vectors(spark, [*valid_rows, *valid_rows[:3], *invalid_rows, (None, [1.0])])
    assert_rows_equal(
        top_k.search(df, df, 7, shard_rows=25, block_rows=40),
        brute_force_top_k(valid_rows, 7),
    )


def test_search_handles_fewer_than_k_candidates_and_int64_overflow(spark):
    df = vectors(spark, [(1, [1e30]), (2, [1e30])])
    assert_rows_equal(
        top_k.search(df, df, 20), [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)]
    )


def test_search_returns_no_rows_for_empty_or_single_vector_input(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    for inputs in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert_rows_equal(top_k.search(*inputs, 3), [])


def test_nearest_embeddings_job_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, small_dir), small_dir, NEAREST_EMBEDDINGS
    )
