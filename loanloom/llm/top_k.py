"""Exact inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from loanloom.operators import sizing
from loanloom.sources.storage import materialize

_QUERY_BATCH_SIZE = 32
_INT64_INFO = np.iinfo(np.int64)


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 64.0,
    shard_rows: int = 16_384,
    block_rows: int = 1_024,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each component ``x`` is quantized to
    ``floor(scale * x)`` and the score is the exact inner product; ties go to the smaller id. A
    query never matches its own id, and gets all candidates if there are fewer than ``k``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids are resolved by keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded, and scores are clamped to the signed 64-bit range.

    Each task searches one shard of about ``shard_rows`` candidates for one block of about
    ``block_rows`` queries, and emits up to ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_blocks = queries.count() // block_rows + 1
    num_shards = candidates.count() // shard_rows + 1
    num_partitions = sizing.get_shuffle_partitions(queries.sparkSession)

    def group_by_cell(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(bucket_col, pmod(F.hash("vec_id"), lit(num_buckets)))
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .repartition(num_partitions, "shard", "block")
            .groupBy("shard", "block")
        )

    cogrouped = group_by_cell(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(group_by_cell(candidates, "shard", num_shards, "block", num_blocks))
    local_top_k = cogrouped.applyInArrow(
        lambda block, shard: _search_cell(block, shard, k, scale),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = (
        df.select(col("vec_id").cast("long"), "embedding").dropna().where(is_finite)
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return materialize(deduplicated_df, "vectors")


def _search_cell(block: pa.Table, shard: pa.Table, k: int, scale: float) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        candidate_ids = shard["vec_id"].to_numpy()
        weights, values = _to_exact_matrices(
            block["embedding"], shard["embedding"], scale
        )
        excluded_rows = np.searchsorted(candidate_ids, query_ids)
        excluded_rows[candidate_ids.take(excluded_rows, mode="clip") != query_ids] = -1
        for query_idx, match_idx, _ in threshold_top_k(
            weights, values, excluded_rows, k
        ):
            scores = (
                (weights[query_idx] * values[match_idx])
                .sum(axis=1)
                .clip(_INT64_INFO.min, _INT64_INFO.max)
            )
            results.append(
                np.stack(
                    [
                        query_ids[query_idx],
                        candidate_ids[match_idx],
                        scores.astype(np.int64),
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_exact_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray, scale: float
) -> list[np.ndarray]:
    """Quantize to two equal-width matrices: float64 if all bounds stay exact, else Python ints."""
    columns = [column.combine_chunks() for column in (queries, candidates)]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = int(max(1, *map(np.max, lengths)))
    matrices = [np.zeros((len(column), width)) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        quantized = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
        matrix[np.arange(width) < length[:, None]] = np.nan_to_num(quantized)
    max_weight, max_value = (int(np.abs(matrix).max()) for matrix in matrices)
    if (max_weight * max_value * width + 1) * len(candidates) < 2**53:
        return matrices
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def threshold_top_k(
    weights: np.ndarray, values: np.ndarray, excluded_rows: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield row indices of queries and their top ``k`` matches, with the scan depth reached.

    Each dimension has a list sorted in descending order and, for negative weights, one in
    ascending order. Lists are only read sequentially. An unread entry lies between its list's
    final value and the last value read, which gives every candidate a lower and an upper bound. A
    candidate is pruned once its upper bound is below the k-th largest lower bound, and a query
    terminates when at most ``k`` remain. Bounds encode the row index as their least significant
    digit, so ties go to the earlier row. ``excluded_rows`` holds the candidate row that each query
    must not match, or -1.
    """
    num_rows = len(values)
    weights = np.hstack([np.maximum(weights, 0), np.maximum(-weights, 0)]) * num_rows
    desc_order = np.argsort(-values, axis=0)
    entry_rows = np.hstack([desc_order, desc_order[::-1]])
    entries = np.take_along_axis(np.hstack([values, -values]), entry_rows, axis=0)
    min_values = np.tile(entries[-1], (num_rows, 1))
    batches = np.array_split(
        np.arange(len(weights)), len(weights) // _QUERY_BATCH_SIZE + 1
    )
    pending = [(queries, np.arange(num_rows)) for queries in batches]
    depth = 0
    while pending:
        # Updating the bounds costs more than reading, so each round reads most remaining entries.
        scan_range = slice(depth, depth := num_rows - (num_rows - depth) // 4)
        np.put_along_axis(
            min_values, entry_rows[scan_range], entries[scan_range], axis=0
        )
        max_values, next_pending = np.maximum(min_values, entries[depth - 1]), []
        for queries, rows in pending:
            active_rows = slice(None) if len(rows) == num_rows else rows
            lower, upper = (
                weights[queries] @ bound[active_rows].T - rows
                for bound in (min_values, max_values)
            )
            is_allowed = rows != excluded_rows[queries, None]
            lower[~is_allowed] = -np.inf
            kth_idx = max(len(rows) - k, 0)
            is_candidate = is_allowed & (
                upper >= np.partition(lower, kth_idx, axis=1)[:, [kth_idx]]
            )
            is_done = is_candidate.sum(axis=1) <= k
            query_idx, match_idx = np.nonzero(is_candidate[is_done])
            yield queries[is_done][query_idx], rows[match_idx], depth
            if not is_done.all():
                next_pending.append(
                    (queries[~is_done], rows[is_candidate[~is_done].any(axis=0)])
                )
        pending = next_pending
