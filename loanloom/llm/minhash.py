"""Word shingles and their MinHash signatures."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from loanloom.llm.documents import row_key, select_texts
from loanloom.llm.perfect_hash import compute_fingerprints
from loanloom.llm.words import slice_batches

NUM_PERMUTATIONS = 128

_MULTIPLIERS = np.array(
    [[xxh3_64_intdigest(b"", seed) | 1] for seed in range(NUM_PERMUTATIONS)], np.uint64
)
_SHINGLE_BATCH_SIZE = 1024


def extract_shingles(text: bytes, width: int) -> set[bytes]:
    """Return the distinct shingles of ``width`` consecutive words.

    A shorter text yields one shingle and a blank text yields none. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes, using a rolling hash over the word hashes."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    rolling_hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        rolling_hashes = rolling_hashes[:-1] * _MULTIPLIERS[0] + word_hashes[offset:]
    hashes = np.sort(compute_fingerprints(rolling_hashes))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_match_threshold(similarity: float, false_negative_rate: float) -> int:
    """Return the most MinHash matches that can be required within ``false_negative_rate``.

    The rate applies to pairs at exactly ``similarity``; more similar pairs are missed far less
    often. The threshold is always at least 1.
    """
    binomial_pmf = (
        math.comb(NUM_PERMUTATIONS, n)
        * similarity**n
        * (1 - similarity) ** (NUM_PERMUTATIONS - n)
        for n in range(NUM_PERMUTATIONS)
    )
    return max(1, sum(cdf <= false_negative_rate for cdf in accumulate(binomial_pmf)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature, encoding the permutation index in each value's low bits."""
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = _MULTIPLIERS * hashes[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return (min_hashes >> np.uint64(8)).astype(np.int64) * NUM_PERMUTATIONS + np.arange(
        NUM_PERMUTATIONS
    )


def compute_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Compute the MinHash signature of each document.

    Returns ``row_key``, ``doc_id``, and the shingle set's ``size``, ``digest`` and ``signature``.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            shingle_hashes = [hash_shingles(text, width) for text in texts]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "doc_id": batch["doc_id"],
                    "size": [len(hashes) for hashes in shingle_hashes],
                    "digest": [
                        xxh3_128_digest(hashes.tobytes()) for hashes in shingle_hashes
                    ],
                    "signature": [signature(hashes) for hashes in shingle_hashes],
                }
            )

    schema = (
        "row_key binary, doc_id long, size long, digest binary, signature array<long>"
    )
    return (
        select_texts(docs)
        .withColumn("row_key", row_key())
        .mapInArrow(sketch_batches, schema)
    )
