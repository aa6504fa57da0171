"""Select high-quality text by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models over hashed features describe the target text and the raw corpus. A
document's importance weight is the ratio of its likelihoods under the two models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh32_intdigest

from loanloom.llm.documents import filter_by_row_keys, row_key, select_texts
from loanloom.llm.scratch import compute_and_persist
from loanloom.llm.words import (
    WordCache,
    lengths_to_offsets,
    cache_per_worker,
    slice_batches,
    sum_segments,
)
from loanloom.operators.ordering import number_rows
from loanloom.sources.storage import materialize

# Word shape: collapse each run of uppercase letters, other letters or digits to one character.
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
_TEXT_START, _REPEATED_WORD = 1, 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Longer texts are sampled by their average log weight per passage of this many words.
PASSAGE_WORDS = 20


@dataclass(frozen=True)
class ImportanceModel:
    """``log(p_target / p_raw)`` for each bucket of hashed features."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target_ids: DataFrame,
        bucket_bits: int = 16,
        prior: float = 10.0,
        max_target_docs: int = 200_000,
    ) -> ImportanceModel:
        """Fit the raw model on all ``docs`` and the target model on those in ``target_ids``.

        At most ``max_target_docs`` labelled ids are used, sampled by hash, to bound the broadcast
        size. Each task emits one row per bucket. The target model is smoothed towards the raw model
        with ``prior`` pseudocounts per bucket, so rare features have a ratio near one. With no
        target documents, every ratio is one.
        """
        num_buckets = 1 << bucket_bits
        get_hasher = cache_per_worker(docs.sparkSession, _FeatureHasher, bucket_bits)

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2 * num_buckets, np.int64)
            for batch in slice_batches(batches):
                features, offsets = get_hasher()(batch["text"])
                target_offset = np.repeat(
                    batch["in_target"].to_numpy() * num_buckets, np.diff(offsets)
                )
                for feature in features:
                    counts += np.bincount(
                        feature + target_offset, minlength=len(counts)
                    )
            raw_counts = counts[:num_buckets] + counts[num_buckets:]
            target_counts = counts[num_buckets:]
            bucket_ids = np.flatnonzero(raw_counts)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "raw": raw_counts[bucket_ids],
                    "target": target_counts[bucket_ids],
                }
            )

        sampled_ids = target_ids.select(col("doc_id").cast("long")).dropna().distinct()
        sampled_ids = sampled_ids.orderBy(xxhash64("doc_id")).limit(max_target_docs)
        totals = (
            select_texts(docs)
            .join(
                broadcast(sampled_ids.withColumn("in_target", lit(1))), "doc_id", "left"
            )
            .fillna({"in_target": 0})
            .mapInArrow(count_features, "bucket long, raw long, target long")
            .groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toArrow()
        )
        bucket_ids, raw_counts, target_counts = (
            column.to_numpy() for column in totals.columns
        )
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        log_ratios = np.zeros(num_buckets)
        log_ratios[bucket_ids] = np.log(
            (target_counts + prior) / (expected_counts + prior)
        )
        return cls(log_ratios)

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``row_key``, ``n_words`` and ``log_weight`` for each row.

        Null or blank text is not a valid sample of either model, so its ``log_weight`` is ``-inf``.
        """
        spark = docs.sparkSession
        bucket_bits = len(self.log_ratios).bit_length() - 1
        get_hasher = cache_per_worker(spark, _FeatureHasher, bucket_bits)
        broadcast_ratios = spark.sparkContext.broadcast(self.log_ratios)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                features, offsets = get_hasher()(batch["text"])
                log_weights = sum_segments(
                    sum(broadcast_ratios.value[feature] for feature in features),
                    offsets,
                )
                word_counts = np.diff(offsets).astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "row_key": batch["row_key"],
                        "n_words": word_counts,
                        "log_weight": np.where(word_counts > 0, log_weights, -np.inf),
                    }
                )

        schema = "doc_id long, row_key binary, n_words long, log_weight double"
        return (
            select_texts(docs)
            .withColumn("row_key", row_key())
            .mapInArrow(score_batches, schema)
        )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    tolerance: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``model.weigh`` with a Gumbel ``key`` and a ``kept`` flag.

    Keeping the top ``k`` keys samples ``k`` documents without replacement, in proportion to their
    weights. Weights are normalised to ``PASSAGE_WORDS`` words; otherwise a long text with one flaw
    would rank below a short text that is all junk. By default, sampling acts as a quality filter:
    ``k`` is the number of documents that could be target text, meaning their normalised log weight
    is at least ``-tolerance`` nats per passage word. Null texts and texts without words are never
    sampled.

    The noise is a hash of the id, text and ``seed``, so task retries are deterministic. Rows with
    the same id and text therefore tie and are kept or dropped together. Empty input returns no
    rows.
    """

    def sample_top_k() -> DataFrame:
        uniform = (shiftrightunsigned(xxhash64("row_key", lit(seed)), 12) + 0.5) / 2**52
        passage_log_weight = col("log_weight") / greatest(
            col("n_words") / PASSAGE_WORDS, lit(1)
        )
        gumbel_key = passage_log_weight - log(-log(uniform))
        scored = materialize(model.weigh(docs).withColumn("key", gumbel_key), "weights")
        non_empty = scored.where("n_words > 0")
        sample_size = (
            non_empty.where(passage_log_weight >= -tolerance * PASSAGE_WORDS).count()
            if k is None
            else k
        )
        ranked = number_rows(
            non_empty.select((-col("key")).alias("order")), [], ["order"], "rank"
        )
        (cutoff,) = (
            ranked.where(col("rank") <= sample_size).agg(-F.max("order")).first()
        )
        return scored.withColumn(
            "kept", col("key") >= (np.inf if cutoff is None else cutoff)
        )

    return compute_and_persist(docs.sparkSession, "resampled", sample_top_k)


def select_documents(
    docs: DataFrame, model: ImportanceModel, k: int | None = None
) -> DataFrame:
    """Return the rows selected by ``resample``, with all their columns."""
    return filter_by_row_keys(docs, resample(docs, model, k).where("kept"))


class _FeatureHasher:
    """Hash each word to four buckets: the unigram and bigram of both the word and its shape.

    Shape features let a small labelled set generalise to unseen words. A word that repeats the
    previous one gets a dedicated shape, since a hashed bigram cannot show that its words are equal.
    """

    def __init__(self, bucket_bits: int):
        self._shift = np.uint32(32 - bucket_bits)
        self._memo = WordCache(_hash_words_and_shapes)

    def __call__(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        packed_hashes = self._memo(tokens.values.filter(is_word)).to_numpy()
        words = (packed_hashes >> np.uint64(32)).astype(np.uint32)
        shapes = packed_hashes.astype(np.uint32)
        text_starts = offsets[offsets < len(words)]

        def lag(hashes: np.ndarray) -> np.ndarray:
            shifted = np.roll(hashes, 1)
            shifted[text_starts] = _TEXT_START
            return shifted

        shapes[words == lag(words)] = _REPEATED_WORD
        ngrams = (
            words,
            shapes,
            lag(words) * _HASH_MULTIPLIER + words,
            lag(shapes) * _HASH_MULTIPLIER + shapes,
        )
        return [ngram * _HASH_MULTIPLIER >> self._shift for ngram in ngrams], offsets


def _hash_words_and_shapes(words: pa.Array) -> pa.Array:
    def hash_strings(strings: pa.Array) -> np.ndarray:
        values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh32_intdigest, values), np.uint64)

    shapes = words
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return pa.array(
        hash_strings(words) << np.uint64(32)
        | hash_strings(shapes) ^ np.uint64(_HASH_MULTIPLIER)
    )
