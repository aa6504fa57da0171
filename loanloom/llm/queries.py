"""Jobs that run each corpus operator over the full tables in a data directory.

Large outputs, such as token ids and texts, are reported as checksums so that runs can be
compared. The operators themselves return the full outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from loanloom.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    packing,
    pii,
    quality,
    secret_scan,
    spans,
    token_store,
    top_k,
    unigram,
)
from loanloom.llm.documents import read_documents
from loanloom.llm.randomness import RandomnessModel, generate_labelled_samples
from loanloom.llm.tokenizing import resolve_tokenizer_path
from loanloom.sources.storage import resolve_output_folder
from loanloom.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of two-word shingles."""
    docs = read_documents(spark, data_dir)
    return near_dedup.mark_near_duplicates(docs, shingle_words=2, percent=80).drop(
        "row_key"
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Encode with word-end BPE, append end id 1, split to the sequence length and add a CRC-32."""
    encoded = bpe.encode(docs, resolve_tokenizer_path(WORD_VOCABULARY))
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, end_id=1)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 4,096 tokens and return their positions."""
    pieces = training_pieces(read_documents(spark, data_dir))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode(
        docs, resolve_tokenizer_path(WORD_VOCABULARY), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as binary shards, then read each one back through the index."""
    docs = read_table(spark, data_dir, "documents")
    path = f"{resolve_output_folder(spark, output)}/tokens"
    store = token_store.write_store(
        docs, path, resolve_tokenizer_path(BYTE_VOCABULARY), end_id=2
    )
    fetched = store.fetch(docs)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copy_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group exact duplicates after whitespace normalization and flag the document to keep."""
    path = f"{resolve_output_folder(spark, output)}/copies"
    return exact_dedup.mark_duplicates(read_documents(spark, data_dir), path)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using unigram segmentation with the SentencePiece vocabulary."""
    vocabulary = unigram.Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY)
    )
    return unigram.count_tokens(read_documents(spark, data_dir), vocabulary)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind and the spans of PII and terms that reveal it."""
    return _build_span_report(
        pii.sanitise(read_documents(spark, data_dir)), pii.ENTITY_KINDS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k.search(vectors.where(col("vec_id") % 20 == 0), vectors, k=20, scale=64)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.ImportanceModel:
    """Fit an importance model targeting the ``docs`` marked high quality in ``labels``."""
    positive_labels = read_table(spark, data_dir, "labels").where(col("quality") == 1)
    return quality.ImportanceModel.fit(docs, positive_labels)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it."""
    docs = read_documents(spark, data_dir)
    resampled = quality.resample(docs, fit_quality_model(spark, docs, data_dir))
    return resampled.select(
        "doc_id", "kept", "log_weight", col("key").alias("gumbel_key")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind and the spans of secrets and random strings."""
    docs = read_documents(spark, data_dir)
    model = RandomnessModel.fit(generate_labelled_samples(docs))
    return _build_span_report(secret_scan.scan(docs, model), secret_scan.SECRET_KINDS)


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return counts and a SHA-256 of the spans of the pattern-based ``kinds``, plus all spans."""
    all_spans = col("spans")
    return detections.select(
        "doc_id",
        *(
            size(spans.filter_by_kind(all_spans, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(spans.format_spans(spans.filter_by_kind(all_spans, kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(all_spans).alias("spans"),
    )
