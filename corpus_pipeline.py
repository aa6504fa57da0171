"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input schema,
including any extra columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm import exact_dedup, near_dedup, packing, quality, queries, secret_scan
from loanloom.llm.documents import read_documents
from loanloom.llm.randomness import RandomnessModel, generate_labelled_samples
from loanloom.llm.scratch import compute_and_persist


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null or blank texts and documents that the quality model rejects.

    Duplicate rows are kept or dropped together. If no document is labelled good, every text that
    contains words is kept.
    """
    return quality.select_documents(
        docs, queries.fit_quality_model(spark, docs, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id. Null counts as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Null and blank texts never match other documents and are kept. Duplicate rows are kept once.
    """
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and random-looking strings. No rows are dropped; null text stays null."""
    return secret_scan.redact(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields one chunk holding only the end-of-text id; a long text is split
    into as many chunks as needed. Use ``packing.assemble_sequences`` to concatenate the chunks.
    """
    packed_df = packing.pack_pieces(
        queries.training_pieces(docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, persisting each output as Parquet on shared storage.

    Each stage's input is computed inside that stage's scratch scope, so it is cleaned up when the
    stage finishes.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_documents(spark, sf_dir)
        name, stage = STAGES[num_stages - 1]
        return compute_and_persist(
            spark, name, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
