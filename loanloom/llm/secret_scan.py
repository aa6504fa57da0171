"""Detect credentials by pattern matching and randomness scoring, entirely in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from loanloom.llm import spans
from loanloom.llm.documents import select_texts, text_or_empty
from loanloom.llm.randomness import RandomnessModel

SECRET_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
REDACTION_PLACEHOLDER = "<redacted>"

# Requires odds of about 160,000 to 1, since long words are far more common than keys.
MIN_LOG_RATIO = 12.0

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_LONG_STRING_PATTERN = r"[A-Za-z0-9+/_-]{16,}+(?:={1,2}+(?![A-Za-z0-9\x22']))?"


def find_secret_spans(
    text: Column, model: RandomnessModel, min_log_ratio: float
) -> Column:
    """Return the spans of the secrets in a text, ordered by start and then by kind.

    Three kinds are matched independently and may overlap: an assignment of six or more
    characters to a name like ``password``, an access key id, and 24 or more hex digits. The kind
    ``random`` covers any other string of 16 or more characters that contains a letter and has a
    log-likelihood ratio of at least ``min_log_ratio``.
    """

    def is_random(span: Column) -> Column:
        ratio = model.log_likelihood_ratio(replace(span["value"], lit("=")))
        return span["value"].rlike("[A-Za-z]") & (ratio >= min_log_ratio)

    def match_patterns(long_strings: Column) -> Column:
        assignments = spans.find(
            text, _ASSIGNMENT_PATTERN, "assign", text.contains("=") | text.contains(":")
        )
        return concat(
            F.filter(assignments, lambda span: _assigned_value_length(span) >= 6),
            spans.find(text, _ACCESS_KEY_PATTERN, "access", size(long_strings) > 0),
            spans.find(
                text,
                _HEX_PATTERN,
                "hex",
                exists(long_strings, lambda s: s["value"].rlike(_HEX_PATTERN)),
            ),
        )

    def add_random_spans(matches: Column, long_strings: Column) -> Column:
        keyed_spans = transform(
            concat(
                matches,
                spans.drop_contained_spans(F.filter(long_strings, is_random), matches),
            ),
            lambda span, index: struct(
                span["start"], index.alias("place"), span.alias("span")
            ),
        )
        return sort_array(keyed_spans)["span"]

    return spans.bind(
        spans.find(text, _LONG_STRING_PATTERN, RANDOM_KIND),
        lambda candidates: spans.bind(
            match_patterns(candidates),
            lambda matches: add_random_spans(matches, candidates),
        ),
    )


def scan(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for each row, without a shuffle.

    Null or empty texts have no spans, and long texts are never truncated. Duplicate rows and
    null ids are processed like any other row. An empty input returns no rows.
    """
    secret_spans = find_secret_spans(col("text"), model, min_log_ratio)
    return select_texts(docs).select("doc_id", secret_spans.alias("spans"))


def redact(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Replace every secret with ``<redacted>``, leaving null and secret-free texts unchanged.

    In an assignment only the value is redacted. ``n_chars``, if present, is recomputed for
    changed rows.
    """
    secret_spans = find_secret_spans(text_or_empty(), model, min_log_ratio)
    redacted_text = spans.replace(
        col("text").cast("string"), secret_spans, _replacement_text
    )
    redacted_df = docs.select(struct("*").alias("row"), redacted_text.alias("cleaned"))
    text, row = col("cleaned"), col("row")
    updates = {
        "text": text,
        "n_chars": when(text != row["text"], length(text)).otherwise(row["n_chars"]),
    }
    return redacted_df.select(
        *(updates.get(name, row[name]).alias(name) for name in docs.columns)
    )


def _assigned_value_length(span: Column) -> Column:
    return length(regexp_extract(span["value"], _ASSIGNMENT_PATTERN, 2))


def _replacement_text(span: Column) -> Column:
    prefix = left(span["value"], length(span["value"]) - _assigned_value_length(span))
    return concat(
        when(span["kind"] == "assign", prefix).otherwise(""), lit(REDACTION_PLACEHOLDER)
    )
