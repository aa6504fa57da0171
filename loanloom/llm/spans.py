"""Find and replace text spans using only Spark SQL expressions.

A span is a struct of ``start``, ``end``, ``kind`` and ``value``. Offsets are zero-based, count code
points, and exclude the end. No expression here is quadratic in text length or match count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def empty_spans() -> Column:
    return array().cast(_SPAN_ARRAY_TYPE)


def find(
    text: Column, pattern: str, kind: str, prefilter: Column | None = None
) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans.

    The pattern must not match the empty string. Spark returns the matches and the gaps between
    them, so offsets are computed as the cumulative sum of their lengths. ``prefilter`` is a cheap
    predicate that must be true for every text containing a match.
    """

    def build_span(value: Column, end: Column) -> Column:
        fields = {
            "start": end - length(value),
            "end": end,
            "kind": lit(kind),
            "value": value,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(matches, _prefix_scan(lengths, lambda a, b: a + b), build_span)
        return when(size(matches) > 0, spans).otherwise(empty_spans())

    matched_spans = bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return (
        matched_spans
        if prefilter is None
        else when(prefilter, matched_spans).otherwise(empty_spans())
    )


def drop_contained_spans(spans: Column, others: Column) -> Column:
    """Drop spans that are fully contained in one of ``others``. ``spans`` must be disjoint."""

    def tag_spans(source: Column, is_own: bool) -> Column:
        return transform(
            source,
            lambda s: struct(s["start"], lit(is_own).alias("is_own"), s.alias("span")),
        )

    def filter_uncontained(merged: Column) -> Column:
        ends = transform(
            merged, lambda s: when(s["is_own"], 0).otherwise(s["span"]["end"])
        )
        uncontained = zip_with(
            merged,
            _prefix_scan(ends, greatest),
            lambda s, max_end: when(
                s["is_own"] & (s["span"]["end"] > max_end), s["span"]
            ),
        )
        return array_compact(uncontained)

    return bind(
        sort_array(concat(tag_spans(others, False), tag_spans(spans, True))),
        filter_uncontained,
    )


def with_excerpts(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Return ``body(excerpt)``, where ``excerpt(start, end)`` slices the text without a scan."""

    def apply_body(utf32_bytes: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return body(excerpt)

    return bind(encode(text, "UTF-32"), apply_body)


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. Overlapping spans are merged into the first."""

    def rewrite(
        sorted_spans: Column, max_ends: Column, excerpt: Callable[..., Column]
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(excerpt(prev_end, span["start"]), replacement(span))
            return when(span["start"] >= prev_end, segment)

        tail = excerpt(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def replace_sorted(sorted_spans: Column) -> Column:
        rewritten = bind(
            _prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: with_excerpts(
                text, lambda excerpt: rewrite(sorted_spans, max_ends, excerpt)
            ),
        )
        return when(size(sorted_spans) > 0, rewritten).otherwise(text)

    return bind(sort_array(spans), replace_sorted)


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, doubling the stride each pass."""

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def run_passes(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(exponents, initial, scan_pass)

    return bind(values, run_passes)
