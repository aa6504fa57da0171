"""Redact PII, and the terms that can re-identify it, using only Spark SQL.

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers.
Corpus statistics then identify other terms that reveal them (Sánchez and Batet, 2016). A term's
*disclosure* is the fraction of an entity's information content that the term conveys::

    PMI(entity; term) / IC(entity)  =  log(p(entity | term) / p(entity)) / -log p(entity)

It is 1 for a term that never occurs without the entity, such as a name next to an address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from loanloom.llm import spans
from loanloom.llm.documents import row_key, select_texts, text_or_empty
from loanloom.llm.scratch import compute_and_persist
from loanloom.operators.joins import skew_join
from loanloom.sources.storage import materialize

ENTITY_KINDS = ("email", "ip", "card", "phone")
REMOVED = "identifier"
GENERALISED = "quasi_identifier"

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET_PATTERN = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"
_BOUNDARY_TERM_PATTERN = (
    rf"^{_TERM_PATTERN}|(?<!{_TERM_CHAR_PATTERN}){_TERM_PATTERN}+\z"
)

# Broadcast up to this many revealing terms. Above the limit, the documents' terms are shuffled.
_MAX_BROADCAST_TERMS = 2_000_000


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for classifying a term as revealing.

    A term co-occurs with an entity if it lies within ``context_chars`` of it. It must do so in at
    least ``min_contexts`` independent contexts, since copies of one chance co-occurrence are not
    evidence. A term is replaced by its class once its disclosure reaches ``generalise_at``, and
    removed once it reaches ``remove_at``.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    context_chars: int = 60
    min_contexts: int = 3


def find_entity_spans(text: Column) -> Column:
    """Return the spans of protected entities, ordered by kind (``ENTITY_KINDS``), then by start.

    Each kind is matched independently, so spans of different kinds may overlap. A match that fails
    validation is dropped entirely: IP addresses need octets up to 255, card numbers 13 to 19 digits
    and a valid Luhn checksum, and phone numbers 9 to 15 digits.
    """
    emails = spans.find(text, _EMAIL_PATTERN, "email")
    numbers = concat(
        F.filter(spans.find(text, _IP_PATTERN, "ip"), _is_ip_address),
        F.filter(
            spans.find(text, _CARD_PATTERN, "card"),
            lambda s: spans.bind(_extract_digits(s), _is_card_number),
        ),
        F.filter(
            spans.find(text, _PHONE_PATTERN, "phone"),
            lambda s: length(_extract_digits(s)).between(9, 15),
        ),
    )
    return concat(
        when(text.contains("@"), emails).otherwise(spans.empty_spans()),
        when(text.rlike("[0-9]"), numbers).otherwise(spans.empty_spans()),
    )


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each lowercased ``term`` whose ``disclosure`` of any entity meets the policy threshold.

    Statistics cover all documents. Identical contexts count once as evidence for a term, while
    every document in which the term appears only outside the entity's context lowers its score.
    """
    texts = select_texts(docs)
    return compute_and_persist(
        docs.sparkSession, "terms", lambda: _compute_disclosure_scores(texts, policy)
    )


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the redacted ``spans`` for each row.

    Entity spans are listed first and are replaced with ``<email>``, ``<ip>``, ``<card>`` or
    ``<phone>``. Revealing terms follow and are redacted wherever they occur: identifiers are
    removed, and quasi-identifiers are replaced with ``<name>``, ``<number>`` or ``<word>``.
    ``terms`` may be the result of ``find_revealing_terms`` on another corpus; by default it is
    computed from ``docs``.

    Null text is treated as empty, and texts are scanned in full regardless of length. Duplicate
    rows and null ids are processed like any other. Empty input returns no rows.
    """
    terms = find_revealing_terms(docs, policy) if terms is None else terms
    rows = select_texts(docs).withColumn("row_key", row_key())
    disclosure = col("disclosure")
    terms = terms.select("term", disclosure).where(disclosure >= policy.generalise_at)
    matched_terms = (
        rows.select("row_key", explode(_extract_terms(col("text"))).alias("term"))
        .join(
            broadcast(terms) if terms.count() <= _MAX_BROADCAST_TERMS else terms, "term"
        )
        .groupBy("row_key")
        .agg(
            collect_set(when(disclosure >= policy.remove_at, col("term"))).alias(
                REMOVED
            ),
            collect_set(when(disclosure < policy.remove_at, col("term"))).alias(
                GENERALISED
            ),
        )
    )

    def append_term_spans(entity_spans: Column) -> Column:
        term_spans = (
            _find_term_spans(kind, entity_spans) for kind in (REMOVED, GENERALISED)
        )
        return concat(entity_spans, *term_spans)

    annotated = rows.join(
        materialize(matched_terms, "present"), "row_key", "left"
    ).select(
        "doc_id",
        "text",
        spans.bind(find_entity_spans(col("text")), append_term_spans).alias("spans"),
    )
    return annotated.withColumn(
        "text", spans.replace(col("text"), col("spans"), _replacement_text)
    )


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span["value"], "[^0-9]", "")


def _is_ip_address(span: Column) -> Column:
    return forall(
        split(span["value"], r"\."), lambda octet: octet.rlike(_OCTET_PATTERN)
    )


def _is_card_number(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_values = transform(split(reverse(digits), ""), luhn_value)
    passes_luhn = aggregate(luhn_values, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(digits).between(13, 19), passes_luhn).otherwise(False)


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _extract_mentions(texts: DataFrame, context_chars: int) -> DataFrame:
    """Return ``row_key``, ``entity`` and the surrounding ``terms`` for every entity mention."""

    def build_mention(span: Column, excerpt) -> Column:
        is_number = span["kind"].isin("card", "phone")
        normalised_value = when(is_number, _extract_digits(span)).otherwise(
            lower(span["value"])
        )
        # Read one extra character on each side to detect terms truncated by the window.
        window = excerpt(span["start"], span["end"] + 2 * context_chars + 2)
        trimmed_window = regexp_replace(window, _BOUNDARY_TERM_PATTERN, "")
        return struct(
            xxhash64(span["kind"], normalised_value).alias("entity"),
            sort_array(_extract_terms(trimmed_window)).alias("terms"),
        )

    def build_mentions(entity_spans: Column) -> Column:
        padding = lit(" " * (context_chars + 1))
        mention_structs = spans.with_excerpts(
            concat(padding, "text", padding),
            lambda excerpt: transform(
                entity_spans, lambda span: build_mention(span, excerpt)
            ),
        )
        return when(size(entity_spans) > 0, mention_structs)

    mentions = spans.bind(find_entity_spans(text_or_empty()), build_mentions)
    return texts.select(row_key().alias("row_key"), "text").select(
        "row_key", inline(mentions)
    )


def _compute_disclosure_scores(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    mentions = materialize(_extract_mentions(texts, policy.context_chars), "mentions")
    contexts = mentions.select("entity", "terms").distinct()
    contexts = materialize(
        contexts.withColumn("context", xxhash64("terms")), "contexts"
    )
    cooccurrences = _count_cooccurrences(contexts, policy.min_contexts)
    nearby_doc_counts = (
        mentions.select("entity", "row_key", explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(count_distinct("row_key").alias("nearby_docs"))
    )
    pairs = materialize(
        cooccurrences.join(nearby_doc_counts, ["entity", "term"]), "pairs"
    )
    entity_counts = contexts.groupBy("entity").agg(count("*").alias("entity_contexts"))
    doc_frequencies = (
        texts.select(explode(_extract_terms(col("text"))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("term_docs"))
        .join(pairs.select("term").distinct(), "term")
    )
    pairs = skew_join(
        pairs, materialize(entity_counts, "entities"), ["entity"], spread_by="term"
    )
    pairs = skew_join(
        pairs, materialize(doc_frequencies, "frequencies"), ["term"], spread_by="entity"
    )
    pair_count = col("together")
    contexts = col("entity_contexts")
    p_entity_given_term = pair_count / (
        pair_count + greatest(expr("term_docs - nearby_docs"), lit(0))
    )
    information_content = -log(contexts / (contexts + texts.count()))
    return (
        pairs.groupBy("term")
        .agg(
            F.max(1 + log(p_entity_given_term) / information_content).alias(
                "disclosure"
            )
        )
        .where(col("disclosure") >= policy.generalise_at)
    )


def _count_cooccurrences(contexts: DataFrame, min_contexts: int) -> DataFrame:
    """Count shared contexts (``together``) per ``entity`` and ``term``, if enough are independent.

    Near-duplicates of a passage are distinct contexts but not independent evidence. A context whose
    typical term occurs in ``n`` of the entity's contexts therefore has a weight of ``1/n`` towards
    ``min_contexts``.
    """
    occurrences = contexts.select("entity", "context", explode("terms").alias("term"))
    counts = occurrences.groupBy("entity", "term").agg(count("*").alias("together"))
    counts = materialize(counts, "counts")
    with_counts = skew_join(
        occurrences,
        counts,
        ["entity", "term"],
        spread_by="context",
        counted_in="together",
    )
    typical_count = get("uses", (size("uses") / 3).cast("int"))["together"]
    return (
        with_counts.groupBy("entity", "context")
        .agg(sort_array(collect_list(struct("together", "term"))).alias("uses"))
        .select("entity", (1 / typical_count).alias("weight"), inline("uses"))
        .groupBy("entity", "term", "together")
        .agg(F.round(F.sum("weight"), 6).alias("different"))
        .where(col("different") >= min_contexts)
    )


def _find_term_spans(kind: str, entity_spans: Column) -> Column:
    """Return spans of the terms listed in the ``kind`` column, excluding those inside an entity."""
    words = spans.find(col("text"), _TERM_PATTERN, kind)
    term_spans = F.filter(
        words, lambda word: array_contains(kind, lower(word["value"]))
    )
    return when(
        size(kind) > 0, spans.drop_contained_spans(term_spans, entity_spans)
    ).otherwise(spans.empty_spans())


def _replacement_text(span: Column) -> Column:
    return (
        when(span["kind"] == REMOVED, "")
        .when(span["kind"] != GENERALISED, concat(lit("<"), span["kind"], lit(">")))
        .when(span["value"].rlike(r"\p{N}"), "<number>")
        .when(span["value"].rlike(r"^\p{Lu}"), "<name>")
        .otherwise("<word>")
    )
