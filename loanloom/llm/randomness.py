"""Classify strings as random or identifiers with two character Markov models in Spark SQL."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    format_string,
    get,
    initcap,
    instr,
    left,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from loanloom.llm.documents import select_texts
from loanloom.llm.spans import bind

# State 0 represents the start of a string and any character outside this alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

# Common programming terms, so the model learns code identifiers even from a prose-only corpus.
_CODE_WORDS = """
    abstract access account adapter add address allocate application array async attribute auth
    backup base batch block body box buffer build bytes cache callback change check child class
    client close column command config connection content context controller copy count create
    current data database debug default delete deploy directory display document download element
    enable encode error event exception execute export factory fetch field file filter find flag
    format frame function get global graph group handler hash header helper host http image index
    initialize input instance interface item java job json key label layout length library limit
    link list load local lock log manager map max memory message method model module name network
    next node null number object offset open option output package page parse path policy pool
    process project property provider proxy public query queue read record remove request resource
    response result retry row runtime schema search server service session set size source sql
    start state status storage stream string sync system table task template test text thread
    timeout type update url user utils validate value version view widget window worker wrapper
    write xml zone
""".split()
_PHRASE_PATTERN = r"(?<!\S)[A-Za-z]{2,30} [A-Za-z]{2,30} [A-Za-z]{2,30}(?!\S)"
_PHRASES_PER_DOC = 10


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition ``log p(next | previous)`` for random strings minus that for identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
        """Train on all rows where both ``sample`` and ``is_random`` are non-null.

        Only the transition counts (fewer than 10,000 rows) are collected to the driver. With no
        samples the two models are identical, and every string scores zero.
        """
        transitions = samples.dropna(subset=["sample", "is_random"]).select(
            "is_random", explode(_extract_transitions(col("sample"))).alias("step")
        )
        counts, totals = Counter(), Counter()
        for is_random, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random, transition] = count
            totals[is_random, transition // _NUM_STATES] += count

        def log_prob(is_random: bool, transition: int) -> float:
            total = (
                totals[is_random, transition // _NUM_STATES] + smoothing * _NUM_STATES
            )
            return math.log((counts[is_random, transition] + smoothing) / total)

        return cls(
            tuple(log_prob(True, t) - log_prob(False, t) for t in range(_NUM_STATES**2))
        )

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Score a string in nats; positive means more likely random than an identifier."""
        ratio_strings = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        )
        ratios = ratio_strings.cast("array<double>")
        return aggregate(
            _extract_transitions(value), lit(0.0), lambda acc, t: acc + ratios[t]
        )


def generate_labelled_samples(docs: DataFrame, max_phrases: int = 20_000) -> DataFrame:
    """Generate synthetic training rows (``sample``, ``is_random``) from an unlabelled corpus.

    Up to ``max_phrases`` three-word phrases are sampled by hash from across the corpus, and
    ``max_phrases // 2`` more are built from programming terms. Each phrase yields an identifier
    in a common naming convention and a random string, its digest in a common key alphabet.
    """
    texts = select_texts(docs)
    sample_modulus = texts.count() * _PHRASES_PER_DOC // max_phrases + 1
    corpus_phrases = (
        texts.where(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
        .select(
            explode(regexp_extract_all("text", lit(_PHRASE_PATTERN), 0)).alias("phrase")
        )
        .distinct()
        .orderBy(xxhash64("phrase"))
        .limit(max_phrases)
    )
    words = split(lit(" ".join(_CODE_WORDS)), " ")
    code_phrases = docs.sparkSession.range(max_phrases // 2).select(
        concat_ws(" ", *(_pick_by_hash(words, col("id"), seed) for seed in range(3)))
    )
    phrase = col("phrase")
    sample_pairs = corpus_phrases.union(code_phrases).select(
        _generate_identifier(phrase).alias("identifier"),
        _generate_random_key(phrase).alias("key"),
    )
    return sample_pairs.selectExpr(
        "stack(2, identifier, false, key, true) AS (sample, is_random)"
    )


def _extract_transitions(value: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    chars = array_remove(split(value, ""), "")
    return bind(
        transform(chars, lambda char: instr(lit(ALPHABET), char)), encode_transitions
    )


def _pick_by_hash(choices: Column, key: Column, seed: int) -> Column:
    return get(choices, pmod(F.hash(key, lit(seed)), size(choices)))


def _pick_by_hash_lazily(choices: list[Column], key: Column, seed: int) -> Column:
    """Like ``_pick_by_hash``, but only the chosen expression is evaluated."""
    return elt(pmod(F.hash(key, lit(seed)), lit(len(choices))) + 1, *choices)


def _generate_identifier(phrase: Column) -> Column:
    number = pmod(F.hash(phrase), lit(2100))
    suffixes = [lit("")] * 5 + [format_string(" %d", n) for n in (number, number % 65)]
    suffix = _pick_by_hash_lazily(
        [*suffixes, format_string(" v%d", number % 10)], phrase, 0
    )
    lower = concat(F.lower(phrase), suffix)
    title = initcap(lower)
    camel = concat(left(lower, lit(1)), substr(title, lit(2)))
    styles = [
        translate(words, " ", separator)
        for words, separators in (
            (lower, ("", "_", "-", "/")),
            (upper(lower), ("", "_")),
            (title, ("", "-", "/", "_")),
            (camel, ("",)),
        )
        for separator in separators
    ]
    return _pick_by_hash_lazily(styles, phrase, 1)


def _generate_random_key(phrase: Column) -> Column:
    digest = sha2(phrase, 384)
    base64 = F.base64(unhex(digest))
    charsets = ("A-Za-z0-9", "A-Z0-9", "a-z0-9", "A-Za-z")
    encodings = [regexp_replace(base64, f"[^{charset}]", "") for charset in charsets]
    encodings += [base64, translate(base64, "+/", "-_"), digest, upper(digest)]
    return left(_pick_by_hash_lazily(encodings, phrase, 2), lit(32))
