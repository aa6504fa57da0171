"""Count unigram tokenizer tokens without materialising the token sequence."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from loanloom.errors import InputError
from loanloom.llm.documents import select_texts
from loanloom.llm.words import (
    WordCache,
    split_words,
    cache_per_worker,
    slice_batches,
    sum_segments,
)

# SentencePiece's space symbol, and the penalty on the lowest piece score for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """A unigram vocabulary of pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; without it,
    consecutive unknown characters count as one token. With ``leading_space``, a space is prepended
    to every non-empty text.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    leading_space: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the non-special pieces of a SentencePiece model that does not normalise its input.

        BPE models are loaded the same way. Their scores are negated ranks, so token counts match
        a unigram tokenizer over the same pieces rather than the BPE merges.
        """
        model = SentencePieceProcessor(model_file=path)
        probe = "Ａ  b\tﬁ "
        normalised = model.normalize(probe).replace(SPACE_MARKER, " ")
        if normalised.removeprefix(" ") != probe:
            raise InputError(f"{path} normalises its input, which is not supported")
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), normalised != probe)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the length of each full text's best segmentation.

    Ties between segmentations of a prefix go to the longer last piece, as in SentencePiece and
    ``tokenizers``; scores are summed in double precision, as in the latter. Null or empty texts
    have zero tokens. Each input row produces one output row, even if its id is duplicated or null.
    No shuffle is required.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, _build_word_counter, asdict(vocabulary)
    )
    # Words can be counted independently unless a piece spans a word boundary.
    cross_word_pattern = re.compile(f"[^ {SPACE_MARKER}][ {SPACE_MARKER}]")
    delimiters = b"" if any(map(cross_word_pattern.search, vocabulary.scores)) else b" "

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], delimiters)
            counts = sum_segments(
                get_counter()(words.values).to_numpy(), words.offsets.to_numpy()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts})

    text_col = replace("text", lit(SPACE_MARKER), lit(" "))
    if vocabulary.leading_space:
        text_col = when(col("text") != "", concat(lit(" "), text_col)).otherwise("")
    texts_df = select_texts(docs).withColumn("text", text_col)
    return texts_df.mapInArrow(count_batches, "doc_id long, n_tokens long")


def _build_word_counter(fields: dict) -> WordCache:
    count = ViterbiCounter(Vocabulary(**fields)).count
    return WordCache(lambda words: pa.array(map(count, words.to_pylist()), pa.int64()))


class ViterbiCounter:
    """Count tokens by running the Viterbi algorithm over Aho-Corasick matches of the pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(
                piece.replace(SPACE_MARKER, " "), (len(piece), score)
            )
        self._automaton.make_automaton()
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self._byte_fallback = vocabulary.byte_fallback

    def count(self, text: str) -> int:
        """Return the number of tokens in the best-scoring segmentation of ``text``.

        Only the best score and its token count are stored per position; there is no backtracking.
        Matches are ordered by end position, longest first, so keeping the first of equal scores
        implements the tie-break. A position is finalised by its single-character piece or, if
        there is none, as an unknown character.
        """
        scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends, finalised = set(), 0
        for last_idx, (length, score) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            if finalised < last_idx:
                self._settle_unknown(
                    text, range(finalised, last_idx), scores, counts, unknown_ends
                )
            end = last_idx + 1
            if (total := scores[end - length] + score) > scores[end]:
                scores[end], counts[end] = total, counts[end - length] + 1
            finalised = end if length == 1 else last_idx
        if finalised < len(text):
            self._settle_unknown(
                text, range(finalised, len(text)), scores, counts, unknown_ends
            )
        return counts[-1]

    def _settle_unknown(
        self, text: str, positions: range, scores: list, counts: list, unknown_ends: set
    ) -> None:
        for pos in positions:
            if (total := scores[pos] + self._unknown_score) > scores[pos + 1]:
                num_tokens = (
                    len(text[pos].encode())
                    if self._byte_fallback
                    else pos not in unknown_ends
                )
                scores[pos + 1], counts[pos + 1] = total, counts[pos] + num_tokens
                unknown_ends.add(pos + 1)
