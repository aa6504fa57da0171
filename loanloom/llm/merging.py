"""Vectorised BPE merging on contiguous rank arrays."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_LIMIT = 96
NO_RANK = np.iinfo(np.uint32).max


class MergeTable:
    """BPE merge rules as ``(left id, right id, merged id)``. Earlier rules have lower ranks."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        pair_to_id = {
            left << 32 | right: merged_id for left, right, merged_id in merges
        }
        self._pairs = pd.Index(list(pair_to_id), dtype=np.int64)
        self._rank_of = {pair: rank for rank, pair in enumerate(pair_to_id)}
        self._merged = np.fromiter(pair_to_id.values(), np.int64)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word and return the flat token ids and per-word token counts.

        ``offsets`` delimits the words in ``symbols``. Each word is stored as a row of tokens and a
        row of ranks, one per adjacent pair. Each step merges the leftmost lowest-ranked pair and
        recomputes the two neighbouring ranks. Words with the same token count are processed as a
        batch, and after each step they are combined with the words that started one token shorter.
        """
        symbols = symbols.astype(np.int64)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        counts = lengths.copy()
        max_width = int(lengths[lengths <= SHORT_WORD_LIMIT].max(initial=1))
        active_words = np.empty(0, int)
        tokens = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = symbols[starts[new_words, None] + np.arange(width)]
            active_words = np.concatenate([active_words, new_words])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            done = ranks.min(axis=1, initial=NO_RANK) == NO_RANK
            symbols[starts[active_words[done], None] + np.arange(width)] = tokens[done]
            counts[active_words[done]] = width
            if width > 1:
                active_words = active_words[~done]
                tokens, ranks = self._delete_lowest(tokens[~done], ranks[~done])
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_LIMIT):
            ids = self._merge_long(
                symbols[starts[word_idx] : offsets[word_idx + 1]].tolist()
            )
            (
                symbols[starts[word_idx] : starts[word_idx] + len(ids)],
                counts[word_idx],
            ) = ids, len(ids)
        return (
            symbols[np.arange(len(symbols)) < np.repeat(starts + counts, lengths)],
            counts,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up pair ranks. Missing pairs get index -1, which wraps to ``NO_RANK`` as uint32."""
        indices = self._pairs.get_indexer((left << 32 | right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)

    def _delete_lowest(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_words, width = tokens.shape
        rows = np.arange(num_words)
        merge_pos = ranks.argmin(axis=1)
        tokens[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        tokens = tokens[np.arange(width) != merge_pos[:, None] + 1].reshape(
            num_words, width - 1
        )
        ranks = ranks[np.arange(width - 1) != merge_pos[:, None]].reshape(
            num_words, width - 2
        )
        for neighbour in (merge_pos - 1, merge_pos):
            valid_rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
            pos = neighbour[valid_rows]
            ranks[valid_rows, pos] = self._ranks(
                tokens[valid_rows, pos], tokens[valid_rows, pos + 1]
            )
        return tokens, ranks

    def _merge_long(self, tokens: list[int | None]) -> list[int]:
        """Merge a long word using a min-heap over a linked list, in the same order as ``merge``."""
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] is None or next_pos[pos] == end:
                return None
            return self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_pair_rank(pos):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token is not None]
