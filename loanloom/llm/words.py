"""Word splitting and caching utilities, so that a task processes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Source = TypeVar("Source")
Tool = TypeVar("Tool")

# Memory limits per Python worker: the text processed per batch, and the size of the word cache.
MAX_BATCH_BYTES = 4 << 20
MEMO_BYTES = 64 << 20

# Latin-1 letters. Supported tokenizers normalise them individually and keep a run as one word.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

_UNICODE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]


def cache_per_worker(
    spark: SparkSession, build: Callable[[Source], Tool], source: Source
) -> Callable[[], Tool]:
    """Return a getter for tasks that evaluates ``build(source)`` once per Python worker.

    ``source`` is broadcast, so it must be of bounded size, like a vocabulary. Each worker reuses
    its copy of the broadcast value across tasks, and the result is cached in that copy.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Tool:
        worker_cache = broadcast.value
        if "tool" not in worker_cache:
            worker_cache["tool"] = build(worker_cache["source"])
        return worker_cache["tool"]

    return get_or_build


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of ``column``. Oversized values are not split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(sizes.cumsum() // MAX_BATCH_BYTES, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls count as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` independently of the other segments."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def split_words(
    texts: pa.Array, spaces: bytes = b" ", punctuation: bytes = b""
) -> pa.ListArray:
    """Split each text into words that concatenate back to the original text.

    A word starts at a character in ``spaces`` that does not follow whitespace, or at a character
    in ``punctuation`` that follows a Latin letter.
    """
    data, offsets = flatten_bytes(texts)
    candidates = np.flatnonzero(
        np.isin(np.arange(256), list(spaces + punctuation))[data]
    )
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip").astype(np.int32) for lag in (1, 2, 3)
    )
    after_space = prev1 <= 0x20
    for width, prev_bytes in (
        (2, prev2 << 8 | prev1),
        (3, prev3 << 16 | prev2 << 8 | prev1),
    ):
        after_space |= np.isin(
            prev_bytes, [int.from_bytes(s) for s in _UNICODE_SPACES if len(s) == width]
        )
    lower = prev1 | 0x20
    # 0xC3 is the UTF-8 lead byte of accented letters, and of the multiplication and division signs.
    after_letter = (lower >= ord("a")) & (lower <= ord("z")) | (prev2 == 0xC3) & (
        lower != 0xB7
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[candidates] = np.where(
        np.isin(data[candidates], list(spaces)), ~after_space, after_letter
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), words)


def by_plainness(
    words: pa.Array,
    plain: Callable[[pa.Array], pa.Array],
    other: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Apply ``plain`` to plain words and ``other`` to the rest, preserving the input order.

    A plain word consists only of ``PLAIN_LETTERS``, with at most one leading space.
    """
    is_plain = pc.match_substring_regex(words, f"^ ?[{PLAIN_LETTERS}]+$")
    plain_idx = pc.indices_nonzero(is_plain)
    other_idx = pc.indices_nonzero(pc.invert(is_plain))
    values = pa.concat_arrays(
        [plain(words.take(plain_idx)), other(words.take(other_idx))]
    )
    return values.take(np.argsort(np.concatenate([plain_idx, other_idx])))


class WordCache:
    """Memoise ``compute``, which maps each word to one value, so it only runs on cache misses."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.string()).dictionary_encode()
        distinct = encoded.dictionary
        hits = pc.index_in(self._words, distinct)
        cache_idx = np.full(len(distinct), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        values = self._values.take(cache_idx)
        if self._words.nbytes + self._values.nbytes > MEMO_BYTES:
            self._words, self._values = distinct, values
        return values.take(encoded.indices)
