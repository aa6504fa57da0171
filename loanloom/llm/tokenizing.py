"""Load tokenizer files and serialize token ids between Python workers and Spark.

An ``ids`` column is binary: contiguous little-endian unsigned 32-bit integers. Training code
memory-maps this format, and Spark can slice, concatenate and checksum it without unpacking.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model

from loanloom.errors import InputError
from loanloom.llm.words import (
    PLAIN_LETTERS,
    WordCache,
    by_plainness,
    split_words,
    flatten_bytes,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

# Safe split points: no byte-level or word-end token crosses a split made before one of these.
_SPACES, _MARKS = b" \n", b".,;:!?#$%&*"
_PROBE_TEXT = "Two  words, it's 12.5%!\n\n Café: naïve?\tx; a#b$c&d* "
_PLAIN_TEXT_PATTERN = re.compile(f"[ {PLAIN_LETTERS}]+")
_WORDS_PER_CALL = 256

# The flattened token ids of a batch of words, and the token count of each word.
_Encoded = tuple[list[int], np.ndarray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def read_tokenizer_json(path: str) -> str:
    """Read a ``tokenizers`` JSON file, raising ``InputError`` if it cannot be applied per word."""
    source = Path(path).read_text(encoding="utf-8")
    expected = load_tokenizer(source).encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encode_texts(library_encoder(source), pa.array([_PROBE_TEXT])).to_pylist() != [
        expected
    ]:
        raise InputError(f"The tokens of {path} reach across words")
    return source


def load_tokenizer(source: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def library_encoder(source: str) -> WordCache:
    """Build a cached word encoder backed by the ``tokenizers`` library.

    The library spends two thirds of its time on pre-tokenization and offset tracking. Plain words
    need neither and are passed directly to its model, unless they could contain an added token.
    """
    tokenizer = load_tokenizer(source)
    full_encoder = partial(
        _encode_in_batches, partial(_encode_with_tokenizer, tokenizer)
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(
        map(_PLAIN_TEXT_PATTERN.fullmatch, added_tokens)
    ):
        return WordCache(full_encoder)
    fast_encoder = partial(
        _encode_in_batches,
        partial(
            _encode_with_model, tokenizer.model, _build_translation_table(tokenizer)
        ),
    )
    return WordCache(partial(by_plainness, plain=fast_encoder, other=full_encoder))


def encode_texts(encoder: WordCache, texts: pa.Array) -> pa.ListArray:
    words = split_words(texts, _SPACES, _MARKS)
    ids = encoder(words.values)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize lists of token ids to the binary ``ids`` column format."""
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy() * ID_TYPE.itemsize)
    values = ids.flatten().to_numpy().astype(ID_TYPE, copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    if (offsets % ID_TYPE.itemsize).any():
        raise InputError("An ids value is not a whole number of 32-bit integers")
    return pa.ListArray.from_arrays(
        offsets // ID_TYPE.itemsize, data.copy().view(ID_TYPE)
    )


def _encode_in_batches(
    encode: Callable[[list[str]], _Encoded], words: pa.Array
) -> pa.ListArray:
    ids = [np.empty(0, ID_TYPE)]
    lengths = [np.empty(0, int)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        batch_ids, batch_lengths = encode(batch)
        ids.append(np.array(batch_ids, ID_TYPE))
        lengths.append(batch_lengths)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


def _encode_with_tokenizer(tokenizer: Tokenizer, words: list[str]) -> _Encoded:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return encoding.ids, np.bincount(
        np.array(encoding.word_ids, int), minlength=len(words)
    )


def _encode_with_model(
    model: Model, spelling: dict[int, str], words: list[str]
) -> _Encoded:
    tokens = [model.tokenize(word.translate(spelling)) for word in words]
    return [token.id for word in tokens for token in word], np.fromiter(
        map(len, tokens), int
    )


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain letter, and a leading space, to its normalized and pre-tokenized form."""

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    letter_map = {
        code: preprocess(chr(code))
        for code in range(0x100)
        if _PLAIN_TEXT_PATTERN.match(chr(code))
    }
    return letter_map | {ord(" "): preprocess(" a").removesuffix(preprocess("a"))}
