"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library.

Supports byte-level and end-of-word-suffix vocabularies. Every operator is a one-to-one row mapping
with no shuffle, so duplicate rows and null ids are preserved and empty input gives empty output.
Null or empty text yields no tokens, long text is never truncated, and special token strings in the
text are encoded as those tokens. Merges of equal rank are applied left to right.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.errors import InputError
from loanloom.llm.documents import select_texts
from loanloom.llm.merging import MergeTable
from loanloom.llm.tokenizing import (
    ID_TYPE,
    encode_texts,
    load_tokenizer,
    pack_ids,
    read_tokenizer_json,
    unpack_ids,
)
from loanloom.llm.words import (
    WordCache,
    by_plainness,
    flatten_bytes,
    lengths_to_offsets,
    cache_per_worker,
    slice_batches,
)

# Vocabularies map printable bytes to themselves and other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate((byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES), 0x100)
)


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``n_tokens`` and ``ids``, adding no special tokens.

    If ``with_decoded`` is set, the ids are also decoded into a ``decoded`` column in the same pass.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, BpeCodec, _read_vocabulary(tokenizer_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = get_codec().encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids": pack_ids(ids),
            }
            if with_decoded:
                columns["decoded"] = get_codec().decode(ids)
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Special tokens are kept in the output, out-of-vocabulary ids are skipped and null ``ids`` decode
    to an empty string. If the tokenizer defines no decoder, tokens are joined with spaces.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, BpeCodec, _read_vocabulary(tokenizer_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            texts = get_codec().decode(unpack_ids(batch["ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded_df.select(col("doc_id").cast("long"), col("ids").cast("binary"))
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def _read_vocabulary(path: str) -> str:
    source = read_tokenizer_json(path)
    spec = json.loads(source)
    model, decoder = spec["model"], spec["decoder"]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise InputError(
            f"{path} is neither a byte-level nor a word-end BPE vocabulary"
        )
    return source


def _token_to_bytes(token: str) -> bytes:
    if all(ord(char) in _CODE_POINT_TO_BYTE for char in token):
        return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    return token.encode()


class BpeCodec:
    """Executor-side BPE encoder and decoder for a single vocabulary.

    The ``tokenizers`` library is only used to normalise and pre-tokenize words that cannot take
    the fast path.
    """

    def __init__(self, source: str):
        spec = json.loads(source)
        tokenizer = load_tokenizer(source)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)
        alphabet = [
            chr(code)
            for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        suffix = model["end_of_word_suffix"] or ""
        self._final_ids = np.array([vocab[char + suffix] for char in alphabet])
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        to_bytes, self._glue = (
            (_token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_token = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
        )
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_texts(self._memo, texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.values.to_numpy()
        oov_indices = np.flatnonzero(flat_ids >= len(self._tokens))
        offsets = ids.offsets.to_numpy()
        tokens = pa.ListArray.from_arrays(
            offsets - np.searchsorted(oov_indices, offsets),
            self._tokens.take(np.delete(flat_ids, oov_indices)),
        )
        joined = pc.binary_join(tokens, self._glue).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return by_plainness(words, self._encode_plain, self._encode_other)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode runs of Latin letters on the fast path.

        Such words are never split; at most they are stripped of the leading space and lowercased.
        """
        (probe,) = self._split(" A")
        if not probe.startswith(b" "):
            words = pc.ascii_ltrim(words, " ")
        return self._merge(pc.utf8_lower(words) if probe.islower() else words, {})

    def _encode_other(self, words: pa.Array) -> pa.ListArray:
        pretokens, special_ids, word_offsets = [], {}, [0]
        for word in words.to_pylist():
            for segment in self._at_special.split(word):
                if segment in self._special:
                    special_ids[len(pretokens)] = self._special[segment]
                    pretokens.append(b"?")
                else:
                    pretokens += self._split(segment)
            word_offsets.append(len(pretokens))
        ids = self._merge(pa.array(pretokens, pa.binary()), special_ids)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _split(self, text: str) -> list[bytes]:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return [
            _token_to_bytes(pretoken)
            for pretoken, _ in self._splitter.pre_tokenize_str(text)
        ]

    def _merge(self, pretokens: pa.Array, special_ids: dict[int, int]) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each pre-token.

        Special tokens are one-byte placeholders; ``special_ids`` maps their indices to token ids.
        """
        data, offsets = flatten_bytes(pretokens)
        symbols = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[data[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        ids, counts = self._merges.merge(symbols, offsets)
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids.astype(ID_TYPE))
