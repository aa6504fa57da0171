import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.errors import InputError
from loanloom.llm import bpe, queries, tokenizing, words
from loanloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from loanloom.llm.tokenizing import resolve_tokenizer_path
from loanloom.sources.tables import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import library, reference_token_ids, packed, sha256
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [WORD_VOCABULARY, BYTE_VOCABULARY]
)

FRAGMENTS = [*" \n\t.,!'#aAsé×1  ́\x1f", "'ll", "the", "  ", "<|endoftext|>", "ab" * 60]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@cache
def encoders(name):
    tokenizer_json = tokenizing.read_tokenizer_json(resolve_tokenizer_path(name))
    return bpe.BpeCodec(tokenizer_json), tokenizing.library_encoder(tokenizer_json)


def decoded(name, ids):
    return library(name).decode(ids, skip_special_tokens=False)


@parametrize_vocabularies
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS, max_size=6))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec, word_encoder = encoders(name)
    expected = [reference_token_ids(name, text) for text in texts]
    text_array = pa.array(texts, pa.string())
    assert codec.encode(text_array).to_pylist() == expected
    assert tokenizing.encode_texts(word_encoder, text_array).to_pylist() == expected
    assert codec.decode(codec.encode(text_array)).to_pylist() == [
        decoded(name, ids) for ids in expected
    ]


@parametrize_vocabularies
def test_encodes_edge_case_rows(spark, name):
    encoded = bpe.encode(
        make_documents_df(spark, make_edge_case_rows()),
        resolve_tokenizer_path(name),
        with_decoded=True,
    )
    tokenized_docs = [
        (doc_id, reference_token_ids(name, text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        encoded,
        [
            (doc_id, len(ids), packed(ids), decoded(name, ids))
            for doc_id, ids in tokenized_docs
        ],
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(BYTE_VOCABULARY)
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, make_edge_case_rows()), path), path
    )
    assert_rows_equal(
        decoded_df, [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    )


def test_decodes_null_unknown_and_invalid_utf8_ids(spark):
    partial_utf8_ids = [64, 99_999, 127, 65]
    ids_df = create_small_df(
        spark, [(1, None), (None, packed(partial_utf8_ids))], "doc_id long, ids binary"
    )
    decoded_df = bpe.decode(ids_df, resolve_tokenizer_path(BYTE_VOCABULARY))
    assert_rows_equal(
        decoded_df, [(1, ""), (None, decoded(BYTE_VOCABULARY, partial_utf8_ids))]
    )


def test_handles_empty_input(spark):
    path = resolve_tokenizer_path(WORD_VOCABULARY)
    assert_rows_equal(
        bpe.decode(bpe.encode(make_documents_df(spark, []), path), path), []
    )


def test_rejects_tokenizer_that_crosses_word_boundaries(spark, tmp_path):
    spec = json.loads(Path(resolve_tokenizer_path(BYTE_VOCABULARY)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(InputError, match="across words"):
        bpe.encode(make_documents_df(spark, []), str(tmp_path / "other.json"))


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 2000)
    word_cache = words.WordCache(
        lambda word_array: pa.array(map(len, word_array.to_pylist()), pa.int64())
    )
    for seed in range(8):
        batch = generate_text(seed, 100).split()
        assert word_cache(pa.array(batch)).to_pylist() == list(map(len, batch))


def test_round_trip_query_matches_reference(spark, small_dir):
    tokenized_docs = [
        (doc_id, reference_token_ids(WORD_VOCABULARY, text))
        for doc_id, text in read_stored_rows(small_dir)
    ]
    expected = [
        (doc_id, len(ids), sha256(packed(ids)), sha256(decoded(WORD_VOCABULARY, ids)))
        for doc_id, ids in tokenized_docs
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)
