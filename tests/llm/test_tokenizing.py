from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from loanloom.llm.tokenizing import (
    encode_texts,
    library_encoder,
    load_tokenizer,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, read_stored_rows

LATIN_1 = [chr(code) for code in range(0x100)]

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [BYTE_VOCABULARY, WORD_VOCABULARY]
)


@cache
def encoder(name):
    return library_encoder(read_tokenizer_json(resolve_tokenizer_path(name)))


def assert_matches_reference_tokenizer(name, texts):
    actual = encode_texts(encoder(name), pa.array(texts, pa.string())).to_pylist()
    assert actual == [reference_token_ids(name, text) for text in texts]


@parametrize_vocabularies
def test_latin1_characters_match_reference_in_every_word_position(name):
    assert_matches_reference_tokenizer(
        name, [f"{c} {c}at b{c}t ba{c} {c}{c}" for c in LATIN_1]
    )


@parametrize_vocabularies
def test_edge_case_and_corpus_texts_match_reference(name, medium_dir):
    assert_matches_reference_tokenizer(
        name, [*EDGE_CASE_TEXTS, *(text for _, text in read_stored_rows(medium_dir))]
    )


@parametrize_vocabularies
@settings(deadline=None, database=None)
@given(text=st.text(st.sampled_from([*LATIN_1, *" aeTs'\n" * 20]), max_size=60))
def test_arbitrary_latin1_text_matches_reference(name, text):
    assert_matches_reference_tokenizer(name, [text])


def test_added_token_is_matched_inside_word():
    tokenizer = load_tokenizer(
        read_tokenizer_json(resolve_tokenizer_path(BYTE_VOCABULARY))
    )
    tokenizer.add_tokens(["qzq"])
    (ids,) = encode_texts(
        library_encoder(tokenizer.to_str()), pa.array(["a bqzqb"])
    ).to_pylist()
    assert ids == tokenizer.encode("a bqzqb").ids
    assert tokenizer.token_to_id("qzq") in ids
