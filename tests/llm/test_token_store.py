import zlib
from itertools import accumulate

import numpy as np
import pytest

from loanloom.errors import InputError
from loanloom.llm import perfect_hash, queries, token_store
from loanloom.llm.token_store import TokenStore, write_store
from loanloom.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import reference_token_ids, packed
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_stored_rows


def token_ids_with_eos(text):
    return [*reference_token_ids(queries.BYTE_VOCABULARY, text), 2]


def build_token_store(spark, rows, path, eos_id=2):
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    return write_store(
        make_documents_df(spark, rows),
        str(path),
        tokenizer_path,
        eos_id,
        keys_per_part=3,
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 100, 20_000])
def test_hash_is_perfect_and_minimal(size):
    fingerprints = perfect_hash.compute_fingerprints(np.arange(size) * 1024 - 5000)
    displacements = perfect_hash.build_displacements(fingerprints)[
        perfect_hash.compute_buckets(fingerprints, size)
    ]
    assert sorted(
        perfect_hash.compute_slots(fingerprints, displacements, size)
    ) == list(range(size))


def test_round_trips_edge_case_rows(spark, tmp_path):
    rows = [*make_edge_case_rows(), (2**63 - 1, "last"), (-(2**63), "first")]
    path = tmp_path / "a store"
    store = build_token_store(spark, rows, path)
    stored_rows = store.scan(spark).orderBy("start").collect()
    assert_rows_equal(
        store.scan(spark).select("doc_id", "ids"),
        [(n, packed(token_ids_with_eos(t))) for n, t in rows],
    )
    sorted_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted(path.glob("shards/*"))
    )
    assert packed(np.frombuffer(shard_bytes, "<u2")) == b"".join(
        row.ids for row in stored_rows
    )

    first_row_by_id = {
        row.doc_id: row for row in reversed(stored_rows) if row.doc_id is not None
    }
    assert_rows_equal(
        store.fetch(make_documents_df(spark, [*rows, (777, "never stored")])),
        first_row_by_id.values(),
    )
    reopened = TokenStore.open(str(path))
    assert all(
        reopened.get(doc_id).tobytes() == row.ids
        for doc_id, row in first_row_by_id.items()
    )
    assert all(reopened.get(doc_id) is None for doc_id in range(100, 400))


def test_empty_store_is_not_overwritten(spark, tmp_path):
    store = build_token_store(spark, [], tmp_path / "store")
    assert_rows_equal(store.fetch(make_documents_df(spark, [(1, "a")])), [])
    assert store.get(1) is None
    with pytest.raises(InputError, match="exists"):
        build_token_store(spark, [], tmp_path / "store")


def test_large_token_ids_use_wider_dtype(spark, tmp_path):
    assert list(
        build_token_store(spark, [(1, "a")], tmp_path / "store", 70_000).get(1)
    ) == [64, 70_000]


def test_shard_write_is_atomic_and_idempotent(tmp_path):
    shard = tmp_path / "000000.bin"
    with pytest.raises(OSError), token_store._atomic_write(str(shard)) as file:
        file.write(b"ha")
        raise OSError("made-up failure")
    assert not shard.exists()
    for _ in range(2):
        with token_store._atomic_write(str(shard)) as file:
            file.write(b"whole")
        assert shard.read_bytes() == b"whole"


def test_stored_token_ids_job_with_multiple_shards(spark, small_dir, tmp_path, cramped):
    tokens_by_doc = {
        doc_id: token_ids_with_eos(text)
        for doc_id, text in sorted(read_stored_rows(small_dir))
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(packed(ids)))
        for (doc_id, ids), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert_rows_equal(
        queries.stored_token_ids(spark, small_dir, str(tmp_path)), expected
    )
    assert len(list(tmp_path.glob("tokens/shards/*.bin"))) > 1
