import math
import random
import zlib
from collections import defaultdict

import pytest

from loanloom.errors import InputError
from loanloom.llm import packing, queries
from loanloom.sources.tables import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import reference_token_ids, packed
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_stored_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def expected_pieces(rows):
    for doc_id, text in rows:
        ids = [*reference_token_ids(queries.WORD_VOCABULARY, text), 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            yield doc_id, piece, start, len(piece_ids), zlib.crc32(packed(piece_ids))


def loads(packed_df, capacity):
    """Return sorted sequence lengths, asserting that each sequence is contiguous and within capacity."""
    token_counts = defaultdict(int)
    for piece in (
        packed_df.select("sequence_id", "offset", "length").orderBy("offset").collect()
    ):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert all(count <= capacity for count in token_counts.values())
    return sorted(token_counts.values())


def make_pieces_df(spark, lengths, doc_ids=None):
    rows = [
        (doc_id, 0, length, "x", "x", "x")
        for doc_id, length in zip(doc_ids or range(len(lengths)), lengths)
    ]
    schema = (
        "doc_id long, piece int, length long, item string, row string, offset string"
    )
    return create_small_df(spark, rows, schema)


def test_best_fit_picks_bin_with_least_remaining_space():
    assert packing.pack_best_fit([6, 7, 3, 4, 1], 10) == (
        [0, 1, 1, 0, 4],
        [0, 0, 7, 6, 0],
    )


def test_merges_underfilled_bins_across_groups(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 30) for _ in range(300)]
    pieces = make_pieces_df(spark, lengths)
    sequence_lengths = loads(packing.pack_pieces(pieces, 1000, group_items=10), 1000)
    assert sum(sequence_lengths) == sum(lengths)
    assert len(sequence_lengths) <= math.ceil(sum(lengths) / 1000) + 1
    assert (
        loads(packing.pack_pieces(pieces.repartition(5), 1000, group_items=10), 1000)
        == sequence_lengths
    )


def test_terminates_when_duplicate_pieces_cannot_share_a_bin(spark):
    packed_df = packing.pack_pieces(
        make_pieces_df(spark, [51] * 60, [None] * 60), 100, group_items=8
    )
    assert loads(packed_df, 100) == [51] * 60
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "item",
        "row",
        "sequence_id",
        "offset",
    ]


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(InputError, match="outside"):
        packing.pack_pieces(make_pieces_df(spark, [5, length]), 100)


def test_splits_only_documents_exceeding_capacity(spark):
    rows = [(1, packed([7, 8])), (2, packed([7, 8, 9])), (3, None)]
    pieces = packing.split_into_pieces(
        create_small_df(spark, rows, "doc_id long, ids binary"), 3, end_id=1
    )
    expected = [
        (1, 0, 0, [7, 8, 1]),
        (2, 0, 0, [7, 8, 9]),
        (2, 1, 3, [1]),
        (3, 0, 0, [1]),
    ]
    assert_rows_equal(
        pieces, [(*position, len(ids), packed(ids)) for *position, ids in expected]
    )


def test_assembled_sequences_contain_all_edge_case_rows(spark):
    packed_df = packing.pack_pieces(
        queries.training_pieces(make_documents_df(spark, make_edge_case_rows())), 4096
    )
    assert_rows_equal(
        packed_df.select(*PIECE_COLUMNS), expected_pieces(make_edge_case_rows())
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == loads(packed_df, 4096)
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_handles_empty_input(spark):
    assert_rows_equal(
        packing.pack_pieces(
            queries.training_pieces(make_documents_df(spark, [])), 4096
        ),
        [],
    )


def test_packing_query_uses_near_optimal_sequence_count(spark, small_dir):
    packed_df = queries.packed_pieces(spark, small_dir)
    assert_rows_equal(
        packed_df.select(*PIECE_COLUMNS), expected_pieces(read_stored_rows(small_dir))
    )
    sequence_lengths = loads(packed_df, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
