import re
from collections import defaultdict

import pandas as pd
import pytest

from loanloom.llm import exact_dedup, queries
from loanloom.llm.queries_sql import EXACT_COPY_GROUPS
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.brute_force import sha256
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

pytestmark = pytest.mark.usefixtures("no_python_in_tasks")

ROWS = [
    *make_edge_case_rows(),
    *enumerate(["a b", "a\n\t b", "a b ", "A b", "a b", "no id"], 60),
    *((n, generate_text(n % 150, 12)) for n in range(100, 300)),
    *((n, "the  same\ntext" if n % 2 else "the same text") for n in range(300, 450)),
]


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(content))
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("key_bits", [64, 3])
def test_marks_duplicates_with_edge_cases_skew_and_hash_collisions(
    spark, tmp_path, cramped, key_bits
):
    marked = exact_dedup.mark_duplicates(
        make_documents_df(spark, ROWS), str(tmp_path), key_bits=key_bits
    )
    assert_rows_equal(marked, expected_dedup_rows(ROWS))
    hashes_per_link = (
        pd.read_parquet(tmp_path / "entries")
        .groupby(["key", "link"])
        .text_sha256.nunique()
    )
    assert (hashes_per_link == 1).all()
    assert (hashes_per_link.index.get_level_values("link").max() > 1) == (key_bits == 3)


def test_splits_only_oversized_buckets_and_supports_later_lookups(spark, tmp_path):
    exact_dedup.mark_duplicates(
        make_documents_df(spark, ROWS), str(tmp_path), bucket_bytes=1600
    )
    directory = pd.read_parquet(tmp_path / "directory").sort_values("slot")
    assert list(directory.slot) == list(range(2 ** directory.local_depth.max()))
    assert directory.local_depth.nunique() > 1
    assert (directory.bucket == directory.slot % 2**directory.local_depth).all()
    entries = pd.read_parquet(tmp_path / "entries")
    assert (
        directory.bucket.to_numpy()[entries.key % len(directory)] == entries.bucket
    ).all()

    new_batch = make_documents_df(
        spark, [(1000, "the same\t\ttext"), (1001, "new"), (None, None)]
    )
    matches = exact_dedup.find_duplicates(new_batch, str(tmp_path))
    assert_rows_equal(matches, [(1000, 300), (1001, None), (None, -3)])


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert set(deduplicated.collect()) <= set(docs.collect())
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [row[:1] for row in expected_dedup_rows(ROWS) if row[3]],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(exact_dedup.mark_duplicates(make_documents_df(spark, [])), [])


def test_exact_dedup_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_copy_groups(spark, medium_dir), medium_dir, EXACT_COPY_GROUPS
    )
