"""Check a seven-account loan book against hand-computed results, from CSV to train/test split."""

import pytest

from loanloom.models.preprocessing import Preprocessing
from loanloom.operators.columns import fill_missing
from loanloom.operators.linking import build_link, build_maximal_link
from loanloom.operators.widening import join_wide, build_linked_book
from loanloom.plans.features import build_split_features
from loanloom.schemas import EXTRACTS, LABEL
from loanloom.sources.csv_files import read_book
from tests.books import WORKED_EXAMPLE, write_files
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("example"), WORKED_EXAMPLE)


@pytest.fixture(scope="module")
def book(spark, source):
    return read_book(spark, source)


@pytest.fixture(scope="module")
def linked(book):
    return build_linked_book(book)


def test_link_drops_account_whose_first_holder_is_already_linked(book):
    expected_pairs = [(1, 10), (2, 12), (4, 13), (5, 14), (6, 15), (7, 99)]
    assert_rows_equal(build_link(book.relations).drop("row_ord"), expected_pairs)
    assert_rows_equal(
        build_maximal_link(book.relations).where("round_no > 1"), [(4, 3, 11, 2)]
    )


def test_scaling_bounds_exclude_unlinked_accounts(linked):
    assert linked.bounds == (10, 80)


def test_wide_join_row_counts_labels_and_defaults(linked):
    wide_df = fill_missing(join_wide(linked))
    assert_rows_equal(
        wide_df.groupBy(
            "account_key", "scaled_delay", LABEL, "gender", "marital_status"
        ).count(),
        [
            (10, 0.0, 0, "F", "married", 6),
            (12, 210.0, 1, "M", "divorced", 1),
            (13, 180.0, 0, "F", "single", 1),
            (14, None, 0, "M", "single", 1),
            (15, 183.0, 1, "M", "married", 2),
        ],
    )


def test_train_test_split_and_one_hot_encoding(linked):
    split_df = build_split_features(linked)
    expected_counts = [("train", 0, 6), ("train", 1, 2), ("test", 0, 2), ("test", 1, 1)]
    assert_rows_equal(split_df.groupBy("split_name", LABEL).count(), expected_counts)

    preprocessor = Preprocessing.fit(split_df)
    one_hot_columns = ["gender_M", "marital_status_married", "marital_status_single"]
    assert preprocessor.feature_names[11:] == one_hot_columns
    vectors = [row.features for row in preprocessor.apply(split_df).collect()]
    assert [sum(column) for column in zip(*vectors)][11:] == [4, 8, 2]


def test_string_join_keys_produce_same_rows(spark, source, linked, cramped):
    string_key_book = build_linked_book(
        read_book(spark, source, [extract.with_text_keys() for extract in EXTRACTS])
    )
    expected = join_wide(linked).drop("account_key").collect()
    assert_rows_equal(join_wide(string_key_book).drop("account_key"), expected)
