from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from loanloom.operators.stores import AccountStore, FeatureStore, LinkStore
from loanloom.plans.features_sql import LABELLED_FEATURE_TABLE
from loanloom.schemas import ACCOUNTS, LoanBook
from loanloom.sources.tables import load_book, load_extract, create_small_df
from tests import books
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.watching import files_opened


def test_late_arriving_relation_relinks_displaced_holder_to_next_account(
    spark, tmp_path
):
    def create_relations_df(*rows):
        return create_small_df(
            spark, rows, "row_ord bigint, person_key bigint, account_key bigint"
        )

    store = LinkStore(spark, str(tmp_path))
    store.merge(create_relations_df((5, 1, 10), (6, 1, 11)))
    late_df = create_relations_df((2, None, 10))
    expected_changes = [
        (2, None, 10, "inserted"),
        (5, 1, 10, "deleted"),
        (6, 1, 11, "inserted"),
    ]
    assert_rows_equal(store.merge(late_df), expected_changes)
    assert store.merge(late_df).isEmpty()
    assert_rows_equal(store.link.read(), [(2, None, 10), (6, 1, 11)])


def test_account_merge_and_quarantine_are_idempotent(spark, odd_dir, tmp_path):
    accounts_df = load_extract(spark, odd_dir, ACCOUNTS, "recorded_at")
    store = AccountStore(spark, str(tmp_path))
    store.merge(accounts_df)
    assert store.merge(accounts_df).isEmpty()
    null_key_rows = accounts_df.where("account_key IS NULL").collect()
    assert null_key_rows
    assert_rows_equal(store.quarantine.read(), null_key_rows)


def test_bounds_change_updates_only_loans_whose_label_changes(spark, tmp_path):
    book = load_book(
        spark, books.write_tables(tmp_path / "in", books.loans(0, 50, 100, 1000))
    )
    store = FeatureStore(spark, str(tmp_path / "out"))
    store.merge(LoanBook(*(df.where("row_ord <= 3") for df in book)))
    changes_df = store.merge(book).select("account_key", "target_variable", "change")
    assert_rows_equal(changes_df, [(2, 0, "updated"), (3, 1, "inserted")])


def test_unlinking_most_delayed_loan_shrinks_bounds(spark, tmp_path):
    book = load_book(
        spark, books.write_tables(tmp_path / "in", books.loans(0, 50, 100, 1000))
    )
    store = FeatureStore(spark, str(tmp_path / "out"))
    store.merge(book)
    override_df = create_small_df(
        spark, [(0, None, 3)], "row_ord long, person_key long, account_key long"
    )
    changes_df = store.merge(book._replace(relations=override_df))
    assert_rows_equal(
        changes_df.select("account_key", "change"), [(2, "updated"), (3, "deleted")]
    )
    assert store.bounds() == (0, 100)


def test_single_payment_merge_skips_most_stored_files(
    spark, medium_dir, tmp_path, settings, monkeypatch
):
    book = load_book(spark, medium_dir)
    store = FeatureStore(spark, str(tmp_path))
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        store.merge(book)
        stored_files = set(tmp_path.glob("*/*-compacted/*/*.parquet"))
        (account_key,) = store.features.read().agg(F.min("account_key")).first()
        payment_df = create_small_df(
            spark, [(10**9, account_key, 1.0, 1.0, 1.0)], store.payments.schema
        )
        batch = LoanBook(*(df.limit(0) for df in book))._replace(payments=payment_df)
        with files_opened(monkeypatch) as files_per_read:
            assert not store.merge(batch).isEmpty()
    scanned_files = stored_files & set().union(*files_per_read)
    assert len({file.parent for file in scanned_files}) == len(
        {file.parents[2] for file in scanned_files}
    )
    large_table_files = {
        file
        for file in stored_files
        if file.parents[2].name in ("loan_payments", "features")
    }
    assert 0 < len(scanned_files & large_table_files) <= len(large_table_files) / 8


def test_incremental_merges_match_full_rebuild(spark, odd_dir, tmp_path):
    book = load_book(spark, odd_dir)
    store = FeatureStore(spark, str(tmp_path))
    for bucket in (0, 1, 2, 1):
        batch = LoanBook(
            *(df.where(pmod(F.hash("row_ord"), 3) == bucket) for df in book)
        )
        changes_df = store.merge(batch)
    assert changes_df.isEmpty()
    assert_matches_sql(store.features.read(), odd_dir, LABELLED_FEATURE_TABLE)


def test_initial_load_skips_link_lookup(spark, odd_dir, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.links.of_accounts = None
    changes_df = store.merge(load_book(spark, odd_dir))
    assert_rows_equal(changes_df.select("change").distinct(), [("inserted",)])
    assert_matches_sql(store.features.read(), odd_dir, LABELLED_FEATURE_TABLE)
