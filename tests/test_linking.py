"""Test linking and the wide join against a pure-Python reference on batches of random loan books."""

from itertools import product

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from loanloom.operators.linking import build_maximal_link
from loanloom.operators.widening import join_wide, build_linked_book
from loanloom.schemas import EXTRACTS, ROW_IDS, LoanBook
from loanloom.sources.tables import create_small_df
from tests.comparing import assert_rows_equal

KEYS = st.sampled_from([None, 0, 1, 2])
BOOKS = st.tuples(
    *(st.lists(st.tuples(*[KEYS] * len(e.keys)), max_size=6) for e in EXTRACTS)
)


def expected_wide_rows(relations, accounts, deposits, payments, persons):
    person_by_account, account_by_person = {}, {}
    for person, account in relations:
        person_by_account.setdefault(account, person)
    for account, person in person_by_account.items():
        account_by_person.setdefault(person, account)

    def find_matching_indices(rows, key):
        return [n for n, row in enumerate(rows) if row == (key,)]

    for person, account in account_by_person.items():
        if person is not None:
            person_join_key = person if account is not None else "nobody"
            yield from product(
                find_matching_indices(accounts, account),
                find_matching_indices(deposits, person_join_key) or [None],
                find_matching_indices(payments, account) or [None],
                find_matching_indices(persons, person_join_key) or [None],
            )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(BOOKS, min_size=60, max_size=60))
def test_scoped_join_processes_each_book_independently(spark, books):
    tables = []
    for n, extract in enumerate(EXTRACTS):
        null_values = [None] * (len(extract.columns) - len(extract.keys))
        rows = [
            (book_id, row_ord, *keys, *null_values)
            for book_id, book in enumerate(books)
            for row_ord, keys in enumerate(book[n])
        ]
        tables.append(
            create_small_df(
                spark, rows, f"book bigint, row_ord bigint, {extract.schema}"
            )
        )
    wide_df = join_wide(build_linked_book(LoanBook(*tables), scope=["book"]))
    expected = [
        (n, *ids) for n, book in enumerate(books) for ids in expected_wide_rows(*book)
    ]
    assert_rows_equal(wide_df.select("book", *ROW_IDS), expected)


def test_maximal_link_iterates_until_no_unmatched_pair_remains(spark):
    keys = [None, 1, 2, 3, 4, 5]
    relations = [(n, *pair) for n, pair in enumerate(product(keys, keys))]
    schema = "row_ord bigint, person_key bigint, account_key bigint"
    link_df = build_maximal_link(create_small_df(spark, relations, schema))
    assert_rows_equal(
        link_df.drop("row_ord"), [(key, key, n) for n, key in enumerate(keys, 1)]
    )
