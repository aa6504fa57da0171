import csv
import io
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.functions.values import MISSING_TOKENS, as_key, as_number
from loanloom.plans import ingest
from loanloom.schemas import ACCOUNTS, EXTRACTS, PERSONS
from loanloom.sources.tables import read_table, create_small_df
from tests import books
from tests.brute_force import parse_uploaded_files, parse_key, parse_number
from tests.comparing import assert_rows_equal

# Synthetic edge-case and malformed field values.
FIELDS = [
    *MISSING_TOKENS,
    *(
        "12",
        "12.0",
        "+12",
        "-0",
        "1.2e1",
        "1200e-2",
        "12.5",
        ".5",
        "6.",
        " 7 ",
        "0e999999999",
    ),
    *(
        "9007199254740993",
        "9007199254740993.0",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "-9223372036854775808",
        "-9223372036854775809",
        "92233720368547758.07e2",
        "1e18",
        "1e19",
    ),
    *(
        "1e999",
        "1e-999999999",
        "0.99999999999999999999",
        "1." + "0" * 60,
        "1." + "0" * 60 + "1",
    ),
    *(
        "0" * 50 + "7",
        "1" + "0" * 50 + "e-50",
        "12,5",
        "7%",
        "12d",
        "0x1F",
        "1_0",
        "١٢",
        "12\n",
    ),
    *(
        "\t1",
        " ",
        "na",
        " NA",
        "inf",
        "Infinity",
        ".",
        "-",
        "e5",
        "1e",
        "1.2.3",
        '"',
        '""',
        'a"b',
    ),
    *(
        "séparé",
        "two\nlines",
        "two\r\n\r\nlines",
        "a, b",
        "\U0001f600",
        "back\\slash",
        "$1",
    ),
]


def make_edge_case_csv(rng, extract):
    header = [
        *extract.columns,
        *rng.sample(["", "note", "Person_Key", "a,b", "gender"], 2),
    ]
    header += rng.sample(header, rng.choice([0, 0, 1]))
    header = rng.sample(header, len(header) - rng.choice([0, 0, 0, 1]))
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "﻿", "﻿\r\n", "\n\n"]))
    for i in range(rng.randrange(1, 15)):
        num_fields = max(1, len(header) + rng.choice([0, 0, 0, 0, 1, -2]))
        fields = [
            rng.choice([rng.choice(FIELDS), "1", "2", "3"]) for _ in range(num_fields)
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(
            fields if i else header
        )
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    rng = random.Random(1)
    files = [
        (extract, make_edge_case_csv(rng, extract))
        for extract in EXTRACTS
        for _ in range(60)
    ]
    files += [
        (PERSONS, text)
        for text in (None, "", "﻿", "\r\n", '""', ",".join(PERSONS.columns))
    ]
    long_field = 'say ""hello"",\n' * 30_000
    files.append(
        (
            PERSONS,
            f'person_key,marital_status,gender\n1,"{long_field}",F\n'
            + "2,,M\n" * 9_999,
        )
    )
    uploads = [
        {
            "file_id": file_id,
            "session_id": file_id % 3,
            "batch_no": 1,
            "received_at": datetime(2024, 1, 1),
            "file_name": extract.file_name,
            "file_text": text,
        }
        for file_id, (extract, text) in enumerate(files)
    ]
    uploads.append({**uploads[0], "file_id": -1, "file_name": "PERSON_TYPED.CSV"})
    return books.write_tables(
        tmp_path_factory.mktemp("awkward"), {"upload_files": uploads}
    )


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def iter_numbered_records(data_dir, extract=None):
    for file_id, file in parse_uploaded_files(data_dir).items():
        if extract in (None, file.extract):
            for record_no, record in enumerate(file.records, 1):
                yield file_id, record_no, file, record


def assert_matches_reference_parser(spark, fields):
    parsed_df = create_small_df(spark, zip(fields), "field string").selectExpr(
        "field", as_key("field"), as_number("field")
    )
    assert_rows_equal(
        parsed_df, [(field, parse_key(field), parse_number(field)) for field in fields]
    )


def test_parses_keys_and_numbers_from_edge_cases(spark):
    assert_matches_reference_parser(spark, FIELDS)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("00019.eE+- ", max_size=9), min_size=200, max_size=200))
def test_parses_keys_and_numbers_from_random_text(spark, fields):
    assert_matches_reference_parser(spark, fields)


def test_header_check(spark, data_dir):
    expected = [
        (
            file_id,
            file.extract.file_name,
            len(file.header),
            file.missing,
            sorted(set(file.header) - set(file.extract.columns)),
            not file.missing,
        )
        for file_id, file in parse_uploaded_files(data_dir).items()
    ]
    assert_rows_equal(ingest.upload_header_check(spark, data_dir), expected)


def test_read_person_files(spark, data_dir):
    expected = [
        (file_id, record_no, *record["values"].values())
        for file_id, record_no, _, record in iter_numbered_records(data_dir, PERSONS)
    ]
    assert_rows_equal(ingest.read_person_files(spark, data_dir), expected)


def test_read_account_files(spark, data_dir):
    expected = [
        (file_id, record_no, *record["values"].values(), record["malformed"])
        for file_id, record_no, _, record in iter_numbered_records(data_dir, ACCOUNTS)
    ]
    assert_rows_equal(ingest.read_account_files(spark, data_dir), expected)


def test_reports_unparseable_fields(spark, data_dir):
    expected = [
        (
            file_id,
            record_no,
            name,
            file.upload["session_id"],
            file.extract.file_name,
            raw,
            reason,
        )
        for file_id, record_no, file, record in iter_numbered_records(data_dir)
        for name, raw, reason in record["unreadable"]
    ]
    assert_rows_equal(ingest.unreadable_upload_fields(spark, data_dir), expected)


def expected_report(data_dir):
    for file_id, file in parse_uploaded_files(data_dir).items():
        loaded = [
            r["values"] for r in file.records if not (r["malformed"] or file.missing)
        ]
        null_count = sum(
            value is None for values in loaded for value in values.values()
        )
        counts = (
            len(file.records),
            len(loaded),
            len(file.records) - len(loaded),
            null_count,
        )
        yield file_id, file.extract.file_name, file.status, *counts


def test_ingest_reports_every_file(spark, data_dir):
    assert_rows_equal(
        ingest.ingest_uploaded_tables(spark, data_dir), expected_report(data_dir)
    )


def test_ingest_is_idempotent_after_failure_or_replay(
    spark, awkward_dir, tmp_path, monkeypatch
):
    uploads_df = read_table(spark, awkward_dir, "upload_files")
    store = ingest.IngestStore(spark, str(tmp_path))
    store.ingest(uploads_df.where("file_id < 100"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store.ledger, "append", None)
        store.ingest(uploads_df.where("file_id < 200"))
    store.ingest(uploads_df)

    assert_rows_equal(store.report(), expected_report(awkward_dir))
    assert_rows_equal(
        store.tables[PERSONS].read().drop("session_id"),
        [
            (file_id, record_no, *record["values"].values())
            for file_id, record_no, file, record in iter_numbered_records(
                awkward_dir, PERSONS
            )
            if not (record["malformed"] or file.missing)
        ],
    )
    reasons = {
        row.reason for row in store.quarantine.read().where("record != ''").collect()
    }
    assert reasons == {"missing_columns", "too_many_fields", "bad_key", "bad_number"}
