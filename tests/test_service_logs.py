import random
from collections import Counter
from datetime import datetime

import pytest

from loanloom.functions.json_text import parse_members
from loanloom.operators.requests import parse_requests
from loanloom.plans.uploads import (
    admit_upload_files,
    land_upload_batches,
    get_landing_table,
    parse_run_requests,
)
from loanloom.sources.tables import create_small_df
from tests import books
from tests.brute_force import parse_body, read_table_rows
from tests.comparing import assert_rows_equal

NOON = datetime(2024, 1, 1, 12)

# Synthetic request bodies, both valid and deliberately malformed.
REQUEST_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"ID"',
    "true",
    "[]",
    "{}",
    '[{"ID": 1}]',
    '{"id": 1}',
    '{"ID": "a"}',
    '{"ID": ""}',
    '{"ID": null}',
    '{"ID": "null"}',
    '{"ID": false}',
    '{"ID": -12}',
    '{"ID": 1, "ID": 2}',
    '{"ID": 1, "ID": null}',
    '{"ID": null, "ID": "x"}',
    '{"\\u0049D": 5}',
    ' {\n"meta": {"ID": 1},\t"ID": " Pr\\u00fcf \\"b\\"\\n\\ud83d\\ude00 "}\r\n',
    '{"x": {"ID": 1}}',
    '{"ID": { "b" : [1, null, "a b"], "a": {} }}',
    '{"ID": 123456789012345678901234567890123456789012}',
    "{'ID': 1}",
    "{ID: 1}",
    '{"ID": NaN}',
    '{"ID": 01}',
    '{"ID": 1,}',
    '{"ID": "a',
    '{"ID": "a\nb"}',
    '{"ID": 1} x',
    '{"ID": 1}{"ID": 2}',
    '{"ID": 1}, 2',
    '{"ID": 1}]',
    '{"ID": 1}] [0',
    "1, 2",
    '{"ID": 1} // c',
    '{"ID": 1, "x": [tru]}',
    '{"ID": 1, "x": "\\q"}',
    '{"ID": +1}',
    '{"ID": .5}',
    '{"ID": ' + "7" * 2_000 + "}",
    '{"ID": ' + "[" * 990 + "]" * 990 + "}",
    '{"note": "' + "ж" * 200_000 + '", "ID": "long"}',
]


def corrupt_body(rng, body):
    position = rng.randrange(len(body))
    return (
        body[:position]
        + rng.choice(["", *'"{}[],: \\n'])
        + body[position + rng.randrange(2) :]
    )


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    rng = random.Random(5)
    bodies = REQUEST_BODIES + [
        corrupt_body(rng, body) for body in REQUEST_BODIES[3:-3] for _ in range(30)
    ]
    # Corruption can leave an unpaired surrogate, which is not valid Unicode text.
    bodies = [body for body in bodies if body in REQUEST_BODIES or "ud" not in body]
    requests = [
        {"request_id": n, "session_id": 1, "received_at": NOON, "request_body": body}
        for n, body in enumerate(bodies)
    ]
    return books.write_tables(
        tmp_path_factory.mktemp("bodies"), {"run_requests": requests + requests[:20]}
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_requests_are_parsed_as_strict_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    request_counts = Counter(
        (row["request_id"], row["session_id"], row["request_body"])
        for row in read_table_rows(data_dir, "run_requests")
    )
    expected = [
        (*ids, count, *parse_body(body))
        for (*ids, body), count in request_counts.items()
    ]
    assert_rows_equal(parse_run_requests(spark, data_dir), expected)


def test_parses_bodies_exceeding_spark_json_parser_limits(spark):
    nested_array = "[" * 100_000 + "]" * 100_000
    cases = {
        f'{{"ID": {nested_array}}}': ("valid", nested_array),
        f'{{"ID": 1, "x": {nested_array}, "ID": "\\u00e9"}}': ("valid", "é"),
        f'{{"x": {"[" * 1000}{"]" * 1000}, "ID": null}}': ("valid", None),
        f'{{"{"k" * 50_001}": 1, "ID": "a"}}': ("valid", "a"),
        '{"ID": 1e999}': ("valid", "1e999"),
        '{"ID": {"a": [-1E+999, "Infinity"]}}': ("valid", '{"a":[-1E+999,"Infinity"]}'),
        nested_array: ("no_id", None),
        f'{{"ID": {nested_array}]}}': ("bad_json", None),
    }
    rows = [(n, 1, body) for n, body in enumerate(cases)]
    requests_df = create_small_df(
        spark, rows * 2, "request_id int, session_id int, request_body string"
    )
    assert_rows_equal(
        parse_requests(requests_df),
        [(n, 1, 2, *parsed) for n, parsed in enumerate(cases.values())],
    )


def test_fallback_parser_is_as_strict_as_reference_parser(awkward_dir):
    for row in read_table_rows(awkward_dir, "run_requests"):
        members = parse_members(row["request_body"] or "")
        status = (
            "bad_json" if members is None else "valid" if "ID" in members else "no_id"
        )
        assert status == parse_body(row["request_body"])[0]


def upload(file_id, batch_no, file_name, file_text=None):
    return {
        "file_id": file_id,
        "session_id": 1,
        "batch_no": batch_no,
        "received_at": NOON,
        "file_name": file_name,
        "file_text": file_text,
    }


def test_only_csv_file_names_are_admitted(spark, tmp_path):
    valid_names = ["a.csv", "B.CSV", "e.tar.csv", "_d.csv", ".csv"]
    invalid_names = ["", "csv", "c.txt", "a.csv.gz", "a.csv ", "a.", None]
    files = [upload(n, 1, name) for n, name in enumerate(valid_names + invalid_names)]
    result_df = admit_upload_files(
        spark, books.write_tables(tmp_path, {"upload_files": files})
    )
    assert_rows_equal(
        result_df.select("file_name", "is_admitted"),
        [(n, n in valid_names) for n in valid_names + invalid_names],
    )


def test_landing_upserts_files_and_is_idempotent(spark, tmp_path):
    initial_uploads = [
        upload(1, 1, "a.csv", "old"),
        upload(2, 1, "bad.txt"),
        upload(3, 1, "b.csv", "never"),
    ]
    new_uploads = [
        upload(4, 2, "a.csv", "﻿new\r\n"),
        upload(5, 2, "A.csv"),
        upload(6, 3, None),
    ]
    output_dir = str(tmp_path / "out")
    landing_table = get_landing_table(spark, output_dir)

    data_dir = books.write_tables(tmp_path / "in", {"upload_files": initial_uploads})
    land_upload_batches(spark, data_dir, output_dir)
    assert_rows_equal(landing_table.read(), [(1, "a.csv", 1, "old")])

    books.write_tables(data_dir, {"upload_files": new_uploads}, "part-1")
    for _ in range(2):
        assert_rows_equal(
            land_upload_batches(spark, data_dir, output_dir),
            [
                (1, 1, "Invalid file(s) uploaded", 3, 1, 0, 2),
                (1, 2, "File received", 2, 2, 2, None),
                (1, 3, "No files uploaded", 0, 0, 0, None),
            ],
        )
        assert_rows_equal(
            landing_table.read(), [(1, "a.csv", 4, "﻿new\r\n"), (1, "A.csv", 5, None)]
        )
        assert landing_table.next_version() == 2
