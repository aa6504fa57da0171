import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from loanloom.errors import InputError
from loanloom.plans.ingest import convert_extract, land_batch
from loanloom.plans.links import one_to_one_link
from loanloom.schemas import PAYMENTS, PERSONS
from loanloom.sources import storage
from loanloom.sources.csv_files import read_book, read_extract
from tests.books import WORKED_EXAMPLE, write_files
from tests.comparing import assert_rows_equal

HEADER = "person_key,marital_status,gender\n"


def read_persons(spark, tmp_path, text):
    return read_extract(
        spark, write_files(tmp_path, {"p.csv": text}) + "/p.csv", PERSONS
    )


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
@pytest.mark.parametrize(
    "statuses, ends",
    [
        (["married", "a, b", 'say "hi"'], ["\n"]),
        (["married", "séparé"], ["\r\n", "\n\n", "\r\n\r\n"]),
        (["x", "two\nlines", '\n\n"\r\n,', "long\n" * 300], ["\r\n", "\n", "\n\n"]),
    ],
    ids=["plain", "blank lines", "quoted line breaks"],
)
def test_round_trip_is_independent_of_split_size(
    spark, settings, tmp_path, split_bytes, statuses, ends
):
    rng = random.Random(3)
    weights = [1 if len(status) > 100 else 30 for status in statuses]
    rows = [
        (n, rng.randrange(9), *rng.choices(statuses, weights, k=2))
        for n in range(1, 300)
    ]
    buffer = io.StringIO()
    buffer.write('﻿gender,"extra",marital_status,person_key\r\n')
    for _, key, status, gender in rows:
        csv.writer(buffer, lineterminator=rng.choice(ends)).writerow(
            [gender, "?", status, f"{key}.0"]
        )
    with settings({"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(read_persons(spark, tmp_path, buffer.getvalue()), rows)


def test_only_multiline_records_are_shuffled(
    spark, settings, tmp_path, monkeypatch, capsys
):
    materialized_dfs = []
    original_materialize = storage.materialize

    def materialize_spy(df, purpose):
        df.explain()
        materialized_dfs.append(original_materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(storage, "materialize", materialize_spy)
    rows = [(n, n, "a" if n % 50 else "a\n\nb", "F") for n in range(1, 201)]
    text = HEADER + "".join(f'{key},"{status}",F\n' for _, key, status, _ in rows)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        persons_df = read_persons(spark, tmp_path, text)
    persons_df.explain()
    assert_rows_equal(persons_df, rows)
    assert [df.count() for df in materialized_dfs] == [209, 4]
    assert "Window" not in capsys.readouterr().out


def test_rows_are_numbered_in_part_file_name_order(spark, tmp_path):
    parts = {
        "2.csv": HEADER + "3,c,F",
        "1.csv": HEADER,
        "0.csv": "\n" + HEADER + "1,a,F\n2,NA\n",
    }
    df = read_extract(spark, write_files(tmp_path, parts), PERSONS)
    assert_rows_equal(df, [(1, 1, "a", "F"), (2, 2, None, None), (3, 3, "c", "F")])


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    df = read_persons(spark, tmp_path, HEADER + '1,5" pipe,F\n2,b,M\n')
    assert_rows_equal(df, [(1, 1, '5" pipe', "F"), (2, 2, "b", "M")])


def test_reads_string_keys(spark, tmp_path):
    path = write_files(tmp_path, {"p.csv": HEADER + "K-7,a,F\n"}) + "/p.csv"
    assert_rows_equal(
        read_extract(spark, path, PERSONS.with_text_keys()), [(1, "K-7", "a", "F")]
    )


# Synthetic, deliberately malformed files.
@pytest.mark.parametrize(
    "text, message",
    [
        ("", "lacks the required columns: person_key"),
        ("person_key,marital_status,Gender\n", "lacks the required columns: gender"),
        (HEADER + "1,a,F\n1.5,a,F\n", "record 2: bad_key"),
        (HEADER + "1,a,F,\n", "record 1: too_many_fields"),
        (HEADER + '1,"a,F\n2,b,M\n', "never closed"),
        (HEADER + '1,5",F\n2,6",M\n3,"a\nb",F\n', "stray quote"),
    ],
)
def test_malformed_file_raises(spark, tmp_path, text, message):
    with pytest.raises((InputError, PySparkException), match=message):
        read_persons(spark, tmp_path, text).collect()


def test_quoted_field_exceeding_max_lines_raises(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr("loanloom.sources.csv_files.MAX_FIELD_LINES", 100)
    text = HEADER + '1,"a,F\n' + "2,b,M\n" * 500 + '3,c",F\n'
    with settings({"spark.sql.files.maxPartitionBytes": "700"}):
        with pytest.raises(InputError, match="stays open"):
            read_persons(spark, tmp_path, text)


def test_missing_file_raises(spark, tmp_path):
    files = {
        name: text
        for name, text in WORKED_EXAMPLE.items()
        if name != PAYMENTS.file_name
    }
    with pytest.raises(InputError, match=PAYMENTS.file_name):
        read_book(spark, write_files(tmp_path, files))


def test_convert_extract_overwrites_table_unless_file_is_malformed(spark, tmp_path):
    def convert(records):
        source = write_files(
            tmp_path, {"p.csv": ",".join(PAYMENTS.columns) + "\n" + records}
        )
        return convert_extract(
            spark, f"{source}/p.csv", PAYMENTS, str(tmp_path / "out")
        )

    convert("1,1,1,1\n2,2,2,2\n")
    converted_df = convert("7,0.1,NA,-3e2\n")
    with pytest.raises(PySparkException, match="bad_number"):
        convert("8,12d,1,1\n")
    assert_rows_equal(converted_df, [(1, 7, 0.1, None, -300.0)])


def test_landed_batch_is_readable_by_downstream_jobs(spark, tmp_path):
    data_dir = str(tmp_path / "tables")
    summary_df = land_batch(
        spark, write_files(tmp_path / "in", WORKED_EXAMPLE), data_dir
    )
    assert sorted(row.record_count for row in summary_df.collect()) == [4, 5, 7, 7, 9]
    assert one_to_one_link(spark, data_dir).count() == 6


@pytest.mark.parametrize(
    "files, message",
    [({}, "No files"), ({**WORKED_EXAMPLE, "_notes.txt": ""}, "Invalid file")],
)
def test_rejected_batch_writes_no_output(spark, tmp_path, files, message):
    with pytest.raises(InputError, match=message):
        land_batch(spark, write_files(tmp_path / "in", files), str(tmp_path / "tables"))
    assert not Path(tmp_path / "tables").exists()


def test_validation_plan_omits_unparseable_field_details(spark, tmp_path, capsys):
    df = read_persons(spark, tmp_path, HEADER + "1,a,F\n")
    df.explain("formatted")
    assert "raw_value" not in capsys.readouterr().out
    assert_rows_equal(df, [(1, 1, "a", "F")])
