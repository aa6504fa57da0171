"""Tests for secret scanning. All keys and passwords in this module are fake."""

import argparse
import asyncio
import logging
import random
import string
import unittest
from operator import itemgetter

import pytest

from loanloom.llm import queries, secret_scan
from loanloom.llm.randomness import RandomnessModel, generate_labelled_samples
from loanloom.sources.tables import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import SECRET_RULES, find_matches, build_span_report
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_stored_rows

pytestmark = pytest.mark.usefixtures("no_python_in_tasks")

SAMPLE_SCHEMA = "sample string, is_random boolean"
FAKE_SECRET = "q7Zx2KpW9vRb4XmJ8tLc5HnY"
FRAGMENTS = [
    *" =:'\"😀\n.x",
    *"token PassWord API_KEY apikey toKen ſecret abcde AKIA".split(),
    "AKIA" + "TEST" * 4,
    "0123456789ab",
    "0123456789abcdef01234567",
]


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        generate_labelled_samples(make_documents_df(spark, make_edge_case_rows()))
    )


def find_sorted_secrets(text):
    return sorted(find_matches(SECRET_RULES, text), key=itemgetter(0))


def compute_flagged_fraction(spark, model, texts):
    scanned_df = secret_scan.scan(make_documents_df(spark, enumerate(texts)), model)
    return scanned_df.where("size(spans) > 0").count() / len(texts)


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(100, 1500)
    ] + make_edge_case_rows()
    scanned_df = secret_scan.scan(make_documents_df(spark, rows), model)
    rule_spans_df = scanned_df.selectExpr(
        "doc_id", "filter(spans, span -> span.kind != 'random')"
    )
    assert_rows_equal(
        rule_spans_df, [(doc_id, find_sorted_secrets(text)) for doc_id, text in rows]
    )


def test_flags_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(1)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [
        letters + digits,
        letters + digits + "+/",
        letters[26:] + digits,
        letters,
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 4], k=rng.randint(20, 44)))
        for n in range(400)
    ]
    namespaces = (
        argparse,
        asyncio,
        asyncio.BaseEventLoop,
        logging,
        unittest.TestCase,
        type(spark),
    )
    identifiers = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    ]
    assert len(identifiers) > 100
    assert compute_flagged_fraction(spark, model, keys) > 0.97
    assert compute_flagged_fraction(spark, model, identifiers) < 0.02


def test_model_learns_from_training_samples(spark):
    samples = [
        ("xyxy" * 9, True),
        ("xxyy" * 9, False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    fitted_model = RandomnessModel.fit(
        create_small_df(spark, samples * 20, SAMPLE_SCHEMA)
    )
    scanned_df = secret_scan.scan(
        make_documents_df(spark, [(1, "xy" * 20), (2, "xxyy" * 10)]), fitted_model
    )
    assert_rows_equal(
        scanned_df.selectExpr("doc_id", "spans.kind"), [(1, ["random"]), (2, [])]
    )
    assert set(
        RandomnessModel.fit(create_small_df(spark, [], SAMPLE_SCHEMA)).log_ratios
    ) == {0}


def test_redact_changes_only_secrets_and_lengths(spark, model):
    redactions = {
        f"😀 {FAKE_SECRET}== and 4111111111111111": "😀 <redacted> and 4111111111111111",
        f'token = "{"0a" * 20}" ok': 'token = "<redacted>" ok',
        f"é {FAKE_SECRET} " * 5000: "é <redacted> " * 5000,
    }
    clean_rows = [
        row for row in make_edge_case_rows() if not find_sorted_secrets(row[1])
    ]
    redacted_df = secret_scan.redact(
        make_documents_df(spark, [*enumerate(redactions, 100), *clean_rows]), model
    )
    expected_df = make_documents_df(
        spark, [*enumerate(redactions.values(), 100), *clean_rows]
    )
    assert redacted_df.dtypes == expected_df.dtypes
    assert_rows_equal(redacted_df, expected_df.collect())
    assert secret_scan.redact(expected_df.select("text"), model).columns == ["text"]


def test_scan_handles_empty_input(spark, model):
    assert_rows_equal(secret_scan.scan(make_documents_df(spark, []), model), [])


def test_secret_report_job_does_not_flag_clean_documents(spark, medium_dir):
    report_df = queries.secret_report(spark, medium_dir)
    secrets = {
        doc_id: find_sorted_secrets(text)
        for doc_id, text in read_stored_rows(medium_dir)
    }
    assert_rows_equal(
        report_df.drop("spans"),
        [build_span_report(n, SECRET_RULES, secrets[n]) for n in secrets],
    )
    assert_rows_equal(
        report_df.where("spans != ''").select("doc_id"),
        [(n,) for n in secrets if secrets[n]],
    )
