import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from loanloom.llm import quality, queries
from loanloom.llm.documents import read_documents
from loanloom.llm.quality import ImportanceModel
from loanloom.sources.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def test_predicts_held_out_labels(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    labels = read_table(spark, medium_dir, "labels")
    model = ImportanceModel.fit(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = quality.resample(docs, model).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97
    assert keep_rates[0] < 0.1


def test_samples_k_documents_proportionally_to_weight(spark):
    # Each word has four features, so a second word triples the document's weight.
    model = ImportanceModel(np.full(16, math.log(3) / 4))
    docs = make_documents_df(
        spark, [(n, "a b" if n % 2 else "a") for n in range(20_000)]
    )
    sampled = (
        quality.resample(docs, model, k=600).where("kept").select("doc_id").collect()
    )
    assert len(sampled) == 600
    assert sum(doc_id % 2 for (doc_id,) in sampled) / 600 == pytest.approx(
        0.75, abs=0.05
    )
    assert_rows_equal(
        quality.select_documents(docs.repartition(7), model, 600).select("doc_id"),
        sampled,
    )


def test_prefers_long_document_with_some_spam_over_short_spam(spark):
    # The spam text is synthetic.
    clean = [(n, generate_text(n, 300)) for n in range(40)]
    mostly_clean = (50, f"{generate_text(50, 5000)} {'BUY!! NOW!! ' * 70}")
    spam = [(60, "BUY!! NOW!! " * 2000), (61, "BUY!! NOW!! " * 2)]
    docs = make_documents_df(spark, [*clean, mostly_clean, *spam])
    model = ImportanceModel.fit(docs, make_documents_df(spark, clean))
    rows_by_id = {row.doc_id: row for row in quality.resample(docs, model).collect()}
    assert rows_by_id[50].log_weight < rows_by_id[61].log_weight < 0
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {60, 61}


def test_empty_target_keeps_all_non_blank_edge_case_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    model = ImportanceModel.fit(
        docs, make_documents_df(spark, [(None, None), (999, None)])
    )
    assert not model.log_ratios.any()
    non_blank_rows = [row for row in docs.collect() if (row.text or "").strip()]
    assert_rows_equal(quality.select_documents(docs, model), non_blank_rows)


def test_max_target_docs_limits_target_sample(spark):
    docs = make_documents_df(spark, [(1, "alpha " * 500), (2, "BETA! " * 500)])
    assert not ImportanceModel.fit(docs, docs).log_ratios.any()
    weights = ImportanceModel.fit(docs, docs, max_target_docs=1).weigh(docs).collect()
    assert sorted(row.log_weight > 0 for row in weights) == [False, True]


def test_resample_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert_rows_equal(quality.resample(docs, ImportanceModel.fit(docs, docs)), [])


def test_quality_selection_job_classifies_every_document(spark, small_dir):
    kept_by_id = dict(
        queries.quality_selection(spark, small_dir).select("doc_id", "kept").collect()
    )
    assert kept_by_id.keys() == dict(read_stored_rows(small_dir)).keys()
    labels = read_stored_rows(small_dir, "labels", ("doc_id", "quality"))
    assert np.mean([kept_by_id[doc_id] == label for doc_id, label in labels]) > 0.95
