import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from loanloom.llm.queries import WORD_VOCABULARY
from loanloom.sources.storage import materialize
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import reference_token_ids, packed
from tests.llm.corpora import mutate_text, make_documents_df, generate_text


def write_labels(folder, positive_ids):
    columns = {
        "doc_id": [*positive_ids, None],
        "quality": [*(1 for _ in positive_ids), None],
    }
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.table(columns, schema), folder / "labels.parquet")


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 300)) for n in range(60)]
    clean_rows += [(60, generate_text(60, 9000)), (None, generate_text(61, 300))]
    # The password and the low-quality texts are synthetic test data.
    secret_row = (70, f"{generate_text(70, 300)} password=not-a-real-one")
    low_quality_rows = [
        (80, "BUY!! NOW!! " * 400),
        (81, "spam " * 900),
        (82, None),
        (83, " "),
    ]
    exact_duplicates = [(90, clean_rows[1][1].replace(" ", "\n", 3)), clean_rows[2]]
    near_duplicates = [(95, mutate_text(clean_rows[3][1], 0, 2))]
    write_labels(tmp_path, range(0, 61, 2))

    expected_by_stage = [
        [*clean_rows, secret_row, *near_duplicates, *exact_duplicates],
        [*clean_rows, secret_row, *near_duplicates],
        [*clean_rows, secret_row],
        [*clean_rows, (70, f"{generate_text(70, 300)} password=<redacted>")],
    ]
    docs = make_documents_df(spark, [*expected_by_stage[0], *low_quality_rows])
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), rows in zip(cleaning_stages, expected_by_stage, strict=True):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == make_documents_df(spark, rows).dtypes
        assert_rows_equal(docs, make_documents_df(spark, rows).collect())

    ids_by_doc = {}
    for piece in pack_stage(spark, docs, str(tmp_path)).orderBy("piece").collect():
        ids_by_doc[piece.doc_id] = ids_by_doc.get(piece.doc_id, b"") + piece.ids
    assert ids_by_doc == {
        doc_id: packed([*reference_token_ids(WORD_VOCABULARY, text), 1])
        for doc_id, text in expected_by_stage[-1]
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
