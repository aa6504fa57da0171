"""Check that query plans stay scalable: native operators, equi-joins, pruning and pushdown."""

import re

import pytest

from loanloom.plans import features, ingest, links, uploads


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        features.feature_vectors,
        features.account_level_features,
        ingest.unreadable_upload_fields,
        links.link_loss_audit,
        uploads.parse_run_requests,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_window(spark, small_dir, capsys, job):
    plan = get_query_plan(job(spark, small_dir), capsys)
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop|Window", plan
    )


@pytest.mark.parametrize(
    "job, unread",
    [
        (links.linked_payments, "remark|recorded_at|holder_role"),
        (features.delay_bounds, "total_balance"),
        (uploads.admit_upload_files, "file_text"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, capsys, job, unread):
    read_schemas = re.findall(
        "ReadSchema: .*", get_query_plan(job(spark, small_dir), capsys)
    )
    assert read_schemas
    assert not re.search(unread, " ".join(read_schemas))


def test_upload_filter_is_pushed_down_and_records_are_split_once(
    spark, small_dir, capsys
):
    plan = get_query_plan(ingest.read_account_files(spark, small_dir), capsys)
    assert re.search(r"PushedFilters: .*file_name,account_typed.csv", plan)
    assert plan.count("posexplode(") == plan.count("split(record") == 1
