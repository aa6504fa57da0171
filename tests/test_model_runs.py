import json
from pathlib import Path

import pytest

from loanloom import cli
from loanloom.models.forest import ForestSettings
from loanloom.plans.resumable import ResumableRun, resume_stopped_run
from tests import books
from tests.comparing import assert_rows_equal


def test_cli_run_score_land_and_job_commands(spark, tmp_path, capsys):
    source_dir = books.write_files(tmp_path / "in", books.WORKED_EXAMPLE)
    run_dir, tables_dir, output_dir = (
        str(tmp_path / name) for name in ("run", "tables", "out")
    )
    cli.main(
        [
            "run",
            source_dir,
            run_dir,
            "--trees",
            "5",
            "--computation-id",
            "night",
            "--text-keys",
        ]
    )
    expected = {
        "computation_ID": "night",
        "result": Path(run_dir, "accuracy.txt").read_text(),
    }
    assert json.loads(capsys.readouterr().out) == expected
    assert json.loads(Path(run_dir, "result.json").read_text()) == expected

    cli.main(["score", source_dir, run_dir, output_dir])
    scores_df = spark.read.parquet(f"{output_dir}/scores").select(
        "account_key", "wide_rows"
    )
    assert_rows_equal(scores_df, [(10, 6), (12, 1), (13, 1), (14, 1), (15, 2)])

    cli.main(["land", source_dir, tables_dir])
    cli.main(["job", "plans.features.delay_bounds", tables_dir, output_dir])
    assert_rows_equal(spark.read.parquet(f"{output_dir}/result"), [(5, 1, 10, 80, 70)])
    streaming_job = "streaming.loans.stream_delinquency_watchlist"
    cli.main(["job", streaming_job, tables_dir, output_dir, "--files-per-batch", "1"])
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/result").select("account_key"), [(12,), (15,)]
    )


def test_incomplete_and_stale_stages_are_recomputed(spark, tmp_path, monkeypatch):
    data_dir = books.write_tables(tmp_path / "in", books.loans(*[0, 9] * 5))

    def create_run():
        return ResumableRun(
            spark, data_dir, str(tmp_path / "out"), ForestSettings(trees=2)
        )

    def get_stage_attempts():
        return [
            row.attempt for row in create_run().stages().orderBy("stage_no").collect()
        ]

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("loanloom.models.preprocessing.Preprocessing.to_dict", None)
        create_run().run()
    assert create_run().report() is None
    create_run().run()
    create_run().run()
    assert get_stage_attempts() == [1, 1, 1, 2, 2]

    books.write_tables(
        data_dir, {"persons": [{"person_key": 1, "gender": "F"}]}, "more"
    )
    assert create_run().report() is None
    create_run().run(stop_after="link")
    assert get_stage_attempts() == [4]
