from loanloom.models.delinquency import DelinquencyModel
from loanloom.models.forest import ForestSettings
from loanloom.plans.features import load_linked_book
from loanloom.streaming.scoring import stream_model_refresh, stream_payment_scoring
from tests import books
from tests.comparing import assert_rows_equal
from tests.failures import crash_after_first_commit


def test_each_batch_is_scored_by_previous_model_version(spark, tmp_path, monkeypatch):
    delays = [0, 100] * 30
    tables = books.loans(
        *delays, **dict.fromkeys(("overdue_expenses", "total_balance"), delays)
    )
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def write_batch(start, stop):
        batch = {
            name: [{**rows[n], "row_ord": n} for n in range(start, stop)]
            for name, rows in tables.items()
        }
        books.write_tables(data_dir, batch, f"from-{start}")

    def run_refresh():
        return stream_model_refresh(
            spark, data_dir, output_dir, settings=ForestSettings(trees=25)
        )

    write_batch(0, 2)
    assert run_refresh().isEmpty()
    write_batch(2, 40)
    run_refresh()
    write_batch(40, 60)
    with crash_after_first_commit(monkeypatch):
        run_refresh()
    assert_rows_equal(
        run_refresh().drop("report"),
        [(1, 40, 8, 1.0, 20, 1.0), (2, 60, 12, 1.0, 0, None)],
    )
    assert DelinquencyModel.load(
        spark, f"{output_dir}/models/2"
    ).preprocessing.bounds == (0, 100)

    books.write_tables(
        data_dir, {"loan_payments": [{"row_ord": 1, "account_key": 999}]}, "stray"
    )
    assert run_refresh().count() == 2
