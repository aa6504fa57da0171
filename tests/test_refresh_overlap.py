"""Test that a model refresh scores and retrains concurrently and publishes only if both succeed."""

from threading import Event

import pytest

from loanloom.models.delinquency import DelinquencyModel
from loanloom.models.forest import ForestSettings
from loanloom.sources.tables import create_small_df
from loanloom.streaming.scoring import ModelRefresher
from tests.comparing import assert_rows_equal


def test_retraining_runs_concurrently_and_scoring_failure_prevents_publish(
    spark, tmp_path, monkeypatch
):
    refresher = ModelRefresher(spark, str(tmp_path), ForestSettings(), "bigint")
    retrained = Event()
    initial_version = (0, 10, 2, 1.0, "first")
    refresher.versions.append(
        0, create_small_df(spark, [initial_version], refresher.versions.schema)
    )
    events_df = create_small_df(
        spark, [("persons", "inserted")], "source string, change string"
    )

    def fake_retrain(version):
        retrained.set()
        return version, 20, 4, 1.0, "second"

    def fail_load_after_retrain(*_):
        assert retrained.wait(10)
        raise OSError("made-up failure")

    monkeypatch.setattr(refresher.store, "merge", lambda *_: events_df)
    monkeypatch.setattr(refresher, "_retrain", fake_retrain)
    monkeypatch.setattr(DelinquencyModel, "load", fail_load_after_retrain)
    with pytest.raises(OSError, match="made-up"):
        refresher.merge(events_df, 1)
    assert_rows_equal(refresher.versions.read(), [initial_version])
