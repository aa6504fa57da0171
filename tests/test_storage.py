from unittest.mock import Mock

import pytest

from loanloom.session import run_concurrently
from loanloom.sources import storage


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared/")
    assert storage.get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_session(master))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = storage.materialize(spark.range(3), "outside")
    with storage.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda n: storage.materialize(spark.range(n), "inside"), [5]
        )
        files = scoped_df.inputFiles()
        assert scoped_df.count() == 5
    assert not any(storage.exists(spark, file) for file in files)
    assert unscoped_df.count() == 3


def test_text_files_round_trip(spark, tmp_path):
    path = f"{tmp_path}/deep/_note"
    for text in ("a longer first text", "séparé\r\n", ""):
        storage.write_text(spark, path, text)
        assert storage.read_text(spark, path) == text
    assert [file.size for file in storage.find(spark, f"{tmp_path}/deep/*")] == [0]
