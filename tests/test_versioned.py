import random
from pathlib import Path

import pytest

from loanloom.sources import versioned
from loanloom.sources.tables import create_small_df
from loanloom.sources.versioned import VersionedTable
from tests.comparing import assert_rows_equal

SCHEMA = "key bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])


def test_snapshots_match_reference_dict_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    rng = random.Random(2)
    snapshots = [{}]
    for version in range(7):
        new_state = {
            key: rng.choice([None, "a", "b"])
            for key in rng.sample([None, *range(8)], 5)
        }
        table.revise(
            version,
            table.read(version),
            create_small_df(spark, new_state.items(), SCHEMA),
        )
        snapshots.append(new_state)
    for version, snapshot in enumerate(snapshots):
        assert_rows_equal(table.read(before=version), snapshot.items())
    assert table.next_version() == 7
    assert list(Path(table.path).glob("*-compacted"))


def test_writes_only_changed_rows(spark, table):
    table.append(
        0, create_small_df(spark, [(1, "same"), (2, "old"), (None, None)], SCHEMA)
    )
    new_df = create_small_df(spark, [(1, "same"), (2, None), (3, "new")], SCHEMA)
    changes_df = table.revise(1, table.read(1), new_df)
    assert_rows_equal(
        changes_df,
        [(2, None, "updated"), (3, "new", "inserted"), (None, None, "deleted")],
    )


def test_uncommitted_version_is_ignored_and_can_be_retried(spark, table):
    table.upsert(0, create_small_df(spark, [(1, "a")], SCHEMA))
    create_small_df(spark, [(1, "torn"), (9, "torn")], SCHEMA).write.parquet(
        f"{table.path}/0000000001-change"
    )
    assert table.next_version() == 1
    assert_rows_equal(table.read(), [(1, "a")])
    for _ in range(2):
        table.upsert(1, create_small_df(spark, [(2, "b")], SCHEMA))
        assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_overwriting_version_with_different_rows_reruns_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 1)
    for version, row in [(0, (1, "a")), (1, (2, "abandoned")), (1, (3, "c"))]:
        table.upsert(version, create_small_df(spark, [row], SCHEMA))
    assert_rows_equal(table.read(), [(1, "a"), (3, "c")])


def test_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 2)
    for version in range(7):
        table.append(version, create_small_df(spark, [(version, "a")], SCHEMA))
    assert_rows_equal(table.read(), [(key, "a") for key in range(7)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_small_changes_avoid_full_table_scan_and_rewrite(
    spark, table, settings, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 2)
    base_df = spark.range(8000).selectExpr(
        "nullif(id, 0) AS key", "sha(string(id)) AS value"
    )
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        table.append(0, base_df)
        base_files = set(table.read().inputFiles())
        for version, (key, new_rows) in enumerate(
            [(5, []), (None, [(None, "x")]), (6, [(6, "y")])], 1
        ):
            old_df = table.matching(
                create_small_df(spark, [(key,)], "key int"), version
            )
            assert len(base_files & set(old_df.inputFiles())) <= len(base_files) / 8
            assert (
                table.revise(
                    version, old_df, create_small_df(spark, new_rows, SCHEMA)
                ).count()
                == 1
            )
    assert base_files < set(table.read().inputFiles())
    lookup_keys_df = create_small_df(spark, [(5,), (None,), (6,), (-1,)], "key bigint")
    assert_rows_equal(table.matching(lookup_keys_df), [(None, "x"), (6, "y")])
    assert table.read().count() == 7999
