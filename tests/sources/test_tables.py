from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, xxhash64

from flowline.sources import tables
from flowline.sources.tables import (
    UpsertTable,
    VersionedTable,
    open_latest_by_key_table,
)
from tests.support import assert_rows_equal, create_df, measure_rows_scanned

SCHEMA = "key int, value int"


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.version() == 0 and table.read().count() == 0
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id > 1"))
    assert (snapshot_df.count(), table.read().count(), table.version()) == (3, 1, 2)


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    failing_df = spark.range(8, numPartitions=4).where(
        assert_true(col("id") < 7).isNull()
    )
    for write in (table.replace, lambda df: table.append(df, "second")):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert table.read().count() == 2
    for _ in range(2):
        table.append(spark.range(8), "second")
    assert (table.read().count(), table.read_batch("second").count()) == (10, 8)


def test_returns_latest_record_per_key_regardless_of_batch_order(spark, tmp_path):
    table = open_latest_by_key_table(spark, str(tmp_path), SCHEMA, ["key"], ["value"])
    table.append(create_df(spark, SCHEMA, [(1, 5), (1, 4), (None, 1)]))
    table.append(create_df(spark, SCHEMA, [(1, 3), (None, 2), (2, 0)]))
    assert_rows_equal(table.read(), [(1, 5), (None, 2), (2, 0)])
    assert_rows_equal(
        table.read(among=create_df(spark, "key int", [(None,), (None,)])), [(None, 2)]
    )
    with pytest.raises(ValueError, match="only by their keys"):
        table.read(among=create_df(spark, "value int", [(3,)]))


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    monkeypatch.setattr(tables, "REMEMBERED_BATCHES", 1)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for batch_id in range(7):
        upsert_key = batch_id % 5
        delete_key = (batch_id + 3) % 5
        changes_df = create_df(
            spark, SCHEMA, [(upsert_key, -batch_id), (delete_key, None)]
        )
        table.upsert(changes_df, f"batch{batch_id}", delete_where=col("value").isNull())
        expected[upsert_key] = -batch_id
        expected.pop(delete_key, None)
        assert_rows_equal(table.read(), expected.items())

    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded()}
    assert len(active_dirs) == 3
    assert (
        superseded_dirs == {folder.name for folder in tmp_path.glob("v*")} - active_dirs
    )


@pytest.mark.parametrize("batch_key", [None, "b"])
@pytest.mark.parametrize("stopping", ["kept", "removed"])
def test_deleted_rows_are_moved_exactly_once_after_interrupted_commit(
    spark, tmp_path, stopping, batch_key
):
    schema = f"{SCHEMA}, reason string"
    main_table = UpsertTable(spark, str(tmp_path / "kept"), SCHEMA, ["key"])
    deleted_table = UpsertTable(spark, str(tmp_path / "removed"), schema, ["key"])
    original_commit = VersionedTable._commit

    def upsert(rows, key):
        main_table.upsert(
            create_df(spark, schema, rows),
            key,
            col("reason").isNotNull(),
            deleted_table,
        )

    def fail_before_commit(table, manifest):
        if Path(table.path).name == stopping:
            raise InterruptedError
        original_commit(table, manifest)

    upsert([(1, 1, None), (2, 2, None)], "a")
    assert_rows_equal(deleted_table.read(), [])
    deleted_table.upsert(create_df(spark, schema, [(1, 9, "outdated")]))
    changes = [(1, 5, "bad"), (None, None, ""), (3, 3, None)]
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(VersionedTable, "_commit", fail_before_commit)
        upsert(changes, batch_key)
    upsert(changes, batch_key)
    assert_rows_equal(main_table.read(), [(2, 2), (3, 3)])
    assert_rows_equal(deleted_table.read(), changes[:2])
    assert all(
        (version_dir / "_SUCCESS").exists() for version_dir in tmp_path.glob("*/v*")
    )
    assert not list(tmp_path.glob("*/_staging-*"))


def test_replay_of_last_batch_is_skipped_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    monkeypatch.setattr(tables, "REMEMBERED_BATCHES", 1)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for key in ("a", "b", "b"):
        table.append(spark.range(1), key)
    assert table.read().count() == 2
    assert [folder[-1] for folder in table.superseded()] == ["a"]


def test_sort_column_lookup_uses_data_skipping_despite_outliers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", sort_column="id")
    table.append(
        spark.range(1_000_000, numPartitions=1).sortWithinPartitions(xxhash64("id"))
    )
    existing_ids = [3, 999_990, 999_991, 999_992]
    matched_df = table.read(
        among=create_df(spark, "id bigint", zip([*existing_ids, 10**12]))
    )
    assert_rows_equal(matched_df, zip(existing_ids))
    assert len(existing_ids) < measure_rows_scanned(matched_df) < 100_000
    assert table.read(among=spark.range(0)).count() == 0


def test_writes_and_reads_do_not_list_version_directories(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), "a")
    monkeypatch.delattr("flowline.filesystem.list_names")
    table.append(spark.range(2), "b")
    assert (table.version(), table.read().count(), table.read_batch("b").count()) == (
        2,
        3,
        2,
    )


def test_compaction_does_not_rewrite_fully_compacted_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    monkeypatch.setattr(VersionedTable, "_most_writes_folded", 2)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    files = []
    for _ in range(4):
        table.append(spark.range(1))
        files.append(set(table.read().inputFiles()))
    assert files[1] < files[3] and table.read().count() == 4


def test_missing_manifest_is_rebuilt_from_version_directories(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(5), "a")
    table.replace(spark.range(1))
    table.append(spark.range(2), "b")
    (tmp_path / "_manifest").unlink()
    table.append(spark.range(2), "b")
    table.append(spark.range(4), "c")
    assert (table.version(), table.read().count()) == (4, 7)
