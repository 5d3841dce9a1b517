from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cabclock.errors import WriteConflictError
from cabclock.sources.filesystem import FileSystem
from cabclock.sources.versioned import VersionedTable


def ids(table: VersionedTable) -> list[int]:
    return sorted(row.id for row in table.read(table.spark.range(0).schema).collect())


def list_versions(table: VersionedTable) -> list[int]:
    return sorted(int(path.name[1:11]) for path in Path(table.path).glob("v*"))


def test_unwritten_table_is_empty(table):
    assert ids(table) == []
    assert table.note() == {}


def test_replace_can_read_from_current_version(spark, table):
    table.replace(spark.range(3))
    table.replace(table.read().select((F.col("id") + 10).alias("id")), note={"step": 2})

    assert ids(table) == [10, 11, 12]
    assert table.note() == {"step": 2}
    assert spark.read.parquet(table.current_folder()).count() == 3


def test_append_writes_to_current_version(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1))
    assert spark.read.parquet(table.current_folder()).count() == 2

    table.replace(spark.range(5, 6))
    table.append(spark.range(7, 8))
    assert ids(table) == [5, 7]


def test_table_path_is_not_treated_as_glob(spark, tmp_path):
    glob_named_table, other_table = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("t [1]{a}*", "t 1a")
    )
    other_table.replace(spark.range(5))
    glob_named_table.replace(spark.range(1))

    assert ids(glob_named_table) == [0]


def test_failed_replace_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2), note={"step": 1})

    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(2).where(F.raise_error("broken row").isNull()), note={"step": 2}
        )

    assert (ids(table), table.note(), list_versions(table)) == (
        [0, 1],
        {"step": 1},
        [1],
    )


@pytest.mark.parametrize("first_write", [VersionedTable.append, VersionedTable.replace])
def test_uncommitted_rows_are_ignored(spark, table, monkeypatch, first_write):
    first_write(table, spark.range(2))
    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "write_text", lambda *_: None)
        table.replace(spark.range(50, 60))
    assert ids(table) == [0, 1]

    table.replace(spark.range(7, 8))
    assert ids(table) == [7]


def test_retention_deletes_only_old_versions_written_by_current_process(spark, table):
    external_version_dir = Path(table.path) / "v0000000001-0123abcd"
    spark.range(1).write.parquet(str(external_version_dir))
    (external_version_dir / "_COMMIT").write_text("{}")
    (external_version_dir.parent / "notes.txt").write_text("not the table's")

    for size in range(12):
        VersionedTable(spark, table.path, keep=2).replace(
            spark.range(size, numPartitions=1)
        )

    assert list_versions(table) == [1, 12, 13]
    assert (external_version_dir.parent / "notes.txt").exists()


def test_direct_parquet_read_does_not_return_replaced_rows(spark, table):
    table.append(spark.range(5))
    table.replace(spark.range(7, 8))

    assert spark.read.schema("id long").parquet(table.path).isEmpty()


def test_superseded_paths_lists_only_replaced_data(spark, table):
    spark.range(1).coalesce(1).write.parquet(table.path)
    assert table.superseded_paths() == []
    (unversioned_file,) = Path(table.path).glob("*.parquet")
    (unversioned_file.parent / "v0-notes.txt").write_text("not the table's")

    table.replace(spark.range(2))
    first_version = table.current_folder()
    table.replace(spark.range(3))

    assert table.superseded_paths() == [str(unversioned_file), first_version]


def test_reader_keeps_snapshot_during_replace(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(9))

    assert snapshot_df.count() == 2


def test_concurrent_replace_raises_write_conflict(spark, table, monkeypatch):
    original_new_folder = FileSystem.new_folder

    def simulate_concurrent_write(fs, path):
        monkeypatch.undo()
        VersionedTable(spark, table.path).replace(spark.range(1))
        return original_new_folder(fs, path)

    monkeypatch.setattr(FileSystem, "new_folder", simulate_concurrent_write)
    with pytest.raises(WriteConflictError):
        table.replace(spark.range(5))

    assert ids(table) == [0]
