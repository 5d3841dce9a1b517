import pickle
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from cabclock.errors import InvalidHourError, NotFoundError
from cabclock.plans.upkeep import compact_store
from cabclock.results import queries, serving
from cabclock.schema import COUNT_SCHEMA
from cabclock.sources.filesystem import FileSystem
from cabclock.sources.result_store import CollectionStore, FolderStore, open_store
from tests.support import collect_hourly_counts, collect_rows

# Dummy URI; the tests never connect to it.
COLLECTION_URI = "mongodb://store.invalid/trips.counts"


def create_fake_connector() -> type[DataSource]:
    """Return a fake MongoDB connector (same name and options) that stores one file per document."""

    class Reader(DataSourceReader):
        def __init__(self, options, schema):
            self.folder = Path(options["folder"])
            self.names = schema.fieldNames()

        def read(self, partition):
            for path in self.folder.iterdir():
                document = pickle.loads(path.read_bytes())
                yield tuple(document.get(name) for name in self.names)

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(options["folder"])
            self.key = options["idFieldList"]

        def write(self, rows):
            for row in rows:
                (self.folder / str(row[self.key])).write_bytes(
                    pickle.dumps(row.asDict())
                )
            return WriterCommitMessage()

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            assert self.options["connection.uri"] == COLLECTION_URI
            return Reader(self.options, schema)

        def writer(self, schema, overwrite):
            if overwrite:
                for path in Path(self.options["folder"]).iterdir():
                    path.unlink()
            return Writer(self.options)

    return Connector


@pytest.fixture(params=["parquet", "orc", "json", "collection"])
def any_store(request, spark, tmp_path):
    if request.param != "collection":
        return open_store(spark, str(tmp_path / "store"), request.param)
    spark.dataSource.register(create_fake_connector())
    (tmp_path / "store").mkdir()
    return CollectionStore(spark, COLLECTION_URI, folder=str(tmp_path / "store"))


def counts(spark, counts_by_hour: dict):
    return spark.createDataFrame(list(counts_by_hour.items()), COUNT_SCHEMA)


def test_append_accumulates_runs_and_overwrite_replaces_them(spark, any_store):
    assert any_store.read().isEmpty()

    assert [any_store.append(counts(spark, {7: 2, None: 1})) for _ in range(2)] == [
        1,
        2,
    ]
    stored_df = any_store.read()
    expected = {(1, 7, 2): 1, (1, None, 1): 1, (2, 7, 2): 1, (2, None, 1): 1}
    assert collect_rows(stored_df, "run_id", "pickup_hour", "trip_count") == expected
    assert len(collect_rows(stored_df, "storage_id")) == 4

    assert any_store.overwrite(counts(spark, {8: 5})) == 3
    assert collect_hourly_counts(any_store.read()) == {8: 5}


def test_single_writer_assigns_run_ids_without_reading_store(spark, store, monkeypatch):
    counts_df = counts(spark, {0: 1, None: 1})
    store.append(counts_df, run_id=7)
    writer = store.for_sole_writer()
    monkeypatch.setattr(writer, "read", None)

    assert [writer.append(counts_df, run_id) for run_id in (None, 20, 3, None)] == [
        8,
        20,
        3,
        21,
    ]

    assert store.append(counts_df) == 22
    assert len(collect_rows(store.read(), "storage_id")) == 12


def test_open_store_selects_backend_from_location(spark, tmp_path):
    assert isinstance(open_store(spark, COLLECTION_URI), CollectionStore)
    assert isinstance(open_store(spark, str(tmp_path)), FolderStore)


def test_append_with_mismatched_format_fails_without_writing(spark, store):
    store.append(counts(spark, {7: 1}))

    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        FolderStore(spark, store.table.path, "json").append(counts(spark, {8: 1}))

    assert collect_hourly_counts(store.read()) == {7: 1}


def test_run_is_written_as_single_file(spark, store):
    store.append(counts(spark, dict.fromkeys(range(24), 1)).repartition(5))

    assert len(store.read().inputFiles()) == 1


def test_lookup_returns_first_stored_count(spark, store):
    store.append(counts(spark, {19: 7}), run_id=5)
    store.append(counts(spark, {19: 3}), run_id=2)
    store.append(counts(spark, {19: 4}), run_id=2)

    actual = serving.lookup_hour(store, 19).collect()

    assert actual == [(19, 3, '{"pickup_hour":19,"trip_count":3}')]
    assert collect_rows(serving.counts_of_hour(store, 19)) == {
        (19, 7): 1,
        (19, 3): 1,
        (19, 4): 1,
    }


def test_lookup_reports_missing_hour_as_not_found(spark, tmp_path, caplog):
    store = FolderStore(spark, str(tmp_path / "stored_counts.parquet"))
    store.append(counts(spark, {19: 7, None: 1}))

    with pytest.raises(NotFoundError, match="hour 0"):
        serving.lookup_hour(store, 0)
    assert queries.lookup_hour(spark, str(tmp_path), hour=0).isEmpty()
    assert "No data found for hour 0" in caplog.text


@pytest.mark.parametrize("hour", [-1, 24, 7.0, "7", None, True])
@pytest.mark.parametrize("read", [serving.lookup_hour, serving.counts_of_hour])
def test_invalid_hour_is_rejected_before_reading_store(read, hour):
    with pytest.raises(InvalidHourError):
        read(None, hour)


def test_missing_or_empty_store_raises_not_found(spark, store):
    with pytest.raises(NotFoundError):
        serving.all_counts(store)

    store.overwrite(counts(spark, {}))
    with pytest.raises(NotFoundError):
        serving.all_counts(store)


def test_export_matches_served_documents(spark, store, tmp_path):
    for _ in range(2):
        store.append(counts(spark, {7: 12, None: 1}))

    served_df = serving.export_counts(store, str(tmp_path / "export"))

    expected = {
        ('{"pickup_hour":7,"trip_count":12}',): 2,
        ('{"pickup_hour":null,"trip_count":1}',): 2,
    }
    assert (
        collect_rows(served_df, "doc")
        == collect_rows(spark.read.text(str(tmp_path / "export")))
        == expected
    )


def test_compaction_preserves_latest_row_per_hour(spark, store):
    store.append(counts(spark, {1: 10, 2: 20, None: 5}))
    store.append(counts(spark, {1: 11, None: 6}))
    rows_before = collect_rows(store.read())

    compact_store(store)
    compacted_rows = collect_rows(store.read())
    compact_store(store)

    assert collect_hourly_counts(store.read()) == {1: 11, 2: 20, None: 6}
    assert collect_rows(store.read()) == compacted_rows < rows_before
    assert store.next_run_id() == 3


def test_compaction_reclaims_disk_space_used_by_current_process(spark, store):
    def get_disk_usage() -> int:
        return sum(
            path.stat().st_size for path in Path(store.table.path).rglob("*.parquet")
        )

    for trip_count in range(3):
        store.append(counts(spark, {1: trip_count}))
    bytes_before = get_disk_usage()

    compact_store(FolderStore(spark, store.table.path))

    assert get_disk_usage() < bytes_before / 2


def test_interrupted_compaction_does_not_lose_data(spark, store, monkeypatch):
    for trip_count in (10, 11):
        store.append(counts(spark, {1: trip_count}))
    rows_before = collect_rows(store.read())

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(FileSystem, "write_text", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        compact_store(store)

    assert collect_rows(store.read()) == rows_before


def test_compaction_does_not_create_missing_store(store):
    compact_store(store)

    assert not Path(store.table.path).exists()


def test_compaction_rejects_collection_store(spark):
    with pytest.raises(TypeError):
        compact_store(open_store(spark, COLLECTION_URI))
