"""Storage for published hourly counts, backed by files or a MongoDB collection.

Each write is a *run*: one row per pickup hour, with the metadata columns ``run_id``,
``stored_at`` and a ``storage_id`` that is unique within the store.
"""

from abc import ABC, abstractmethod
from copy import copy
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabclock.functions.clock import (
    HOURS_PER_DAY,
    null_safe_hour_key,
    timestamp_ntz_literal,
    from_utc_ntz,
    to_utc_ntz,
)
from cabclock.schema import STORED_COUNT_SCHEMA
from cabclock.sources.versioned import VersionedTable

_COLLECTION_SCHEMES = ("mongodb://", "mongodb+srv://")
_MAX_ROWS_PER_RUN = HOURS_PER_DAY + 1


class ResultStore(ABC):
    """Base class for result stores. Supports a single writer and any number of concurrent readers."""

    # The cached next run id and storage id. Only set by for_sole_writer().
    _counted_ids: tuple[int, int] | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows with ``STORED_COUNT_SCHEMA``. The result is empty if nothing was stored."""

    @abstractmethod
    def append_rows(self, rows: DataFrame) -> None:
        """Append rows that already have the storage metadata columns."""

    @abstractmethod
    def replace_rows(self, rows: DataFrame) -> None:
        """Overwrite the store with rows that already have the storage metadata columns."""

    def append(self, counts: DataFrame, run_id: int | None = None) -> int:
        """Append hourly counts as a run and return its id (default: the highest id plus one)."""
        run_id, rows = self._stamp(counts, run_id)
        self.append_rows(rows)
        return run_id

    def overwrite(self, counts: DataFrame, run_id: int | None = None) -> int:
        """Overwrite the store with one run and return its id (default: the highest id plus one)."""
        run_id, rows = self._stamp(counts, run_id)
        self.replace_rows(rows)
        return run_id

    def next_run_id(self) -> int:
        return self._next_ids()[0]

    def for_sole_writer(self) -> "ResultStore":
        """Return a copy of this store for a job that writes successive runs as the only writer.

        It queries the highest ids once and increments them in memory, so runs don't slow down as
        the store grows.
        """
        store = copy(self)
        store._counted_ids = self._next_ids()
        return store

    def _next_ids(self) -> tuple[int, int]:
        if self._counted_ids:
            return self._counted_ids
        run_id, storage_id = (
            self.read().agg(F.max("run_id"), F.max("storage_id")).first()
        )
        return (run_id or 0) + 1, (storage_id or 0) + 1

    def _stamp(self, counts: DataFrame, run_id: int | None) -> tuple[int, DataFrame]:
        next_run_id, next_storage_id = self._next_ids()
        run_id = next_run_id if run_id is None else run_id
        if self._counted_ids:
            self._counted_ids = (
                max(next_run_id, run_id + 1),
                next_storage_id + _MAX_ROWS_PER_RUN,
            )
        rows = counts.select(
            (
                null_safe_hour_key(F.col("pickup_hour")).cast("long") + next_storage_id
            ).alias("storage_id"),
            F.lit(run_id).cast("long").alias("run_id"),
            timestamp_ntz_literal(
                datetime.now(timezone.utc).replace(tzinfo=None)
            ).alias("stored_at"),
            "pickup_hour",
            "trip_count",
        )
        # A run has at most 25 rows. Writing it as a single file makes the write atomic.
        return run_id, rows.to(STORED_COUNT_SCHEMA).coalesce(1)


class FolderStore(ResultStore):
    """A store backed by Parquet, ORC or JSON files. Readers never see a partial run."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.table = VersionedTable(spark, path, file_format)

    def read(self) -> DataFrame:
        return self.table.read(STORED_COUNT_SCHEMA)

    def append_rows(self, rows: DataFrame) -> None:
        self.table.append(rows)

    def replace_rows(self, rows: DataFrame) -> None:
        self.table.replace(rows)


class CollectionStore(ResultStore):
    """A store backed by the MongoDB collection at ``mongodb://host/database.collection``.

    Requires the MongoDB Spark connector, version 10 or later. Writes are not atomic, so readers
    may see a partial run.
    """

    # BSON has no timezone-naive timestamp type, so stored_at is stored as an instant.
    _FIELDS = "storage_id long, run_id long, stored_at timestamp, pickup_hour int, trip_count long"
    # Upsert on storage_id so that task retries are idempotent.
    _UPSERT = {
        "operationType": "replace",
        "upsertDocument": "true",
        "idFieldList": "storage_id",
    }

    def __init__(self, spark: SparkSession, uri: str, **options: str) -> None:
        self._spark = spark
        self._options = {"connection.uri": uri, **options}

    def read(self) -> DataFrame:
        documents = self._spark.read.load(
            format="mongodb", schema=self._FIELDS, **self._options
        )
        return documents.withColumn("stored_at", to_utc_ntz(F.col("stored_at")))

    def append_rows(self, rows: DataFrame) -> None:
        self._save(rows, "append")

    def replace_rows(self, rows: DataFrame) -> None:
        # The connector empties the collection before writing, so materialize the rows first.
        rows.persist()
        try:
            rows.count()
            self._save(rows, "overwrite")
        finally:
            rows.unpersist()

    def _save(self, rows: DataFrame, mode: str) -> None:
        documents = rows.withColumn("stored_at", from_utc_ntz(F.col("stored_at")))
        documents.write.save(
            format="mongodb", mode=mode, **(self._UPSERT | self._options)
        )


def open_store(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> ResultStore:
    """Open the store at a MongoDB URI, or at a path with files of the given format."""
    if location.startswith(_COLLECTION_SCHEMES):
        return CollectionStore(spark, location)
    return FolderStore(spark, location, file_format)
