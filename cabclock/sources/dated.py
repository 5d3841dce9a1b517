"""A file-based table with atomic overwrites of date partitions.

Each overwrite writes its partitions to a new subfolder. A small versioned index maps each
partition to the subfolder with its current rows, so all partitions of a write commit atomically.
"""

from collections import deque
from collections.abc import Collection
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabclock.sources.filesystem import FileSystem, OwnFolder, escape_glob
from cabclock.sources.literal import create_literal_df
from cabclock.sources.versioned import VersionedTable

_INDEX_SCHEMA = StructType().add("part", "string").add("folder", "string")


class DatePartitionedTable:
    """A single-writer table. Each instance deletes its own superseded partitions past retention."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 10) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._index = VersionedTable(spark, f"{self.path}/index", keep=keep)
        self._files = FileSystem(spark, self.path)
        self._keep = keep
        self._written: dict[str, OwnFolder] = {}
        self._outdated: deque[dict[str, OwnFolder]] = deque()

    def read(
        self, schema: StructType, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally pruned to ``days`` (days since the Unix epoch)."""
        folders = self._folders()
        partitions = (
            folders if days is None else folders.keys() & {f"day={day}" for day in days}
        )
        paths = [
            escape_glob(f"{self.path}/{folders[partition]}/{partition}")
            for partition in partitions
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def note(self) -> dict[str, Any]:
        """Return the metadata committed with the latest overwrite."""
        return self._index.note()

    def replace(self, rows: DataFrame, note: dict[str, Any] | None = None) -> None:
        """Overwrite the ``day`` partitions present in ``rows``, leaving the others unchanged."""
        folder_name = f"rows-{uuid4().hex}"
        folder = self._files.new_folder(f"{self.path}/{folder_name}")
        rows.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(
            folder.path
        )
        partitions = self._files.names_in(folder.path, "day=*")
        folders = self._folders() | dict.fromkeys(partitions, folder_name)
        self._index.replace(
            create_literal_df(self.spark, folders.items(), _INDEX_SCHEMA), note
        )

        self._outdated.append(
            {
                partition: self._written[partition]
                for partition in self._written.keys() & partitions
            }
        )
        self._written |= dict.fromkeys(partitions, folder)
        if len(self._outdated) >= self._keep:
            for partition, parent_folder in self._outdated.popleft().items():
                is_only_partition = self._files.names_in(
                    parent_folder.path, "day=*"
                ) == [partition]
                (
                    parent_folder
                    if is_only_partition
                    else parent_folder.subfolder(partition)
                ).remove()

    def _folders(self) -> dict[str, str]:
        """Return the partition-to-folder index. With one entry per date, it is safe to collect."""
        return dict(self._index.read(_INDEX_SCHEMA).collect())
