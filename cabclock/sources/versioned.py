"""A directory-based table with atomic overwrites.

Spark's overwrite mode deletes before it writes: readers see an empty table in between, a failure
loses all data, and the new data cannot be derived from the old. Here each overwrite is written to
a new version directory, which becomes visible once its commit file exists::

    counts/v0000000007-3fa4c1d2/part-*.parquet
    counts/v0000000007-3fa4c1d2/_COMMIT

No data is written to the table root, so a tool that reads it directly cannot get stale rows. An
unversioned file or directory from another tool serves as the table until the first overwrite.
"""

import json
from collections import defaultdict, deque
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabclock.errors import WriteConflictError
from cabclock.sources.filesystem import FileSystem, OwnFolder, escape_glob
from cabclock.sources.literal import create_literal_df

_COMMIT = "_COMMIT"
_VERSION_GLOB = "v" + "[0-9]" * 10 + "-" + "[0-9a-f]" * 8

# Versions written by this process, keyed by table path. It may delete only these.
_OWNED_VERSIONS: dict[str, deque[OwnFolder]] = defaultdict(deque)


class VersionedTable:
    """A versioned table that supports a single writer and any number of concurrent readers.

    The latest ``keep`` versions written by this process are retained for active readers, and its
    older ones are deleted. Pre-existing versions are never deleted; see ``superseded_paths``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        keep: int = 10,
    ) -> None:
        if keep < 1:
            raise ValueError("At least the current version must be kept")
        self.spark = spark
        self.path = path.rstrip("/")
        self._format = file_format
        self._keep = keep
        self._files = FileSystem(spark, self.path)
        self._written = _OWNED_VERSIONS[self.path]

    def current_folder(self) -> str:
        """Return the path of the current data, for tools that read directories directly."""
        return self._folder(self._current_version())

    def superseded_paths(self) -> list[str]:
        """List the paths of superseded data, which can be deleted once its readers finish."""
        version = self._current_version()
        if version is None:
            return []
        older = [
            name
            for name in self._files.names_in(self.path, _VERSION_GLOB)
            if name < version
        ]
        unversioned = self._files.names_in(self.path, "part-*")
        return [f"{self.path}/{name}" for name in sorted(unversioned + older)]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version. If a schema is given, a missing table is read as empty."""
        if schema is not None and not self._files.exists(self.path):
            return create_literal_df(self.spark, [], schema)
        folder = escape_glob(self.current_folder())
        return self.spark.read.load(folder, self._format, schema, mode="FAILFAST")

    def note(self) -> dict[str, Any]:
        """Return the commit metadata of the current version."""
        version = self._current_version()
        if version is None:
            return {}
        return json.loads(self._files.read_text(f"{self._folder(version)}/{_COMMIT}"))

    def append(self, df: DataFrame) -> None:
        if self._current_version() or self._files.names_in(self.path, "[!._v]*"):
            df.write.format(self._format).mode("append").save(self.current_folder())
        else:
            self.replace(df)

    def replace(self, df: DataFrame, note: dict[str, Any] | None = None) -> None:
        """Atomically overwrite the table with ``df`` and record ``note`` as commit metadata."""
        base_version = self._current_version()
        version_number = (
            int(base_version[1:].partition("-")[0]) + 1 if base_version else 1
        )
        folder = self._files.new_folder(
            self._folder(f"v{version_number:010d}-{uuid4().hex[:8]}")
        )
        try:
            df.write.format(self._format).mode("append").save(folder.path)
            if self._current_version() != base_version:
                raise WriteConflictError(f"{self.path} was replaced by another writer")
        except Exception:
            folder.remove()
            raise
        self._files.write_text(f"{folder.path}/{_COMMIT}", json.dumps(note or {}))
        self._written.append(folder)
        self.release(self._keep)

    def release(self, keep: int = 1) -> None:
        """Delete all but the latest ``keep`` versions written by this process."""
        while len(self._written) > max(keep, 1):
            self._written.popleft().remove()

    def _current_version(self) -> str | None:
        for version in sorted(
            self._files.names_in(self.path, _VERSION_GLOB), reverse=True
        ):
            if self._files.exists(f"{self._folder(version)}/{_COMMIT}"):
                return version
        return None

    def _folder(self, version: str | None) -> str:
        return f"{self.path}/{version}" if version else self.path
