"""Intermediate tables in the cluster's shared checkpoint directory.

They survive executor loss and are deleted when the application that wrote them exits.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cabclock.sources.filesystem import FileSystem, OwnFolder
from cabclock.sources.versioned import VersionedTable


def scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path that is accessible to all executors."""
    return f"{_get_session_folder(spark, _get_shared_root(spark))}/{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new temporary folder, which is deleted when the context exits."""
    folder = _create_scratch_folder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()


def scratch_table(spark: SparkSession) -> VersionedTable:
    """Create an empty temporary table that lasts until the application exits."""
    return VersionedTable(spark, scratch_path(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return them with their lineage truncated.

    Unlike ``checkpoint()``, a Parquet table gives the optimizer accurate size statistics and
    supports column pruning.
    """
    return _write(rows, scratch_path(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return the values of ``aggregates`` from the same pass."""
    return _write_with_metrics(rows, scratch_path(rows.sparkSession), aggregates)


class IterationCheckpointer:
    """Checkpoints an iterative computation, retaining only the latest iteration on disk."""

    def __init__(self) -> None:
        self._latest: OwnFolder | None = None

    def advance(self, rows: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
        """Like ``materialize_with_metrics``, but also delete the previous checkpoint.

        The DataFrame returned by the previous call can no longer be read afterwards.
        """
        folder = _create_scratch_folder(rows.sparkSession)
        result = _write_with_metrics(rows, f"{folder.path}/rows", aggregates)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_with_metrics(
    rows: DataFrame, path: str, aggregates: Sequence[Column]
) -> tuple[DataFrame, list]:
    observation = Observation()
    metric_exprs = [
        aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)
    ]
    rows = _write(rows.observe(observation, *metric_exprs), path)
    metrics = observation.get
    return rows, [metrics[str(index)] for index in range(len(aggregates))]


def _create_scratch_folder(spark: SparkSession) -> OwnFolder:
    path = scratch_path(spark)
    return FileSystem(spark, path).new_folder(path)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


@cache
def _get_session_folder(spark: SparkSession, root: str) -> str:
    folder = FileSystem(spark, root).new_folder(f"{root}/cabclock-{uuid4().hex}")
    folder.remove_on_exit()
    return folder.path
