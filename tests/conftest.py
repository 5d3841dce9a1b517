from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cabclock.sources.result_store import FolderStore
from cabclock.sources.versioned import VersionedTable
from cabclock.streaming.runtime import StreamSettings
from tests.awkward import write_edge_case_tables
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session configured to expose time zone and partitioning bugs.

    Its time zone observes daylight saving, and small shuffle partitions are not coalesced.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, str], None]]:
    """Set session options for one test."""
    original_options = {}

    def override_option(key: str, value: str) -> None:
        original_options.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_option
    for key, value in original_options.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the sample, edge-case and empty data directories, keyed by name."""
    return {
        **{scale: sample_dir(scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_edge_case_tables(
            tmp_path_factory.mktemp("awkward"), rows=3000
        ),
        "empty": write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0),
    }


@pytest.fixture
def data_dir(request, data_dirs) -> str:
    """Return the data directory selected by ``parametrize_data_dirs``."""
    return data_dirs[request.param]


@pytest.fixture
def store(spark, tmp_path) -> FolderStore:
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def landing(tmp_path):
    """Create an empty landing directory for input files."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"), once=True, state_partitions=2)
