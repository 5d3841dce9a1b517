from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cabclock.operators.components import component_roots
from cabclock.operators.random_walk import visit_shares
from cabclock.sources.scratch import (
    materialize_with_metrics,
    scratch_folder,
    scratch_path,
)
from tests.support import collect_rows


def test_materialized_rows_are_computed_once(spark):
    df = spark.range(100).select(F.expr("uuid()").alias("token"))

    materialized_df, (count, min_token) = materialize_with_metrics(
        df, F.count("*"), F.min("token")
    )

    assert (count, (min_token,)) == (100, min(collect_rows(materialized_df)))
    assert materialized_df.inputFiles()


def test_metrics_are_computed_for_empty_dataframe(spark):
    empty_df = spark.range(10).where("false")

    materialized_df, metrics = materialize_with_metrics(
        empty_df, F.count("*"), F.max("id")
    )

    assert (materialized_df.count(), metrics) == (0, [0, None])


def test_scratch_path_is_under_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))

    assert Path(scratch_path(session)).is_relative_to(tmp_path)


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session)


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with scratch_folder(spark) as path:
        scratch_dir = Path(urlparse(path).path)
        assert scratch_dir.is_dir()
    assert not scratch_dir.exists()


@pytest.mark.parametrize("iterate", [component_roots, visit_shares])
def test_scratch_tables_do_not_accumulate_across_iterations(spark, iterate):
    def count_leftover_tables(chain_length: int) -> int:
        scratch_dir = Path(urlparse(scratch_path(spark)).path).parent
        paths_before = set(scratch_dir.iterdir())
        edges_df = spark.range(chain_length, numPartitions=1).selectExpr(
            "id AS a", "id + 1 AS b"
        )
        iterate(
            edges_df.selectExpr("*", "a AS source", "b AS target", "1 AS weight")
        ).collect()
        return len(set(scratch_dir.iterdir()) - paths_before)

    assert count_leftover_tables(1) == count_leftover_tables(6)
