"""Lookups and audits on the ``stored_counts`` table in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cabclock.errors import NotFoundError
from cabclock.results import audit, requests, serving
from cabclock.sources.dataset import read_table, table_path
from cabclock.sources.result_store import FolderStore
from cabclock.sources.scratch import scratch_path

_log = logging.getLogger(__name__)


def result_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored count with its JSON, and export the JSON to a scratch folder."""
    return serving.export_counts(_open_store(spark, data_dir), scratch_path(spark))


def result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored count as a JSON object."""
    return serving.with_json(_open_store(spark, data_dir).read()).select("doc")


def drop_storage_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored count without the storage metadata columns."""
    return serving.drop_storage_id(_open_store(spark, data_dir).read())


def filter_hour(spark: SparkSession, data_dir: str, hour: int = 19) -> DataFrame:
    """Return the counts stored for one hour across all runs."""
    return serving.counts_of_hour(_open_store(spark, data_dir), hour)


def lookup_hour(spark: SparkSession, data_dir: str, hour: int = 19) -> DataFrame:
    """Return an hour's first stored count. If there is none, log a warning and return no rows."""
    store = _open_store(spark, data_dir)
    try:
        return serving.lookup_hour(store, hour)
    except NotFoundError as error:
        _log.warning("%s", error)
        return serving.get_first_count_for_hour(store, hour).limit(0)


def answer_hour_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its hour's first stored count, or an error status."""
    hour_requests = read_table(spark, data_dir, "hour_requests")
    return requests.answer_requests(hour_requests, _open_store(spark, data_dir).read())


def answer_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with the latest count as of the request time, and that count's age."""
    hour_requests = read_table(spark, data_dir, "hour_requests")
    return requests.answer_requests_as_of(
        hour_requests, _open_store(spark, data_dir).read()
    )


def audit_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's size and change from the previous run to find partial or retried writes."""
    return audit.audit_runs(_open_store(spark, data_dir).read())


def stored_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each hour's published count, with validity intervals."""
    return audit.build_count_history(_open_store(spark, data_dir).read())


def _open_store(spark: SparkSession, data_dir: str) -> FolderStore:
    return FolderStore(spark, table_path(data_dir, "stored_counts"))
