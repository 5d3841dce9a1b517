"""Run this package's numpy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabclock.llm.arrays import MEGABYTE, iter_slices
from cabclock.sources.filesystem import FileSystem
from cabclock.sources.scratch import scratch_path

# One array of values per column, in schema order.
Columns = Sequence


def clean_text_column(column: str) -> Column:
    """Return the text column as all operators expect it: non-null and valid UTF-8."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_text_columns(
    df: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the columns that ``compute`` derives from the text column, without a shuffle.

    Only the text is sent to Python, where it is processed in slices of about ``slice_bytes``.
    """

    def compute_in_slices(texts: pa.Array) -> Iterator[Columns]:
        return map(compute, iter_slices(texts, slice_bytes))

    return with_computed_columns(df, clean_text_column(text), compute_in_slices, schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` yields in chunks for each ``source`` batch."""
    arrow_schema = _prepare_arrow_job(df.sparkSession, schema)

    @F.arrow_udf(schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        chunks = [
            _to_record_batch(columns, arrow_schema).to_struct_array()
            for columns in compute(values)
        ]
        return pa.concat_arrays(chunks)

    result = compute_udf(source)
    return df.withColumns({name: result[name] for name in arrow_schema.names})


def map_batches(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``compute`` to each Arrow record batch and return the rows it yields."""
    arrow_schema = _prepare_arrow_job(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _to_record_batch(columns, arrow_schema) for columns in compute(batch)
            )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group. The caller is responsible for limiting group size."""
    arrow_schema = _prepare_arrow_job(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(compute(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)


def _prepare_arrow_job(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_path(spark)}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
