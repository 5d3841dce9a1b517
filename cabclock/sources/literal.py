"""Small DataFrames built from values on the driver."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from rows of numbers and strings.

    Unlike ``createDataFrame``, this does not start a Python worker on an executor.
    """
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(F.inline(F.from_json(F.lit(rows_json), ArrayType(schema))))
