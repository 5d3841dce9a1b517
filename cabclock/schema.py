"""Schemas and column names for trip records and stored hourly counts."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampNTZType()


def _build_nullable_schema(**field_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The 19 fields of a trip record, in CSV column order.
TRIP_SCHEMA = _build_nullable_schema(
    vendorid=_INT,
    tpep_pickup_datetime=_TIME,
    tpep_dropoff_datetime=_TIME,
    passenger_count=_INT,
    trip_distance=_DOUBLE,
    pickup_longitude=_DOUBLE,
    pickup_latitude=_DOUBLE,
    ratecodeid=_INT,
    store_and_fwd_flag=_TEXT,
    dropoff_longitude=_DOUBLE,
    dropoff_latitude=_DOUBLE,
    payment_type=_INT,
    fare_amount=_DOUBLE,
    extra=_DOUBLE,
    mta_tax=_DOUBLE,
    tip_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    improvement_surcharge=_DOUBLE,
    total_amount=_DOUBLE,
)
TRIP_FIELDS = tuple(TRIP_SCHEMA.fieldNames())

# The charges that should add up to total_amount.
CHARGE_FIELDS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

# An ingested trip: the trip record plus its batch id and ingestion timestamp.
RECEIVED_TRIP_SCHEMA = StructType(
    [*_build_nullable_schema(batch_id=_LONG, received_at=_TIME), *TRIP_SCHEMA]
)

COUNT_SCHEMA = _build_nullable_schema(pickup_hour=_INT, trip_count=_LONG)

STORED_COUNT_SCHEMA = StructType(
    [
        *_build_nullable_schema(storage_id=_LONG, run_id=_LONG, stored_at=_TIME),
        *COUNT_SCHEMA,
    ]
)

RUN_LOG_SCHEMA = _build_nullable_schema(
    run_id=_LONG,
    stage=_TEXT,
    status=_TEXT,
    reason=_TEXT,
    row_count=_LONG,
    message=_TEXT,
)
