"""Explicit schemas for the data the library reads. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _nullable_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def select_fields(schema: StructType, field_names: Iterable[str]) -> StructType:
    """Return a new schema with the named fields of ``schema``, in the given order."""
    return StructType([schema[name] for name in field_names])


# Fields of a data line, in the order the exporter writes them.
FILE_SCHEMA = _nullable_schema(
    tx_id=LongType(),
    tx_datetime=TimestampType(),
    customer_id=IntegerType(),
    terminal_id=IntegerType(),
    tx_amount=FloatType(),
    tx_time_in_seconds=IntegerType(),
    tx_time_in_days=IntegerType(),
    tx_is_fraud=ByteType(),
    tx_fraud_scenario=ByteType(),
)

TRANSACTION_COLUMNS = tuple(FILE_SCHEMA.names)
ID_COLUMNS = ("tx_id", "customer_id", "terminal_id")
LABEL_COLUMNS = ("tx_is_fraud", "tx_fraud_scenario")

# After loading, customer and terminal IDs are 64-bit and timestamps are timezone-naive UTC.
_WIDENED_TYPES = {
    "tx_datetime": TimestampNTZType(),
    "customer_id": LongType(),
    "terminal_id": LongType(),
}
TRANSACTION_SCHEMA = _nullable_schema(
    **{f.name: _WIDENED_TYPES.get(f.name, f.dataType) for f in FILE_SCHEMA}
)
LOADED_SCHEMA = select_fields(TRANSACTION_SCHEMA, TRANSACTION_COLUMNS).add(
    "source_file", StringType()
)

LINE_SCHEMA = _nullable_schema(
    source_file=StringType(), line_no=LongType(), line_text=StringType()
)

VERDICT_SCHEMA = _nullable_schema(
    verdict_id=LongType(),
    tx_id=LongType(),
    model_version=StringType(),
    score=DoubleType(),
    blocked=BooleanType(),
    sent_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    decided_at=TimestampNTZType(),
    notified_at=TimestampNTZType(),
    error_text=StringType(),
)

LISTING_SCHEMA = _nullable_schema(
    object_path=StringType(), size_bytes=LongType(), modified_at=TimestampNTZType()
)

SCORECARD_SCHEMA = _nullable_schema(
    model_id=LongType(),
    released_at=TimestampNTZType(),
    intercept=DoubleType(),
    w_amount=DoubleType(),
    w_night=DoubleType(),
    w_weekend=DoubleType(),
    threshold=DoubleType(),
)
