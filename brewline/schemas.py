"""Order schemas for each pipeline stage, from the point of sale to the serving table."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by a nullable field for each keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# The order as written by producers. The field order matches the Avro record on the topic.
ORDER_SCHEMA = build_schema(
    order_id=STRING,
    store_id=STRING,
    system=STRING,
    drink=STRING,
    quantity=INT,
    price=DOUBLE,
    timestamp=STRING,
    customer_id=STRING,
)

_PRICED_ORDER_SCHEMA = build_schema(
    order_id=STRING,
    store_id=STRING,
    system=STRING,
    drink=STRING,
    quantity=INT,
    price=DOUBLE,
    revenue=DOUBLE,
    customer_id=STRING,
)

SUBMISSION_SCHEMA = build_schema(
    submission_id=LONG, received_at=TIMESTAMP_NTZ, payload=STRING
)
MESSAGE_SCHEMA = build_schema(
    topic_partition=LONG,
    message_offset=LONG,
    arrived_at=TIMESTAMP_NTZ,
    key=BINARY,
    value=BINARY,
)
COMMIT_SCHEMA = build_schema(
    group_id=STRING, topic_partition=LONG, next_offset=LONG, committed_at=TIMESTAMP_NTZ
)
RAW_FILE_SCHEMA = build_schema(path=STRING, modified_at=TIMESTAMP_NTZ, content=STRING)
RAW_ORDER_SCHEMA = build_schema(*ORDER_SCHEMA, arrived_at=TIMESTAMP_NTZ)
CURATED_ORDER_SCHEMA = build_schema(
    *_PRICED_ORDER_SCHEMA, timestamp=TIMESTAMP_NTZ, order_date=STRING, order_hour=STRING
)
SERVED_ORDER_SCHEMA = build_schema(*_PRICED_ORDER_SCHEMA, order_ts=TIMESTAMP_NTZ)
