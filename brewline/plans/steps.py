"""Individual pipeline steps, each run in isolation on its full input for row-level debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from brewline.functions import clock, json_text, keys
from brewline.operators import curation, messages
from brewline.plans.sql_terms import (
    ARRIVAL_PARTITION_COLUMNS,
    CURATED_CTE,
    MESSAGES_CTE,
    ORDER_FIELDS,
    REVENUE,
    SERVED_COLUMNS,
    parse_timestamp_sql,
)
from brewline.sources import stage
from brewline.sources.curated_zone import write_curated
from brewline.sources.dataset import read_table, served_orders
from brewline.sources.workspace import work_folder


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition, offset, key and size of each non-empty message."""
    return messages.drop_empty_messages(
        read_table(spark, data_dir, "order_messages")
    ).select(
        "topic_partition",
        "message_offset",
        keys.key_text(col("key")).alias("message_key"),
        length("value").alias("size_bytes"),
    )


DROP_EMPTY_MESSAGES_SQL = """
SELECT topic_partition, message_offset, nullif(try(decode(key)), '') AS message_key,
       octet_length(value)::INT AS size_bytes
FROM order_messages WHERE octet_length(value) > 0"""


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored topic's orders in one batch and add their raw zone partition columns."""
    decoded = messages.decode_orders(read_table(spark, data_dir, "order_messages"))
    partition_columns = clock.arrival_partitions(col("arrived_at"))
    return decoded.withColumns(
        {name.lower(): column for name, column in partition_columns.items()}
    )


DECODE_ORDERS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic_partition, message_offset, arrived_at, message_key, {ORDER_FIELDS}, {ARRIVAL_PARTITION_COLUMNS} FROM decoded"""


def encode_orders(
    spark: SparkSession, data_dir: str, key: str = "store_id"
) -> DataFrame:
    """Encode served orders with all eight fields populated as messages for replay, keyed by store by default."""
    encoded = messages.encode_orders(
        curation.select_wire_columns(served_orders(spark, data_dir)).dropna(), key
    )
    return encoded.select(
        col("key").cast("string").alias("message_key"),
        F.hex("value").alias("value_hex"),
    )


def order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw order as a JSON line in the raw zone format."""
    return read_table(spark, data_dir, "raw_orders").select(
        "arrived_at", json_text.order_json().alias("order_json")
    )


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived curation columns for each raw order, without applying the quality filter."""
    order_ts = col("order_ts")
    return curation.with_revenue(
        curation.with_order_time(read_table(spark, data_dir, "raw_orders"))
    ).select(
        "order_id",
        "timestamp",
        order_ts,
        clock.iso_timestamp(order_ts).alias("wire_time"),
        clock.order_date(order_ts).alias("order_date"),
        clock.order_hour(order_ts).alias("order_hour"),
        clock.hour_of_day(order_ts).alias("hour_of_day"),
        "revenue",
    )


DERIVED_COLUMNS_SQL = f"""
SELECT order_id, timestamp, {parse_timestamp_sql("timestamp")} AS order_ts,
       replace(strftime(order_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS wire_time,
       strftime(order_ts, '%Y-%m-%d') AS order_date, strftime(order_ts, '%H') AS order_hour,
       hour(order_ts)::INT AS hour_of_day, {REVENUE} AS revenue
FROM raw_orders"""


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders that pass the quality filter, adding only the parsed timestamp."""
    return curation.apply_quality_filter(read_table(spark, data_dir, "raw_orders"))


QUALITY_FILTER_SQL = (
    f"WITH {CURATED_CTE} SELECT {ORDER_FIELDS}, arrived_at, order_ts FROM curated"
)


def serving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a reload would write to the serving table, without loading them."""
    return curation.select_serving_columns(
        curation.curate_orders(read_table(spark, data_dir, "raw_orders"))
    )


SERVING_PROJECTION_SQL = f"WITH {CURATED_CTE} SELECT {SERVED_COLUMNS} FROM curated"


def read_stage(
    spark: SparkSession, data_dir: str, pattern: str = stage.PARQUET_FILE_PATTERN
) -> DataFrame:
    """Stage the curated orders and query the files matching ``pattern`` in place, using the serving table schema."""
    stage_path = work_folder(spark, "stage")
    write_curated(
        curation.curate_orders(read_table(spark, data_dir, "raw_orders")), stage_path
    )
    return curation.select_serving_columns(stage.read_stage(spark, stage_path, pattern))


READ_STAGE_SQL = SERVING_PROJECTION_SQL
