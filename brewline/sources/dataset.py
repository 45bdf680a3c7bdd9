"""Readers for a dataset: a directory with one Parquet table, ``<name>.parquet``, per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from brewline import schemas

TABLE_SCHEMAS = {
    "order_submissions": schemas.SUBMISSION_SCHEMA,
    "order_messages": schemas.MESSAGE_SCHEMA,
    "consumer_commits": schemas.COMMIT_SCHEMA,
    "raw_files": schemas.RAW_FILE_SCHEMA,
    "raw_orders": schemas.RAW_ORDER_SCHEMA,
    "served_orders": schemas.SERVED_ORDER_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table in place as a streaming DataFrame."""
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
        _stream_glob_path(data_dir, table_name)
    )


def topic_address(data_dir: str) -> str:
    """Return the address for subscribing to a dataset's stored messages."""
    return _stream_glob_path(data_dir, "order_messages")


def served_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's serving table, the input to the reports and models."""
    return read_table(spark, data_dir, "served_orders")


def _stream_glob_path(data_dir: str, table_name: str) -> str:
    # The file stream source requires a directory or a glob. The braces form a glob that also matches a single file.
    return f"{data_dir}/{{{table_name}.parquet}}"
