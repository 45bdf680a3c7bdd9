"""Shared helpers for building test data and comparing results."""

import math
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brewline.schemas import ORDER_SCHEMA
from brewline.sources.dataset import TABLE_SCHEMAS
from brewline.sources.partitioned import PartitionedTable

_SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}

at = datetime.fromisoformat


def order(**overrides) -> dict:
    """Build a valid default order, overriding or adding the given fields."""
    defaults = {
        "order_id": "o1",
        "store_id": "north",
        "system": "POS",
        "drink": "Latte",
        "quantity": 2,
        "price": 250.5,
        "timestamp": "2026-03-26T07:05:09.123456",
        "customer_id": "customer_1",
    }
    return defaults | overrides


def make_raw_order(arrived_at: str = "2026-03-26 07:06", **overrides) -> dict:
    """Build an order row for the raw orders table."""
    return order(**overrides) | {"arrived_at": at(arrived_at)}


def make_served_order(
    order_ts: str | datetime = "2026-03-02 08:00", **overrides
) -> dict:
    """Build an order row for the serving table."""
    fields = order(**{"revenue": 501.0} | overrides)
    del fields["timestamp"]
    return fields | {
        "order_ts": at(order_ts) if isinstance(order_ts, str) else order_ts
    }


def varint(number: int) -> bytes:
    """Encode an integer as an Avro zigzag varint."""
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, remaining])


def encode_avro_value(fields: dict, schema_id: int = 1) -> bytes:
    """Manually encode an order as a message value: magic byte, schema ID and Avro body."""
    value = struct.pack(">bi", 0, schema_id)
    for name in ORDER_SCHEMA.names:
        if name == "quantity":
            value += varint(fields[name])
        elif name == "price":
            value += struct.pack("<d", fields[name])
        else:
            value += varint(len(fields[name].encode())) + fields[name].encode()
    return value


def message(
    offset: int,
    value: dict | bytes | None,
    arrived_at: str = "2026-03-26 07:06",
    **overrides,
) -> dict:
    """Build a topic message. An order dict is Avro-encoded; bytes and None are used as is."""
    encoded = encode_avro_value(value) if isinstance(value, dict) else value
    metadata = {
        "topic_partition": 0,
        "message_offset": offset,
        "arrived_at": at(arrived_at),
    }
    defaults = metadata | {"key": b"k", "value": encoded}
    return defaults | overrides


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dicts; missing keys become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    """Write dicts to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_dataset(directory: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset with the given rows and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write text files, keyed by relative path, under a directory and return its path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a dataset table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def data_files(directory: Path | str) -> set[Path]:
    """Return the relative paths of the Spark part files under a directory."""
    return {path.relative_to(directory) for path in Path(directory).rglob("part-*")}


@contextmanager
def crash_after(step: str, owner: object = PartitionedTable) -> Iterator[None]:
    """Inject a failure right after the function ``step`` of a class or module runs, and expect the block to raise it."""
    original = getattr(owner, step)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("crash made up for the test")

    with mock.patch.object(owner, step, call_then_raise), pytest.raises(
        Exception, match="crash made up"
    ):
        yield


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} and {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the result of running the SQL on the dataset in DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        spark_types = [_SQL_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_rows_equal(result, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-11)
    return value == other


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
