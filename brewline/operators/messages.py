"""Serialize orders to topic messages and deserialize them.

A message value consists of a zero magic byte, a 4-byte big-endian schema ID, and the Avro-encoded order.
All transformations are stateless and support both batch and streaming DataFrames.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    is_valid_utf8,
    length,
    lit,
    shiftleft,
    shiftright,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.types import StructType

from brewline.functions.avro import decode_record, encode_record
from brewline.functions.keys import key_text, message_key
from brewline.operators.columns import evaluate_once
from brewline.operators.evolution import SchemaVersions
from brewline.schemas import ORDER_SCHEMA, STRING

# Config key for the order schema's comma-separated schema registry IDs, and the default ID.
SCHEMA_IDS_SETTING = "spark.brewline.schemaIds"
ORDER_SCHEMA_ID = 1
SchemaIds = int | Sequence[int] | None

KEY_FIELDS = ("order_id", "store_id")

_HEADER_BYTES = 5


def order_avro_schema() -> str:
    """Return the order's Avro schema as JSON, for schema registries and non-Spark producers."""
    fields = [
        {"name": field.name, "type": field.dataType.simpleString()}
        for field in ORDER_SCHEMA
    ]
    return json.dumps(
        {"type": "record", "name": "Order", "namespace": "brewline", "fields": fields}
    )


def resolve_schema_ids(spark: SparkSession, schema_ids: SchemaIds = None) -> list[int]:
    """Return the given IDs, defaulting to the session config. Producers write the first; consumers accept all."""
    if schema_ids is None:
        return [
            int(raw_id)
            for raw_id in spark.conf.get(
                SCHEMA_IDS_SETTING, str(ORDER_SCHEMA_ID)
            ).split(",")
        ]
    return [schema_ids] if isinstance(schema_ids, int) else list(schema_ids)


def encode_orders(
    orders: DataFrame,
    key: str = "order_id",
    schema_id: SchemaIds = None,
    schema: StructType = ORDER_SCHEMA,
) -> DataFrame:
    """Serialize orders to binary ``key`` and ``value`` columns. Orders must have all required schema fields."""
    if key not in KEY_FIELDS:
        raise ValueError(f"Messages are keyed by one of {KEY_FIELDS}, not by {key!r}")
    value = concat(
        _header(resolve_schema_ids(orders.sparkSession, schema_id)[0]),
        encode_record(schema),
    )
    return orders.select(message_key(col(key)).alias("key"), value.alias("value"))


def drop_empty_messages(messages: DataFrame) -> DataFrame:
    """Drop messages whose value is null or empty."""
    return messages.filter(length("value") > 0)


def inspect_messages(messages: DataFrame, schema_id: SchemaIds = None) -> DataFrame:
    """Validate and decode each message, adding ``schema_id``, a failure ``reason`` and the decoded ``order``.

    The reason is ``empty``, ``bad_header``, ``unknown_schema`` or ``bad_body``. The order is only valid when
    the reason is null. Trailing bytes after a complete record are ignored.
    """
    return inspect_versioned_messages(
        messages,
        dict.fromkeys(
            resolve_schema_ids(messages.sparkSession, schema_id), ORDER_SCHEMA
        ),
        ORDER_SCHEMA,
    )


def inspect_versioned_messages(
    messages: DataFrame, versions: SchemaVersions, reader_schema: StructType
) -> DataFrame:
    """Like ``inspect_messages``, with a writer schema per ID. Reader fields missing from the writer are null."""
    value = col("value")
    header = substring(value, 1, _HEADER_BYTES)
    body = substr(value, lit(_HEADER_BYTES + 1))
    has_header = (length(value) >= _HEADER_BYTES) & (
        substring(value, 1, 1) == lit(b"\0")
    )
    unsigned_id = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long")
    parsed_id = when(has_header, shiftright(shiftleft(unsigned_id, 32), 32).cast("int"))

    decoded = messages
    validity_checks = []
    orders = []
    for index, writer_schema in enumerate(dict.fromkeys(versions.values())):
        matches_schema = header.isin(
            [
                _header(schema_id)
                for schema_id, schema in versions.items()
                if schema == writer_schema
            ]
        )
        decoded = evaluate_once(
            decoded,
            f"_record{index}",
            decode_record(when(matches_schema, body), writer_schema),
        )
        record = col(f"_record{index}")
        fields = {
            field.name: record[field.name].cast(field.dataType)
            for field in writer_schema
        }
        joined_strings = concat_ws(
            " ",
            *(
                fields[field.name]
                for field in writer_schema
                if field.dataType == STRING
            ),
        )
        validity_checks.append(when(record.isNotNull(), is_valid_utf8(joined_strings)))
        order = struct(
            *(
                fields.get(name, lit(None).cast(STRING)).alias(name)
                for name in reader_schema.names
            )
        )
        orders.append(when(record.isNotNull(), order))
    reason = (
        when(value.isNull() | (length(value) == 0), "empty")
        .when(~has_header, "bad_header")
        .when(~header.isin(list(map(_header, versions))), "unknown_schema")
        .when(~coalesce(*validity_checks, lit(False)), "bad_body")
    )
    return evaluate_once(decoded, "reason", reason).select(
        *messages.columns,
        parsed_id.alias("schema_id"),
        "reason",
        coalesce(*orders).alias("order"),
    )


def extract_valid_orders(inspected: DataFrame) -> DataFrame:
    """Extract valid orders from inspected messages, keeping the key as a string and any passthrough columns."""
    passthrough_cols = [
        name
        for name in inspected.columns
        if name not in ("key", "value", "schema_id", "reason", "order")
    ]
    return inspected.filter(col("reason").isNull()).select(
        *passthrough_cols, key_text(col("key")).alias("message_key"), "order.*"
    )


def decode_orders(messages: DataFrame, schema_id: SchemaIds = None) -> DataFrame:
    """Deserialize each message into an order row, skipping invalid messages."""
    return extract_valid_orders(
        inspect_messages(drop_empty_messages(messages), schema_id)
    )


def dead_letters(messages: DataFrame, schema_id: SchemaIds = None) -> DataFrame:
    """Return invalid messages with their original columns plus ``reason``, ``schema_id`` and ``size_bytes``."""
    return (
        inspect_messages(messages, schema_id)
        .filter(col("reason").isNotNull())
        .select(
            *messages.columns,
            "reason",
            "schema_id",
            length("value").alias("size_bytes"),
        )
    )


def _header(schema_id: int) -> Column:
    return lit(b"\0" + schema_id.to_bytes(4, "big", signed=True))
