"""Split raw files into records and parse them into orders. All operators also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    split,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from brewline.functions.clock import ARRIVAL_PARTITIONS
from brewline.functions.json_text import (
    array_elements,
    field_name,
    json_fields,
    json_type,
    parse_as,
)
from brewline.operators.columns import evaluate_once
from brewline.schemas import ORDER_SCHEMA, STRING

DATA_SUFFIX = ".json"

_BYTE_ORDER_MARK = "\ufeff"


def is_data_file() -> Column:
    """Check whether a file listing row is a non-empty JSON file, regardless of whether it parses."""
    return col("path").endswith(DATA_SUFFIX) & (col("size_bytes") > 0)


def strip_bom(content: Column) -> Column:
    """Strip the leading byte-order mark that some writers add, as line-based readers do."""
    return when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)


def starts_json_array(text: Column) -> Column:
    """Check whether the text starts with ``[``, ignoring leading whitespace."""
    return text.rlike(r"\A\s*\[")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def split_records(files: DataFrame) -> DataFrame:
    """Explode each JSON file into one row per record, replacing ``content`` with the raw ``record`` text.

    A file is either a JSON array or JSON Lines, with blank lines skipped. String elements of an array are
    treated as JSON-encoded records. A malformed array is kept whole as a single non-object record.
    """
    record_texts = _extract_record_texts(col("content"), array_elements(col("content")))
    return (
        _prepare_json_files(files)
        .withColumn("record", explode(record_texts))
        .drop("content")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record, adding the eight order fields and an ``is_corrupt`` flag.

    A valid record is an object whose quantity is a 32-bit integer and whose price is a number; either may be
    null or missing. Any other record is flagged as corrupt and all its fields are null.
    """
    return _flatten_parsed_orders(
        evaluate_once(records, "_order", parse_as(col("record"), ORDER_SCHEMA))
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into orders, like ``split_records`` followed by ``parse_records`` but without the record text.

    Arrays are parsed in a single pass, falling back to per-element parsing if an element does not match the schema.
    """
    content = col("content")
    parsed_array = when(
        starts_json_array(content), parse_as(content, ArrayType(ORDER_SCHEMA))
    )
    record_texts = _extract_record_texts(content, parse_as(content, ArrayType(STRING)))
    parsed_records = transform(
        record_texts, lambda record: parse_as(record, ORDER_SCHEMA)
    )
    orders = explode(coalesce(parsed_array, parsed_records))
    return _flatten_parsed_orders(
        _prepare_json_files(files).withColumn("_order", orders).drop("content")
    )


def parse_arrival_partitions(path: Column) -> dict[str, Column]:
    """Parse a path's ``year``, ``month``, ``day`` and ``hour`` partition values as integers, or null if missing."""
    prefixed_path = concat(lit("/"), path)
    return {
        name.lower(): substring_index(
            substring_index(prefixed_path, f"/{name}=", -1), "/", 1
        ).try_cast("int")
        for name in ARRIVAL_PARTITIONS
    }


def infer_raw_schema(records: DataFrame) -> DataFrame:
    """Return the record count, file count and first-seen time for each top-level field and JSON type.

    Unlike standard schema inference, which resolves each field to one type, this reports every observed type.
    """
    fields = records.select("path", "modified_at", explode(json_fields(col("record"))))
    name = field_name(col("key")).alias("field_name")
    field_type = json_type(col("value")).alias("json_type")
    file_stats = fields.groupBy(name, field_type, "path").agg(
        count("*").alias("records"), F.min("modified_at").alias("first_seen")
    )
    return file_stats.groupBy("field_name", "json_type").agg(
        F.sum("records").alias("records"),
        count("*").alias("files"),
        F.min("first_seen").alias("first_seen"),
    )


def _prepare_json_files(files: DataFrame) -> DataFrame:
    return files.filter(col("path").endswith(DATA_SUFFIX)).withColumn(
        "content", strip_bom(col("content"))
    )


def _extract_record_texts(content: Column, elements: Column) -> Column:
    lines = F.filter(split(content, r"\r?\n|\r\z"), lambda line: ~is_blank(line))
    return when(
        starts_json_array(content), coalesce(elements, array(content))
    ).otherwise(lines)


def _flatten_parsed_orders(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "*", "_order.*", col("_order").isNull().alias("is_corrupt")
    ).drop("_order")
