"""Validation of submitted JSON against the order schema.

Schema validation checks types and keeps invalid records off the topic. Values are checked later by the curation
quality filter: a negative price passes schema validation, while a missing drink passes the quality filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from brewline.functions.json_text import (
    extract_field,
    field_value,
    json_fields,
    typed_field,
)
from brewline.operators.columns import evaluate_once
from brewline.schemas import ORDER_SCHEMA, TIMESTAMP_NTZ


def check_submissions(submissions: DataFrame) -> DataFrame:
    """Parse and validate each ``payload``, adding ``order``, ``is_valid`` and the rejection ``reasons``.

    The reasons are ``malformed``, or a comma-separated list of ``<field>:missing`` and ``<field>:mistyped``.
    """
    fields = col("_fields")
    order = struct(
        *(
            typed_field(fields, field.name, field.dataType).alias(field.name)
            for field in ORDER_SCHEMA
        )
    )
    field_errors = (
        when(col("order")[name].isNotNull(), None)
        .when(field_value(fields, name).isNull(), f"{name}:missing")
        .otherwise(f"{name}:mistyped")
        for name in ORDER_SCHEMA.names
    )
    return (
        evaluate_once(_with_payload_fields(submissions), "order", order)
        .withColumn(
            "reasons",
            when(fields.isNull(), "malformed").otherwise(concat_ws(",", *field_errors)),
        )
        .select(
            *submissions.columns,
            "order",
            (col("reasons") == "").alias("is_valid"),
            "reasons",
        )
    )


def split_by_validity(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked submissions into valid orders with their ingestion metadata and rejects with their reasons."""
    valid = (
        checked.filter("is_valid")
        .select("*", "order.*")
        .drop("payload", "order", "is_valid", "reasons")
    )
    return valid, checked.filter("NOT is_valid").drop("order", "is_valid")


def enforce_contract(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid orders and the rejected submissions. Every submission is in exactly one of the two."""
    return split_by_validity(check_submissions(submissions))


def extract_fields(submissions: DataFrame) -> DataFrame:
    """Extract the serving columns from each ``payload``, using null for fields that cannot be extracted."""
    fields = col("_fields")
    columns = {
        f.name: extract_field(fields, f.name, f.dataType)
        for f in ORDER_SCHEMA
        if f.name != "timestamp"
    }
    columns["order_ts"] = extract_field(fields, "timestamp", TIMESTAMP_NTZ)
    return (
        _with_payload_fields(submissions)
        .withColumns(columns)
        .drop("payload", "_fields")
    )


def _with_payload_fields(submissions: DataFrame) -> DataFrame:
    return evaluate_once(submissions, "_fields", json_fields(col("payload")))
