"""Schema evolution for topics that carry multiple versions of the order schema.

A later version may add optional string fields at any position. Each message is decoded with the writer schema
identified by its schema id, then resolved to the reader schema by field name.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from brewline.functions.avro import is_optional, optional_string_field
from brewline.functions.json_text import json_fields, nested_string_field
from brewline.operators.columns import evaluate_once
from brewline.schemas import DOUBLE, INT, ORDER_SCHEMA, STRING

# A topic's record schemas, keyed by schema id.
SchemaVersions = Mapping[int, StructType]

_AVRO_TYPES = {"string": STRING, "int": INT, "double": DOUBLE}


def parse_schema_versions(text: str) -> SchemaVersions:
    """Parse a JSON object that maps schema ids to Avro record schemas.

    An optional field may specify a ``source``: its dot-separated path in the submission payload.
    """

    def parse_field(field: dict) -> StructField:
        if field["type"] == ["null", "string"] and field.get("default", "") is None:
            return optional_string_field(field["name"], field.get("source"))
        if field["type"] not in list(_AVRO_TYPES):
            raise ValueError(
                f"The field {field['name']} is neither a string, an int, a double nor optional text"
            )
        return StructField(field["name"], _AVRO_TYPES[field["type"]])

    return {
        int(schema_id): StructType(list(map(parse_field, record["fields"])))
        for schema_id, record in json.loads(text).items()
    }


def require_compatible(versions: SchemaVersions) -> None:
    """Check that all schema versions are backward and forward compatible.

    Raise ``ValueError`` if a version's required fields differ from the order schema or a field name is duplicated.
    """
    for schema_id, schema in versions.items():
        required = {field.simpleString() for field in schema if not is_optional(field)}
        if incompatible := sorted(
            required ^ {field.simpleString() for field in ORDER_SCHEMA}
        ):
            raise ValueError(
                f"Schema {schema_id} would break other readers or writers in {', '.join(incompatible)}"
            )
        if len(set(schema.names)) < len(schema):
            raise ValueError(f"Schema {schema_id} has a field twice")


def with_optional_fields(submissions: DataFrame, schema: StructType) -> DataFrame:
    """Add a column for each optional field, which is null unless ``payload`` has a string at its source path."""
    source_paths = {
        field.name: field.metadata["source"].split(".")
        for field in schema
        if is_optional(field)
    }
    if not source_paths:
        return submissions
    parsed = evaluate_once(submissions, "_payload", json_fields(col("payload")))
    columns = {
        name: nested_string_field(col("_payload"), path)
        for name, path in source_paths.items()
    }
    return parsed.withColumns(columns).drop("_payload")
