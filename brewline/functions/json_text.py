"""Strict JSON parsing and serialization. Malformed input returns null instead of raising an error."""

import json
import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from brewline.functions.clock import parse_timestamp
from brewline.schemas import DOUBLE, INT, ORDER_SCHEMA, STRING, TIMESTAMP_NTZ

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL_TOKEN = f"s{secrets.token_hex(8)}"

# No JSON value starts with a space, so a leading space can mark values that were originally strings.
_STRING_PREFIX = " "
_STRING_AFTER_QUOTE = r'"((?:[^"\\]++|\\.)*+"?)'

# Capture the text between the previous match and the next number outside a string, then the number itself.
_NUMBER = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
_UP_TO_A_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({_NUMBER})(?!\s*:)'

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def order_json() -> Column:
    """Serialize the eight order fields as a single line of JSON, including null fields."""
    return to_json(struct(*ORDER_SCHEMA.names), {"ignoreNullFields": "false"})


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. Return null unless it is exactly one JSON value compatible with that type.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in a two-element
    array whose key and second element contain a random sentinel. Input that closes the array early cannot forge them.
    """
    sentinel, extract_token = _build_sentinel(data_type)
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_TOKEN}":['), text, lit(f",{json.dumps(sentinel)}]}}")
    )
    wrapper_schema = (
        f"{_SENTINEL_TOKEN} ARRAY<{data_type.simpleString()}>, error STRING"
    )

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["error"].isNull()
            & (size(parsed[_SENTINEL_TOKEN]) == 2)
            & (extract_token(parsed[_SENTINEL_TOKEN][1]) == _SENTINEL_TOKEN)
        )

    # Filtering a one-element array lets the checks share a single parse.
    return get(
        F.filter(
            array(from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
            is_valid,
        ),
        0,
    )[_SENTINEL_TOKEN][0]


def array_elements(text: Column) -> Column:
    """Return each array element as JSON text, with string elements unquoted. Return null for non-array input.

    Spark's parser would convert numbers to doubles, so they are quoted before parsing to preserve their original text.
    """
    quoted = regexp_replace(text, _UP_TO_A_NUMBER, f'$1"{_SENTINEL_TOKEN}$2"')
    elements = parse_as(quoted, ArrayType(STRING))
    return transform(
        elements,
        lambda element: regexp_replace(element, f'"?{_SENTINEL_TOKEN}([^"]*)"?', "$1"),
    )


def json_fields(text: Column) -> Column:
    """Parse top-level JSON fields without a schema. Return null unless the input is exactly one object.

    The result is a map for use with the functions below. Parsing values as strings would conflate ``"2"`` and ``2``,
    and variants barely distinguish ``2.0`` from ``2``. Prefixing all strings before parsing preserves both distinctions.
    """
    # After a closing quote the prefix is just whitespace, so only input with escapes needs the slower regex.
    all_quotes_marked = replace(text, lit('"'), lit(f'"{_STRING_PREFIX}'))
    opening_quotes_marked = regexp_replace(
        text, _STRING_AFTER_QUOTE, f'"{_STRING_PREFIX}$1'
    )
    marked_json = when(text.contains("\\"), opening_quotes_marked).otherwise(
        all_quotes_marked
    )
    return parse_as(marked_json, MapType(STRING, STRING))


def field_name(key: Column) -> Column:
    """Return the original field name for a ``json_fields`` map key."""
    return _strip_string_prefix(key)


def field_value(fields: Column, name: str) -> Column:
    """Look up a field in a ``json_fields`` map. Return null if it is missing or null."""
    return fields[_STRING_PREFIX + name]


def json_type(value: Column) -> Column:
    """Return the JSON type of a ``json_fields`` value. Numbers with no fraction or exponent are integers."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.rlike(_INTEGER), "integer")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("float")
    )


def typed_field(fields: Column, name: str, data_type: DataType) -> Column:
    """Read a field as a string, 32-bit integer, double or timestamp. Return null on a type mismatch."""
    value = field_value(fields, name)
    if data_type == STRING:
        return when(value.startswith(_STRING_PREFIX), _strip_string_prefix(value))
    if data_type in (INT, DOUBLE):
        return when(~value.startswith(_STRING_PREFIX), value.try_cast(data_type))
    if data_type == TIMESTAMP_NTZ:
        return parse_timestamp(typed_field(fields, name, STRING))
    raise ValueError(f"Cannot read a field as {data_type.simpleString()}")


def nested_string_field(fields: Column, field_path: Sequence[str]) -> Column:
    """Return the string at a nested field path, or null if it is missing or not a string."""
    for name in field_path[:-1]:
        value = field_value(fields, name)
        fields = parse_as(when(value.startswith("{"), value), MapType(STRING, STRING))
    return typed_field(fields, field_path[-1], STRING)


def extract_field(fields: Column, name: str, data_type: DataType) -> Column:
    """Read a field like ``typed_field``, allowing lossless casts: numeric string to number and integer to string."""
    value = field_value(fields, name)
    text = typed_field(fields, name, STRING)
    cast_rules = {
        STRING: (value, _INTEGER),
        INT: (text, _INTEGER),
        DOUBLE: (text, _DECIMAL),
    }
    strict_value = typed_field(fields, name, data_type)
    if data_type not in cast_rules:
        return strict_value
    source, pattern = cast_rules[data_type]
    return coalesce(
        strict_value, when(source.rlike(pattern), source.try_cast(data_type))
    )


def _build_sentinel(data_type: DataType) -> tuple[object, Callable[[Column], Column]]:
    """Return a ``data_type`` value with the sentinel token as its first string, and a function to extract the token."""
    if isinstance(data_type, ArrayType):
        element, extract_token = _build_sentinel(data_type.elementType)
        return [element], lambda value: extract_token(get(value, 0))
    if isinstance(data_type, StructType | MapType):
        name = data_type.names[0] if isinstance(data_type, StructType) else "key"
        return {name: _SENTINEL_TOKEN}, lambda value: value[name]
    return _SENTINEL_TOKEN, lambda value: value


def _strip_string_prefix(text: Column) -> Column:
    return substr(text, lit(len(_STRING_PREFIX) + 1))
