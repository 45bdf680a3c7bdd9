"""Avro binary codec for flat records of strings, optional strings, ints and doubles.

Spark's ``from_avro`` requires an external package; these Arrow UDFs do not.
They are vectorized with NumPy, processing one field at a time across a batch, so no Python code runs per row.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A varint stores seven bits per byte, least significant group first. The high bit is the continuation flag.
_INT_SHIFTS = np.arange(0, 32, 7)
_LONG_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)
_CONTINUATION_BIT = 0x80

# Union branch indexes 0 and 1, encoded as zigzag varints.
_ABSENT, _PRESENT = b"\0", b"\2"


def optional_string_field(name: str, source: str | None = None) -> StructField:
    """Build a field for an Avro null/string union that defaults to null. ``source`` locates it in submissions."""
    return StructField(
        name, StringType(), metadata={"optional": True, "source": source or name}
    )


def is_optional(field: StructField) -> bool:
    """Return whether the field was marked optional by ``optional_string_field``."""
    return field.metadata.get("optional", False)


def encode_record(schema: StructType) -> Column:
    """Encode the schema's columns as an Avro record. Return null if any required column is null."""
    field_types = list(map(_field_type_name, schema))

    @arrow_udf(BinaryType())
    def encode_avro(*columns: pa.Array) -> pa.Array:
        parts = []
        for field_type, column in zip(field_types, columns, strict=True):
            if field_type == "string":
                parts += _encode_strings(column)
            elif field_type == "optional":
                parts.append(
                    pc.binary_join_element_wise(
                        _PRESENT, *_encode_strings(column), b""
                    ).fill_null(_ABSENT)
                )
            elif field_type == "int":
                parts.append(_encode_varints(column))
            else:
                parts.append(column.view(pa.binary(8)).cast(pa.binary()))
        return pc.binary_join_element_wise(*parts, b"")

    return encode_avro(*schema.names)


def decode_record(data: Column, schema: StructType) -> Column:
    """Decode the Avro record at the start of ``data`` into a struct. Return null if it is truncated or malformed.

    String fields are returned as binary so that Spark can validate them as UTF-8.
    """
    field_types = {field.name: _field_type_name(field) for field in schema}
    fields = [
        (
            StructField(field.name, BinaryType())
            if field.dataType == StringType()
            else field
        )
        for field in schema
    ]

    @arrow_udf(StructType(fields))
    def decode_avro(records: pa.Array) -> pa.Array:
        cursor = _BatchReader(records)
        readers = {
            "string": cursor.read_bytes,
            "optional": cursor.read_optional_bytes,
            "int": cursor.read_int,
            "double": cursor.read_double,
        }
        columns = [readers[field_type]() for field_type in field_types.values()]
        return pa.StructArray.from_arrays(
            columns, list(field_types), mask=pa.array(~cursor.is_sound)
        )

    return decode_avro(data)


def _field_type_name(field: StructField) -> str:
    return "optional" if is_optional(field) else field.dataType.simpleString()


def _encode_strings(strings: pa.Array) -> list[pa.Array]:
    return [_encode_varints(pc.binary_length(strings)), strings.cast(pa.binary())]


def _encode_varints(numbers: pa.Array) -> pa.Array:
    signed = numbers.fill_null(0).to_numpy().astype(np.int64)
    shifted = ((signed << 1) ^ (signed >> 63))[:, None] >> _INT_SHIFTS
    is_used = (shifted > 0) | (_INT_SHIFTS == 0)
    data = (
        shifted % _CONTINUATION_BIT + (shifted >= _CONTINUATION_BIT) * _CONTINUATION_BIT
    )[is_used].astype(np.uint8)
    offsets = np.concatenate([[0], is_used.sum(axis=1).cumsum()])
    return pc.if_else(numbers.is_valid(), _to_binary_array(data, offsets), None).cast(
        pa.binary()
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a data buffer and its offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class _BatchReader:
    """Vectorized reader with one cursor per record. A cursor stops advancing once its record is marked invalid."""

    def __init__(self, records: pa.Array) -> None:
        records = records.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = records.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            records.offset : records.offset + len(records) + 1
        ]
        # Pad the buffer so that a read at the end of the last record stays in bounds.
        self._data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self._position = bounds[:-1]
        self._end = bounds[1:]
        self.is_sound = np.ones(len(records), bool)

    def read_int(self, is_present: np.ndarray | bool = True) -> np.ndarray:
        zigzag = np.zeros(len(self.is_sound), np.uint64)
        has_more = self.is_sound & is_present
        for shift in _LONG_SHIFTS:
            byte = self._data[self._skip(has_more.astype(np.int64))]
            has_more &= self.is_sound
            zigzag |= (byte % _CONTINUATION_BIT * has_more).astype(np.uint64) << shift
            has_more &= byte >= _CONTINUATION_BIT
            if not has_more.any():
                break
        self.is_sound &= ~has_more & (zigzag < 2**32)
        return (zigzag >> 1).astype(np.int32) ^ -(zigzag & 1).astype(np.int32)

    def read_double(self) -> np.ndarray:
        return self._data[self._skip(8)[:, None] + np.arange(8)].view("<f8").ravel()

    def read_optional_bytes(self) -> pa.Array:
        branch = self.read_int()
        self.is_sound &= (branch == 0) | (branch == 1)
        return pc.if_else(branch == 1, self.read_bytes(branch == 1), None)

    def read_bytes(self, is_present: np.ndarray | bool = True) -> pa.Array:
        start = self._skip(self.read_int(is_present))
        offsets = np.concatenate(
            [[0], np.column_stack([start, self._position]).ravel()]
        )
        return (
            _to_binary_array(self._data, offsets)
            .take(np.arange(1, len(offsets), 2))
            .cast(pa.binary())
        )

    def _skip(self, size: np.ndarray | int) -> np.ndarray:
        """Advance each record's cursor by ``size`` bytes and return the previous positions."""
        start = self._position
        self.is_sound &= (size >= 0) & (size <= self._end - start)
        self._position = start + np.where(self.is_sound, size, 0)
        return start
