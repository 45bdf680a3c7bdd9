"""The wire format. The damaged messages are made up for the tests."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewline.operators.messages import (
    dead_letters,
    decode_orders,
    encode_orders,
    order_avro_schema,
)
from brewline.plans import steps
from brewline.reports.health import wire_size_savings
from brewline.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA
from tests.support import (
    assert_rows_equal,
    encode_avro_value,
    make_df,
    message,
    order,
    overridden,
    read_stored_rows,
    varint,
)

ORDER_STRATEGY = st.fixed_dictionaries(
    dict.fromkeys(ORDER_SCHEMA.names, st.text())
    | {
        "quantity": st.integers(-(2**31), 2**31 - 1),
        "price": st.floats(allow_nan=False),
    }
)


def test_encoding_matches_avro_specification(spark):
    fields = order(
        order_id="foo",
        store_id="",
        system="é",
        drink="x" * 64,
        quantity=-65,
        price=1.0,
        timestamp="t",
    )
    expected = f"00 00000001 06666f6f 00 04c3a9 8001{'78' * 64} 8101 000000000000f03f 0274 14{b'customer_1'.hex()}"
    assert encode_orders(make_df(spark, [fields], ORDER_SCHEMA)).collect() == [
        (b"foo", bytes.fromhex(expected))
    ]


def test_encoding_matches_spark_avro_writer(spark, tmp_path):
    orders = make_df(
        spark,
        [order(), order(drink="抹茶" * 9000, quantity=-(2**31), price=5e-324)],
        ORDER_SCHEMA,
    ).coalesce(1)
    writer = orders.write.format("org.apache.spark.sql.avro.AvroFileFormat")
    writer.options(avroSchema=order_avro_schema(), compression="uncompressed").save(
        str(tmp_path / "avro")
    )
    (avro_file,) = (tmp_path / "avro").glob("part-*")
    assert (
        b"".join(row.value[5:] for row in encode_orders(orders).collect())
        in avro_file.read_bytes()
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(orders=st.lists(ORDER_STRATEGY, min_size=5, max_size=40))
def test_encode_decode_round_trip(spark, orders):
    encoded = encode_orders(make_df(spark, orders, ORDER_SCHEMA).coalesce(1))
    assert [row.value for row in encoded.collect()] == [
        encode_avro_value(fields) for fields in orders
    ]
    assert [
        row.asDict() for row in decode_orders(encoded).drop("message_key").collect()
    ] == orders


@pytest.mark.parametrize("batch_size", ["1", "7", "10000"])
def test_truncated_messages_are_dead_lettered_without_affecting_valid_messages(
    spark, batch_size
):
    valid_value = encode_avro_value(order(drink="x" * 70, quantity=300))
    values = [
        value
        for size in range(len(valid_value))
        for value in (valid_value[:size], valid_value)
    ] + [valid_value[:-1]]
    messages = make_df(
        spark,
        [message(offset, value) for offset, value in enumerate(values)],
        MESSAGE_SCHEMA,
    ).coalesce(1)
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        assert_rows_equal(
            decode_orders(messages).select("drink", "quantity"),
            [("x" * 70, 300)] * len(valid_value),
        )
        reasons = dict(dead_letters(messages).select("size_bytes", "reason").collect())
    assert reasons == dict(
        enumerate(
            ["empty"] + ["bad_header"] * 4 + ["bad_body"] * (len(valid_value) - 5)
        )
    )


def test_dead_letters_report_first_failure_reason_and_preserve_payload(spark):
    valid_value = encode_avro_value(order())
    expected = [
        (None, "empty", None),
        (b"{}" * 9, "bad_header", None),
        (encode_avro_value(order(), schema_id=-2)[:9], "unknown_schema", -2),
        (valid_value.replace(b"north", b"nor\xc3h"), "bad_body", 1),
        (valid_value[:5] + varint(-1) + valid_value[6:], "bad_body", 1),
        (valid_value[:5] + varint(2**31 - 1) + valid_value[6:], "bad_body", 1),
        (encode_avro_value(order(quantity=2**31)), "bad_body", 1),
    ]
    values = [value for value, _, _ in expected] + [valid_value + b"\xff"]
    messages = make_df(
        spark,
        [message(offset, value) for offset, value in enumerate(values)],
        MESSAGE_SCHEMA,
    )
    assert_rows_equal(
        dead_letters(messages).select("value", "reason", "schema_id"), expected
    )


def test_schema_id_and_message_key_are_configurable(spark):
    encoded = encode_orders(
        make_df(spark, [order()], ORDER_SCHEMA), key="store_id", schema_id=7
    )
    assert decode_orders(encoded).count() == 0
    assert decode_orders(encoded, schema_id=7).first().message_key == "north"
    with pytest.raises(ValueError, match="keyed by"):
        encode_orders(make_df(spark, [order()], ORDER_SCHEMA), key="price")


def test_order_with_null_field_encodes_to_null_value(spark):
    encoded = encode_orders(
        make_df(
            spark, [order(**{name: None}) for name in ORDER_SCHEMA.names], ORDER_SCHEMA
        ).coalesce(1)
    )
    assert {row.value for row in encoded.collect()} == {None}


def test_served_orders_are_encoded_for_replay(spark, data_dir):
    orders = [
        row | {"timestamp": row["order_ts"].isoformat()}
        for row in read_stored_rows(data_dir, "served_orders")
    ]
    complete_orders = [
        row
        for row in orders
        if all(row[name] is not None for name in ORDER_SCHEMA.names)
    ]
    expected = [
        (row["store_id"], encode_avro_value(row).hex().upper())
        for row in complete_orders
    ]
    assert_rows_equal(steps.encode_orders(spark, data_dir), expected)


def test_wire_size_savings_counts_bytes_of_valid_messages_only(spark):
    orders = [order(), order(drink='抹茶 "strong"')]
    messages = make_df(
        spark,
        [
            message(offset, value)
            for offset, value in enumerate([*orders, b"junk", None])
        ],
        MESSAGE_SCHEMA,
    )
    avro_size = sum(len(encode_avro_value(fields)) for fields in orders)
    json_size = sum(
        len(json.dumps(fields, separators=(",", ":"), ensure_ascii=False).encode())
        for fields in orders
    )
    assert_rows_equal(
        wire_size_savings(messages).drop("arrival_date"),
        [(2, avro_size, json_size, json_size / avro_size)],
    )
