"""Checking submissions and publishing them. The broken payloads are made up for the tests."""

import json
from datetime import UTC, datetime

import pytest

from brewline.jobs.publishing import publish_orders
from brewline.operators.contract import enforce_contract, extract_fields
from brewline.operators.messages import decode_orders
from brewline.plans import topic
from brewline.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA, SUBMISSION_SCHEMA
from brewline.sources.topic import from_kafka_records, build_kafka_options
from tests.support import (
    assert_rows_equal,
    at,
    encode_avro_value,
    make_df,
    order,
    read_stored_rows,
    write_parquet,
)


def make_submissions(*payloads):
    serialized_payloads = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    return [
        {"submission_id": i, "received_at": at("2026-04-01"), "payload": text}
        for i, text in enumerate(serialized_payloads)
    ]


def parse_valid_order(payload):
    try:
        fields = json.loads(payload or "")
    except json.JSONDecodeError:
        return None
    types_by_field = dict.fromkeys(ORDER_SCHEMA.names, (str,)) | {
        "quantity": (int,),
        "price": (int, float),
    }
    has_valid_types = isinstance(fields, dict) and all(
        type(fields.get(name)) in allowed_types
        for name, allowed_types in types_by_field.items()
    )
    return (
        fields if has_valid_types and -(2**31) <= fields["quantity"] < 2**31 else None
    )


def test_published_messages_match_reference_encoding(spark, data_dir):
    valid_orders = filter(
        None,
        (
            parse_valid_order(row["payload"])
            for row in read_stored_rows(data_dir, "order_submissions")
        ),
    )
    expected = [
        (fields["order_id"], encode_avro_value(fields).hex().upper())
        for fields in valid_orders
    ]
    assert_rows_equal(topic.publish_orders(spark, data_dir), expected)


def test_contract_validates_types_but_not_values(spark):
    unusual_order = order(price=-1.0, timestamp="junk", store_id="")
    mistyped_order = order(order_id=10**30, drink=None, quantity=2.0, price="3")
    valid_df, rejected_df = enforce_contract(
        make_df(
            spark,
            make_submissions(unusual_order, mistyped_order, "{} {}", None),
            SUBMISSION_SCHEMA,
        )
    )
    submission_metadata = {"submission_id": 0, "received_at": at("2026-04-01")}
    assert [row.asDict() for row in valid_df.collect()] == [
        submission_metadata | unusual_order
    ]
    assert dict(rejected_df.select("submission_id", "reasons").collect()) == {
        1: "order_id:mistyped,drink:missing,quantity:mistyped,price:mistyped",
        2: "malformed",
        3: "malformed",
    }


def test_extract_fields_preserves_arbitrarily_large_integers(spark):
    float_fields = f'"system": 1e30, "drink": {10**20}.0'
    payload = f'{{"order_id": {10**45}, "store_id": -{2**63 + 1}, {float_fields}, "price": {10**20}}}'
    row = extract_fields(
        make_df(spark, make_submissions(payload), SUBMISSION_SCHEMA)
    ).first()
    assert (row.order_id, row.store_id) == (str(10**45), f"-{2**63 + 1}")
    assert (row.system, row.drink, row.price) == (None, None, 1e20)


def test_batch_publish_routes_submissions_to_topic_or_rejects(spark, tmp_path):
    topic_path = str(tmp_path / "topic")
    rejects_path = str(tmp_path / "rejects")
    submissions = make_df(
        spark,
        make_submissions(order(), order(), order(quantity="2")),
        SUBMISSION_SCHEMA,
    )
    assert publish_orders(submissions, topic_path, rejects_path, key="store_id") == {
        "delivered": 2,
        "rejected": 1,
    }
    assert_rows_equal(
        spark.read.parquet(topic_path).select("key", "value"),
        [(b"north", encode_avro_value(order()))] * 2,
    )
    rejected_df = spark.read.parquet(rejects_path).select("payload", "reasons")
    assert_rows_equal(
        rejected_df, [(json.dumps(order(quantity="2")), "quantity:mistyped")]
    )


def test_stream_publishes_each_submission_once_across_restarts(spark, tmp_path):
    topic_path, rejects_path, checkpoint_path = (
        str(tmp_path / name) for name in ("topic", "rejects", "checkpoint")
    )
    counts = []
    for i, payloads in enumerate(
        [(order(order_id="a"), "{"), (order(order_id="b"), order(order_id="c"))]
    ):
        write_parquet(
            tmp_path / "in" / f"{i}.parquet",
            make_submissions(*payloads),
            SUBMISSION_SCHEMA,
        )
        stream = spark.readStream.schema(SUBMISSION_SCHEMA).parquet(
            str(tmp_path / "in")
        )
        metrics = publish_orders(
            stream, topic_path, rejects_path, checkpoint=checkpoint_path
        )
        counts.append((metrics["delivered"], metrics["rejected"]))
    assert counts == [(1, 1), (2, 0)]
    assert_rows_equal(
        decode_orders(spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path)).select(
            "order_id"
        ),
        ["a", "b", "c"],
    )
    assert spark.read.parquet(rejects_path).count() == 1
    with pytest.raises(ValueError, match="checkpoint"):
        publish_orders(stream, topic_path, rejects_path)


def test_builds_kafka_connector_options_from_url():
    assert build_kafka_options(
        "kafka://one:9092,two:9092/orders?kafka.security.protocol=SSL", "subscribe"
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "orders",
        "kafka.security.protocol": "SSL",
    }
    with pytest.raises(ValueError, match="Expected"):
        build_kafka_options("kafka://one:9092", "topic")


def test_converts_kafka_records_to_message_schema(spark):
    record = (b"k", b"v", "orders", 3, 17, datetime(2026, 3, 8, 2, 30, tzinfo=UTC))
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records = spark.createDataFrame([record], kafka_schema)
    messages = from_kafka_records(records)
    assert messages.dtypes == [
        (field.name, field.dataType.simpleString()) for field in MESSAGE_SCHEMA
    ]
    assert messages.collect() == [(3, 17, at("2026-03-08 02:30"), b"k", b"v")]
