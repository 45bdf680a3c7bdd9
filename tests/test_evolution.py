"""Other schema ids and schema versions on the topic. The broken messages are made up for the tests."""

import json
import struct

import pytest

from brewline.functions.avro import optional_string_field
from brewline.jobs.publishing import publish_orders
from brewline.operators.evolution import parse_schema_versions
from brewline.operators.messages import (
    decode_orders,
    inspect_versioned_messages,
    order_avro_schema,
)
from brewline.plans import streams
from brewline.schemas import (
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    SUBMISSION_SCHEMA,
    STRING,
    build_schema,
)
from brewline.sources import storage
from brewline.sources.dataset import read_table
from brewline.sources.journal import Journal
from brewline.sources.raw_zone import read_raw
from brewline.sources.topic import read_order_stream
from brewline.streaming import recovery
from brewline.streaming.runner import monitor_queries
from tests.support import (
    assert_rows_equal,
    encode_avro_value,
    crash_after,
    make_df,
    message,
    order,
    varint,
    write_dataset,
    write_parquet,
)

ORDER_WITH_NOTE_SCHEMA = build_schema(*ORDER_SCHEMA, optional_string_field("note"))


def optional(text):
    return b"\0" if text is None else b"\2" + varint(len(text.encode())) + text.encode()


def encode_v2_order(fields, model, note):
    base_value = encode_avro_value(fields, schema_id=3)
    system_end_offset = 5 + sum(
        len(optional(fields[name])) - 1 for name in ORDER_SCHEMA.names[:3]
    )
    return (
        base_value[:system_end_offset]
        + optional(model)
        + base_value[system_end_offset:]
        + optional(note)
    )


def test_old_and_new_consumers_read_mixed_version_topic(spark, tmp_path):
    cases = [
        (
            {"device": {"model": 'Pixel "9" é'}, "note": "no\nfoam" * 30},
            'Pixel "9" é',
            "no\nfoam" * 30,
        ),
        ({"device": {"model": 9}, "note": ""}, None, ""),
        ({"device": '{"model": "text"}', "note": ["list"]}, None, None),
        ({}, None, None),
    ]
    payloads = [*(order(**fields) for fields, _, _ in cases), order(quantity="2")]
    submissions = [
        {"submission_id": i, "payload": json.dumps(fields)}
        for i, fields in enumerate(payloads)
    ]
    messages = [
        message(0, order()),
        message(1, encode_avro_value(order(), schema_id=3)),
        message(2, None),
    ]
    dataset_dir = write_dataset(
        tmp_path, order_submissions=submissions, order_messages=messages
    )

    produced = [
        (1, encode_avro_value(order()), None, None),
        *((3, encode_v2_order(order(), m, n), m, n) for _, m, n in cases),
    ]
    expected = [
        (
            reader_id,
            writer_id,
            value.hex().upper(),
            *order().values(),
            *(added_fields if reader_id == 3 else [None, None]),
        )
        for reader_id in (1, 3)
        for writer_id, value, *added_fields in produced
    ]
    assert_rows_equal(streams.evolve_order_schema(spark, dataset_dir), expected)
    assert (
        decode_orders(read_table(spark, dataset_dir, "order_messages"), [1, 3]).count()
        == 2
    )


def test_optional_field_requires_valid_union_branch(spark):
    suffixes = [optional("ok"), optional(None), b"", b"\4", b"\2\6a", b"\2\2\xff"]
    values = [
        *(encode_avro_value(order(), 2) + suffix for suffix in suffixes),
        struct.pack(">bi", 0, 9),
    ]
    messages = make_df(
        spark,
        [message(offset, value) for offset, value in enumerate(values)],
        MESSAGE_SCHEMA,
    )
    results = sorted(
        inspect_versioned_messages(
            messages, {1: ORDER_SCHEMA, 2: ORDER_WITH_NOTE_SCHEMA}, ORDER_SCHEMA
        ).collect()
    )
    assert [row.reason for row in results] == [
        None,
        None,
        *["bad_body"] * 4,
        "unknown_schema",
    ]


@pytest.mark.parametrize(
    "breaking",
    [
        build_schema(*ORDER_SCHEMA, note=STRING),
        ORDER_SCHEMA[1:],
        build_schema(*ORDER_SCHEMA[:4], quantity=STRING),
    ],
)
def test_incompatible_schema_is_rejected_before_publishing(spark, tmp_path, breaking):
    submissions = make_df(spark, [{"payload": json.dumps(order())}], SUBMISSION_SCHEMA)
    output_dirs = [str(tmp_path)] * 2
    with pytest.raises(ValueError, match="would break"):
        publish_orders(
            submissions,
            *output_dirs,
            schema_id=2,
            versions={1: ORDER_SCHEMA, 2: breaking},
        )
    assert not list(tmp_path.iterdir())


def test_parses_avro_schema_versions_and_requires_optional_field_defaults():
    v1_schema = json.loads(order_avro_schema())
    note_field = {"name": "note", "type": ["null", "string"]}
    v2_schema = {"fields": [*v1_schema["fields"], note_field | {"default": None}]}
    assert parse_schema_versions(json.dumps({1: v1_schema, 2: v2_schema})) == {
        1: ORDER_SCHEMA,
        2: ORDER_WITH_NOTE_SCHEMA,
    }
    with pytest.raises(ValueError, match="note"):
        parse_schema_versions(json.dumps({2: {"fields": [note_field]}}))


@pytest.mark.parametrize(
    ("owner", "step"),
    [(recovery, "stage_lines"), (Journal, "_write"), (storage, "move")],
)
def test_dead_letters_land_exactly_once_after_ingest_and_replay_crashes(
    spark, tmp_path, owner, step
):
    topic_dir, raw_dir, quarantine_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("topic", "raw", "dead", "checkpoint")
    )
    messages = [
        message(n, encode_avro_value(order(order_id=f"o{n}"), n), f"2026-03-26 0{n}:00")
        for n in (1, 2, 3, 4)
    ]
    write_parquet(
        tmp_path / "topic" / "0.parquet",
        [*messages, message(5, encode_avro_value(order(), 2)[:20])],
        MESSAGE_SCHEMA,
    )

    def ingest():
        monitor_queries(
            recovery.ingest_with_quarantine(
                read_order_stream(spark, topic_dir),
                raw_dir,
                quarantine_dir,
                checkpoint_dir,
                None,
            )
        )

    def replay():
        recovery.replay_dead_letters(spark, quarantine_dir, raw_dir, [1, 2, 3])

    for job in (ingest, replay):
        with crash_after(step, owner):
            job()
        job()
    assert_rows_equal(
        read_raw(spark, raw_dir).select("order_id", "hour"),
        [("o1", 1), ("o2", 2), ("o3", 3)],
    )
    quarantined = recovery.read_quarantine(spark, quarantine_dir).select(
        "message_offset", "reason"
    )
    assert_rows_equal(quarantined, [(4, "unknown_schema"), (5, "bad_body")])
