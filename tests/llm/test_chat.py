"""Tests for formatting and parsing conversations. All turns are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from brewline.llm import chat
from brewline.llm.queries import conversation_digests
from tests.llm.samples import EDGE_CASE_TEXTS, table

FRAGMENTS = [
    chat.START,
    chat.END,
    chat.SEPARATOR,
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "$1",
    "%",
    "+",
    "é🙂",
    "assistant",
]


def make_turns_df(spark, rows):
    turns_df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return turns_df.selectExpr("*", "'extra' AS part", "1 AS key", "2 AS turns")


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "Oui"),
        (1, 0, "user", "Café?"),
        (1, 1, "user", "<|x|>"),
        (1, 3, "assistant", None),
    ]
    actual = chat.format_conversations(make_turns_df(spark, rows)).first()
    assert actual.text == (
        "<|im_start|>user\nCafé?<|im_sep|><\\|x|><|im_end|>\n<|im_start|>assistant\nOui<|im_sep|><|im_end|>\n"
    )
    assert [
        actual.text[start : start + length] for start, length in actual.loss_spans
    ] == ["Oui", ""]


def test_injected_markers_and_edge_cases_round_trip_for_any_part_size(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(7))) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", None, "", "odd role\n<|im_end|>"]
    rows = [
        (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, *range(-9, 60)]),
            rng.choice(roles),
            t,
        )
        for t in texts
    ]
    rows += [*rows[:20], (4, 0, "user", "alone")]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))

    formatted = []
    for turns_per_part in (2, 1000):
        parts_df = chat.format_conversations(
            make_turns_df(spark, rows), turns_per_part=turns_per_part
        )
        parts_df = parts_df.withColumn(
            "trained", chat.extract_trained_text(col("text"), col("loss_spans"))
        )
        actual = (
            chat.join_parts(parts_df, "text", "trained")
            .withColumn("turns", chat.parse_turns(col("text")))
            .collect()
        )
        assert {row.conv_id: list(map(tuple, row.turns)) for row in actual} == expected
        for row in actual:
            assert row.trained == "".join(
                text for role, text in expected[row.conv_id] if role == "assistant"
            )
        formatted.append({row.conv_id: row.text for row in actual})
    assert formatted[0] == formatted[1]


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "'more' AS text"
    )
    assert (
        chat.format_conversations(turns_df).agg(F.max(size("loss_spans"))).first()[0]
        == 128
    )


def test_parts_stay_bounded_with_null_keys_and_duplicate_turns(spark, many_partitions):
    null_id_rows = [(None, i % 4, "assistant", f"{i % 4}-{i:04}") for i in range(3000)]
    null_turn_rows = [(1, None, "assistant", f"{i:04}") for i in range(3000)]
    rows = [
        *null_id_rows,
        *null_turn_rows,
        *[(2, 7, "assistant", "again")] * 3000,
        (3, 0, "assistant", "alone"),
    ]
    parts_df = chat.format_conversations(make_turns_df(spark, rows))
    assert parts_df.agg(F.max(size("loss_spans"))).first()[0] == 128
    actual = dict(chat.join_parts(parts_df, "text").collect())
    for conv_id in (None, 1, 2, 3):
        texts = sorted(row[3] for row in rows if row[0] == conv_id)
        assert (
            actual[conv_id]
            == f"{chat.START}assistant\n{chat.SEPARATOR.join(texts)}{chat.END}"
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, "user", "hello")], [(1, 0, "user", "hello")] * 200]
)
def test_query_plan_has_no_python_udfs(spark, capsys, rows):
    digests_df = conversation_digests(make_turns_df(spark, rows))
    assert len(digests_df.collect()) == len(set(rows))
    digests_df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
