"""Tests for the shared kernels against simple reference implementations."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brewline.llm.queries import resolve_tokenizer_path
from brewline.llm.support import arrays, tokenizing
from brewline.llm.support.batches import slice_by_bytes, rebatch_by_group
from brewline.llm.support.corpus import sample_labelled_documents
from brewline.llm.support.packets import VARINT, PacketLayout, gather_replies
from brewline.llm.support.words import Words
from brewline.operators.ranking import running_total
from tests.llm.samples import EDGE_CASE_TEXTS, documents, table, split_words

FRAGMENTS = [
    *" \n\t\r.,'\x01\x1c\x85\xa0 　́",
    "  ",
    "s",
    "re",
    "The",
    "é",
    "Σ",
    "1",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


@given(st.lists(st.none() | edge_case_texts, max_size=6))
def test_words_match_reference_split_and_hash_consistently(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 2**40), st.integers(0, 2**63 - 1))
    )
)
def test_lexicographic_argsort_is_stable(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert arrays.lexicographic_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@given(st.lists(st.tuples(st.integers(0, 70_000), st.integers(-(2**63), 2**63 - 1))))
def test_scatter_gather_preserves_record_order(rows):
    targets, values = np.array(rows, np.int64).reshape(-1, 2).T.copy()
    layout = PacketLayout(short=VARINT, plain=np.int64)
    packets = layout.scatter(targets, 7, {"short": values, "plain": values})
    replies = pa.table(layout.reply(packets, layout.unpack(packets))).sort_by(
        [("origin", "descending")]
    )
    assert [
        column.tolist() for column in gather_replies(layout, replies, targets).values()
    ] == [values.tolist()] * 2


def test_slice_by_bytes_bounds_size_without_splitting_values():
    values = pa.array(["a" * 40] * 9 + [None, "b" * 500, "c"])
    chunks = [
        values[chunk_slice].to_pylist() for chunk_slice in slice_by_bytes(values, 100)
    ]
    assert sum(chunks, []) == values.to_pylist()
    assert all(sum(len(value or "") for value in chunk[:-1]) <= 100 for chunk in chunks)


def test_rebatch_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3, 4])
    ]
    groups = [
        batch[group]["key"].to_pylist()
        for batch, slices in rebatch_by_group(batches, "key")
        for group in slices
    ]
    assert groups == [[1, 1], [2, 2, 2, 2], [3], [4]]


@cache
def encoders(name: str, prefix_space: bool) -> tuple[tokenizing.TextEncoder, Tokenizer]:
    config = json.loads(Path(resolve_tokenizer_path(name)).read_text())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return tokenizing.TextEncoder(json.dumps(config).encode()), Tokenizer.from_str(
        json.dumps(config)
    )


def assert_ids_match_reference(
    texts: list[str | None], name: str, prefix_space: bool = False
) -> None:
    encoder, reference_tokenizer = encoders(name, prefix_space)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(st.none() | edge_case_texts, min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(name, prefix_space, texts):
    assert_ids_match_reference(texts, name, prefix_space)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 200)
    for _ in range(3):
        assert_ids_match_reference(EDGE_CASE_TEXTS, "byte_bpe_50k.json")


def test_running_total_accumulates_across_range_partitions(spark, many_partitions):
    input_df = spark.range(-500, 500).selectExpr(
        "id * abs(id) AS key", "abs(id) % 7 AS amount"
    )
    actual = sorted(running_total(input_df, ["key"], "amount", "before").collect())
    assert [row.before for row in actual] == arrays.lengths_to_offsets(
        [row.amount for row in actual]
    )[:-1].tolist()


@pytest.mark.parametrize(
    ("max_documents", "max_bytes", "size"),
    [(99, 9999, 40), (10, 9999, 10), (99, 75, 7)],
)
def test_sample_respects_document_and_byte_limits(
    spark, max_documents, max_bytes, size
):
    input_df = documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(50)])
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (0, 1),
        (41, None),
        (None, 1),
    ]
    labels_df = table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    assert (
        sample_labelled_documents(
            input_df, labels_df, "toxic", max_documents, max_bytes
        ).count()
        == size
    )
