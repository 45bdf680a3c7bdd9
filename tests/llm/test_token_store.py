"""Tests for the rANS coder and token store: lossless round trips, compressed size and corruption detection."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brewline.llm import rans
from brewline.llm.queries import resolve_tokenizer_path
from brewline.llm.token_store import read_token_store, write_token_store
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    ids_of,
    random_prose,
    with_edge_case_ids,
)

VOCABULARY = resolve_tokenizer_path("byte_bpe_50k.json")
SKEWED_TOKEN_IDS = np.random.default_rng(1).zipf(1.2, 200_000) % 5000
FREQUENCIES = rans.scale_counts(np.bincount(SKEWED_TOKEN_IDS))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 70_000), max_size=150), max_size=4
    )
)
def test_arbitrary_blocks_round_trip(id_lists):
    blocks = [np.array(ids, np.int64) for ids in id_lists]
    frequencies = rans.scale_counts(np.bincount(np.concatenate([[0], *blocks])))
    assert [
        ids.tolist()
        for ids in rans.decode_blocks(
            rans.encode_blocks(blocks, frequencies), frequencies
        )
    ] == id_lists


def test_checkpointed_blocks_are_independent_and_compress_near_entropy():
    blocks = np.split(
        SKEWED_TOKEN_IDS,
        np.cumsum([rans.IDS_PER_CHECKPOINT + delta for delta in (-1, 0, 1)]),
    )
    encoded = rans.encode_blocks(blocks, FREQUENCIES)
    for block, payload in zip(blocks, encoded):
        assert rans.encode_blocks([block], FREQUENCIES) == [payload]
        assert np.array_equal(rans.decode_blocks([payload], FREQUENCIES)[0], block)
    entropy_bytes = (
        -np.log2(
            np.bincount(SKEWED_TOKEN_IDS)[SKEWED_TOKEN_IDS] / len(SKEWED_TOKEN_IDS)
        ).sum()
        / 8
    )
    assert entropy_bytes < sum(map(len, encoded)) < 1.03 * entropy_bytes


def test_rejects_corrupted_block_wrong_frequency_table_and_unknown_id():
    (payload,) = rans.encode_blocks([SKEWED_TOKEN_IDS[:999]], FREQUENCIES)
    # Deliberately corrupt the block: truncate it, empty it, or flip a bit.
    for corrupted in (
        payload[:-9],
        b"",
        payload[:500] + bytes([payload[500] ^ 1]) + payload[501:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            rans.decode_blocks([corrupted], FREQUENCIES)
    with pytest.raises(ValueError, match="not its own"):
        rans.decode_blocks([payload], FREQUENCIES[::-1])
    with pytest.raises(ValueError, match="lacks"):
        rans.encode_blocks([np.array([5000])], FREQUENCIES)


def test_store_contains_all_documents_ordered_by_id(spark, many_partitions, tmp_path):
    rng = random.Random(2)
    path = str(tmp_path / "store")
    contents = [
        *(random_prose(rng, rng.randrange(30)) for _ in range(200)),
        random_prose(rng, 3000),
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(zip(rng.sample(range(-999, 10**12), 300), contents))
    write_token_store(
        documents(spark, with_edge_case_ids(texts)),
        path,
        VOCABULARY,
        end_id=2,
        block_ids=2000,
    )

    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert (
        sorted(
            (*row[:3], ids_of(row.ids))
            for row in read_token_store(spark, path).collect()
        )
        == expected
    )
    assert len(list((tmp_path / "store" / "blocks").glob("part=*"))) > 1
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), path, VOCABULARY, end_id=2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path / "store"), VOCABULARY, end_id=2
    )
    assert read_token_store(spark, str(tmp_path / "store")).count() == 0
