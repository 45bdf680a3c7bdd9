"""Tests for sequence packing: lossless round trips and the source mixture of each window."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brewline.llm.packing import (
    DeficitRoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from brewline.llm.queries import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    ids_of,
    random_prose,
    with_edge_case_ids,
)

VOCABULARY = resolve_tokenizer_path("word_bpe_49k.json")
TEXTS = dict(
    enumerate(
        [
            *(random_prose(random.Random(seed), seed % 17) for seed in range(120)),
            *EDGE_CASE_TEXTS,
        ]
    )
)
WINDOW = 128


def build_reference_windows(pieces):
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.floats(0, 5)), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_schedule_resumed_from_any_cycle_matches_full_run(queues, window_size):
    sizes, weights = zip(*queues)
    schedule = DeficitRoundRobinSchedule(sizes, weights, window_size)
    if not any(sizes):
        assert schedule.cycles == 0
        return
    _, allocations = schedule.run(0, schedule.cycles)
    assert allocations.sum(axis=0).tolist() == list(sizes)
    for cycle in range(0, schedule.cycles, 5):
        served, resumed_allocations = schedule.run(cycle, 3)
        assert served.tolist() == allocations[:cycle].sum(axis=0).tolist()
        assert resumed_allocations.tolist() == allocations[cycle : cycle + 3].tolist()
    for queue, size in enumerate(sizes):
        expected_cycles = np.repeat(
            np.arange(schedule.cycles), allocations[:, queue]
        ).tolist()
        assert [
            schedule.cycle_of(queue, token) for token in range(size)
        ] == expected_cycles


def test_packs_each_token_once_into_full_windows_matching_corpus_mixture(
    spark, many_partitions
):
    input_df = documents(spark, with_edge_case_ids(TEXTS))
    packed_df = pack_documents(input_df, VOCABULARY, 1, WINDOW, windows_per_partition=7)
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in TEXTS.items()
    }

    rebuilt, stream = defaultdict(list), []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.start, piece.doc_tokens) == (
            len(rebuilt[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        assert (piece.sequence_id, piece.offset) == divmod(len(stream), WINDOW)
        assert 0 < piece.length == len(ids_of(piece.ids)) <= WINDOW - piece.offset
        rebuilt[piece.doc_id] += ids_of(piece.ids)
        stream += ids_of(piece.ids)
    assert rebuilt == expected

    sequences = sorted(assemble_sequences(packed_df, WINDOW, pad_id=300).collect())
    assert [token for row in sequences for token in ids_of(row.ids)] == stream + [
        300
    ] * (-len(stream) % WINDOW)
    windows = build_reference_windows(pieces)
    for source, total in sum(windows, Counter()).items():
        assert all(
            abs(window[source] - WINDOW * total / len(stream)) < 3
            for window in windows[:-1]
        )
    assert Counter(
        pack_documents(input_df, VOCABULARY, 1, WINDOW).collect()
    ) == Counter(pieces)


def test_weights_apply_until_source_is_exhausted_and_unweighted_sources_come_last(
    spark,
):
    weights = {"web": 1, "books": 3, "absent": 9}
    windows = build_reference_windows(
        pack_documents(
            documents(spark, TEXTS.items()), VOCABULARY, 1, WINDOW, weights
        ).collect()
    )
    book_windows = [window for window in windows if window["books"]]
    assert book_windows[:-1] == [{"web": 32, "books": 96}] * (len(book_windows) - 1)
    assert windows[len(book_windows)] == {"web": WINDOW} and set(windows[-2]) == {None}


def test_sources_beyond_max_queues_share_a_queue(spark):
    pieces = pack_documents(
        documents(spark, TEXTS.items()), VOCABULARY, 1, WINDOW, max_queues=1
    ).collect()
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )
    assert {piece.doc_id for piece in pieces} == set(TEXTS)


def test_empty_input_returns_no_rows_and_negative_weights_raise(spark):
    assert pack_documents(documents(spark, []), VOCABULARY, 1).count() == 0
    with pytest.raises(ValueError, match="negative"):
        pack_documents(documents(spark, []), VOCABULARY, 1, weights={"web": -1})
