"""Tests for encoding and decoding against the SentencePiece library."""

import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from brewline.llm import piece_codec, queries
from brewline.llm.piece_model import read_piece_model
from tests.llm.samples import EDGE_CASE_TEXTS, documents, ids_of

MODEL_FILE = queries.resolve_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)
ENCODER = piece_codec.PieceEncoder(Path(MODEL_FILE).read_bytes())
DECODER = piece_codec.PieceDecoder(Path(MODEL_FILE).read_bytes())

pieces = st.integers(259, 31_999).map(REFERENCE_TOKENIZER.id_to_piece)
repeated_char_runs = st.builds(
    str.__mul__, st.sampled_from(" -=.a*\n▁"), st.integers(1, 70)
)
texts = st.lists(pieces | repeated_char_runs | st.text(max_size=3), max_size=12).map(
    "".join
)


@settings(deadline=None, max_examples=300)
@given(st.lists(texts, min_size=1, max_size=4))
def test_encoder_matches_sentencepiece(batch):
    encoded = ENCODER(pa.array(batch)).to_pylist()
    assert list(map(ids_of, encoded)) == [
        REFERENCE_TOKENIZER.encode(text, add_bos=True, add_eos=True) for text in batch
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 172, 198, 229, 259, 272, 28_705])
            | st.integers(0, 31_999)
        )
    )
)
def test_decoder_matches_sentencepiece(batch):
    packed = pa.array([np.array(ids, "<u4").tobytes() for ids in batch], pa.binary())
    assert DECODER(packed).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in batch
    ]


def test_encoder_matches_sentencepiece_on_full_vocabulary():
    batch = [
        REFERENCE_TOKENIZER.id_to_piece(token_id) * 2
        for token_id in range(REFERENCE_TOKENIZER.vocab_size())
    ]
    assert [
        ids_of(ids)[1:-1] for ids in ENCODER(pa.array(batch)).to_pylist()
    ] == REFERENCE_TOKENIZER.encode(batch)


def test_edge_case_rows_round_trip_independently(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    encoded_df = piece_codec.encode_documents(documents(spark, rows), MODEL_FILE)
    actual = piece_codec.decode_documents(encoded_df, MODEL_FILE).collect()
    expected = {
        doc_id: REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
        for doc_id, text in rows
    }
    single_pass_df = piece_codec.encode_documents(
        documents(spark, rows), MODEL_FILE, with_decoded=True
    )
    assert len(actual) == len(rows) and Counter(actual) == Counter(
        single_pass_df.collect()
    )
    for row in actual:
        assert (ids_of(row.ids), row.text) == (
            expected[row.doc_id],
            REFERENCE_TOKENIZER.decode(expected[row.doc_id]),
        )
    assert piece_codec.encode_documents(documents(spark, []), MODEL_FILE).count() == 0


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="BPE type"):
        read_piece_model(b"")


def test_query_digests_match_sentencepiece(spark, small_dir):
    expected = []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        ids = REFERENCE_TOKENIZER.encode(row.text, add_bos=True, add_eos=True)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        map(tuple, queries.piece_round_trip(spark, small_dir).collect())
    ) == sorted(expected)
