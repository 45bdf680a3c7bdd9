"""SentencePiece BPE encoding and decoding that exactly match the reference library's output.

Encoding uses dynamic programming over prefixes and relies on a property of BPE: a token sequence is the encoding of
its text if and only if every adjacent token pair is the encoding of that pair's text. Each prefix therefore has one
possible last token: the piece ending there that is compatible with the last token of the text before it. An
Aho-Corasick automaton finds the candidate pieces, one linear-time pass fills the table, and backtracking recovers
the token ids.
"""

import math
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    read_piece_model,
)
from brewline.llm.support.arrays import binary_array, binary_parts
from brewline.llm.support.batches import (
    MEBIBYTE,
    chunked_arrow_udf,
    iter_chunks,
    cache_per_worker,
)
from brewline.llm.support.tokenizing import WordCache
from brewline.llm.support.words import NEWLINE, SPACE

_CHUNK_BYTES = 4 * MEBIBYTE
_PAIR_CACHE_SIZE = 300_000
_NO_PIECE = -1

# Matches the surrogates that the "surrogateescape" error handler substitutes for invalid UTF-8 bytes.
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    documents: DataFrame, model_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id`` and ``ids``, including the BOS and EOS tokens.

    ``ids`` holds little-endian unsigned 32-bit integers. ``with_decoded`` adds the decoded ``text``, using half as
    many Python workers as calling ``decode_documents`` in the same stage.

    Null or empty text yields only BOS and EOS. Merge ties resolve to the leftmost pair. Rows are encoded independently,
    so duplicate rows and null ``doc_id`` values pass through. Empty input gives an empty result. Other columns are
    ignored.
    """
    get_codec = _broadcast_codec(documents.sparkSession, model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            encoder, decoder = get_codec()
            encoded = pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": encoder(chunk["text"])}
            )
            yield (
                encoded.append_column("text", decoder(encoded["ids"]))
                if with_decoded
                else encoded
            )

    schema = "doc_id long, ids binary" + (", text string" if with_decoded else "")
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Null ``ids`` decode to an empty string, and each invalid UTF-8 byte becomes U+FFFD. Out-of-vocabulary ids raise an
    error.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, model_file)
    return encoded.withColumn(
        "text",
        chunked_arrow_udf(lambda ids: get_codec()[1](ids), "string", _CHUNK_BYTES)(
            "ids"
        ),
    )


class PieceEncoder:
    """Encodes a batch of texts into token ids."""

    def __init__(self, model_file: bytes) -> None:
        self._model = model = read_piece_model(model_file)
        normal_pieces = {
            model.texts[token]: token
            for token, kind in enumerate(model.kinds)
            if kind == NORMAL
        }
        self._score = {
            text: model.scores[token] for text, token in normal_pieces.items()
        }
        self._of_byte = {
            _parse_byte_piece(model.texts[token]): token
            for token, kind in enumerate(model.kinds)
            if kind == BYTE
        }
        self._automaton = ahocorasick.Automaton()
        for text, token in normal_pieces.items():
            self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()
        self._splits_words = not any(
            " " in text.lstrip(" ") or "\n" in text for text in normal_pieces
        )
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._compatible: dict[int, bool] = {}
        self._cache = WordCache(
            lambda words: pa.array(
                map(self.encode_word, words), pa.binary(), size=len(words)
            )
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        if self._model.adds_space:
            normalized = pc.if_else(
                pc.equal(normalized, ""),
                normalized,
                pc.binary_join_element_wise("", normalized, " "),
            )
        data, text_offsets = binary_parts(normalized)
        is_space = data == SPACE
        is_newline = data == NEWLINE
        is_boundary = (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
        ids, offsets = self._cache.encode(
            data, text_offsets, np.flatnonzero(is_boundary & self._splits_words) + 1
        )
        special_ids = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        return binary_array(
            np.insert(ids, offsets.repeat(2)[1:-1], special_ids),
            offsets + 2 * np.arange(len(offsets)),
        )

    def encode_word(self, word: str) -> bytes:
        """Encode a text span into token ids, assuming no piece crosses its boundaries."""
        last_tokens, ids, end = self.last_tokens(word), array("I"), len(word)
        while end:
            token = last_tokens[end]
            if token == _NO_PIECE:
                end -= 1
                ids.extend(self._of_byte[byte] for byte in reversed(word[end].encode()))
            else:
                end -= len(self._model.texts[token])
                ids.append(token)
        return ids[::-1].tobytes()

    def last_tokens(self, word: str) -> list[int]:
        """Return the last token of each prefix, indexed by prefix length.

        The entry is -1 if the prefix is empty or its last character requires byte fallback.
        """
        table = [_NO_PIECE] * (len(word) + 1)
        pair_cache = self._compatible
        vocab_size = len(self._model.texts)
        resolved_pos = -1
        for pos, (token, length) in self._automaton.iter(word):
            if pos != resolved_pos:
                prev_token = table[pos + 1 - length]
                compatible = pair_cache.get(prev_token * vocab_size + token)
                if compatible is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    compatible = pair_cache[prev_token * vocab_size + token] = (
                        self.is_compatible(prev_token, token)
                    )
                if compatible:
                    table[pos + 1], resolved_pos = token, pos
        return table

    def is_compatible(self, left: int, right: int) -> bool:
        """Return whether applying BPE to the concatenated text of two tokens yields exactly those tokens.

        Both merge histories are replayed together. The tokens are incompatible if the two symbols at their boundary
        ever form a piece that takes priority over the next merge on both sides.
        """
        right_history = self._history(right)
        if right_history[-1][0] != self._model.texts[right]:
            return False
        if left == _NO_PIECE:
            return True
        left_steps = iter(self._history(left))
        right_steps = iter(right_history)
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._score.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_symbol, left_score = next(left_steps)
            else:
                right_symbol, _, right_score = next(right_steps)

    def _history(self, token: int) -> list[tuple[str, str, float]]:
        """Return a token's merge history as one (first symbol, last symbol, next merge score) tuple per step."""
        if token not in self._histories:
            symbols = list(self._model.texts[token])
            states = []
            while True:
                scores = [
                    self._score.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                states.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                pos = scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[token] = states
        return self._histories[token]


class PieceDecoder:
    """Decodes a batch of token id sequences into texts."""

    def __init__(self, model_file: bytes) -> None:
        self._model = model = read_piece_model(model_file)
        special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
        surfaces = [
            (
                bytes([_parse_byte_piece(text)])
                if kind == BYTE
                else special_surfaces.get(kind, text).encode()
            )
            for text, kind in zip(model.texts, model.kinds, strict=True)
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array(model.kinds) == CONTROL

    def __call__(self, encoded: pa.Array) -> pa.Array:
        ids, offsets = binary_parts(encoded, np.uint32)
        data, byte_offsets = binary_parts(self._surfaces.take(ids))
        # A UTF-8 character cannot span a control token, so decode the runs between control tokens separately.
        control_indices = np.flatnonzero(self._is_control[ids])
        boundaries = np.unique(
            np.concatenate([offsets, control_indices, control_indices + 1])
        )
        runs: list[list[str]] = [[] for _ in range(len(encoded))]
        for row, (start, end) in zip(
            np.searchsorted(offsets, boundaries[:-1], "right") - 1,
            pairwise(boundaries),
            strict=True,
        ):
            if run := _decode_utf8(
                data[byte_offsets[start] : byte_offsets[end]].tobytes()
            ):
                has_dummy_prefix = (
                    self._model.adds_space
                    and not runs[row]
                    and self._model.kinds[ids[start]] == NORMAL
                )
                runs[row].append(run.removeprefix(" ") if has_dummy_prefix else run)
        return pa.array(["".join(texts) for texts in runs], pa.string())


def _broadcast_codec(
    spark: SparkSession, model_file: str
) -> Callable[[], tuple[PieceEncoder, PieceDecoder]]:
    """Return a getter for the per-worker (encoder, decoder). Unsupported models fail here, before any task runs."""
    model_bytes = Path(model_file).read_bytes()
    read_piece_model(model_bytes)
    return cache_per_worker(
        spark, lambda model: (PieceEncoder(model), PieceDecoder(model)), model_bytes
    )


def _parse_byte_piece(piece: str) -> int:
    """Parse a byte fallback piece such as ``<0x0A>`` into its byte value."""
    return int(piece[1:-1], 16)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
