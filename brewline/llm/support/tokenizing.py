"""Tokenization that encodes each distinct word once instead of once per occurrence.

Token ids are stored as one binary value per text, packed as little-endian uint32. Spark can slice, hash and shuffle
this format without deserializing individual ids, and NumPy can read it zero-copy.
"""

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from brewline.llm.support.arrays import binary_array, binary_parts
from brewline.llm.support.batches import MEBIBYTE, cache_per_worker
from brewline.llm.support.words import NEWLINE, SPACE, byte_lookup_table

ID_BYTES = 4
CHUNK_BYTES = 6 * MEBIBYTE

_CACHE_BYTES = 48 * MEBIBYTE
_WORDS_PER_CALL = 64

# Pre-tokenizer regex for BPE vocabularies with end-of-word markers. Like the byte-level regex, it never matches across
# the boundaries returned by _word_boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Cannot occur inside a word, because a space after a non-whitespace character is always a word boundary.
_SEPARATOR = "\x01 "

_ASCII_LETTER = byte_lookup_table([code for code in range(0x80) if chr(code).isalpha()])
_SPACES = [
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or code == 0x180E
]
_ONE_BYTE_SPACE = byte_lookup_table([space[0] for space in _SPACES if len(space) == 1])
_SPACE_ENDING = np.isin(
    np.arange(2**16),
    [int.from_bytes(space[-2:]) for space in _SPACES if len(space) > 1],
)


class WordCache:
    """Size-bounded cache of token ids by word, backed by Arrow arrays."""

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]) -> None:
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. ``splits`` must be byte positions that no token can span."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[splits] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = binary_parts(
            self._look_up(words.dictionary).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        new_ids = self._encode_words(
            [
                word.decode(errors="replace")
                for word in new_words.to_numpy(zero_copy_only=False)
            ]
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be seen first, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that encodes full texts without adding special tokens.

    If the tokenizer's tokens never span words, each distinct word is encoded once and cached. Otherwise texts are
    encoded directly. In both cases the ids match the library's output.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if _supports_per_word_encoding(json.loads(tokenizer_json)):
            self._tokenizer.add_special_tokens(
                [AddedToken(_SEPARATOR, normalized=False)]
            )
            self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``end_id`` to each text. Nulls are treated as empty."""
        if self._cache is None:
            encoded = [self._ids(text or "").tobytes() for text in texts.to_pylist()]
            ids, offsets = binary_parts(pa.array(encoded, pa.binary()), np.uint32)
        else:
            data, text_offsets = binary_parts(texts)
            ids, offsets = self._cache.encode(
                data, text_offsets, _word_boundaries(data)
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        encoded = [
            self._ids(_SEPARATOR.join([*words[start : start + _WORDS_PER_CALL], ""]))
            for start in batch_starts
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        separators = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return binary_array(
            np.delete(ids, separators), np.append(0, separators - np.arange(len(words)))
        )


def broadcast_text_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer and return an encoder getter for use in tasks. Only the driver needs the file."""
    return cache_per_worker(spark, TextEncoder, Path(tokenizer_file).read_bytes())


def vocabulary_size(tokenizer_file: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) + 1


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces and newlines after non-whitespace, and of periods and commas after an ASCII letter."""
    tail = data[2:]
    spaces = np.flatnonzero((tail == SPACE) | (tail == NEWLINE)) + 2
    prev_bytes = data[spaces - 1]
    after_space = (
        _ONE_BYTE_SPACE[prev_bytes]
        | _SPACE_ENDING[data[spaces - 2].astype(np.uint16) << 8 | prev_bytes]
    )
    punctuation = np.flatnonzero((tail == ord(".")) | (tail == ord(","))) + 2
    return np.concatenate(
        [spaces[~after_space], punctuation[_ASCII_LETTER[data[punctuation - 1]]]]
    )


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether splitting at ``_word_boundaries`` is known to give the same ids as encoding the full text."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    def is_per_word_normalizer(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return step["type"] in ("NFC", "Lowercase") or collapses_whitespace

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def splits_words(step: dict) -> bool:
        uses_pattern = (
            step.get("pattern") == {"Regex": _WORD_PATTERN}
            and step["behavior"] == "Removed"
        )
        return (uses_pattern and step["invert"]) or (
            is_unprefixed_byte_level(step) and step.get("use_regex", True)
        )

    def matches_within_word(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and not set(token["content"]) & set(
            f"{_SEPARATOR}\n.,"
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and splits_words(pre_tokenizers[0])
        and all(map(is_unprefixed_byte_level, pre_tokenizers[1:]))
        and all(map(is_per_word_normalizer, get_steps("normalizer", "normalizers")))
        and all(map(matches_within_word, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
