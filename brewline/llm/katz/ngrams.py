"""Extract n-grams from a chunk of word ids and assign them to shards.

N-grams are stored as a list of columns: the context words from nearest to farthest, then the predicted word.
"""

from dataclasses import dataclass

import numpy as np

from brewline.llm.katz.vocabulary import WordCounts
from brewline.llm.support.arrays import (
    lexicographic_argsort,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)


@dataclass(frozen=True)
class ShardRouter:
    """Partitions n-grams by context, salting contexts that may be too large for one shard.

    A word gets one lane (salt value) per ``lane_tokens`` occurrences. Contexts ending in that word are distributed
    across its lanes by the preceding word, and so on. If every word in a context has multiple lanes, the context itself
    is split by predicted word across consecutive shards, as many as its smallest lane count. This prevents skew from
    very frequent words or phrases.
    """

    counts: WordCounts
    shards: int
    lane_tokens: int

    def homes(self, context: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's first shard and the number of shards it spans."""
        nearest_word, *earlier_words = context
        shard_hash = mix64(nearest_word)
        lanes = self._lanes(nearest_word)
        for word in earlier_words:
            salted_idx = np.flatnonzero(lanes > 1)
            shard_hash[salted_idx] = mix64(
                shard_hash[salted_idx]
                + (word[salted_idx] % lanes[salted_idx]).view(np.uint64)
            )
            lanes[salted_idx] = np.minimum(
                lanes[salted_idx], self._lanes(word[salted_idx])
            )
        return ((shard_hash >> 32) * np.uint64(self.shards) >> 32).view(np.int64), lanes

    def targets(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Return the target shard of each n-gram."""
        *context, predicted_word = ngrams
        shard, lanes = self.homes(context)
        salted_idx = np.flatnonzero(lanes > 1)
        shard[salted_idx] = (
            shard[salted_idx] + predicted_word[salted_idx] % lanes[salted_idx]
        ) % self.shards
        return shard

    def _lanes(self, ids: np.ndarray) -> np.ndarray:
        return np.minimum(self.counts.of(ids) // self.lane_tokens + 1, self.shards)


class DistinctNgrams:
    """Deduplicates rows into lexicographically sorted ``grams``, with one source row index each in ``example``."""

    def __init__(self, rows: list[np.ndarray]) -> None:
        self._order = lexicographic_argsort(*rows)
        sorted_columns = [column[self._order] for column in rows]
        self._firsts = np.flatnonzero(run_start_mask(*sorted_columns))
        self.grams = [column[self._firsts] for column in sorted_columns]
        self.example = self._order[self._firsts]
        self.copies = np.diff(self._firsts, append=len(self._order))

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-row values by distinct n-gram."""
        return np.add.reduceat(values[self._order], self._firsts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Map per-n-gram values back to the original rows."""
        row_values = np.empty(len(self._order), values.dtype)
        row_values[self._order] = np.repeat(values, self.copies)
        return row_values


def ngram_fields(order: int) -> list[str]:
    """Return the column names for n-grams of the given order."""
    return [*(f"back{distance}" for distance in range(1, order)), "word"]


def extract_ngrams(
    ids: np.ndarray, lengths: np.ndarray, order: int, end_id: int
) -> list[np.ndarray]:
    """Return each token's n-gram. Texts are left-padded with ``end_id``, which never otherwise occurs in a context."""
    columns = [ids]
    for _ in range(order - 1):
        columns.append(lag_values(columns[-1], lengths, end_id))
    return [*columns[1:], ids]


def lag_values(values: np.ndarray, lengths: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag values by one token within each text, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(lengths)[:-1]] = fill_value
    return shifted


def hash_ids(columns: list[np.ndarray], seed: np.ndarray | int = 0) -> np.ndarray:
    """Return a 64-bit hash of each row of ids. Pass a previous result as ``seed`` to extend it with more columns."""
    for column in columns:
        seed = mix64(column + seed).view(np.int64)
    return seed
