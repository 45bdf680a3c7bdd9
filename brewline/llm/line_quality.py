"""Filter documents by quality by labelling every line as content or boilerplate.

A linear-chain conditional random field (CRF) scores each line's surface features and each label transition, so
ambiguous lines are resolved by their neighbours. Viterbi decoding finds a text's best label sequence, and the fraction
of its characters in content lines determines whether it is kept.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from brewline.llm.support.arrays import (
    coverage_mask,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
    struct_array,
)
from brewline.llm.support.batches import MEBIBYTE, chunked_arrow_udf, slice_by_bytes
from brewline.llm.support.corpus import sample_labelled_documents
from brewline.llm.support.optimize import minimize
from brewline.llm.support.words import (
    NEWLINE,
    Words,
    byte_lookup_table,
    hash_runs,
    hash_spans,
)
from brewline.sources.workspace import temporary_results

_ASSESSMENT_TYPE = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, content_share: double, boilerplate_lines: array<long>>"""

# Categories of UTF-8 bytes. If a byte is listed twice, the later category takes precedence.
_BYTE_KINDS = {
    "other": range(0x80),
    "letter": [*string.ascii_lowercase.encode(), *range(0xC0, 0x100)],
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "stop": b".?",
    "comma": b",;:",
    "exclamation": b"!",
    "uncounted": [*string.whitespace.encode(), *range(0x80, 0xC0)],
}
_KIND_OF_BYTE = np.array(
    [
        max(
            kind for kind, members in enumerate(_BYTE_KINDS.values()) if byte in members
        )
        for byte in range(256)
    ],
    np.uint8,
)
_IS_PUNCTUATION = byte_lookup_table(string.punctuation.encode())

_REPEAT_WIDTH = 3
_SHORT_WORD_BYTES = 3
_TEMPLATE_DOCUMENTS = 3
_PRIOR_PRECISION = 0.1
_ITERATIONS = 60


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature weights for the content label, and label transition scores (label 1 is content)."""

    weights: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 16 * MEBIBYTE,
) -> LineModel:
    """Fit the CRF by conditional likelihood on a sample of documents with a ``quality`` label.

    Line labels are derived from document labels: lines in a bad document are boilerplate, and lines in a good one are
    content unless they duplicate an earlier line or recur across otherwise different documents. The sample is capped at
    ``max_documents`` documents and ``max_bytes`` of text. If it is empty, the model labels every line as content.
    """
    with temporary_results(documents.sparkSession):
        sample = (
            sample_labelled_documents(
                documents, labels, "quality", max_documents, max_bytes
            )
            .toArrow()
            .sort_by("text")
        )
    texts = sample["text"].combine_chunks()
    batch_results = []
    for batch_slice in slice_by_bytes(texts, MEBIBYTE):
        lines = _Lines(texts[batch_slice])
        batch_results.append(
            (
                lines.features(),
                np.diff(lines.offsets),
                lines.hashes,
                lines.chars,
                lines.is_duplicate,
            )
        )
    features, line_counts, hashes, char_counts, is_duplicate = map(
        np.concatenate, zip(*batch_results, strict=True)
    )

    offsets = lengths_to_offsets(line_counts)
    text_idx = parent_indices(line_counts)
    line_codes, _ = pd.factorize(hashes)
    is_template = (
        np.bincount(line_codes, ~is_duplicate)[line_codes] >= _TEMPLATE_DOCUMENTS
    )
    is_original = 2 * segment_sums(char_counts * is_template, offsets) < segment_sums(
        char_counts, offsets
    )
    is_content = (
        sample["label"].to_numpy()[text_idx]
        & ~is_duplicate
        & ~(is_template & is_original[text_idx])
    )
    return fit_linear_chain_crf(features, offsets, is_content)


def assess_quality(
    documents: DataFrame,
    model: LineModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id`` with quality metrics for its full ``text`` and the filter decision.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in trigrams that occur more than
    once. ``base_failed`` flags texts that are too short or too repetitive. The rest are ``kept`` if their
    ``content_share`` meets the threshold. ``boilerplate_lines`` holds 0-based line numbers; blank lines have no label.

    A null or empty text has all-zero metrics and is not kept. Labelling ties resolve to content. Rows are assessed
    independently, so duplicate rows and null ids pass through. Other columns are ignored.
    """
    return documents.select(
        "doc_id", _assessment_column(model, thresholds).alias("found")
    ).select("doc_id", "found.*")


def filter_by_quality(
    documents: DataFrame,
    model: LineModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all columns unchanged."""
    return documents.filter(_assessment_column(model, thresholds)["kept"])


def fit_linear_chain_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> LineModel:
    """Fit a binary linear-chain CRF to labelled sequences by MAP estimation with a Gaussian prior."""
    initial_params = np.zeros(features.shape[1] + 4)
    fitted_params = (
        minimize(
            partial(chain_loss, features, offsets, labels), initial_params, _ITERATIONS
        )
        if len(labels)
        else initial_params
    )
    return LineModel(fitted_params[:-4], fitted_params[-4:].reshape(2, 2))


def chain_loss(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    parameters: np.ndarray,
):
    """Return the negative log posterior and its gradient.

    ``parameters`` holds the feature weights followed by the four transition scores.
    """
    emissions = features @ parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2, 1)
    has_previous = ~np.isin(np.arange(len(labels)), offsets)
    # Entry [a, b, i] scores label b at position i after label a. At the start of a sequence both rows are equal, which
    # makes the normalized cumulative products independent of the previous sequence.
    log_potentials = transitions * has_previous + np.stack(
        [np.zeros_like(emissions), emissions]
    )
    log_scales = log_potentials.max(axis=(0, 1))
    potentials = np.exp(log_potentials - log_scales)
    max_length = np.diff(offsets).max()

    forward = _cumulative_matrix_products(potentials, max_length).sum(axis=0)
    backward = _cumulative_matrix_products(
        potentials.transpose(1, 0, 2)[..., ::-1], max_length
    ).sum(axis=0)[:, ::-1]
    uniform = np.full((2, 1), 0.5)
    forward_potentials = np.hstack([uniform, forward[:, :-1]])[:, None] * potentials
    pair_marginals = forward_potentials * np.hstack([backward[:, 1:], uniform])
    pair_marginals /= pair_marginals.sum(axis=(0, 1))

    observed = np.append(
        labels @ features,
        np.bincount((2 * np.roll(labels, 1) + labels)[has_previous], minlength=4),
    )
    expected = np.append(
        pair_marginals[:, 1].sum(axis=0) @ features, pair_marginals @ has_previous
    )
    log_partition = (np.log(forward_potentials.sum(axis=(0, 1))) + log_scales).sum()
    penalty_grad = _PRIOR_PRECISION * parameters
    return (
        log_partition - observed @ parameters + penalty_grad @ parameters / 2,
        expected - observed + penalty_grad,
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the most likely labels for each sequence. ``scores`` holds each item's emission score for label 1."""
    (trans_00, trans_01), (trans_10, trans_11) = transitions.tolist()
    labels = []
    for emissions in filter(len, np.split(scores, offsets[1:-1])):
        first, *rest = emissions.tolist()
        score_0, score_1, backpointers = 0.0, first, []
        for emission in rest:
            backpointers.append(
                (
                    score_1 + trans_10 >= score_0 + trans_00,
                    score_1 + trans_11 >= score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        path = [score_1 >= score_0]
        for previous_labels in reversed(backpointers):
            path.append(previous_labels[path[-1]])
        labels += reversed(path)
    return np.array(labels, bool)


class _Lines:
    """The non-blank lines in a batch of texts. Text ``t`` spans lines ``offsets[t]:offsets[t + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts)
        line_bounds = np.append(0, np.flatnonzero(words.data == NEWLINE) + 1)
        first_words = np.searchsorted(words.starts, line_bounds)
        first_lines = np.searchsorted(line_bounds, words.text_offsets)
        nonblank_idx = np.flatnonzero(np.diff(first_words))
        self.offsets = np.searchsorted(nonblank_idx, first_lines)
        self.word_offsets = np.append(first_words[nonblank_idx], len(words))
        text_idx = parent_indices(np.diff(self.offsets))
        self.numbers = nonblank_idx - first_lines[text_idx]

        self.hashes = hash_spans(
            words.data, line_bounds[nonblank_idx], line_bounds[nonblank_idx + 1] - 1
        )
        self.is_duplicate = pd.Index(self.hashes + mix64(text_idx)).duplicated()

        n_kinds = len(_BYTE_KINDS)
        n_lines = len(line_bounds) - 1
        bin_idx = (
            np.repeat(np.arange(n_lines) * n_kinds, np.diff(line_bounds))
            + _KIND_OF_BYTE[words.data]
        )
        kind_counts = np.bincount(bin_idx, minlength=n_lines * n_kinds).reshape(
            n_lines, n_kinds
        )[nonblank_idx]
        self.kinds = {
            name: kind_counts[:, kind]
            for kind, name in enumerate(_BYTE_KINDS)
            if name != "uncounted"
        }
        self.chars = sum(self.kinds.values())

        word_hashes = words.hashes()
        ngram_starts, ngrams_per_text = words.windows(_REPEAT_WIDTH)
        ngram_hashes = hash_runs(word_hashes, ngram_starts, _REPEAT_WIDTH) + np.repeat(
            mix64(np.arange(len(ngrams_per_text))), ngrams_per_text
        )
        repeat_starts = ngram_starts[pd.Index(ngram_hashes).duplicated(keep=False)]
        self.repeat_words = segment_sums(
            coverage_mask(repeat_starts, repeat_starts + _REPEAT_WIDTH, len(words)),
            self.word_offsets,
        )
        repeats_previous = word_hashes == np.roll(word_hashes, 1)
        repeats_previous[self.word_offsets[:-1]] = False
        self.echoes = segment_sums(repeats_previous, self.word_offsets)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line. No feature depends on the language's vocabulary."""
        words = self.words
        n_words = np.diff(self.word_offsets)
        line_idx = np.arange(len(self.chars))
        n_short_words = segment_sums(
            words.ends - words.starts <= _SHORT_WORD_BYTES, self.word_offsets
        )
        n_leading_punct = segment_sums(
            _IS_PUNCTUATION[words.data[words.starts]], self.word_offsets
        )
        last_bytes = words.data[words.ends[self.word_offsets[1:] - 1] - 1]
        return np.column_stack(
            [
                np.ones(len(line_idx)),
                np.log10(n_words),
                n_words**-0.5,
                np.log(np.maximum(self.chars / n_words, 1)),
                *(np.minimum(count / n_words, 1) for count in self.kinds.values()),
                *(
                    count / n_words
                    for count in (
                        n_short_words,
                        n_leading_punct,
                        self.repeat_words,
                        self.echoes,
                    )
                ),
                self.is_duplicate,
                np.isin(last_bytes, list(_BYTE_KINDS["stop"])),
                np.isin(line_idx, self.offsets),
                np.isin(line_idx + 1, self.offsets),
            ]
        )


def _assessment_column(model: LineModel, thresholds: QualityThresholds) -> Column:
    def assess(texts: pa.Array) -> pa.Array:
        lines = _Lines(texts)
        sum_per_text = partial(segment_sums, offsets=lines.offsets)
        is_content = viterbi(
            lines.features() @ model.weights, lines.offsets, model.transitions
        )
        n_words = lines.words.counts
        word_chars = sum_per_text(lines.chars)
        n_repeat_words = sum_per_text(lines.repeat_words)
        base_failed = (n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        )
        content_share = sum_per_text(lines.chars * is_content) / np.maximum(
            word_chars, 1
        )
        return struct_array(
            n_words=n_words,
            word_chars=word_chars,
            n_symbols=sum_per_text(lines.kinds["symbol"]),
            n_dup_lines=sum_per_text(lines.is_duplicate),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= thresholds.min_content_share),
            content_share=content_share,
            boilerplate_lines=list_array(
                lines.numbers[~is_content],
                lengths_to_offsets(sum_per_text(~is_content)),
            ),
        )

    return chunked_arrow_udf(assess, _ASSESSMENT_TYPE, MEBIBYTE)(col("text"))


def _cumulative_matrix_products(matrices: np.ndarray, min_window: int) -> np.ndarray:
    """Compute cumulative products of 2x2 matrices by recursive doubling, each normalized to sum to 1.

    Each product covers at least the last ``min_window`` matrices up to its position, or all of them if there are fewer.
    """
    products = matrices / matrices.sum(axis=(0, 1))
    span = 1
    while span < min_window:
        combined = (products[:, :, None, :-span] * products[None, :, :, span:]).sum(
            axis=1
        )
        products[..., span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products
