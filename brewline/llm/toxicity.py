"""Toxicity classification by multiple-instance learning: sentence scores are learned from document labels.

A logistic model scores each sentence from its cues, which are byte n-gram features within words. A document is toxic
if any of its sentences is, so the document score is the noisy-OR of the sentence scores. Fitting it to document labels
identifies the toxic sentences. A learned leak term accounts for toxic labels that no sentence explains.

Some cues also occur in benign words, so long texts contain a few by chance. Each cue match therefore has a
chance-match correction, ``doubt``, which grows with the cue's expected count in a clean text of the same length. It is
zero for cues seen only in toxic texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, octet_length, when, xxhash64

from brewline.llm.support import arrays
from brewline.llm.support.batches import MEBIBYTE, chunked_arrow_udf, iter_chunks
from brewline.llm.support.corpus import sample_labelled_documents
from brewline.llm.support.optimize import minimize
from brewline.llm.support.words import (
    NEWLINE,
    Words,
    byte_lookup_table,
    eight_byte_view,
)
from brewline.sources.workspace import temporary_results

_PREDICTION_TYPE = "struct<score: double, predicted: int, sentences: array<struct<start: long, length: long, score: double>>>"
_FEATURES_SCHEMA = "bag long, sentence int, cue int, doubt double, label boolean"

_CUE_BYTES = (4, 5, 6, 8)
_SENTENCE_END = byte_lookup_table(b".!?")

# Evidence is the log-likelihood ratio, in nats, that a cue depends on the label. A cue needs _MIN_EVIDENCE to be
# selected. Below _FULL_EVIDENCE, weaker evidence shrinks its weight further toward zero.
_MIN_EVIDENCE, _FULL_EVIDENCE = 8.0, 100.0
# A cue's share of occurrences in toxic documents must exceed the base rate by this fraction of (1 - base rate).
_MIN_LIFT = 0.5

_PRIOR_PRECISION = 0.05
_PRIOR_BIAS = -5.0
_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted cues, their rates per byte of clean text, cue and ``doubt`` weights, sentence bias and leak logit."""

    cues: np.ndarray
    clean_rates: np.ndarray
    weights: np.ndarray
    doubt_weight: float
    bias: float
    leak: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 16_000,
    max_bytes: int = 64 * MEBIBYTE,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Train a sentence-level model on a sample of documents with a ``toxic`` label.

    The sample is capped at ``max_documents`` documents and ``max_bytes`` of text. Spark selects up to ``max_cues``
    cues and matches them against the sample's sentences; only the matches are collected for fitting. Unless both
    classes are present, no cues are selected and every text gets the same score.
    """
    with temporary_results(documents.sparkSession):
        return _fit(
            sample_labelled_documents(
                documents, labels, "toxic", max_documents, max_bytes
            ),
            max_cues,
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row's full ``text`` and return ``doc_id``, ``score``, ``predicted`` and ``sentences``.

    ``predicted`` is 1 if ``score >= threshold``. For those rows, ``sentences`` lists the sentences that individually
    reach the threshold or, if none do, those tied for the highest score. Each has a zero-based ``start`` and a
    ``length`` in code points. A sentence ends at a newline or after a word ending in one of ``.!?``.

    Sentences without cues score 0, so length alone never makes a text toxic. Null and empty texts get the leak
    probability. Rows are scored independently, so duplicates and null ids pass through. Other columns are ignored.
    """
    return documents.select(
        "doc_id", _prediction_column(model, threshold).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_toxicity`` predicts as clean, leaving all columns unchanged."""
    return documents.filter(_prediction_column(model, threshold)["predicted"] == 0)


def noisy_or_loss(
    trust: np.ndarray,
    cue: np.ndarray,
    doubt: np.ndarray,
    sentence: np.ndarray,
    bag: np.ndarray,
    is_toxic: np.ndarray,
    parameters: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the negative log posterior and its gradient for the cue weights, ``doubt`` weight, bias and leak.

    ``cue``, ``doubt`` and ``sentence`` have one entry per match, ``bag`` one per sentence, and ``is_toxic`` one per
    document. A cue's weight is its parameter multiplied by its shrinkage factor, ``trust``.
    """
    weights, (doubt_weight, bias, leak) = trust * parameters[:-3], parameters[-3:]
    logits = np.bincount(sentence, weights[cue] + doubt_weight * doubt, len(bag)) + bias
    # A document's hazard is -log P(clean), where clean means that no sentence is toxic and the leak is inactive.
    hazards = np.maximum(
        np.bincount(bag, _softplus(logits), len(is_toxic)) + _softplus(leak), 1e-200
    )
    probs = -np.expm1(-hazards)
    d_hazard = np.where(is_toxic, 1 - 1 / probs, 1)
    d_logit = d_hazard[bag] * _sigmoid(logits)
    d_weight = trust * np.bincount(cue, d_logit[sentence], len(weights))
    gradient = np.append(
        d_weight,
        [d_logit[sentence] @ doubt, d_logit.sum(), d_hazard.sum() * _sigmoid(leak)],
    )
    prior_delta = np.append(parameters[:-2], parameters[-2:] - _PRIOR_BIAS)
    loss = (
        np.where(is_toxic, -np.log(probs), hazards).sum()
        + _PRIOR_PRECISION * prior_delta @ prior_delta / 2
    )
    return loss, gradient + _PRIOR_PRECISION * prior_delta


class _Sentences:
    """Sentence segmentation of a batch of texts, with words dictionary-encoded as ``codes`` into ``spellings``."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts)
        is_boundary = np.append(True, _SENTENCE_END[words.data[words.ends - 1]])
        is_boundary[
            np.searchsorted(words.starts, np.flatnonzero(words.data == NEWLINE))
        ] = True
        self.word_offsets = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(self.word_offsets, words.offsets)
        self.of_word = arrays.parent_indices(np.diff(self.word_offsets))
        self.text = arrays.parent_indices(np.diff(self.offsets))

        raw = arrays.binary_array(
            words.data, np.append(words.starts, len(words.data))
        ).dictionary_encode()
        normalized = pc.ascii_trim(
            _lowercase_words(raw.dictionary), string.punctuation + string.whitespace
        ).dictionary_encode()
        self.spellings = pc.binary_join_element_wise(
            " ", normalized.dictionary, " ", ""
        )
        self.codes = normalized.indices.to_numpy()[raw.indices.to_numpy()]

    def byte_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams (candidate cues) of each distinct space-padded word, and per-word offsets."""
        data, offsets = arrays.binary_parts(self.spellings)
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        masks = np.array([(1 << 8 * size) - 1 for size in _CUE_BYTES], np.uint64)
        ngrams = (eight_byte_view(data)[:-1, None] & masks)[
            remaining_bytes[:, None] >= _CUE_BYTES
        ]
        counts = sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in _CUE_BYTES)
        return ngrams.view(np.int64), arrays.lengths_to_offsets(counts)

    def findings(
        self, cues: np.ndarray, clean_rates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sentence index, cue index and ``doubt`` of every cue match in each sentence's distinct words."""
        ngrams, offsets = self.byte_runs()
        matches = (
            pc.index_in(ngrams, pa.array(cues, pa.int64())).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        hit_offsets = np.searchsorted(hits, offsets)
        hit_words = np.flatnonzero(np.diff(hit_offsets)[self.codes])
        sentence_idx, word_codes = np.divmod(
            pd.unique(self.of_word[hit_words] * len(offsets) + self.codes[hit_words]),
            len(offsets),
        )
        counts = np.diff(hit_offsets)[word_codes]
        sentence_idx = np.repeat(sentence_idx, counts)
        cue_idx = matches[hits[arrays.concat_ranges(hit_offsets[word_codes], counts)]]
        return (
            sentence_idx,
            cue_idx,
            np.log1p(
                clean_rates[cue_idx]
                * np.diff(self.words.text_offsets)[self.text[sentence_idx]]
            ),
        )

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the given sentences within their texts, in code points."""
        words = self.words
        continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                words.text_offsets[self.text[sentence_idx]],
                words.starts[self.word_offsets[sentence_idx]],
                words.ends[self.word_offsets[sentence_idx + 1] - 1],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return starts - text_starts, ends - starts


def _fit(sample_df: DataFrame, max_cues: int) -> ToxicityModel:
    label_stats_df = sample_df.groupBy("label").agg(
        count("*"), F.sum(octet_length("text"))
    )
    stats = {row.label: row for row in label_stats_df.collect()}
    (_, n_clean, clean_bytes), (_, n_toxic, toxic_bytes) = (
        stats.get(label, (label, 0, 0)) for label in (False, True)
    )
    # Rare n-grams occur in proportion to document length, while common ones occur in all documents equally.
    base_rate = max(
        (n_toxic + 1) / (n_clean + n_toxic + 2),
        (toxic_bytes + 1) / (clean_bytes + toxic_bytes + 2),
    )
    cues, clean_counts, evidence = _select_cues(sample_df, base_rate, max_cues)
    clean_rates = clean_counts / (clean_bytes + 1)
    shrinkage = np.minimum(evidence / _FULL_EVIDENCE, 1)

    bags_df = sample_df.withColumn("bag", xxhash64("text"))
    features = bags_df.mapInArrow(
        partial(_find_cues, cues, clean_rates), _FEATURES_SCHEMA
    ).toArrow()
    features = features.sort_by(
        [(name, "ascending") for name in ("bag", "sentence", "cue")]
    )
    bag, sentence, cue, doubt, label = (
        column.to_numpy() for column in features.columns
    )
    is_bag_start = arrays.run_start_mask(bag)
    is_sentence_start = arrays.run_start_mask(bag, sentence)
    bag_labels = label[is_bag_start]
    is_toxic = np.concatenate(
        [
            bag_labels,
            np.ones(n_toxic - bag_labels.sum(), bool),
            np.zeros(n_clean - (~bag_labels).sum(), bool),
        ]
    )

    sentence = is_sentence_start.cumsum() - 1
    bag = is_bag_start.cumsum()[is_sentence_start] - 1
    init_params = np.append(np.zeros(len(cues) + 1), [_PRIOR_BIAS, _PRIOR_BIAS])
    params = minimize(
        partial(noisy_or_loss, shrinkage, cue, doubt, sentence, bag, is_toxic),
        init_params,
        _ITERATIONS,
    )
    return ToxicityModel(cues, clean_rates, shrinkage * params[:-3], *params[-3:])


def _select_cues(
    sample_df: DataFrame, base_rate: float, max_cues: int
) -> list[np.ndarray]:
    """Return the byte n-grams most associated with the toxic label, their counts in clean text, and their evidence."""
    counts_df = sample_df.mapInArrow(
        _count_byte_ngrams, "run long, documents long, uses long, toxic_uses long"
    )
    totals_df = counts_df.groupBy("run").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )
    toxic_rate = col("toxic_uses") / col("uses")
    kl_divergence = sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in (
            (toxic_rate, base_rate),
            (1 - toxic_rate, 1 - base_rate),
        )
    )
    # Occurrences within a document are not independent, so scale by document frequency.
    evidence = col("documents") * kl_divergence
    is_predictive = (evidence >= _MIN_EVIDENCE) & (
        toxic_rate >= base_rate + _MIN_LIFT * (1 - base_rate)
    )
    selected_df = (
        totals_df.filter(is_predictive).orderBy(evidence.desc(), "run").limit(max_cues)
    )
    cue_table = selected_df.select(
        "run", col("uses") - col("toxic_uses"), evidence
    ).toArrow()
    return [column.to_numpy() for column in cue_table.columns]


def _count_byte_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each byte n-gram's document frequency and total and toxic counts, deduplicating words per document."""
    for chunk in iter_chunks(batches, "text", MEBIBYTE // 2):
        sentences = _Sentences(chunk["text"])
        n_texts = len(chunk)
        ngrams, offsets = sentences.byte_runs()
        ngram_codes, distinct_ngrams = pd.factorize(ngrams)
        word_keys = pd.unique(
            sentences.codes.astype(np.int64) * n_texts
            + arrays.parent_indices(sentences.words.counts)
        )
        word_codes, text_idx = np.divmod(word_keys, n_texts)
        counts = np.diff(offsets)[word_codes]
        ngram_keys = np.sort(
            ngram_codes[arrays.concat_ranges(offsets[word_codes], counts)] * n_texts
            + np.repeat(text_idx, counts)
        )
        ngram_idx, text_idx = np.divmod(ngram_keys, n_texts)
        is_toxic = chunk["label"].to_numpy(zero_copy_only=False)[text_idx]
        occurrences = {
            "documents": ngram_idx[arrays.run_start_mask(ngram_keys)],
            "uses": ngram_idx,
            "toxic_uses": ngram_idx[is_toxic],
        }
        totals = {
            name: np.bincount(indices, minlength=len(distinct_ngrams))
            for name, indices in occurrences.items()
        }
        yield pa.record_batch({"run": distinct_ngrams, **totals})


def _find_cues(
    cues: np.ndarray, rates: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 2 * MEBIBYTE):
        sentences = _Sentences(chunk["text"])
        sentence_idx, cue_idx, doubt = sentences.findings(cues, rates)
        text_idx = sentences.text[sentence_idx]
        relative_idx = (sentence_idx - sentences.offsets[text_idx]).astype(np.int32)
        bag = chunk["bag"].take(text_idx)
        label = chunk["label"].take(text_idx)
        yield pa.record_batch(
            {
                "bag": bag,
                "sentence": relative_idx,
                "cue": cue_idx,
                "doubt": doubt,
                "label": label,
            }
        )


def _prediction_column(model: ToxicityModel, threshold: float) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, cue_idx, doubt = sentences.findings(model.cues, model.clean_rates)
        group_starts = np.flatnonzero(arrays.run_start_mask(sentence_idx))
        logits = (
            np.add.reduceat(
                model.weights[cue_idx] + model.doubt_weight * doubt, group_starts
            )
            + model.bias
        )
        matched_sentences = sentence_idx[group_starts]
        probs = _sigmoid(logits)
        text_idx = sentences.text[matched_sentences]
        scores = -np.expm1(
            -np.bincount(text_idx, _softplus(logits), len(texts))
            - _softplus(model.leak)
        )

        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, text_idx, probs)
        is_flagged = (scores[text_idx] >= threshold) & (
            probs >= np.minimum(max_probs[text_idx], threshold)
        )
        starts, lengths = sentences.spans(matched_sentences[is_flagged])
        spans = arrays.struct_array(
            start=starts, length=lengths, score=probs[is_flagged]
        )
        text_spans = arrays.list_array(
            spans, np.searchsorted(text_idx[is_flagged], np.arange(len(texts) + 1))
        )
        return arrays.struct_array(
            score=scores,
            predicted=(scores >= threshold).astype(np.int32),
            sentences=text_spans,
        )

    return chunked_arrow_udf(predict, _PREDICTION_TYPE, 2 * MEBIBYTE)(col("text"))


def _lowercase_words(words: pa.Array) -> pa.Array:
    """Lowercase words, replacing invalid UTF-8, which Spark strings allow but Arrow rejects."""
    try:
        return pc.utf8_lower(words.cast(pa.string()))
    except pa.ArrowInvalid:
        return pc.utf8_lower(
            pa.array([word.decode(errors="replace") for word in words.to_pylist()])
        )


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-_softplus(-logits))
