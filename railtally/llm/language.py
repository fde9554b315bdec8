"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over the hashed byte n-grams of its words. A document is
a mixture in which each short span of words comes from one language. Expectation-maximisation (EM)
estimates the mixture weights, and a language is selected only if it improves the log-likelihood by
more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm import ragged
from railtally.llm.tasks import (
    Columns,
    map_batches,
    sanitize_utf8,
    iter_value_slices,
    with_computed_columns,
)
from railtally.llm.words import extract_words

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
# 2^32 divided by the golden ratio, for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_POOLED_SHARE = 0.02
_SPAN_WORDS = 6
# Cap each span's log-likelihood ratio so that an isolated quotation cannot dominate the result.
_MAX_SPAN_LOG_RATIO = 12.0
_EM_STEPS = 8


@dataclass(frozen=True)
class LanguageModel:
    """N-gram `log_probabilities`: a row per entry in sorted `languages`, a column per bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    examples_df: DataFrame,
    text: str = "text",
    label_col: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Fit an n-gram model on the full text of every labelled example that contains letters.

    Examples are not deduplicated. The model takes 1 MiB per language regardless of corpus size.
    Raises `ValueError` if there are more than `max_languages` distinct labels.
    """
    labelled_df = examples_df.select(
        sanitize_utf8(text).alias("text"), sanitize_utf8(label_col).alias("language")
    ).filter(F.col("language").isNotNull())
    if labelled_df.select("language").distinct().count() > max_languages:
        raise ValueError(
            f"'{label_col}' has more than {max_languages} different values"
        )
    counts_table = (
        map_batches(
            labelled_df, _count_ngrams, "language string, bucket int, seen double"
        )
        .groupBy("language", "bucket")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    languages = counts_table["language"].unique().sort()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    language_idx = pc.index_in(counts_table["language"], languages).to_numpy()
    counts[language_idx, counts_table["bucket"].to_numpy()] = counts_table[
        "seen"
    ].to_numpy()
    pooled_counts = counts.sum(axis=0) + 1
    language_probs = counts / counts.sum(axis=1, keepdims=True)
    smoothed_probs = (
        1 - _POOLED_SHARE
    ) * language_probs + _POOLED_SHARE * pooled_counts / pooled_counts.sum()
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed_probs).astype(np.float32)
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    text: str = "text",
    into: str = "language",
    penalty: float = 10.0,
) -> DataFrame:
    """Add a struct column with the languages detected in each full text, without a shuffle.

    `shares` maps each selected language to its proportion of the text. `main` is the language with
    the largest share, with ties broken alphabetically. `score` is that share times the probability
    that this part of the text is in that language. Each additional language costs `penalty` plus
    half the log of the span count, as in the Bayesian information criterion.

    The result is "und" with score 0 and no shares if the text is null or has no letters, or if the
    model has no languages. All rows are kept, including duplicates. An existing `into` column is
    overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs_df,
        sanitize_utf8(text),
        lambda texts: [_identify_batch(broadcast_model.value, texts, penalty)],
        f"`{into}` struct<main: string, score: double, shares: map<string, double>>",
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for the n-grams ending at each byte, and the word offsets.

    There is one row per n-gram length. Each word gets one trailing space and is left-padded with
    spaces as needed.
    """
    data, offsets = ragged.from_binary(words)
    data = np.insert(data, offsets[1:], 0x20).astype(np.uint32)
    offsets = offsets + np.arange(len(offsets))
    buckets = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.intp)
    ngrams = 0
    shifted = data
    for length in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | shifted
        buckets[length] = ngrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = 0x20
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_slice in iter_value_slices(texts):
                words = extract_words(texts[text_slice], "LM")
                buckets, offsets = _hash_ngrams(words.distinct)
                weights = np.repeat(
                    np.bincount(words.codes).astype(float), np.diff(offsets)
                )
                for row in buckets:
                    counts[language.as_py()] += np.bincount(
                        row, weights, 1 << _BUCKET_BITS
                    )
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.repeat(language, len(nonzero_buckets)), nonzero_buckets, bucket_counts[
            nonzero_buckets
        ]


def _compute_span_log_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods by language and span, relative to the span max, and text offsets."""
    words = extract_words(texts, "LM")
    word_counts = np.diff(words.bounds)
    span_counts = np.maximum(1, -(-word_counts // _SPAN_WORDS))
    offsets = ragged.sizes_to_offsets(span_counts)
    text_idx = ragged.parent_indices(offsets)
    span_starts = (
        words.bounds[text_idx]
        + ragged.concat_ranges(0, span_counts)
        * word_counts[text_idx]
        // span_counts[text_idx]
    )
    span_offsets = np.append(span_starts, len(words.codes))

    buckets, word_offsets = _hash_ngrams(words.distinct)
    log_likelihoods = np.empty((len(model.languages), len(text_idx)))
    for row, log_probabilities in zip(log_likelihoods, model.log_probabilities):
        word_scores = ragged.segment_sums(
            log_probabilities[buckets].mean(axis=0), word_offsets
        )
        row[:] = ragged.segment_sums(word_scores[words.codes], span_offsets)
    return (
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -_MAX_SPAN_LOG_RATIO),
        offsets,
    )


def _fit_mixture(
    likelihoods: np.ndarray, offsets: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over `language_mask` and return each text's shares and log-likelihood."""
    span_counts = np.diff(offsets)
    shares = language_mask / language_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares, span_counts, axis=1)
        shares = ragged.segment_sums(joint / joint.sum(axis=0), offsets) / span_counts
    marginal = (likelihoods * np.repeat(shares, span_counts, axis=1)).sum(axis=0)
    return shares, ragged.segment_sums(np.log(marginal), offsets)


def _select_languages(
    log_likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the shares of each text's top n languages, choosing n by penalised log-likelihood."""
    likelihoods = np.exp(log_likelihoods)
    span_counts = np.diff(offsets)
    language_penalty = penalty + np.log(span_counts) / 2
    full_mask = np.ones((len(log_likelihoods), len(span_counts)), bool)
    full_shares, upper_bound = _fit_mixture(likelihoods, offsets, full_mask)
    rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)

    shares = (rank == 0).astype(float)
    best_scores = (ragged.segment_sums(log_likelihoods, offsets) * shares).sum(axis=0)
    for num_extra in range(1, len(log_likelihoods)):
        can_improve = upper_bound - num_extra * language_penalty > best_scores
        if not can_improve.any():
            break
        active_idx = np.flatnonzero(can_improve)
        trial_shares, trial_log_likelihoods = _fit_mixture(
            likelihoods[:, np.repeat(can_improve, span_counts)],
            ragged.sizes_to_offsets(span_counts[active_idx]),
            rank[:, active_idx] <= num_extra,
        )
        trial_scores = trial_log_likelihoods - num_extra * language_penalty[active_idx]
        improved = trial_scores > best_scores[active_idx]
        shares[:, active_idx[improved]], best_scores[active_idx[improved]] = (
            trial_shares[:, improved],
            trial_scores[improved],
        )
    return shares


def _score_main_language(
    log_likelihoods: np.ndarray, offsets: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    text_idx = ragged.parent_indices(offsets)
    main_idx = shares.argmax(axis=0)
    joint = np.exp(log_likelihoods) * shares[:, text_idx]
    responsibilities = joint[main_idx[text_idx], np.arange(len(text_idx))] / joint.sum(
        axis=0
    )
    weighted_log_likelihoods = ragged.segment_sums(
        log_likelihoods * responsibilities, offsets
    )
    odds = np.exp(weighted_log_likelihoods - weighted_log_likelihoods.max(axis=0))
    return (shares * odds / odds.sum(axis=0))[main_idx, np.arange(len(main_idx))].clip(
        0, 1
    )


def _identify_batch(model: LanguageModel, texts: pa.Array, penalty: float) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    main_idx = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    shares = np.zeros((len(texts), len(model.languages)))
    valid_idx = np.flatnonzero(
        pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
    )
    if model.languages and len(valid_idx):
        log_likelihoods, text_offsets = _compute_span_log_likelihoods(
            model, texts.take(valid_idx)
        )
        selected_shares = _select_languages(log_likelihoods, text_offsets, penalty)
        shares[valid_idx], main_idx[valid_idx] = (
            selected_shares.T,
            selected_shares.argmax(axis=0),
        )
        scores[valid_idx] = _score_main_language(
            log_likelihoods, text_offsets, selected_shares
        )
    text_idx, language_idx = np.nonzero(shares)
    map_offsets = pa.array(
        ragged.sizes_to_offsets(np.count_nonzero(shares, axis=1)), pa.int32()
    )
    shares_map = pa.MapArray.from_arrays(
        map_offsets, labels.take(language_idx), shares[text_idx, language_idx]
    )
    fields = {"main": labels.take(main_idx), "score": scores, "shares": shares_map}
    return pa.record_batch(fields).to_struct_array()
