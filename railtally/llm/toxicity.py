"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013).

Each text is represented as a set of hashed unigrams, bigrams and skip-grams. FTRL runs on each shard
of the examples with per-coordinate learning rates, and the shards' weights are averaged. L1
regularisation leaves nearly all weights at exactly zero, so the sparse model fits in every task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm import ragged
from railtally.llm.tasks import (
    ROW_BYTES,
    Columns,
    columns_to_numpy,
    map_groups,
    sanitize_utf8,
    iter_value_slices,
    with_computed_columns,
)
from railtally.llm.words import combine_hashes, extract_words
from railtally.sources.scratch import materialize_as_parquet

# Distances between the two words of a pair feature: a bigram and two kinds of skip-gram.
_PAIR_DISTANCES = (1, 2, 3)
# Wide enough that a benign feature almost never collides with one of the few with nonzero weight.
_HASH_BITS = 42
_TEXT_INDEX_BITS = 64 - _HASH_BITS
_TEXT_INDEX_MASK = (1 << _TEXT_INDEX_BITS) - 1
_PREFILTER_MASK = (1 << 22) - 1
_BIAS = -1

# A feature's value is its lift over the base toxicity rate (as in Wang and Manning, 2012), so that
# the thousands of neutral words in a long text do not outweigh the few informative ones.
_PRIOR_EXAMPLES = 4
_MIN_LIFT = 0.05
_PAIR_SCALE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters (`alpha`, `beta`, `l1`, `l2`) and limits on shard and model size.

    `dropout` is the fraction of an example's features dropped at each step, so that a text with
    only one or two insults is detected even though most training examples have more.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 6
    dropout: float = 0.5
    shard_bytes: int = 16 << 20
    max_weights: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted `features` and their `weights`. Other features have weight 0."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    examples: DataFrame,
    text: str = "text",
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the full text of every example labelled 0 or 1; other examples are ignored.

    Null texts are treated as empty, and examples are deduplicated. Shards are assigned by content
    hash, so the model is independent of input partitioning. With no examples, the model scores
    every text 0.5. At most `max_weights` weights are kept, those with the largest magnitude.
    """
    labelled = examples.select(
        F.coalesce(sanitize_utf8(text), F.lit("")).alias("text"),
        F.col(label).cast("int").alias("label"),
    )
    labelled = materialize_as_parquet(
        labelled.filter(F.col("label").isin(0, 1)).distinct()
    )
    bytes_expr = F.sum(F.octet_length("text") + ROW_BYTES)
    total_bytes, n_examples = labelled.agg(bytes_expr, F.count("*")).first()
    if not n_examples:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)

    def fit_shards(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for start, stop in pairwise(bounds):
            features, weights = _fit_shard(batch[start:stop], training)
            yield features, weights * (stop - start) / n_examples

    n_shards = math.ceil(total_bytes / training.shard_bytes)
    sharded = labelled.withColumn("shard", F.pmod(F.hash("text"), n_shards))
    shard_weights = map_groups(
        sharded,
        ["shard"],
        fit_shards,
        "feature long, weight double",
        [F.xxhash64("text"), "label"],
    )
    rows = (
        shard_weights.groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(F.col("feature") != _BIAS, F.abs("weight").desc(), "feature")
        .limit(training.max_weights + 1)
        .collect()
    )
    weights = dict(sorted(rows))
    bias = weights.pop(_BIAS, 0.0)
    return ToxicityModel(
        np.array([*weights], np.uint64), np.array([*weights.values()]), bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity"
) -> DataFrame:
    """Add the probability that each full text is toxic, without a shuffle.

    Texts that are null, empty or contain no words are scored from the bias alone. All rows are
    preserved, including duplicates; an existing `into` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        sanitize_utf8(text),
        lambda texts: [_score(broadcast_model.value, texts)],
        f"`{into}` double",
    )


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature hash and text index of every occurrence, one feature type at a time.

    Unigram hashes are even and word-pair hashes are odd.
    """
    words = extract_words(texts, "LMN")
    hashes = words.hashes()
    text_index = ragged.parent_indices(words.bounds).astype(np.uint64)
    yield hashes >> (_TEXT_INDEX_BITS + 1) << 1, text_index
    for distance in _PAIR_DISTANCES:
        same_text = text_index[distance:] == text_index[:-distance]
        pair_hashes = combine_hashes(hashes[:-distance] + distance, hashes[distance:])
        yield pair_hashes[same_text] >> _TEXT_INDEX_BITS | 1, text_index[distance:][
            same_text
        ]


def _encode_unique_occurrences(
    features: np.ndarray, text_index: np.ndarray
) -> np.ndarray:
    """Pack each distinct (feature, text index) pair into one integer that sorts by feature."""
    packed = np.sort(features << _TEXT_INDEX_BITS | text_index)
    return np.delete(packed, np.flatnonzero(packed[1:] == packed[:-1]))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _score(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[model.features & _PREFILTER_MASK] = True
    margin = np.full(len(texts), model.bias)
    for features, text_index in _hash_features(texts):
        is_candidate = prefilter[(features & _PREFILTER_MASK).view(np.int64)]
        occurrences = _encode_unique_occurrences(
            features[is_candidate], text_index[is_candidate]
        )
        indices = (
            np.searchsorted(model.features, occurrences >> _TEXT_INDEX_BITS, "right")
            - 1
        )
        weights = model.weights[indices] * (
            model.features[indices] == occurrences >> _TEXT_INDEX_BITS
        )
        margin += np.bincount(
            (occurrences & _TEXT_INDEX_MASK).view(np.int64), weights, len(texts)
        )
    return _sigmoid(margin)


def _find_shared_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of hashes and text indices for features found in at least two texts."""
    occurrences = np.concatenate(
        [
            _encode_unique_occurrences(features, text_index + chunk.start)
            for chunk in iter_value_slices(texts)
            for features, text_index in _hash_features(texts[chunk])
        ]
    )
    occurrences.sort()
    same_feature = np.zeros(len(occurrences) + 1, bool)
    same_feature[1:-1] = (occurrences[1:] ^ occurrences[:-1]) <= _TEXT_INDEX_MASK
    occurrences = occurrences[same_feature[1:] | same_feature[:-1]]
    return (occurrences >> _TEXT_INDEX_BITS).view(np.int64), (
        occurrences & _TEXT_INDEX_MASK
    ).astype(np.int32)


def _fit_shard(
    examples: pa.RecordBatch, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one shard and return its nonzero-weight features and their contributions to the margin."""
    (labels,) = columns_to_numpy(examples, "label")
    feature_hashes, text_index = _find_shared_features(examples["text"])
    features, doc_freq = np.unique(feature_hashes, return_counts=True)

    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    toxic_counts = ragged.segment_sums(
        labels[text_index], ragged.sizes_to_offsets(doc_freq)
    )
    lift = (
        (toxic_counts + _PRIOR_EXAMPLES * base_rate) / (doc_freq + _PRIOR_EXAMPLES)
        - base_rate
    ) / (1 - base_rate)
    is_informative = np.abs(lift) > _MIN_LIFT
    values = np.append(
        (lift * np.where(features & 1, _PAIR_SCALE, 1))[is_informative], 1
    )

    text_index = np.append(
        text_index[np.repeat(is_informative, doc_freq)], np.arange(len(labels))
    )
    column_index = np.repeat(
        np.arange(len(values)), np.append(doc_freq[is_informative], len(labels))
    )
    rows = np.split(
        column_index[np.argsort(text_index, kind="stable")],
        np.cumsum(np.bincount(text_index))[:-1],
    )
    weights = _fit_ftrl(rows, labels, values, training) * values
    return (
        np.append(features[is_informative], _BIAS)[weights != 0],
        weights[weights != 0],
    )


def _fit_ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    values: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Run FTRL-proximal on examples given as arrays of column indices, each ending with the bias."""
    z = np.zeros(len(values))
    sq_grad_sums = np.zeros(len(values))

    def compute_proximal_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-training.l1, training.l1)
        return -soft_thresholded / (
            (training.beta + grad_norm) / training.alpha + training.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(training.epochs):
        for example in rng.permutation(len(rows)).tolist():
            keep_mask = rng.random(len(rows[example])) >= training.dropout
            keep_mask[-1] = True
            columns = rows[example][keep_mask]
            value = values[columns]
            sq_grad_sum = sq_grad_sums[columns]
            grad_norm = np.sqrt(sq_grad_sum)
            weights = compute_proximal_weights(z[columns], grad_norm)
            gradient = (_sigmoid(weights @ value) - labels[example]) * value
            sq_grad_sums[columns] = sq_grad_sum = sq_grad_sum + gradient * gradient
            z[columns] += (
                gradient - (np.sqrt(sq_grad_sum) - grad_norm) / training.alpha * weights
            )
    return compute_proximal_weights(z, np.sqrt(sq_grad_sums))
