"""Compute exact unigram token counts without materializing the tokens.

The distinct pre-tokens of a batch are inserted into a trie. The forward score of a prefix is
independent of what follows it, so it is computed once per trie node, however many pre-tokens share
the node. A pre-token's terminal node holds its token count, and these are summed per document.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm import ragged
from railtally.llm.tasks import Columns, sanitize_utf8, with_computed_columns
from railtally.llm.unigram import viterbi
from railtally.llm.vocabulary import Vocabulary

# Longer pre-tokens gain little from prefix sharing. Plain Viterbi gives the same count faster.
_MAX_TRIE_DEPTH = 256


class _PartialMatches(NamedTuple):
    """In-progress piece matches, with the forward score and token count at their start position."""

    node: np.ndarray
    state: np.ndarray
    score: np.ndarray
    tokens: np.ndarray


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `n_pre_tokens`, `n_tokens` and `log_score` for each full text, without a shuffle.

    `n_tokens` matches the number of ids from `unigram.encode`, even when segmentations tie. Null
    and empty texts have a count of 0. All rows are preserved, including duplicates; existing
    columns with the output names are overwritten.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        docs,
        sanitize_utf8(text),
        lambda texts: _count_batch_tokens(broadcast_vocabulary.value, texts),
        "n_pre_tokens long, n_tokens long, log_score double",
    )


def aggregate_token_counts(token_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return document and token totals per group. Null keys form their own group."""
    return token_counts.groupBy(*by).agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )


def _count_batch_tokens(vocabulary: Vocabulary, texts: pa.Array) -> Columns:
    pre_tokens = vocabulary.pre_tokens(texts)
    is_long = pc.binary_length(pre_tokens.distinct).to_numpy() > _MAX_TRIE_DEPTH
    score = np.empty(len(is_long))
    n_tokens = np.empty(len(is_long), np.int64)
    score[~is_long], n_tokens[~is_long] = _score_terminals(
        vocabulary, pre_tokens.distinct.filter(~is_long)
    )
    ids, bounds = viterbi(vocabulary, pre_tokens.distinct.filter(is_long))
    score[is_long], n_tokens[is_long] = ragged.segment_sums(
        vocabulary.scores[ids], bounds
    ), np.diff(bounds)
    return [
        np.diff(pre_tokens.bounds),
        ragged.segment_sums(n_tokens[pre_tokens.codes], pre_tokens.bounds),
        ragged.segment_sums(score[pre_tokens.codes], pre_tokens.bounds),
    ]


def _score_terminals(
    vocabulary: Vocabulary, pre_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Build the trie breadth-first and return each pre-token's terminal score and token count."""
    data, bounds = ragged.from_binary(pre_tokens)
    sizes = np.diff(bounds)
    final_score = np.zeros(len(sizes))
    final_n_tokens = np.zeros(len(sizes), np.int64)

    active = np.arange(len(sizes))
    node = np.zeros(len(sizes), np.int64)
    score = np.zeros(1)
    n_tokens = np.zeros(1, np.int64)
    matches = _PartialMatches(
        np.zeros(1, np.int64), np.zeros(1, np.int32), score, n_tokens
    )
    for depth in range(sizes.max(initial=0)):
        edges, node = np.unique(
            node << 8 | data[bounds[active] + depth], return_inverse=True
        )
        parent, label = edges >> 8, edges & 0xFF
        child_offsets = ragged.sizes_to_offsets(
            np.bincount(parent, minlength=len(score))
        )
        matches = _extend_partial_matches(vocabulary, matches, child_offsets, label)

        # Each node is reachable by its single-byte piece or by any piece match that ends there.
        score = score[parent] + vocabulary.scores[vocabulary.single[label]]
        n_tokens = n_tokens[parent] + 1
        piece = vocabulary.trie.value[matches.state]
        shortest_first = np.flatnonzero(piece >= 0)[::-1]
        candidate_scores = (
            matches.score[shortest_first] + vocabulary.scores[piece[shortest_first]]
        )
        np.maximum.at(score, matches.node[shortest_first], candidate_scores)
        best_matches = shortest_first[
            candidate_scores == score[matches.node[shortest_first]]
        ]
        n_tokens[matches.node[best_matches]] = matches.tokens[best_matches] + 1

        is_terminal = sizes[active] == depth + 1
        final_score[active[is_terminal]], final_n_tokens[active[is_terminal]] = (
            score[node[is_terminal]],
            n_tokens[node[is_terminal]],
        )
        active = active[~is_terminal]
        node = node[~is_terminal]
        new_matches = _PartialMatches(
            np.arange(len(score)), np.zeros(len(score), np.int32), score, n_tokens
        )
        matches = _PartialMatches(*map(np.concatenate, zip(matches, new_matches)))
    return final_score, final_n_tokens


def _extend_partial_matches(
    vocabulary: Vocabulary,
    matches: _PartialMatches,
    child_offsets: np.ndarray,
    label: np.ndarray,
) -> _PartialMatches:
    """Extend each match to the child nodes whose byte is a valid vocabulary trie transition."""
    fan_out = np.diff(child_offsets)[matches.node]
    child = ragged.concat_ranges(child_offsets[matches.node], fan_out)
    match_index = np.repeat(np.arange(len(fan_out)), fan_out)
    valid, state = vocabulary.trie.step(matches.state[match_index], label[child])
    match_index = match_index[valid]
    return _PartialMatches(
        child[valid], state, matches.score[match_index], matches.tokens[match_index]
    )
