"""SentencePiece encoding by unigram Viterbi search (Kudo, 2018), and decoding."""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm import ragged
from railtally.llm.tasks import sanitize_utf8, with_computed_columns
from railtally.llm.vocabulary import Vocabulary


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "ids"
) -> DataFrame:
    """Add the piece ids of each full text's best-scoring segmentation, without a shuffle.

    Ties are broken by the longest final piece. Out-of-vocabulary characters use byte fallback, so
    `decode` restores every text exactly. A null text encodes to null and an empty text to an empty
    array. All rows are preserved, including duplicates; an existing `into` column is overwritten.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        docs,
        sanitize_utf8(text),
        lambda texts: [_encode(broadcast_vocabulary.value, texts)],
        f"`{into}` array<int>",
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", into: str = "text"
) -> DataFrame:
    """Decode each id list to text, converting markers to spaces and dropping the leading one.

    Control ids produce no output. Null, unknown and out-of-range ids decode to U+2047, and invalid
    UTF-8 bytes to U+FFFD. A null list decodes to null. All rows are preserved; an existing `into`
    column is overwritten.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    decoded = with_computed_columns(
        docs,
        F.col(ids),
        lambda id_lists: [_decode(broadcast_vocabulary.value, id_lists)],
        f"`{into}` binary",
    )
    return decoded.withColumn(into, sanitize_utf8(into))


def viterbi(
    vocabulary: Vocabulary, pre_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and bounds of each pre-token's best segmentation, vectorized over the batch."""
    data, bounds = ragged.from_binary(pre_tokens)
    # A pre-token of n bytes has n + 1 lattice nodes, one at each byte boundary.
    node_bounds = bounds + np.arange(len(bounds))
    first_node = node_bounds[:-1]
    piece_lengths = pc.binary_length(vocabulary.surfaces).to_numpy()

    start, piece = _find_piece_matches(vocabulary, data, bounds)
    pre_token_index = ragged.parent_indices(bounds)
    position = ragged.concat_ranges(0, np.diff(bounds))
    position = position.astype(np.min_scalar_type(position.max(initial=0)))[start]
    by_position = np.argsort(position, kind="stable")

    best_score = np.full(node_bounds[-1], -np.inf)
    best_score[first_node] = 0
    last_piece = np.zeros(len(best_score), np.int32)
    for low, high in pairwise(ragged.sizes_to_offsets(np.bincount(position)).tolist()):
        edges = by_position[low:high]
        offsets, pieces = start[edges], piece[edges]
        source = offsets + pre_token_index[offsets]
        target = source + piece_lengths[pieces]
        score = best_score[source] + vocabulary.scores[pieces]
        is_better = score > best_score[target]
        target = target[is_better]
        best_score[target], last_piece[target] = score[is_better], pieces[is_better]

    on_path = np.zeros(len(best_score), bool)
    node, stop_node = node_bounds[1:] - 1, first_node
    while (active := node > stop_node).any():
        node, stop_node = node[active], stop_node[active]
        on_path[node] = True
        node = node - piece_lengths[last_piece[node]]
    path = np.flatnonzero(on_path)
    return last_piece[path], np.searchsorted(path, node_bounds)


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the trie from every byte to find the offset and id of each piece in a pre-token."""
    offsets = np.arange(len(data))
    remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - offsets
    starts = [offsets]
    pieces = [vocabulary.single[data]]
    offsets, state = vocabulary.trie.step(np.zeros(len(data), np.int32), data)
    for depth in count(1):
        in_bounds = remaining_bytes[offsets] > depth
        offsets = offsets[in_bounds]
        if not len(offsets):
            return np.concatenate(starts), np.concatenate(pieces)
        valid, state = vocabulary.trie.step(state[in_bounds], data[offsets + depth])
        offsets = offsets[valid]
        piece = vocabulary.trie.value[state]
        starts.append(offsets[piece >= 0])
        pieces.append(piece[piece >= 0])


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    pre_tokens = vocabulary.pre_tokens(texts)
    ids, bounds = pre_tokens.replace(
        ragged.to_binary(*viterbi(vocabulary, pre_tokens.distinct)), "i4"
    )
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), ids, mask=texts.is_null()
    )


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.scores)), ids, vocabulary.unknown_id
    )
    data, piece_bounds = ragged.from_binary(vocabulary.surfaces.take(ids))
    sizes = pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
    decoded = ragged.to_binary(data, piece_bounds[ragged.sizes_to_offsets(sizes)])
    stripped = pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )
    return pc.if_else(id_lists.is_valid(), stripped, None)
