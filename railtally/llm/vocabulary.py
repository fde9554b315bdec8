"""A SentencePiece vocabulary as a unigram model: pieces, log scores and a double-array trie."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece

from railtally.llm import ragged
from railtally.llm.words import Words

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = "⁇"
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class DoubleArray:
    """A double-array byte trie (Aoe, 1989) that supports vectorised traversal.

    State `s` has a child `t = base[s] + byte` if `check[t] == s`. The root is state 0, and
    `value[t]` is the value of the key ending at `t`, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArray":
        labels = defaultdict(set)
        for key in values:
            for depth, label in enumerate(key):
                labels[key[:depth]].add(label)

        # Place the nodes with the most children first, so smaller nodes can fill the gaps.
        occupied, bases = 1, {}
        for prefix in sorted(labels, key=lambda prefix: -len(labels[prefix])):
            collisions = 0
            for label in labels[prefix]:
                collisions |= occupied >> label
            bases[prefix] = (collisions ^ (collisions + 1)).bit_length() - 1
            occupied |= sum(1 << label for label in labels[prefix]) << bases[prefix]

        def get_state(prefix: bytes) -> int:
            return bases[prefix[:-1]] + prefix[-1] if prefix else 0

        size = occupied.bit_length() + 256
        base = [0] * size
        check = [-1] * size
        value = [-1] * size
        for prefix, offset in bases.items():
            base[get_state(prefix)] = offset
            for label in labels[prefix]:
                check[offset + label] = get_state(prefix)
        for key, piece_id in values.items():
            value[get_state(key)] = piece_id
        return cls(*(np.array(column, np.int32) for column in (base, check, value)))

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte. Return the indices and targets of valid transitions."""
        next_states = self.base[states] + labels
        valid_indices = np.flatnonzero(self.check[next_states] == states)
        return valid_indices, next_states[valid_indices]


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by ID. `surfaces` are UTF-8, with the whitespace marker replaced by a space.

    A literal marker in the input therefore matches no piece and round-trips through byte fallback.
    `single` maps each byte to its single-byte piece, or to its fallback piece if there is none.
    """

    surfaces: pa.Array
    scores: np.ndarray
    single: np.ndarray
    unknown_id: int
    trie: DoubleArray
    adjacent: np.ndarray

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Prepend a space to each non-empty text, and split at boundaries that no piece can span.

        A boundary lies between any two bytes that are never adjacent in a piece, such as a letter
        and a space, so segmenting the pre-tokens is equivalent to segmenting the whole text.
        """
        data, offsets = ragged.from_binary(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], 0x20)
        offsets = offsets + ragged.sizes_to_offsets(is_non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        token_offsets = np.flatnonzero(is_boundary)
        return Words.cut(data, token_offsets, np.searchsorted(token_offsets, offsets))


@lru_cache(maxsize=4)
def read_vocabulary(model_path: str) -> Vocabulary:
    """Load the pieces of a SentencePiece model with byte fallback. Its normaliser is not applied.

    A unigram model's log scores are used unchanged. A BPE model stores integer merge ranks
    instead, which are converted to log probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    surfaces, pieces, fallbacks = [], {}, {}
    for piece_id in ids:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            surface = bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            fallbacks[surface[0]] = piece_id
        elif model.is_unknown(piece_id):
            surface = UNKNOWN_SURFACE.encode()
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            surface = b""
        else:
            surface = piece.replace(SPACE_MARKER, " ").encode()
            pieces[surface] = piece_id
        surfaces.append(surface)
    if len(fallbacks) < 256:
        raise ValueError(f"{model_path} has no byte fallback")

    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    normal_ids = np.array(list(pieces.values()))
    if np.all(scores == np.round(scores)):
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        ranked_ids = normal_ids[np.argsort(-scores[normal_ids], kind="stable")]
        # Sums of float32 scores are exact in float64, so rounding cannot affect ties.
        scores[ranked_ids] = np.log(weights / weights.sum()).astype(np.float32)
    # Penalise an unknown character only once, on its leading byte.
    unknown_score = scores[normal_ids].min() - _UNKNOWN_PENALTY
    for byte, piece_id in fallbacks.items():
        scores[piece_id] = 0 if 0x80 <= byte < 0xC0 else unknown_score

    adjacent = np.zeros(1 << 16, bool)
    adjacent[
        [left << 8 | right for key in pieces for left, right in zip(key, key[1:])]
    ] = True
    return Vocabulary(
        surfaces=pa.array(surfaces, pa.large_binary()),
        scores=scores,
        single=np.array(
            [pieces.get(bytes([b]), fallbacks[b]) for b in range(256)], np.int32
        ),
        unknown_id=model.unk_id(),
        trie=DoubleArray.build(pieces),
        adjacent=adjacent,
    )
