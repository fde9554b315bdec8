"""Tokenise a batch of texts into dictionary-encoded words."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from railtally.llm import ragged

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, word_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        encoded = pc.dictionary_encode(ragged.to_binary(data, word_offsets))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)

    def spellings(self) -> list[bytes]:
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word occurrence, in text order."""
        digests = map(xxhash.xxh3_64_intdigest, self.spellings())
        return np.fromiter(digests, np.uint64, len(self.distinct))[self.codes]

    def replace(
        self, replacements: pa.Array, dtype: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each distinct word to a binary-packed list. Return flat values and text offsets."""
        values, offsets = ragged.from_binary(replacements.take(self.codes), dtype)
        return values, offsets[self.bounds]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    data, offsets = ragged.from_binary(texts)
    return _extract_masked_spans(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def extract_words(texts: pa.Array, categories: str) -> Words:
    """Extract lower-cased runs of characters in the major Unicode `categories`, such as "LN"."""
    data, offsets = ragged.from_binary(pc.utf8_lower(texts))

    def matches_categories(code_points: list[int]) -> np.ndarray:
        return np.array(
            [unicodedata.category(chr(p))[0] in categories for p in code_points], bool
        )

    mask = matches_categories(list(range(256)))[data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    byte_to_char = np.cumsum(non_ascii_bytes >= 0xC0) - 1
    mask[non_ascii_indices] = matches_categories(unique_code_points.tolist())[inverse][
        byte_to_char
    ]
    return _extract_masked_spans(data, offsets, mask)


def _extract_masked_spans(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> Words:
    continues_span = np.zeros(len(data) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
    return Words.cut(
        data[mask],
        ragged.sizes_to_offsets(ends - starts),
        np.searchsorted(starts, offsets),
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into a well-mixed, order-dependent 64-bit hash."""
    mixed = left * _GOLDEN_RATIO_64 + right
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed
