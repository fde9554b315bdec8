"""Word shingles and their b-bit MinHash sketches (Li and König, 2010), for batches of texts."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railtally.llm import ragged
from railtally.llm.words import combine_hashes, split_on_whitespace

_CACHED_SHINGLES = 1 << 15
_SAFETY_DEVIATIONS = 4.5


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash scheme with LSH banding and a Jaccard similarity threshold.

    With the defaults, the probability that a pair shares no band is 1 in 50,000 at the threshold
    and 1 in ten billion at a similarity of 0.85.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature a multiple of 64 bits"
            )
        if self.bands * self.band_rows > self.permutations:
            raise ValueError("The bands need more permutations than there are")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the text offsets.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        `shingle_words` words produces a single shingle containing all of them.
        """
        words = split_on_whitespace(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        padding = self.shingle_words - 1
        starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
        padded = np.zeros(len(words.codes) + padding * len(word_counts), np.uint64)
        padded[ragged.concat_ranges(starts, word_counts)] = words.hashes()
        shingles = padded
        for shift in range(1, self.shingle_words):
            shingles = combine_hashes(shingles[:-1], padded[shift:])
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        shingles = shingles[ragged.concat_ranges(starts, shingle_counts)]
        offsets = ragged.sizes_to_offsets(shingle_counts)

        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        distinct_idx = np.flatnonzero(is_first[:-1])
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash per permutation, with shape (sets, permutations)."""
        permutation_ids = np.arange(1, self.permutations + 1, dtype=np.uint64)
        seeds = combine_hashes(permutation_ids, permutation_ids)
        multipliers = (seeds >> 32).astype(np.uint32) | 1
        xor_masks = seeds.astype(np.uint32)
        nonempty_idx = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.permutations), np.uint32)
        for batch_slice in ragged.slice_by_budget(
            np.diff(offsets)[nonempty_idx], _CACHED_SHINGLES
        ):
            set_idx = nonempty_idx[batch_slice]
            elements = shingles[offsets[set_idx[0]] : offsets[set_idx[-1] + 1]].astype(
                np.uint32
            )
            starts = offsets[set_idx] - offsets[set_idx[0]]
            permuted = np.empty_like(elements)
            batch_min_hashes = np.empty((self.permutations, len(set_idx)), np.uint32)
            for multiplier, xor_mask, row in zip(
                multipliers, xor_masks, batch_min_hashes
            ):
                np.bitwise_xor(elements, xor_mask, out=permuted)
                permuted *= multiplier
                np.minimum.reduceat(permuted, starts, out=row)
            min_hashes[set_idx] = batch_min_hashes.T
        return min_hashes

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH key per set and band, using full min-hashes to limit collisions."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = combine_hashes(
                keys, min_hashes[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys.view(np.int64)

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Rehash each min-hash with its permutation ID and pack the low bits into 64-bit words.

        Without rehashing, those bits depend only on the shingle's own low bits, so two different
        shingles would collide in all permutations or in none. `least_plausible` assumes that
        collisions are independent.
        """
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = combine_hashes(
            np.arange(1, self.permutations + 1, dtype=np.uint64), min_hashes
        )
        low_bits &= (1 << self.bits) - 1
        return np.bitwise_or.reduce(
            low_bits.reshape(len(min_hashes), -1, len(shifts)) << shifts, axis=-1
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for random collisions."""
        lsb_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        mismatches = 0
        for word_idx in range(left.shape[-1]):
            diff_bits = left[..., word_idx] ^ right[..., word_idx]
            for step in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> (1 << step)
            mismatches += np.bitwise_count(diff_bits & lsb_mask).astype(np.int32)
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    @property
    def least_plausible(self) -> float:
        """The estimated similarity below which a pair is rejected without an exact check."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.threshold - _SAFETY_DEVIATIONS * std_dev
