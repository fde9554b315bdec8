"""Pack tokenised documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts the open sequences by gap (remaining capacity) and places
each piece so as to minimise the sum of the squared counts. This keeps many gap sizes available, so
most pieces find an exact fit.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railtally.llm import ragged
from railtally.llm.tasks import (
    Columns,
    columns_to_numpy,
    map_groups,
    sanitize_utf8,
    with_computed_columns,
)
from railtally.llm.words import split_on_whitespace
from railtally.sources.scratch import materialize_as_parquet, generate_unique_name

PIECES_PER_SHARD = 60_000
_TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_ENCODE_BATCH_SIZE = 100_000


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each full text, append `end_id`, and split it only if it exceeds `capacity`.

    Each output row has the `key`, the `piece` index, its `start` and `length` in tokens, and its
    `ids` as little-endian unsigned 32-bit integers. A null or empty text produces only `end_id`.
    Each input row is a document, even with a null or duplicate key. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = docs_df.sparkSession.sparkContext.broadcast(definition)

    def tokenize_and_split(texts: pa.Array) -> Columns:
        ids, bounds = _get_encoder(broadcast_definition.value).encode(texts)
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        piece_counts = -(-np.diff(bounds) // capacity)
        starts = (
            np.repeat(bounds[:-1], piece_counts)
            + ragged.concat_ranges(0, piece_counts) * capacity
        )
        pieces = ragged.to_binary(ids, np.append(starts, len(ids)))
        return [
            pa.LargeListArray.from_arrays(ragged.sizes_to_offsets(piece_counts), pieces)
        ]

    texts_df = docs_df.select(
        F.col(key).alias("key"), sanitize_utf8(text).alias("text")
    )
    pieces_df = with_computed_columns(
        texts_df, F.col("text"), tokenize_and_split, "pieces array<binary>"
    )
    return pieces_df.select(
        "key", F.posexplode_outer("pieces").alias("piece", "ids")
    ).select(
        F.col("key").alias(key),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack(
    pieces_df: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling each sequence contiguously from 0.

    Pieces are hashed into shards that are packed independently, shuffling only their `length` and
    row ID to the packer. A length that is null or outside 1 to `capacity` raises an error. All rows
    and columns are kept, including duplicates, but existing `sequence_id` and `offset` columns are
    overwritten. Empty input produces empty output.
    """
    row_id_col = generate_unique_name()
    unassigned_df = pieces_df.drop("sequence_id", "offset")
    pieces_df = materialize_as_parquet(
        unassigned_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    num_shards = max(1, math.ceil(pieces_df.count() / shard_pieces))
    lengths_df = pieces_df.select(
        F.col(row_id_col).alias("row"),
        "length",
        F.pmod(F.xxhash64(row_id_col), num_shards).alias("shard"),
    )
    assignments_df = map_groups(
        lengths_df,
        ["shard"],
        partial(_pack_shards, capacity),
        f"{row_id_col} long, sequence_id long, offset long",
        order=[F.hash("row"), "row"],
    )
    return pieces_df.join(assignments_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, keeping the piece `lengths` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin of each piece, packing in input order and breaking ties by smallest gap."""
    # Cost of adding a bin with each gap: 2n + 1 for n such bins, or 0 for a full bin.
    add_cost = np.ones(capacity + 1, np.float32)
    add_cost[0] = 0
    # Cost of removing a bin with each gap: 1 - 2n, or 0 for a new bin.
    remove_cost = np.full(capacity + 1, np.inf, np.float32)
    remove_cost[capacity] = 0
    bins_by_gap = defaultdict(list)
    bins = []
    num_bins = 0
    for length in lengths.tolist():
        gap_after = int(
            (add_cost[: capacity + 1 - length] + remove_cost[length:]).argmin()
        )
        gap_before = gap_after + length
        if gap_before == capacity:
            bins_by_gap[capacity].append(num_bins)
            num_bins += 1
        bins.append(bins_by_gap[gap_before].pop())
        bins_by_gap[gap_after].append(bins[-1])
        for gap in (gap_before, gap_after):
            if 0 < gap < capacity:
                count = len(bins_by_gap[gap])
                add_cost[gap], remove_cost[gap] = 2 * count + 1, (
                    1 - 2 * count if count else np.inf
                )
    return np.array(bins, np.int64)


def _minimize_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack once, then repack underfilled bins, longest piece first, if no extra bins are needed.

    Sum-of-squares is an online algorithm that leaves gaps for future pieces. Repacking with a
    doubling gap threshold reclaims that space once the input is exhausted.
    """
    bins = pack_sum_of_squares(lengths, capacity)
    longest_first = np.argsort(-lengths, kind="stable")
    for exponent in range(capacity.bit_length()):
        gaps = capacity - np.bincount(bins, lengths)
        repack_idx = longest_first[gaps[bins[longest_first]] >= 1 << exponent]
        repacked_bins = pack_sum_of_squares(lengths[repack_idx], capacity)
        if repacked_bins.max(initial=0) < len(np.unique(bins[repack_idx])):
            bins[repack_idx] = len(gaps) + repacked_bins
    return np.unique(bins, return_inverse=True)[1]


def _pack_shards(
    capacity: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    for start, stop in pairwise(bounds):
        row_ids, lengths, shard_ids = columns_to_numpy(
            batch[start:stop], "row", "length", "shard"
        )
        if not np.all((lengths >= 1) & (lengths <= capacity)):
            raise ValueError(f"Every length must be from 1 to {capacity}")
        bins = _minimize_bins(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        offsets = ragged.sizes_to_offsets(lengths[order])[:-1]
        yield row_ids[order], shard_ids << 32 | bins, offsets - offsets[
            np.searchsorted(bins, bins)
        ]


class _CachingEncoder:
    """A tokenizer wrapper that caches token IDs per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = self._encoded(pa.array([], pa.large_binary()))
        probe = " It's  12 .\n\nTwo\twords ,\r\n"
        self.word_by_word = b"".join(self._each(probe.split())) == b"".join(
            self._each([probe])
        )

    def _each(self, texts: list[str]) -> Iterator[bytes]:
        for batch_slice in ragged.slice_by_budget(
            np.array([len(text) for text in texts], int), _ENCODE_BATCH_SIZE
        ):
            encodings = self.tokenizer.encode_batch_fast(
                texts[batch_slice], add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE)
            binary_ids = ragged.to_binary(
                flat_ids, ragged.sizes_to_offsets(np.array([*map(len, ids)]))
            )
            yield from binary_ids.to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.word_by_word:
            encoded = self._each([text or "" for text in texts.to_pylist()])
            return ragged.from_binary(
                pa.array(encoded, pa.large_binary()), _TOKEN_ID_DTYPE
            )
        words = split_on_whitespace(texts)
        cache_hits = self.known.filter(pc.is_in(self.known["word"], words.distinct))
        is_cache_miss = pc.invert(pc.is_in(words.distinct, cache_hits["word"]))
        new_entries = self._encoded(words.distinct.filter(is_cache_miss))
        # Frequent words appear early, so skipping inserts once the cache is full costs little.
        if free_slots := _CACHED_WORDS - len(self.known):
            cacheable = new_entries.filter(
                pc.less_equal(
                    pc.binary_length(new_entries["word"]), _MAX_CACHED_WORD_LENGTH
                )
            )
            self.known = pa.concat_batches([self.known, cacheable[:free_slots]])
        lookup = pa.concat_batches([cache_hits, new_entries])
        return words.replace(
            lookup["ids"].take(pc.index_in(words.distinct, lookup["word"])),
            _TOKEN_ID_DTYPE,
        )

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        ids = self._each(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        return pa.record_batch({"word": words, "ids": pa.array(ids, pa.large_binary())})


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
