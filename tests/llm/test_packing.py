"""Tests for sequence packing against full-text tokenization and brute-force bin selection."""

import math
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railtally.llm import packing, queries
from railtally.llm.packing import (
    pack,
    assemble_sequences,
    pack_sum_of_squares,
    tokenize_into_pieces,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    get_tokenizer_path,
)

TOKENIZER_PATH = get_tokenizer_path(queries.PACKING_TOKENIZER)


def reference_chunks(tokenizer_path, docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def validate_and_count_sequences(rows, capacity):
    rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    for _, pieces in groupby(rows, key=lambda row: row.sequence_id):
        offsets, lengths = zip(*((row.offset, row.length) for row in pieces))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len({row.sequence_id for row in rows})


def test_bin_selection_minimizes_sum_of_squares():
    def sum_of_squares(gaps, chosen_bin, length):
        updated_gaps = [gap - length * (i == chosen_bin) for i, gap in enumerate(gaps)]
        return sum(
            count**2 for gap, count in Counter(updated_gaps).items() if 0 < gap < 20
        )

    lengths = np.random.default_rng(0).integers(1, 21, 200)
    gaps = [20] * 200
    for length, chosen_bin in zip(lengths, pack_sum_of_squares(lengths, 20)):
        feasible_bins = [i for i, gap in enumerate(gaps) if gap >= length]
        assert chosen_bin in feasible_bins
        assert sum_of_squares(gaps, chosen_bin, length) == min(
            sum_of_squares(gaps, i, length) for i in feasible_bins
        )
        gaps[chosen_bin] -= length


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        " ".join(random_words(0, 5000)),
        "x<|endoftext|>",
    ]
    rows = [*enumerate(texts), (None, "no key"), (0, None)]
    docs_df = table(spark, "doc_id long, text string", rows).withColumn(
        "piece", F.lit("clash")
    )
    result_df = tokenize_into_pieces(
        docs_df, get_tokenizer_path(name), capacity=64, end_id=1
    )
    assert_rows(result_df, list(reference_chunks(get_tokenizer_path(name), rows, 64)))


def test_sharded_packing_is_near_optimal(spark):
    lengths = (
        np.random.default_rng(0)
        .lognormal(3.5, 1, 6000)
        .astype(int)
        .clip(1, 256)
        .tolist()
    )
    pieces_df = table(
        spark, "length long, offset string", [(length, "clash") for length in lengths]
    )
    packed_rows = pack(pieces_df, 256, shard_pieces=2000).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert validate_and_count_sequences(packed_rows, 256) <= 1.005 * sum(lengths) / 256


def test_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = documents(spark, [" ".join(random_words(n, n)) for n in range(30)])
    packed_df = pack(tokenize_into_pieces(docs_df, TOKENIZER_PATH, 32, end_id=1), 32)
    sequences_df = assemble_sequences(packed_df).withColumnRenamed("ids", "all")
    for row in packed_df.join(sequences_df, "sequence_id").collect():
        assert row.all[4 * row.offset :].startswith(row.ids)
        assert len(row.all) == 4 * sum(row.lengths)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack(table(spark, "length long", [(length,)]), 10).collect()


def test_empty_input_returns_no_rows(spark):
    assert queries.packed_pieces(documents(spark, [])).isEmpty()


def test_sample_data_packing_is_lossless_and_near_optimal(spark, sample_data):
    docs = (
        queries.read_table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:-1], zlib.crc32(row[-1]))
        for row in reference_chunks(TOKENIZER_PATH, docs, 4096)
    ]
    packed_rows = queries.document_packing(spark, sample_data).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 4096)
    assert validate_and_count_sequences(packed_rows, 4096) <= min_sequences + 2


@pytest.mark.parametrize("cached_words", [0, 5, 1000])
def test_token_ids_are_independent_of_cache_state(monkeypatch, cached_words):
    monkeypatch.setattr(packing, "_CACHED_WORDS", cached_words)
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    encoder = packing._CachingEncoder(tokenizer.to_str())
    for texts in (
        [None, ""],
        EDGE_CASE_TEXTS[:5],
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[::-1],
    ):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_tokens.tolist() for text_tokens in np.split(ids, bounds[1:-1])
        ] == expected
        assert len(encoder.known) <= cached_words
