"""Tests for encoding, decoding and token counts against a reference Viterbi and SentencePiece."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from railtally.llm import queries
from railtally.llm.token_counts import count_tokens, aggregate_token_counts
from railtally.llm.unigram import decode, encode
from railtally.llm.vocabulary import DoubleArray, read_vocabulary
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    column,
    documents,
    random_words,
    table,
    get_tokenizer_path,
)

MODEL = get_tokenizer_path(queries.PIECE_MODEL)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(random_words(seed, 60, "aeinrst.é1\n")) for seed in range(20)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(MODEL)


@pytest.fixture(scope="module")
def plainly_encoded(vocabulary):
    """Return each text's score and token IDs from a character-level Viterbi search with no trie."""
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    first_normal_id = model.piece_to_id("<0xFF>") + 1
    pieces = {
        model.id_to_piece(i).replace("▁", " "): i
        for i in range(first_normal_id, len(model))
    }

    def viterbi_encode(text):
        best = [(0.0, [])]
        for end in range(1, len(text) + 1):
            byte_fallback_ids = [
                model.piece_to_id(f"<0x{byte:02X}>") for byte in text[end - 1].encode()
            ]
            starts = [i for i in range(max(0, end - 16), end) if text[i:end] in pieces]
            edges = [
                *((i, [pieces[text[i:end]]]) for i in starts),
                (end - 1, byte_fallback_ids),
            ]
            paths = [
                (best[i][0] + vocabulary.scores[ids].sum(), best[i][1] + ids)
                for i, ids in edges
            ]
            best.append(max(paths, key=lambda path: path[0]))
        return best[-1]

    return [viterbi_encode(f" {text}" if text else "") for text in TEXTS]


def test_double_array_matches_only_inserted_keys():
    entries = {b"a": 0, b"ab": 1, b"abd": 2, b"\x00\xff": 3, b"\xff": 4}
    trie = DoubleArray.build(entries)

    def look_up(key):
        state = np.zeros(1, np.int32)
        for byte in key:
            _, state = trie.step(state, np.full(len(state), byte, np.uint8))
        return trie.value[state[0]] if len(state) else -1

    assert {key: look_up(key) for key in entries} == entries
    assert {look_up(key) for key in (b"b", b"abc", b"abdd", b"\x00", b"\xff\x00")} == {
        -1
    }


def test_pre_tokenization_preserves_all_bytes(vocabulary):
    pre_tokens = vocabulary.pre_tokens(pa.array(["one  two,three", None, ""]))
    assert (
        b"".join(pre_tokens.distinct.take(pre_tokens.codes).to_pylist())
        == b" one  two,three"
    )
    assert pre_tokens.bounds[1] == pre_tokens.bounds[3] > 1


def test_encode_matches_reference_viterbi(spark, vocabulary, plainly_encoded):
    encoded_df = encode(
        documents(spark, TEXTS).withColumn("ids", F.lit("clash")), vocabulary
    )
    assert column(encoded_df, "ids") == [None, *(ids for _, ids in plainly_encoded[1:])]


def test_encode_matches_sentencepiece_for_unigram_model(spark, vocabulary, tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(MODEL, "rb") as model_file:
        proto.ParseFromString(model_file.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece, score in zip(proto.pieces, vocabulary.scores):
        piece.score = score if piece.type == piece.NORMAL else 0
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    texts = [
        " ".join(random_words(seed, 5)) + ", naïve 🜲 words\n" for seed in range(40)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    actual = column(encode(documents(spark, texts), read_vocabulary(str(path))), "ids")
    # Ignore order: in SentencePiece, rounding breaks ties such as "x", "xx" versus "xx", "x".
    assert list(map(sorted, actual)) == list(map(sorted, expected))


def test_encode_decode_round_trips_without_shuffle(spark, vocabulary):
    texts = [*TEXTS, VERY_LONG_TEXT]
    decoded_df = decode(encode(documents(spark, texts), vocabulary), vocabulary)
    assert column(decoded_df, "text") == texts
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decode_handles_special_and_invalid_ids(spark, vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    the_id, lead_byte_id = model.piece_to_id(["▁the", "<0xC3>"])
    id_lists = [
        [model.bos_id(), the_id, the_id, model.eos_id()],
        [None, -5, 10**6],
        [lead_byte_id],
        [],
        None,
    ]
    decoded_df = decode(
        table(spark, "doc_id long, ids array<int>", enumerate(id_lists)), vocabulary
    )
    assert column(decoded_df, "text") == ["the the", "⁇⁇⁇", "\ufffd", "", None]


def test_token_counts_and_scores_match_reference_viterbi(
    spark, vocabulary, plainly_encoded
):
    docs_df = documents(spark, TEXTS).withColumn("n_tokens", F.lit("clash"))
    assert_rows(
        count_tokens(docs_df, vocabulary).select("doc_id", "n_tokens", "log_score"),
        [
            (doc_id, len(ids), float(score))
            for doc_id, (score, ids) in enumerate(plainly_encoded)
        ],
    )


def test_token_totals_include_long_duplicate_and_null_rows(spark, vocabulary):
    rows = [(None, VERY_LONG_TEXT), (None, VERY_LONG_TEXT), (1, None)]
    docs_df = table(spark, "doc_id long, text string", rows)
    (total_tokens,) = (
        encode(docs_df, vocabulary).agg(F.sum(F.array_size("ids"))).first()
    )
    totals_df = aggregate_token_counts(count_tokens(docs_df, vocabulary), ["doc_id"])
    assert_rows(totals_df, [(None, 2, total_tokens), (1, 1, 0)])


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_handles_empty_and_null_input(spark, vocabulary, texts):
    docs_df = documents(spark, texts)
    assert column(decode(encode(docs_df, vocabulary), vocabulary), "text") == texts
    assert column(count_tokens(docs_df, vocabulary), "n_tokens") == [0] * len(texts)


def test_sample_data_round_trips_and_query_token_counts_match(spark, sample_data):
    token_counts = queries.document_token_counts(spark, sample_data).collect()
    assert_rows(
        queries.document_pieces(spark, sample_data).select(
            "doc_id", "n_tokens", "round_trip"
        ),
        [(row.doc_id, row.n_tokens, True) for row in token_counts],
    )
