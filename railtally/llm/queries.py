"""Queries that run each corpus operator with its production settings on a data directory.

The directory holds `<name>.parquet` for `documents`, `labels`, `embeddings`, `pages` and
`conversations`. Tokenizer files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm import unigram
from railtally.llm.chat import format_conversations, compute_round_trip_digests
from railtally.llm.language import fit_language_model, identify_languages
from railtally.llm.packing import pack, tokenize_into_pieces
from railtally.llm.prefix_forest import find_nearest_neighbours
from railtally.llm.text_duplicates import find_near_duplicate_groups
from railtally.llm.token_counts import count_tokens
from railtally.llm.toxicity import fit_toxicity, score_toxicity
from railtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_reputation,
    classify_urls,
    path_of,
)
from railtally.llm.vector_duplicates import find_near_duplicate_vectors
from railtally.llm.vocabulary import read_vocabulary
from railtally.operators.joins import broadcast_if_small

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `text` and `toxic` label of each labelled document."""
    valid_labels = broadcast_if_small(labels.select("doc_id", "toxic").dropna())
    return docs.select("doc_id", "text").join(valid_labels, "doc_id")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, then parse them back and compute round-trip digests."""
    return compute_round_trip_digests(format_conversations(turns))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all vectors for each `vec_id` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether decoding restores its text."""
    vocabulary = read_vocabulary(_tokenizer_file(tokenizer_dir, PIECE_MODEL))
    encoded = unigram.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return unigram.decode(encoded, vocabulary, into="decoded").select(
        "doc_id",
        "ids",
        F.array_size("ids").alias("n_tokens"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.main").alias("lang_pred"),
        "language.score",
        F.to_json("language.shares").alias("shares"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of three folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(
        docs, fit_toxicity(toxicity_examples(docs, labels)), into="score"
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation.

    Reputation is the host's share of low-quality or toxic pages. Pages are joined to labels on the
    document id at the end of the URL path.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad.alias("bad"))
    doc_id = F.regexp_extract(path_of("url"), r"/(\d+)(\.\w+|/)?$", 1).try_cast("long")
    labelled_pages = pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    return classify_urls(pages, fit_reputation(labelled_pages), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = read_vocabulary(_tokenizer_file(tokenizer_dir, PIECE_MODEL))
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select(
        "doc_id", "lang", "source", "n_pre_tokens", "n_tokens", "log_score"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), label="label"
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
