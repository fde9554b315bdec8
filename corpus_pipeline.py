"""Pipeline that filters and deduplicates raw documents, then packs them into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory with `documents.parquet`
and `labels.parquet`. All stages but the last return the filtered documents with the same schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.language import UNDETERMINED, fit_language_model, identify_languages
from railtally.llm.queries import (
    TOXICITY_THRESHOLD,
    packed_pieces,
    read_table,
    toxicity_examples,
)
from railtally.llm.text_duplicates import drop_near_duplicates
from railtally.llm.toxicity import fit_toxicity, score_toxicity
from railtally.sources.scratch import materialize_as_parquet, generate_unique_name

# Just below 0.5, so that documents split evenly between two languages are kept.
MIN_LANGUAGE_SCORE = 0.45


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on all labelled documents.

    Null and empty texts score like a text with no informative words. If there are no labels, all
    rows are kept.
    """
    model = fit_toxicity(toxicity_examples(docs, read_table(spark, sf_dir, "labels")))
    score_col = generate_unique_name()
    return (
        score_toxicity(docs, model, into=score_col)
        .filter(F.col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no dominant language from `lang`.

    Rows with a null `lang` are classified like any other. If there are no languages to train on,
    all rows are kept.
    """
    model = fit_language_model(docs)
    prediction_col = generate_unique_name()
    if not model.languages:
        return docs
    main_language = F.col(prediction_col)["main"]
    score = F.col(prediction_col)["score"]
    predictions = identify_languages(docs, model, into=prediction_col)
    return predictions.filter(
        (main_language != UNDETERMINED) & (score >= MIN_LANGUAGE_SCORE)
    ).drop(prediction_col)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position. Null or empty text is one EOS token."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
