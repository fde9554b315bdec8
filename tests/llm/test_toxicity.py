"""Tests for the toxicity classifier. "grumpkin" and "wet blanket" are placeholder insults."""

import random

import pytest
from pyspark.sql import functions as F

from railtally.llm import queries
from railtally.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from railtally.operators.frames import union_all
from tests.llm.corpus import VERY_LONG_TEXT, column, documents, random_words, table

EXAMPLE_SCHEMA = "text string, toxic int"
NON_TOXIC_WORDS = random_words(0, 300)


def make_text_with_phrase(seed, phrase):
    rng = random.Random(seed)
    prefix, suffix, filler = (
        " ".join(rng.choices(NON_TOXIC_WORDS, k=k)) for k in (10, 10, 1)
    )
    return f"{prefix} {phrase.format(filler)} {suffix}"


@pytest.fixture(scope="module")
def examples(spark):
    toxic = ["Grumpkin!", "wet blanket", "go {} away"]
    non_toxic = ["", "", "blanket wet", "blanket {} wet", "away go", "go away"] * 2
    cases = [(phrase, int(phrase in toxic)) for phrase in toxic + non_toxic] * 40
    rows = [
        (make_text_with_phrase(seed, phrase), label)
        for seed, (phrase, label) in enumerate(cases)
    ]
    return table(
        spark, EXAMPLE_SCHEMA, [*rows, rows[0], (None, 0), ("", 0), ("grumpkin", None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(examples)


def scores(spark, model, texts):
    docs_df = documents(spark, texts).withColumn("toxicity", F.lit("clash"))
    return column(score_toxicity(docs_df, model), "toxicity")


@pytest.mark.parametrize("shards", [1, 3])
def test_learns_unigrams_bigrams_and_skip_grams(spark, examples, shards):
    model = fit_toxicity(
        union_all([examples] * shards), training=TrainingConfig(shard_bytes=210_000)
    )
    phrases = [
        "GRUMPKIN",
        "wet blanket",
        "go unheard away",
        "",
        "blanket wet",
        "go away",
    ]
    phrase_scores = scores(
        spark, model, [make_text_with_phrase(9000, phrase) for phrase in phrases]
    )
    assert min(phrase_scores[:3]) > 0.7 and max(phrase_scores[3:]) < 0.3


def test_l1_induces_sparsity_and_max_weights_keeps_largest(model, examples):
    dense_model = fit_toxicity(examples, training=TrainingConfig(l1=0))
    assert len(model.weights) < len(dense_model.weights) / 5
    pruned_model = fit_toxicity(examples, training=TrainingConfig(max_weights=1))
    assert (list(pruned_model.weights), pruned_model.bias) == (
        [model.weights.max()],
        model.bias,
    )


def test_texts_without_words_use_bias_and_long_texts_are_not_truncated(spark, model):
    texts = [None, None, "", "?!", VERY_LONG_TEXT, VERY_LONG_TEXT + " grumpkin"]
    *bias_only_scores, clean_score, toxic_score = scores(spark, model, texts)
    assert len(set(bias_only_scores)) == 1 and 0 < bias_only_scores[0] < 0.3
    assert clean_score < 0.3 and toxic_score > 0.7


def test_bigrams_do_not_cross_document_boundaries(spark, model):
    docs_df = documents(spark, ["wet", "blanket"]).coalesce(1)
    assert max(column(score_toxicity(docs_df, model), "toxicity")) < 0.3


def test_handles_empty_tables_and_single_class_labels(spark, model):
    assert scores(
        spark, fit_toxicity(table(spark, EXAMPLE_SCHEMA, [])), ["grumpkin"]
    ) == [0.5]
    assert (
        scores(
            spark, fit_toxicity(table(spark, EXAMPLE_SCHEMA, [(None, 0)] * 5)), ["any"]
        )[0]
        < 0.5
    )
    assert scores(spark, model, []) == []


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_data):
    labels_df = queries.read_table(spark, sample_data, "labels")
    predictions_df = (
        queries.document_toxicity(spark, sample_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        predictions_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.5 and positive_rates[0] < 0.02
