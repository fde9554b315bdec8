"""Tests for mixed-language identification on three synthetic languages and held-out documents."""

import pytest
from pyspark.sql import functions as F

from railtally.llm import queries
from railtally.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import column, documents, random_words, table

ALPHABETS = {"one": "aeiklmnst", "two": "aeoubdgrst", "три": "абвгдежзи"}
EXAMPLE_SCHEMA = "text string, lang string"


def make_text(language, num_words, seed=1):
    return " ".join(random_words(seed, num_words, ALPHABETS[language])) + ". "


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_text(language, 3000, seed=0), language) for language in ALPHABETS]
    invalid_rows = [
        (None, "one"),
        ("", "two"),
        ("12 + 3", "digits"),
        ("unlabelled", None),
    ]
    return fit_language_model(
        table(spark, EXAMPLE_SCHEMA, rows + rows[:1] + invalid_rows)
    )


def predict_languages(spark, model, texts, **options):
    docs_df = documents(spark, texts).withColumn("language", F.lit("clash"))
    return column(identify_languages(docs_df, model, **options), "language")


def test_training_ignores_unlabelled_and_non_alphabetic_examples(model):
    assert model.languages == tuple(ALPHABETS)


def test_language_shares_match_word_proportions(spark, model):
    monolingual, bilingual, trilingual = predict_languages(
        spark,
        model,
        [
            make_text("two", 200).upper(),
            make_text("one", 300) + make_text("two", 100),
            make_text("one", 120) + make_text("two", 180) + make_text("три", 300),
        ],
    )
    assert (monolingual.main, monolingual.shares, monolingual.score) == (
        "two",
        {"two": 1},
        pytest.approx(1),
    )
    assert bilingual.shares == pytest.approx({"one": 0.75, "two": 0.25}, abs=0.02)
    assert trilingual.shares == pytest.approx(
        {"one": 0.2, "two": 0.3, "три": 0.5}, abs=0.02
    )
    assert (trilingual.main, trilingual.score) == ("три", pytest.approx(0.5, abs=0.02))


def test_penalty_controls_detection_of_short_foreign_quotes(spark, model):
    texts = [make_text("one", 600) + make_text("two", 6)]
    assert set(predict_languages(spark, model, texts)[0].shares) == {"one"}
    assert set(predict_languages(spark, model, texts, penalty=0)[0].shares) == {
        "one",
        "two",
    }


def test_long_text_is_not_truncated(spark, model):
    (result,) = predict_languages(
        spark, model, [make_text("one", 1000) * 250 + make_text("two", 1000) * 500]
    )
    assert (result.main, result.score) == ("two", pytest.approx(2 / 3, abs=0.01))


def test_texts_without_letters_are_undetermined(spark, model):
    *non_alphabetic, unseen_script = predict_languages(
        spark, model, [None, None, "", "12 ?! 🦄", "\u0301", "漢字"]
    )
    assert [tuple(result) for result in non_alphabetic] == [("und", 0.0, {})] * 5
    assert unseen_script.main in ALPHABETS and unseen_script.score < 0.9


def test_handles_empty_tables(spark, model):
    empty_model = fit_language_model(table(spark, EXAMPLE_SCHEMA, []))
    assert predict_languages(spark, empty_model, ["words"])[0].main == "und"
    assert predict_languages(spark, model, []) == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            table(spark, EXAMPLE_SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1
        )


def test_accuracy_on_held_out_documents(spark, sample_data):
    ground_truth_df = queries.read_table(spark, sample_data, "documents")
    held_out_df = queries.document_languages(spark, sample_data).filter("held_out")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert (
        held_out_df.join(ground_truth_df, "doc_id").agg(F.avg(is_correct)).first()[0]
        > 0.98
    )
