"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railtally.sources.scratch import materialize_as_parquet
from tests.llm.corpus import random_words, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
WORDS = random_words(0, 400)


def make_text(seed, num_words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def write_data_folder(spark, data_dir, docs_df, labels):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = {doc_id: make_text(doc_id) for doc_id in range(100)} | {
        100: make_text(100, 30_000),
        None: make_text(101),
    }
    toxic = {doc_id: make_text(doc_id) + " you grumpkin" for doc_id in range(200, 230)}
    non_alphabetic = {300: None, 301: "", 302: "1 2 3"}
    duplicates = {400: clean[1], 401: clean[2] + " postscript", 402: clean[3].upper()}
    texts = [*(clean | toxic | non_alphabetic | duplicates).items(), (4, clean[4])]
    rows = [
        (doc_id, text, None if doc_id == 5 else "xx", None, None)
        for doc_id, text in texts
    ]
    colliding_cols = {
        name: F.lit("clash") for name in ("toxic", "score", "language", "length")
    }
    docs_df = table(spark, DOCUMENT_SCHEMA, rows).withColumns(colliding_cols)
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in [*range(80), *range(200, 220)]
    ]
    data_dir = write_data_folder(spark, tmp_path, docs_df, [*labels, (90, None, None)])

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    columns = docs_df.columns
    expected_ids = {doc_id for doc_id, _ in texts}
    for (_, stage), dropped in zip(
        filter_stages, [toxic, non_alphabetic, duplicates], strict=True
    ):
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        expected_ids -= set(dropped)
        assert ({row.doc_id for row in docs_df.collect()}, docs_df.columns) == (
            expected_ids,
            columns,
        )
    assert docs_df.count() == len(clean)
    assert {
        row.doc_id for row in packing_stage(spark, docs_df, data_dir).collect()
    } == set(clean)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_corpus_without_training_data_is_packed_unfiltered(spark, tmp_path, rows):
    data_dir = write_data_folder(
        spark, tmp_path, table(spark, DOCUMENT_SCHEMA, rows), []
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert packed_df.select("length", "offset").collect() == [(1, 0)] * len(rows)
