"""Helpers for building small corpora. All texts, labels and vectors are synthetic test data."""

import os
import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces\tand\r\nbreaks  ",
    "a marker ▁ and <s> </s> <0x41> in the text",
    "Ünïcödé ﬁ e\u0301 İΣ 漢字かな 🜲🦄 \x00\u00a0\u2028",
    "1234 5678",
    "ab" * 700,
    "the same again",
    "the same again",
]
VERY_LONG_TEXT = "A very long text with rather ordinary words. " * 80_000 + "Finis"


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    rows = df.select("doc_id", name).collect()
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_vectors(seed: int, count: int, dimension: int = 24) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((count, dimension))


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node ID in each node's connected component. Node IDs start at 0."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
