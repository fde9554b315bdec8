"""Tests for near-duplicate detection against brute-force pairwise comparison of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railtally.llm import queries, text_duplicates
from railtally.llm.components import find_connected_components
from railtally.llm.minhash import MinHash
from railtally.llm.text_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from railtally.portable_sql import statement
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    random_words,
    reference_components,
    table,
)


def shingles_of(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicates(texts):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    labels = reference_components(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), labels[i], labels[i] == i) for i in range(len(texts))
    ]


def apply_random_edits(words, seed, edits):
    rng, words = random.Random(seed), list(words)
    for edit in range(edits):
        words[rng.randrange(len(words))] = f"edit{seed}.{edit}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(bits=bits, shingle_words=1)
    pairs = [(range(n, n + 150), range(n + 50, n + 200)) for n in range(0, 20_000, 200)]
    texts = pa.array([" ".join(map(str, words)) for pair in pairs for words in pair])
    signatures = minhash.signatures(minhash.minima(*minhash.shingle_sets(texts)))
    assert signatures.nbytes == len(texts) * minhash.permutations * bits // 8
    overlapping_estimates = minhash.estimate(signatures[::2], signatures[1::2])
    disjoint_estimates = minhash.estimate(signatures[2:], signatures[:-2])
    assert (
        np.mean(overlapping_estimates),
        np.mean(disjoint_estimates),
    ) == pytest.approx((0.5, 0), abs=0.02)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_short_texts_at_similarity_threshold_remain_candidates(bits):
    """A synthetic seven-word text and its eight-word extension share three of four shingles."""
    minhash = MinHash(bits=bits)
    texts = [
        " ".join(f"w{n}.{i}" for i in range(size))
        for n in range(2_000)
        for size in (7, 8)
    ]
    signatures = minhash.signatures(
        minhash.minima(*minhash.shingle_sets(pa.array(texts)))
    )
    assert (
        minhash.estimate(signatures[::2], signatures[1::2]).min()
        >= minhash.least_plausible
    )


def test_rejects_invalid_minhash_settings():
    for settings in ({"bits": 3}, {"permutations": 250}, {"bands": 60}):
        with pytest.raises(ValueError):
            MinHash(**settings)


def test_groups_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(text_duplicates, "TILE_SIGNATURES", 16)
    monkeypatch.setattr(text_duplicates, "TILE_BYTES", 20_000)
    monkeypatch.setattr(text_duplicates, "_SWEEP_COMPARISONS", 0)
    base_words, chain_words, boundary_words = (
        random_words(seed, count) for seed, count in enumerate([200, 400, 44])
    )
    texts = [
        *(
            apply_random_edits(base_words, seed, edits=1 + seed % 8)
            for seed in range(160)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:34], boundary_words[11:])
        ),
        *EDGE_CASE_TEXTS,
        *["Few WORDS", "few\n\twords ", "few words more", "É", "é", None, ""],
        VERY_LONG_TEXT,
        VERY_LONG_TEXT + " " + " ".join(base_words),
    ]
    random.Random(0).shuffle(texts)
    assert_rows(
        find_near_duplicate_groups(documents(spark, texts)),
        brute_force_duplicates(texts),
    )


def test_handles_null_keys_duplicate_keys_and_column_collisions(spark):
    words = random_words(0, 100)
    text = " ".join(words)
    near_duplicate = apply_random_edits(words, 0, 1)
    rows = [
        (2, text),
        (2, text),
        (3, near_duplicate),
        (None, text),
        (None, "alone"),
        (4, None),
        (5, None),
    ]
    colliding_cols = {
        name: F.lit("clash") for name in ("node", "digest", "key", "row", "component")
    }
    docs_df = table(spark, "doc_id long, text string", rows).withColumns(colliding_cols)
    assert_rows(
        find_near_duplicate_groups(docs_df).drop("n_shingles"),
        [(2, 2, True)] * 2
        + [
            (3, 2, False),
            (None, 2, False),
            (None, None, True),
            (4, 4, True),
            (5, 5, True),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[4:]])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_components_match_reference_when_edges_exceed_task_limit(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(40)] + [(50, n) for n in range(50, 90)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    labels = dict(
        find_connected_components(
            table(spark, "a long, b long", edges), task_links=20
        ).collect()
    )
    expected_labels = reference_components(200, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(
        expected_labels[label] == expected_labels[node]
        for node, label in labels.items()
    )
    assert len(set(labels.values())) == len({expected_labels[node] for node in labels})


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    result_df = queries.document_duplicates(spark, sample_data)
    assert_matches_sql(result_df, statement("document_duplicates"), sample_data)
