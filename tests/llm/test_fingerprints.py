"""Test MinHash fingerprints against exact Jaccard similarities."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.llm.fingerprints import MinHasher, fingerprint_to_hex, with_fingerprints
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_texts,
    generate_text,
)
from tests.support import get_executed_plan, create_df


def jaccard(left: str, right: str) -> float:
    a, b = (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        for words in (left.split(), right.split())
    )
    return len(a & b) / len(a | b)


def estimate(spark, hasher: MinHasher, pairs: list[tuple]) -> np.ndarray:
    fingerprint_cols = [hasher.fingerprint(col(name)).alias(name) for name in "ab"]
    fingerprints_df = create_df(spark, "a string, b string", pairs).select(
        *fingerprint_cols
    )
    return (
        fingerprints_df.select(hasher.likeness(col("a"), col("b")))
        .toArrow()
        .column(0)
        .to_numpy()
    )


@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(n_bins=1_024, bits=1)], ids=str
)
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, hasher):
    rng, pairs = random.Random(1), []
    for n_words in (12, 60, 1_500):
        for _ in range(150):
            words = generate_text(rng, n_words).split()
            n_shared = rng.randint(0, n_words)
            pairs.append(
                (
                    " ".join(words),
                    " ".join(
                        [*words[:n_shared], generate_text(rng, n_words - n_shared)]
                    ),
                )
            )
    errors = estimate(spark, hasher, pairs) - [jaccard(*pair) for pair in pairs]
    assert np.abs(errors.reshape(3, -1).mean(axis=1)).max() < 0.01
    assert np.abs(errors).max() < 0.15


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"left {index}", f"right {index}") for index in range(200)] + [
        ("", "word")
    ]
    assert estimate(spark, MinHasher(), pairs).max() < 0.1


def test_edge_case_fingerprints_depend_only_on_normalized_words(spark):
    texts = generate_edge_case_texts()
    result_df = with_fingerprints(create_documents_df(spark, texts))
    rows = result_df.withColumn("hex", fingerprint_to_hex(col("fingerprint"))).collect()
    assert [(row.doc_id, row.text, row.key) for row in rows] == [
        (*text, "key") for text in texts
    ]
    assert {len(row.hex) for row in rows} == {256}
    pairs = {
        (tuple((row.text or "").encode().lower().split()), row.hex) for row in rows
    }
    assert len(pairs) == len(dict(pairs)) == len({row.hex for row in rows})
    assert "Exchange" not in get_executed_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHasher(n_bins=100, bits=4)
