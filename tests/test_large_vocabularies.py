"""Tests for text models whose vocabulary is too large to broadcast. All data is synthetic."""

from random import Random

import numpy as np
import pytest

from tallyworks.index import semantics
from tallyworks.index.postings import POSTING_SCHEMA
from tallyworks.index.topics import TopicModel
from tallyworks.operators.spectral import Embedding, embed_items, fold_in_items
from tests.support import (
    NO_COALESCE_SETTINGS,
    NO_BROADCAST_SETTINGS,
    create_df,
    recorded_stages,
    collect_sorted_rows,
    settings,
)

N_DOCUMENTS = 600
N_WORDS = 120
N_POSTINGS = 30_000


@pytest.fixture
def postings(spark):
    rng, rows = Random(6), []
    for n in range(N_DOCUMENTS):
        words = rng.sample(range(n % 2, N_WORDS, 2), N_POSTINGS // N_DOCUMENTS)
        rows += [(f"w{word}", str(n), rng.randint(1, 3)) for word in words]
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield create_df(spark, POSTING_SCHEMA, rows)


def count_shuffle_records(stages) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_fit_shuffles_edges_once_and_matches_broadcast_fit(
    spark, postings, monkeypatch
):
    edges = semantics.build_word_edges(postings)
    broadcast_embedding = embed_items(edges, 2)
    monkeypatch.setattr("tallyworks.operators.joins.MAX_BROADCAST_BYTES", 5_000)
    with recorded_stages(spark) as stages:
        embedding = embed_items(edges, 2)
    assert count_shuffle_records(stages) < 2 * N_POSTINGS
    np.testing.assert_allclose(embedding.strengths, broadcast_embedding.strengths)
    assert embedding.scale == pytest.approx(broadcast_embedding.scale)


def test_folding_in_rare_words_shuffles_edges_once(spark, postings):
    item_rows = [
        (f"w{n}", 1.0, 2.0, [1.0 - n % 2, float(n % 2)]) for n in range(2, N_WORDS)
    ]
    items = create_df(
        spark,
        "item string, degree double, mass double, vector array<double>",
        item_rows,
    )
    embedding = Embedding(items, np.ones(2), n_sought=2, scale=1.0)
    with recorded_stages(spark) as stages:
        extended_embedding = fold_in_items(
            embedding, semantics.build_word_edges(postings)
        )
    assert count_shuffle_records(stages) < 1.2 * N_POSTINGS
    vectors = dict(
        collect_sorted_rows(extended_embedding.items.select("item", "vector"))
    )
    assert np.sign([vectors["w0"], vectors["w1"]]).tolist() == [[1, 0], [0, 1]]


def test_topic_mixtures_do_not_shuffle_partial_document_sums(spark, postings):
    topic_weights = [
        (f"w{word}", [1.0 - word % 2, float(word % 2)]) for word in range(N_WORDS)
    ]
    words = create_df(spark, "item string, leanings array<double>", topic_weights)
    with settings(spark, NO_COALESCE_SETTINGS), recorded_stages(spark) as stages:
        mixtures = collect_sorted_rows(
            TopicModel(["even", "odd"], [0.5, 0.5], words).mixes(postings)
        )
    assert count_shuffle_records(stages) < N_POSTINGS + N_DOCUMENTS
    assert len(mixtures) == 2 * N_DOCUMENTS
    assert all(
        share == (int(doc_id) % 2 == topic) for doc_id, topic, share, _ in mixtures
    )
