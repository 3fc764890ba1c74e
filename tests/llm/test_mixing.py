"""Test source targets against iterative redistribution, and sampled documents against those targets."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, expr, get, lit, when

from tallyworks.llm import jobs
from tallyworks.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.corpus import generate_edge_case_texts, with_conflicting_columns
from tests.support import (
    NO_BROADCAST_SETTINGS,
    LOW_SKEW_THRESHOLD_SETTINGS,
    create_df,
    settings,
    get_shared_data_dir,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: weight * budget_per_weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_mixture_matches_targets(rows: list) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    doc_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        doc_sizes[row.source, row.doc_id] += row.size
    targets = compute_redistributed_targets(source_sizes)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target // row.source_size if row.source_size else 0
        assert epochs <= row.copies <= min(2, epochs + 1)
        assert row.taken == row.copies * row.size
    for source, target in targets.items():
        max_doc_size = max(
            size for (doc_source, _), size in doc_sizes.items() if doc_source == source
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1e-6


def test_edge_case_rows_mix_consistently_across_execution_plans(spark):
    sources = ["hot", "hot", None, "", "Z", "￿", "\U0001f600"]
    texts = [
        (*row, sources[(row[0] or 0) % 7]) for row in generate_edge_case_texts()
    ] + [(900, None, "wordless")]
    docs_df = with_conflicting_columns(create_df(spark, SOURCE_DOCUMENT_SCHEMA, texts))
    weights_df = assign_round_robin_weights(docs_df, (3, 1, 2))
    rows = plan_mix(docs_df, weights_df).collect()
    assert Counter(row[:3] for row in rows) == Counter(texts)
    assert all(row.size == len((row.text or "").encode().split()) for row in rows)
    assert_mixture_matches_targets(rows)

    with settings(spark, {**NO_BROADCAST_SETTINGS, **LOW_SKEW_THRESHOLD_SETTINGS}):
        mixed_df = mix_sources(docs_df.repartition(3), weights_df)
        row_counts = Counter(row[:3] for row in mixed_df.collect())
    assert mixed_df.dtypes == docs_df.dtypes
    assert row_counts == Counter(row[:3] for row in rows for _ in range(row.copies))


def test_sampling_is_quality_weighted_and_skips_zero_weight_sources(spark):
    texts = [(doc_id, "two words", "ab"[doc_id >= 4_000]) for doc_id in range(4_100)]
    random.Random(6).shuffle(texts)
    quality = get(array(lit(4.0), lit(1.0), lit(float("nan"))), expr("int(doc_id % 4)"))
    weights_df = create_df(
        spark, WEIGHT_SCHEMA, [("a", 1.0), ("b", 0.0), ("absent", 5.0)]
    )
    rows = plan_mix(
        create_df(spark, SOURCE_DOCUMENT_SCHEMA, texts),
        weights_df,
        scale=0.1,
        quality=quality,
    ).collect()
    sample_counts = Counter((row.source, row.doc_id % 4) for row in rows if row.copies)
    assert sample_counts.total() == 410
    assert 2.7 < sample_counts["a", 0] / sample_counts["a", 1] < 4.7
    assert sample_counts["a", 0] + sample_counts["a", 1] >= 408


def test_short_documents_replace_long_document_only_if_closer_to_target(spark):
    sizes = {"many": [1_000] + [10] * 100, "few": [1_980] + [10] * 2}
    texts = [
        (n, "word " * size, source)
        for source in sizes
        for n, size in enumerate(sizes[source])
    ]
    long_doc_priority = when(col("doc_id") == 0, 1e12).otherwise(1.0)
    weights_df = create_df(spark, WEIGHT_SCHEMA, [("many", 1.0), ("few", 3.0)])
    plan_df = plan_mix(
        create_df(spark, SOURCE_DOCUMENT_SCHEMA, texts),
        weights_df,
        scale=0.5,
        quality=long_doc_priority,
    )
    assert dict(plan_df.groupBy("source").sum("taken").collect()) == {
        "many": 500,
        "few": 1_980,
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, SOURCE_DOCUMENT_SCHEMA, [])
    assert (
        plan_mix(docs_df, assign_round_robin_weights(docs_df, (3, 1, 2))).collect()
        == []
    )


def test_job_meets_targets_on_generated_documents(spark):
    rows = jobs.source_mix(spark, get_shared_data_dir("sf0.01")).collect()
    assert len(rows) == 1_000
    assert_mixture_matches_targets(rows)
