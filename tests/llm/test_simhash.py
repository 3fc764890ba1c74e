"""Tests for SimHash deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tallyworks.llm import jobs
from tallyworks.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    create_documents_df,
    compute_component_ids,
    generate_edge_case_texts,
)
from tests.support import create_df, get_shared_data_dir


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles if shingle],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_hamming_neighbors(fingerprints: list[int]) -> list[list[int]]:
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        np.flatnonzero(np.bitwise_count(unsigned ^ value) <= 3).tolist()
        for value in unsigned
    ]


def brute_force_dedup(texts: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in texts]
    fingerprints = [reference_simhash(text) for _, text in texts]
    return list(
        zip(
            ids,
            fingerprints,
            compute_component_ids(ids, find_hamming_neighbors(fingerprints)),
            strict=True,
        )
    )


@pytest.mark.parametrize(("n_prints", "n_masks"), [(0, 4), (10**7, 10), (10**10, 20)])
def test_any_three_bit_flips_leave_at_least_one_masked_key_unchanged(n_prints, n_masks):
    masks = np.array(block_masks(3, n_prints)).view(np.uint64)
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)], "u8"
    )
    assert len(masks) == n_masks
    assert ((flips[:, None] & masks) == 0).any(axis=1).all()


def test_edge_cases_match_brute_force(spark):
    texts = [
        *generate_edge_case_texts(),
        (None, "a text that no row with an id resembles"),
    ]
    rows = find_near_duplicate_groups(create_documents_df(spark, texts)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert Counter(actual) == Counter(brute_force_dedup(texts))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = [
        *generate_edge_case_texts(),
        *[(None, "a text that no row with an id resembles")] * 2,
    ]
    sorted_texts = sorted(texts, key=lambda row: (row[0] is None, row[0]))
    neighbors = find_hamming_neighbors(
        [reference_simhash(text) for _, text in sorted_texts]
    )
    first_indices = set(compute_component_ids(range(len(texts)), neighbors))
    docs_df = create_documents_df(spark, texts)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        sorted_texts[i] for i in first_indices
    )


def test_tiling_skewed_bucket_preserves_components_and_bounds_edge_count(spark):
    rng = random.Random(3)
    flips = [rng.sample(range(24), rng.randint(0, 9)) for _ in range(500)]
    fingerprints = sorted({-1 ^ sum(1 << bit for bit in bits) for bits in flips})
    edges = build_hamming_edges(
        create_df(spark, "fingerprint bigint", [*zip(fingerprints)]), 3, 60
    ).collect()
    neighbors = [[] for _ in fingerprints]
    for a, b in (map(fingerprints.index, edge) for edge in edges):
        neighbors[a].append(b)
        neighbors[b].append(a)
    expected = compute_component_ids(fingerprints, find_hamming_neighbors(fingerprints))
    assert compute_component_ids(fingerprints, neighbors) == expected
    assert 1 < len(set(expected)) < len(fingerprints)
    assert len(edges) < len(fingerprints) * spark.sparkContext.defaultParallelism


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_generated_documents(spark):
    table = pq.read_table(
        f"{get_shared_data_dir('sf0.01')}/documents.parquet"
    ).to_pydict()
    expected = brute_force_dedup(list(zip(table["doc_id"], table["text"], strict=True)))
    rows = jobs.simhash_dedup(spark, get_shared_data_dir("sf0.01")).collect()
    assert sorted(rows) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
