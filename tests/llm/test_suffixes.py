"""Tests for suffix sorting and byte-level deduplication against brute-force implementations."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import jobs
from tallyworks.llm.suffixes import remove_repeated_bytes, sort_suffixes
from tests.llm.corpus import create_documents_df, generate_edge_case_texts
from tests.support import get_shared_data_dir


def brute_force_dedup(texts: list[tuple], length: int) -> list[tuple]:
    """Return (doc ID, byte count, removed byte count, removed span count, remaining bytes) per row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    seen = set()
    removal_masks = {row: np.zeros(len(row[1]), bool) for row in rows}
    for doc_id, data in sorted({row for row in rows if row[0] is not None}):
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_masks[doc_id, data][start : start + length] = True
            seen.add(data[start : start + length])
    results = []
    for doc_id, data in rows:
        mask = removal_masks[doc_id, data]
        n_spans = np.count_nonzero(np.diff(mask, prepend=False) & mask)
        remaining_bytes = np.frombuffer(data, np.uint8)[~mask].tobytes()
        results.append(
            (doc_id, len(data), int(mask.sum()), int(n_spans), remaining_bytes)
        )
    return results


def assert_matches_brute_force(
    spark, texts: list[tuple], length: int, **kwargs
) -> list:
    rows = remove_repeated_bytes(
        create_documents_df(spark, texts), length, **kwargs
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.text or b""))
        for r in rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(texts, length))
    return rows


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=25),
    st.integers(1, 45),
)
def test_suffixes_are_sorted_and_bucketed_by_prefix(parts, depth):
    text = b"".join(parts)
    prefixes = [
        (text + bytes(depth))[start : start + depth] for start in range(len(text))
    ]
    sorted_prefixes = sorted(prefixes)
    suffix_array, bucket_starts = sort_suffixes(np.frombuffer(text, np.uint8), depth)
    assert [prefixes[start] for start in suffix_array] == sorted_prefixes
    assert bucket_starts.tolist() == [
        sorted_prefixes.index(prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize("crowded_stretches", [5, 10_000])
def test_edge_cases_match_brute_force_at_low_and_high_skew_thresholds(
    spark, crowded_stretches
):
    rows = assert_matches_brute_force(
        spark, generate_edge_case_texts(), 100, crowded_stretches=crowded_stretches
    )
    assert sum(row.text is None for row in rows) == 2
    assert {(row.new, row.task) for row in rows} == {("new", "task")}


@pytest.mark.parametrize("length", [1, 14, 100])
def test_overlapping_matches_in_repetitive_texts(spark, length):
    rng = random.Random(length)
    parts = ["a", "\0", "é", "ab" * (length // 3), "\0" * length, "abc" * (length // 2)]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(80)]
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_matches_do_not_cross_document_boundaries(spark):
    rows = assert_matches_brute_force(
        spark, list(enumerate(["abcdef", *["abc", "def"] * 20])), 4
    )
    assert not any(row.removed for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_brute_force(spark, [], 100) == []


def test_job_matches_brute_force_on_generated_documents(spark):
    table = pq.read_table(
        f"{get_shared_data_dir('sf0.001')}/documents.parquet"
    ).to_pydict()
    expected = brute_force_dedup(
        list(zip(table["doc_id"], table["text"], strict=True)), 100
    )
    rows = jobs.suffix_array_dedup(spark, get_shared_data_dir("sf0.001")).collect()
    expected_hashed = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert sorted(rows) == sorted(expected_hashed)
