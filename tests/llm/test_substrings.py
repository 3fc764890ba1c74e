"""Tests for repeated passage removal against a brute-force sliding-window search."""

import random
from collections import Counter

import pytest

from tallyworks.llm import jobs, sql
from tallyworks.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_texts,
    generate_text,
)
from tests.support import assert_results_equal, run_sql, get_shared_data_dir


def brute_force_dedup(texts: list[tuple], window: int) -> Counter:
    """Return a Counter of per-row (doc ID, word count, removed positions, remaining words)."""
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in texts
    ]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(words[start : start + window], doc_id)
    results = Counter()
    for doc_id, words in tokenized:
        removed_positions = {
            pos
            for start in range(len(words) - window + 1)
            if doc_id is not None
            and first_doc_by_window[words[start : start + window]] < doc_id
            for pos in range(start, start + window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[
            doc_id, len(words), tuple(sorted(removed_positions)), remaining_words
        ] += 1
    return results


def assert_matches_brute_force(
    spark, texts: list[tuple], window: int, **kwargs
) -> list:
    rows = remove_repeated_passages(
        create_documents_df(spark, texts), window, **kwargs
    ).collect()
    actual = Counter()
    for row in rows:
        removed_positions = tuple(
            pos for start, stop in row.removed for pos in range(start, stop)
        )
        assert row.n_removed == len(removed_positions)
        actual[
            row.doc_id,
            row.n_words,
            removed_positions,
            tuple((row.text or "").encode().split()),
        ] += 1
    assert actual == brute_force_dedup(texts, window)
    return rows


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_every_offset(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_edge_cases_match_brute_force(spark):
    texts = generate_edge_case_texts()
    rows = assert_matches_brute_force(spark, texts, 50)
    assert {(row.doc_id, row.text) for row in rows if not row.removed} <= set(texts)
    assert {(row.row, row.group, row["dotted.name"]) for row in rows} == {
        ("row", "group", "dotted.name")
    }


def test_finds_single_window_match_at_every_offset_pair(spark):
    rng, texts = random.Random(2), []
    for offsets in ((left, right) for left in range(31) for right in range(31)):
        passage = generate_text(rng, 50)
        for offset in offsets:
            filler = [
                f"{len(texts)}-{pos}" for pos in range(offset + rng.randint(0, 1))
            ]
            texts.append(
                (len(texts), " ".join([*filler[:offset], passage, *filler[offset:]]))
            )
    rows = assert_matches_brute_force(spark, texts, 50, block_bytes=100_000)
    assert {(row.doc_id % 2, row.n_removed) for row in rows} == {(0, 0), (1, 50)}


@pytest.mark.parametrize("window", [1, 12])
def test_overlapping_matches_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_preserves_whitespace_between_remaining_words(spark):
    texts = [(1, "a b c"), (2, "Title\n\nx  a b c\ty\nz a\nb c\n"), (3, "a b c")]
    rows = assert_matches_brute_force(spark, texts, 3)
    assert {row.doc_id: row.text for row in rows} == {
        1: "a b c",
        2: "Title\n\nx  y\nz",
        3: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_brute_force(spark, [], 50) == []


def test_job_matches_sql_and_scans_input_once(spark):
    result_df = jobs.substring_dedup(spark, get_shared_data_dir("sf0.001"))
    assert_results_equal(
        result_df, run_sql(get_shared_data_dir("sf0.001"), sql.SUBSTRING_DEDUP_SQL)
    )
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1
