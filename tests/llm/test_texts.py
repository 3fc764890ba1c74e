"""Tests for the shared array, hashing and text helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.arrays import first_occurrence_indices, merge_ranges, expand_ranges
from tallyworks.llm.hashing import xxh64
from tallyworks.llm.texts import WordSpans, batch_texts

TEXTS_STRATEGY = st.lists(
    st.text("ab é\t\n\x0b\x1c \x00", max_size=60).map(str.encode), max_size=5
)


def test_xxh64_matches_xxhash_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 300, np.uint8)
    starts = 300 - np.arange(100)
    stops = np.full(100, 300)
    expected = [xxhash.xxh64_intdigest(data[start:].tobytes(), 42) for start in starts]
    assert xxh64(data, starts, stops, 42).tolist() == expected


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_shingles_are_word_ngrams_within_each_text(texts):
    expected = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 7)
        for words in map(bytes.split, texts)
        for start in range(max(1, len(words) - 2) if words else 0)
    ]
    words = WordSpans(texts)
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.joined_hashes(*words.shingles(3)[1:], 7).tolist() == expected


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_shingle_hashes_match_iff_words_are_equal(texts):
    words = WordSpans(texts)
    shingle_bounds = words.shingles(2)[1:]
    expected = first_occurrence_indices(words.joined_hashes(*shingle_bounds, 0))
    assert (
        first_occurrence_indices(words.run_hasher(0)(*shingle_bounds)).tolist()
        == expected.tolist()
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_ranges_preserve_coverage_and_are_disjoint_and_nonadjacent(ranges):
    starts, sizes = np.array(ranges, int).reshape(-1, 2).T
    merged = merge_ranges(starts, starts + sizes)
    covered = {pos for start, size in ranges for pos in range(start, start + size)}
    assert expand_ranges(*merged).tolist() == sorted(covered)
    assert (merged[0][1:] > merged[1][:-1]).all()


def test_batches_contain_all_texts_in_order():
    batches = list(batch_texts(pa.array(["a" * 500, None, "b", "c" * 500, "d"]), 300))
    assert len(batches) > 1
    assert sum(batches, []) == [b"a" * 500, b"", b"b", b"c" * 500, b"d"]
