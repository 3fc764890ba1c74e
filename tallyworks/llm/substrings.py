"""Cross-document passage deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every
residue. Whatever the offset between two copies of a passage, within one period they reach a word
that is at a cover position in both. Hashing short *anchors* only at cover positions (6 of every 31
words by default) therefore misses no match.

Each anchor shared by two documents is then extended to the full windows that contain it. Windows
are grouped by a 128-bit hash to find the earliest document, which avoids pairwise comparisons.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.llm.arrays import (
    local_indices,
    first_occurrence_indices,
    merge_ranges,
    count_occurrences,
    expand_ranges,
    make_records,
)
from tallyworks.llm.blocks import (
    BLOCK_BYTES,
    RANGE_DTYPE,
    SPANS_TYPE,
    Block,
    Lookup,
    Rewrite,
    to_range_records,
    rewrite_in_blocks,
)
from tallyworks.llm.hashing import RollingHasher
from tallyworks.llm.texts import WordSpans

# Perfect difference sets (Singer, 1938), keyed by period: each difference occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_ANCHOR_DTYPE = np.dtype([("key", "u8")])
_WINDOW_DTYPE = np.dtype(
    [("key", "u8"), ("check", "u8"), ("start", "u4"), ("doc_id", "i8")]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Duplicates are detected on the original text, and repeats within a single document are kept.
    Every row is returned with ``text`` rewritten, plus ``n_words``, ``n_removed`` and ``removed``
    (the half-open spans of removed word positions). Whitespace between kept words is preserved.

    Null text stays null. Rows with the same id are not deduplicated against each other, so
    duplicate rows get identical results. Rows with a null id are unchanged and affect no others.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(1, window * 2 // 3)
    )
    search = _PassageSearch(window, period)
    lookups = [
        Lookup(
            search.ask_about_anchors, _find_shared_anchors, _ANCHOR_DTYPE, _ANCHOR_DTYPE
        ),
        Lookup(
            search.extend_anchors, _find_duplicate_windows, _WINDOW_DTYPE, RANGE_DTYPE
        ),
    ]
    schema = f"text binary, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"
    rewrite = Rewrite(
        lambda texts: WordSpans(texts).counts.tolist(), search.cut, schema
    )
    rewritten = rewrite_in_blocks(docs, lookups, rewrite, block_bytes)
    return rewritten.withColumn("text", col("text").cast("string"))


@dataclass(frozen=True)
class _PassageSearch:
    """Per-block callbacks for each pass of passage deduplication."""

    window: int
    period: int

    def ask_about_anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct anchors and those shared by documents within the block."""
        words = WordSpans(block.texts)
        starts, keys = self._anchors(words, words.run_hasher(0))
        first_idx = first_occurrence_indices(keys)
        text_idx = words.text_at(starts)
        shared = np.unique(keys[text_idx != text_idx[first_idx]])
        return make_records(
            _ANCHOR_DTYPE, keys[first_idx == np.arange(len(keys))]
        ), make_records(_ANCHOR_DTYPE, shared)

    def extend_anchors(
        self, block: Block, shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct windows around shared anchors and block-local duplicate ranges."""
        words = WordSpans(block.texts)
        hashers = words.run_hasher(0), words.run_hasher(1)
        anchors, keys = self._anchors(words, hashers[0])
        is_shared = first_occurrence_indices(np.append(shared["key"], keys))[
            len(shared) :
        ] < len(shared)
        anchors = anchors[is_shared]
        text_idx = words.text_at(anchors)
        leftmost = np.maximum(anchors - self.period + 1, words.bounds[text_idx])
        rightmost = np.minimum(anchors, words.bounds[text_idx + 1] - self.window)
        starts = expand_ranges(*merge_ranges(leftmost, rightmost + 1))

        hashes = np.column_stack(
            [hasher(starts, starts + self.window) for hasher in hashers]
        )
        first_idx = first_occurrence_indices(hashes)
        text_idx = words.text_at(starts)
        doc_ids = block.ids[text_idx]
        is_duplicate = doc_ids > doc_ids[first_idx]
        needs_lookup = (first_idx == np.arange(len(starts))) | (
            ~is_duplicate & (text_idx != text_idx[first_idx])
        )
        requests = make_records(
            _WINDOW_DTYPE,
            *hashes[needs_lookup].T,
            starts[needs_lookup],
            doc_ids[needs_lookup],
        )
        return requests, to_range_records(
            starts[is_duplicate], starts[is_duplicate] + 1
        )

    def cut(
        self, text: bytes, n_words: int, starts: np.ndarray, stops: np.ndarray
    ) -> tuple:
        """Remove the windows that start in the given ranges."""
        if len(starts) == 0:
            return text, n_words, 0, []
        words = WordSpans([text])
        windows = np.arange(n_words - self.window + 1)
        duplicates = expand_ranges(starts, stops)
        if len(duplicates) < len(windows):
            # A window repeated within this text was looked up only once, so find its other copies.
            hash_halves = [
                words.run_hasher(seed)(windows, windows + self.window)
                for seed in (0, 1)
            ]
            first_idx = first_occurrence_indices(np.column_stack(hash_halves))
            duplicates = windows[
                np.isin(first_idx, first_idx[duplicates], kind="table")
            ]
        starts, stops = merge_ranges(duplicates, duplicates + self.window)

        offsets = np.append(words.starts, len(text))
        kept_ranges = zip(
            [0, *offsets[stops]], [*offsets[starts], len(text)], strict=True
        )
        deduped = b"".join(text[start:stop] for start, stop in kept_ranges)
        spans = list(zip(starts.tolist(), stops.tolist(), strict=True))
        n_removed = int((stops - starts).sum())
        return (
            deduped.rstrip() if stops[-1] == n_words else deduped,
            n_words,
            n_removed,
            spans,
        )

    def _anchors(
        self, words: WordSpans, hasher: RollingHasher
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor start positions and hashes, skipping texts shorter than a window."""
        length = self.window - self.period + 1
        n_starts = np.where(words.counts >= self.window, words.counts - length + 1, 0)
        n_periods = -(-n_starts // self.period)
        positions = (
            local_indices(n_periods)[:, None] * self.period
            + DIFFERENCE_COVERS[self.period]
        )
        in_bounds = positions < np.repeat(n_starts, n_periods)[:, None]
        starts = (positions + np.repeat(words.bounds[:-1], n_periods)[:, None])[
            in_bounds
        ]
        return starts, hasher(starts, starts + length)


def _find_shared_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_shared = count_occurrences(anchors) > 1
    return is_shared, anchors[is_shared]


def _find_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first_idx = first_occurrence_indices(
        np.column_stack([windows["key"], windows["check"]])
    )
    doc_ids = windows["doc_id"].copy()
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, first_idx, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[first_idx]
    starts = windows["start"][is_duplicate]
    return is_duplicate, make_records(RANGE_DTYPE, starts, starts + 1)
