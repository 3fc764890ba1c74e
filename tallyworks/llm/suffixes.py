"""Exact substring deduplication using a suffix array built by bucket-pointer refinement.

Suffixes are first bucketed by their leading bytes. A bucket is refined by sorting its suffixes on
the bucket pointers of the suffixes at a later offset, and each level of the recursion reuses the
pointers updated by the previous one (Schürmann and Stoye, 2007). Refinement stops at the target
length, where each bucket holds the occurrences of one substring.

A corpus-wide suffix array would shuffle every suffix at each level. Equal substrings have the same
minimizer (smallest q-gram), so suffixes are partitioned by minimizer into *sections* that are
sorted independently. Adjacent suffixes usually share a section and are shuffled as one *span* of
text (a ``stretch`` record). A section with a single suffix or span needs no sorting and is never
shuffled. Hot sections are partitioned by the full substring instead, to avoid skew. Hashes are
used only for partitioning; equality is checked on the bytes.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import (
    sizes_to_offsets,
    first_occurrence_indices,
    is_first_occurrence,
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
from tallyworks.llm.hashing import avalanche

HOT_SECTION_SPANS = 20_000

# Keep batches small enough for their arrays to fit in the CPU cache.
_BYTES_PER_BATCH = 2**15
_SPANS_PER_SORT = 512
_SPANS_PER_COPY = 2**15

_SECTION_SIZE_DTYPE = np.dtype([("key", "u8"), ("n_stretches", "u2")])
_SHARED_SECTION_DTYPE = np.dtype([("key", "u8"), ("is_crowded", "?")])


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    block_bytes: int = BLOCK_BYTES,
    crowded_stretches: int = HOT_SECTION_SPANS,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means under a smaller ``doc_id`` or at a lower offset in the same text, including
    overlaps. Substrings never cross documents and are matched on the original text. Every row is
    returned with ``text`` rewritten as *binary*, since a removal may split a character, plus
    ``n_bytes``, ``n_removed`` and ``removed`` (the maximal half-open ranges of removed bytes).

    Null text stays null. Duplicate rows count as one document and get identical results; different
    texts with the same id are ordered bytewise. Rows with a null id keep their text and affect no
    others. ``block_bytes`` and ``crowded_stretches`` control task size and never change the result.
    """
    if not 1 <= length <= _BYTES_PER_BATCH:
        raise ValueError(f"length must be from 1 to {_BYTES_PER_BATCH}")
    search = _SuffixSearch(length, crowded_stretches)
    lookups = [
        Lookup(
            search.count_sections,
            search.find_shared,
            _SECTION_SIZE_DTYPE,
            _SHARED_SECTION_DTYPE,
        ),
        Lookup(
            search.send_stretches, search.sort_sections, search.stretch, RANGE_DTYPE
        ),
    ]
    schema = f"text binary, n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}"
    rewrite = Rewrite(lambda texts: list(map(len, texts)), search.cut, schema)
    return rewrite_in_blocks(docs, lookups, rewrite, block_bytes)


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of zero-padded bytes by their first ``depth`` bytes.

    Returns the suffix array and each suffix's bucket pointer, which is the index in that array of
    the first suffix with the same prefix.
    """
    n, offset = len(text), min(8, depth)
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    grams = np.ndarray(n + depth, ">u8", padded, strides=1)
    keys = grams.astype(np.uint64) >> (64 - 8 * offset)
    suffix_array = np.arange(n + depth)
    pointers = np.zeros(n + depth, np.int64)
    positions = suffix_array.copy()
    suffixes = suffix_array.copy()
    while len(suffixes):
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        is_bucket_start = np.append(True, keys[1:] != keys[:-1])
        buckets = np.maximum.accumulate(positions * is_bucket_start)
        suffix_array[positions], pointers[suffixes] = suffixes, buckets
        if offset == depth:
            break
        # Singleton buckets are already sorted. Refine all the others in a single sort.
        needs_refinement = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        positions = positions[needs_refinement]
        suffixes = suffixes[needs_refinement]
        step = min(offset, depth - offset)
        keys = buckets[needs_refinement] * (n + depth) + pointers.take(
            suffixes + step, mode="clip"
        )
        offset += step
    in_text = suffix_array < n
    return suffix_array[in_text], sizes_to_offsets(in_text)[pointers[:n]]


@dataclass(frozen=True)
class _SuffixSearch:
    """Callbacks run on blocks and groups of sections in each pass of substring deduplication."""

    length: int
    crowded_stretches: int

    @property
    def q(self) -> int:
        """The q-gram length for section keys, long enough to make chance matches rare."""
        return min(32, -(-self.length // 3))

    @property
    def n_grams(self) -> int:
        """The number of q-grams per substring, and thus the maximum suffix count of a span."""
        return self.length - self.q + 1

    @property
    def stretch(self) -> np.dtype:
        """The dtype of a span: consecutive suffixes in one section, with their zero-padded text."""
        content = [
            ("n_suffixes", "u2"),
            ("bytes", "u1", (self.n_grams + self.length - 1,)),
        ]
        return np.dtype(
            [("key", "u8"), ("start", "u4"), ("doc_id", "i8"), ("content", content)]
        )

    def count_sections(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Count the block's spans per section."""
        keys = self._stretches(block)[0]
        counts = np.bincount(first_occurrence_indices(keys), minlength=len(keys))
        sizes = np.minimum(counts[counts > 0], np.iinfo(np.uint16).max)
        return make_records(_SECTION_SIZE_DTYPE, keys[counts > 0], sizes), np.zeros(
            0, _SHARED_SECTION_DTYPE
        )

    def find_shared(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the sections with more than one span and flag the hot ones."""
        totals = count_occurrences(sizes["key"], sizes["n_stretches"])
        is_shared = totals > 1
        is_hot = totals[is_shared] > self.crowded_stretches
        return is_shared, make_records(
            _SHARED_SECTION_DTYPE, sizes["key"][is_shared], is_hot
        )

    def send_stretches(
        self, block: Block, shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct spans in shared sections and block-local duplicate ranges."""
        keys, starts, stops = self._stretches(block)
        sections = first_occurrence_indices(np.append(shared["key"], keys))[
            len(shared) :
        ]
        candidates = np.flatnonzero(sections < len(shared))
        spans, is_first = self._distinct(block, starts[candidates], stops[candidates])
        distinct = candidates[is_first]
        dup_spans = candidates[~is_first]
        spans["key"], is_hot = keys[distinct], shared["is_crowded"][sections[distinct]]

        hot_suffixes = expand_ranges(starts[distinct[is_hot]], stops[distinct[is_hot]])
        singletons, is_first = self._distinct(block, hot_suffixes, hot_suffixes + 1)
        for column in singletons["content"]["bytes"].T[: self.length]:
            singletons["key"] = avalanche(singletons["key"] + column)

        dup_suffixes = hot_suffixes[~is_first]
        dup_ranges = to_range_records(
            np.append(starts[dup_spans], dup_suffixes),
            np.append(stops[dup_spans], dup_suffixes + 1),
        )
        return np.append(spans[~is_hot], singletons), dup_ranges

    def sort_sections(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the ranges of duplicate suffixes: all but the earliest in each bucket."""
        order = np.lexsort((spans["start"], spans["doc_id"], spans["key"]))
        contents = spans["content"]
        # Identical spans would share every bucket, so only the earliest needs sorting.
        is_first = is_first_occurrence(contents[order])
        dup_spans = order[~is_first]
        distinct = order[is_first]
        dup_ranges = [
            (
                dup_spans,
                np.zeros(len(dup_spans), int),
                contents["n_suffixes"][dup_spans],
            )
        ]

        candidates = distinct[count_occurrences(spans["key"][distinct]) > 1]
        keys = spans["key"][candidates]
        split_points = np.unique(np.searchsorted(keys, keys[::_SPANS_PER_SORT]))
        for batch in np.split(candidates, split_points)[1:]:
            indices, starts, stops = self._later_suffixes(contents[batch])
            dup_ranges.append((batch[indices], starts, stops))
        span_idx, starts, stops = map(np.concatenate, zip(*dup_ranges, strict=True))
        offsets = spans["start"][span_idx]
        return span_idx, make_records(RANGE_DTYPE, offsets + starts, offsets + stops)

    def cut(
        self, text: bytes, n_bytes: int, starts: np.ndarray, stops: np.ndarray
    ) -> tuple:
        """Remove the substrings that start in the given ranges."""
        if len(starts) == 0:
            return text, n_bytes, 0, []
        starts, stops = (
            bounds.tolist() for bounds in merge_ranges(starts, stops + self.length - 1)
        )
        kept_ranges = zip([0, *stops], [*starts, n_bytes], strict=True)
        deduped = b"".join(text[start:stop] for start, stop in kept_ranges)
        return (
            deduped,
            n_bytes,
            n_bytes - len(deduped),
            list(zip(starts, stops, strict=True)),
        )

    def _later_suffixes(
        self, contents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the span index, start and stop of each range of duplicate suffixes.

        ``contents`` must hold complete sections, each in corpus order.
        """
        counts = contents["n_suffixes"].astype(int)
        sizes = counts + self.length - 1
        text = contents["bytes"][np.arange(contents["bytes"].shape[1]) < sizes[:, None]]
        offsets = sizes_to_offsets(sizes)[:-1]
        suffixes = expand_ranges(offsets, offsets + counts)
        buckets = sort_suffixes(text, self.length)[1][suffixes]
        earliest = np.full(len(text), len(text))
        np.minimum.at(earliest, buckets, suffixes)
        dup_suffixes = suffixes[suffixes > earliest[buckets]]

        span_idx = np.searchsorted(offsets, dup_suffixes, "right") - 1
        is_range_start = (np.diff(dup_suffixes, prepend=-2) > 1) | (
            np.diff(span_idx, prepend=-1) > 0
        )
        first_idx = np.flatnonzero(is_range_start)
        starts = dup_suffixes[first_idx] - offsets[span_idx[first_idx]]
        return (
            span_idx[first_idx],
            starts,
            starts + np.diff(first_idx, append=len(dup_suffixes)),
        )

    def _stretches(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the section key, start and stop of every span, in corpus order.

        The substrings in a span share one minimizer position in the text, so each has it at a
        different relative offset. No two of them can therefore be equal.
        """
        data = np.frombuffer(b"".join(block.texts), np.uint8)
        bounds = sizes_to_offsets([len(text) for text in block.texts])
        n_suffixes = max(0, len(data) - self.length + 1)
        changes = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64))]
        for offset in range(0, n_suffixes, _BYTES_PER_BATCH):
            batch = data[offset : offset + _BYTES_PER_BATCH + self.length - 1]
            starts, minimizer_positions, keys = self._least_grams(batch)
            changes.append((offset + starts, offset + minimizer_positions, keys))
        starts, minimizer_positions, keys = map(
            np.concatenate, zip(*changes, strict=True)
        )
        is_change = np.diff(minimizer_positions, prepend=-1) != 0
        starts, keys = starts[is_change], keys[is_change]

        # Split at each text's start and after its last valid substring start. Drop the ranges whose
        # substrings would cross a text boundary.
        edges = np.concatenate([starts, bounds, bounds - self.length + 1]).clip(
            0, n_suffixes
        )
        edges.sort()
        text_ends = bounds[
            np.searchsorted(bounds, edges[:-1], "right").clip(max=len(bounds) - 1)
        ]
        is_valid = (edges[:-1] < edges[1:]) & (edges[:-1] + self.length <= text_ends)
        span_starts = edges[:-1][is_valid]
        span_stops = edges[1:][is_valid]
        return (
            keys[np.searchsorted(starts, span_starts, "right") - 1],
            span_starts,
            span_stops,
        )

    def _least_grams(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets where the leftmost minimizer changes, with its position and hash."""
        multipliers = avalanche(np.arange(1, self.q + 2, dtype=np.uint64)) | 1
        hashes = (data + np.uint64(1)) * multipliers[0]
        width = 1
        while width < self.q:
            step = min(width, self.q - width)
            hashes = hashes[:-step] * multipliers[width] + hashes[step:]
            width = width + step
        # Pack the position into the low 16 bits so that the minimum also gives the argmin.
        minima = (hashes >> 16 << 16) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self.n_grams:
            step = min(width, self.n_grams - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        minimizer_positions = (minima[starts] & 0xFFFF).astype(int)
        return starts, minimizer_positions, hashes[minimizer_positions]

    def _distinct(
        self, block: Block, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate spans, returning their records (keys unset) and a first-occurrence mask.

        Text is copied in batches because a repetitive block can have one span per byte.
        """
        width = self.n_grams + self.length - 1
        data = np.frombuffer(b"".join([*block.texts, bytes(width)]), np.uint8)

        def get_contents(indices: np.ndarray) -> np.ndarray:
            counts = stops[indices] - starts[indices]
            windows = sliding_window_view(data, width)
            in_span = np.arange(width) < (counts + self.length - 1)[:, None]
            return make_records(
                self.stretch["content"], counts, windows[starts[indices]] * in_span
            )

        batches = np.array_split(
            np.arange(len(starts)), 1 + len(starts) // _SPANS_PER_COPY
        )
        distinct = np.concatenate(
            [batch[is_first_occurrence(get_contents(batch))] for batch in batches]
        )
        distinct = (
            distinct[is_first_occurrence(get_contents(distinct))]
            if len(batches) > 1
            else distinct
        )
        bounds = sizes_to_offsets([len(text) for text in block.texts])
        doc_ids = block.ids[np.searchsorted(bounds, starts[distinct], "right") - 1]
        spans = make_records(
            self.stretch,
            np.zeros(len(distinct)),
            starts[distinct],
            doc_ids,
            get_contents(distinct),
        )
        return spans, np.bincount(distinct, minlength=len(starts)) > 0
