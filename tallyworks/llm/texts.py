"""Word splitting and shingling. Words are delimited by the six ASCII whitespace characters.

Tasks process the UTF-8 bytes of texts in batches, without creating a Python object per word.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    lpad,
    regexp_replace,
    trim,
)

from tallyworks.llm.arrays import sizes_to_offsets, local_indices
from tallyworks.llm.hashing import RollingHasher, xxh64

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Keep batches small enough for their arrays to fit in the CPU cache.
_BYTES_PER_BATCH = 2**19


class WordSpans:
    """Word offsets for a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:stops[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts, self.stops = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def text_at(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def shingles(self, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingle count per text and each shingle's half-open range of word indices.

        A text shorter than ``n_words`` yields one shingle, and a text without words yields none.
        """
        lengths = np.minimum(self.counts, n_words)
        counts = (self.counts - lengths + 1) * (self.counts > 0)
        starts = np.repeat(self.bounds[:-1], counts) + local_indices(counts)
        return counts, starts, starts + np.repeat(lengths, counts)

    def run_hasher(self, seed: int) -> RollingHasher:
        """Build a rolling hasher that hashes any range of these words in constant time."""
        return RollingHasher(xxh64(self.data, self.starts, self.stops, seed))

    def joined_hashes(
        self, start_idx: np.ndarray, stop_idx: np.ndarray, seed: int
    ) -> np.ndarray:
        """Return the XXH64 hash of each range of words, joined by single spaces."""
        data = self.data.copy()
        keep_mask = self._in_word.copy()
        data[self.stops], keep_mask[self.stops] = 0x20, True
        offsets = sizes_to_offsets(self.stops - self.starts + 1)
        return xxh64(data[keep_mask], offsets[start_idx], offsets[stop_idx] - 1, seed)


def batch_texts(texts: pa.Array, n_bytes: int) -> Iterator[list[bytes]]:
    """Split texts into one or more ordered batches of about ``n_bytes``. Nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 64) // n_bytes
    bounds = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
    return (
        texts[start:stop].to_pylist()
        for start, stop in zip(bounds, bounds[1:], strict=False)
    )


def apply_text_udf(
    text: Column,
    batch_fn: Callable[[list[bytes]], np.ndarray | pa.Array],
    data_type: str,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It must return one value per text in the batch."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = batch_texts(texts, _BYTES_PER_BATCH)
        return pa.concat_arrays([pa.array(batch_fn(batch)) for batch in batches])

    return arrow_udf(apply, data_type)(text.cast("binary"))


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return apply_text_udf(text, lambda texts: WordSpans(texts).counts, "bigint")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), _WHITESPACE_PATTERN, " "))


def hex_digits(number: Column) -> Column:
    """Format the bits of a 64-bit integer as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(number), 16, "0"))
