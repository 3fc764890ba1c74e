"""Document fingerprinting with densified, b-bit, one-permutation MinHash.

Shingles are hashed once and partitioned into bins (Li, Owen and Zhang, NIPS 2012). Each empty bin
copies the first non-empty bin in its own probe sequence (optimal densification: Shrivastava, ICML
2017). Only the low-order bits of each bin are stored, and similarity estimates correct for the
resulting random collisions (Li and König, WWW 2010). Fingerprinting requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    transform,
    zip_with,
)

from tallyworks.llm.hashing import avalanche
from tallyworks.llm.texts import WordSpans, hex_digits, apply_text_udf


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash fingerprints, which are only comparable under the same configuration.

    The defaults use 128 bytes per fingerprint and estimate Jaccard similarity to within about 0.03.
    """

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.n_bins < 1
            or self.n_bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and the bins fill 64-bit words"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return a text's bit-packed bins as ``array<bigint>``, ignoring spacing and ASCII case.

        Null, empty and blank texts share one fingerprint, which is dissimilar to all others.
        """
        return apply_text_udf(text, self._fingerprints, "array<bigint>")

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints."""
        lsb_mask = int((1 << np.arange(0, 64, self.bits)).sum())

        def count_mismatches(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << step)
                )
            return bit_count(diff_bits.bitwiseAND(lsb_mask))

        n_mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        expected_random_mismatches = self.n_bins * (1 - 0.5**self.bits)
        return greatest(1 - n_mismatches / expected_random_mismatches, lit(0.0))

    def _fingerprints(self, texts: list[bytes]) -> pa.Array:
        words = WordSpans([text.lower() for text in texts])
        shingle_counts, starts, stops = words.shingles(self.shingle_words)
        hashes = avalanche(words.run_hasher(self.seed)(starts, stops))
        bins = ((hashes >> 32) * self.n_bins >> 32).astype(int)
        flat_indices = (
            np.repeat(np.arange(len(texts)) * self.n_bins, shingle_counts) + bins
        )
        min_hashes = np.full(
            len(texts) * self.n_bins, np.iinfo(np.uint64).max, np.uint64
        )
        np.minimum.at(min_hashes, flat_indices, hashes)
        is_filled = np.repeat(shingle_counts == 0, self.n_bins)
        is_filled[flat_indices] = True
        self._densify(min_hashes, is_filled)

        # Salt with the bin index, or bins copied from the same source would all collide together.
        salted = min_hashes.reshape(-1, self.n_bins) + np.arange(
            self.n_bins, dtype=np.uint64
        )
        low_bits = (avalanche(salted) & (2**self.bits - 1)).reshape(-1, 64 // self.bits)
        packed = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=1)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * (
            self.n_bins * self.bits // 64
        )
        return pa.ListArray.from_arrays(offsets, packed.view(np.int64))

    def _densify(self, min_hashes: np.ndarray, is_filled: np.ndarray) -> None:
        """Fill each empty bin in place from the first non-empty bin in its probe sequence.

        Each probe hashes the bin index and attempt number. The number of probes per iteration
        grows as fewer empty bins remain.
        """
        empty_bins = np.flatnonzero(~is_filled)
        n_attempts = 0
        while len(empty_bins):
            attempts = n_attempts + np.arange(
                min(len(min_hashes) // len(empty_bins), n_attempts + 1)
            )
            all_bins = np.arange(self.n_bins)[:, None]
            probes = (
                avalanche(((all_bins << 32) + attempts + 1).astype(np.uint64))
                % self.n_bins
            )
            source_bins = (
                empty_bins[:, None]
                + (probes.astype(int) - all_bins)[empty_bins % self.n_bins]
            )
            source_bins = source_bins[
                np.arange(len(empty_bins)), is_filled[source_bins].argmax(axis=1)
            ]
            min_hashes[empty_bins] = min_hashes[source_bins]
            empty_bins = empty_bins[~is_filled[source_bins]]
            n_attempts = n_attempts + len(attempts)


def with_fingerprints(docs: DataFrame, hasher: MinHasher | None = None) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's ``text`` alone."""
    return docs.withColumn(
        "fingerprint", (hasher or MinHasher()).fingerprint(col("text"))
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hexadecimal string."""
    return array_join(transform(fingerprint, hex_digits), "")
