"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking.

When split into ``distance + k`` blocks, two fingerprints within ``distance`` bits match on at least
``k`` whole blocks. Fingerprints are therefore joined on each combination of ``k`` blocks, and the
Hamming distance is verified (Manku, Jain and Das Sarma, WWW 2007). ``k`` grows with the corpus to
keep false-positive candidates rare; the result is exact for every ``k``.

Identical fingerprints are deduplicated first, skewed buckets are joined in tiles of bounded size,
and each task emits only a spanning forest of the edges it finds.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyworks.llm.arrays import sizes_to_offsets, first_occurrence_indices
from tallyworks.llm.texts import WordSpans, apply_text_udf
from tallyworks.operators.components import connected_components, union_nodes
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.placement import group_round_robin
from tallyworks.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIDE = 1_024

_SEED = 42
_ROWS_PER_GROUP = 200_000
_EXPECTED_BUCKET_SIZE = 8
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by per-bit majority vote over shingle hashes, including repeats.

    The words of a shingle are ASCII-lowercased, joined by single spaces and hashed with XXH64. Tied
    bits are unset. Null texts and texts without words return zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> np.ndarray:
        words = WordSpans([text.lower() for text in texts])
        counts, starts, stops = words.shingles(shingle_words)
        votes = _count_bits(
            words.joined_hashes(starts, stops, _SEED), sizes_to_offsets(counts)
        )
        return np.packbits(2 * votes > counts[:, None], bitorder="little").view("<i8")

    return apply_text_udf(text, compute_fingerprints, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, labelling components by minimum ``doc_id``.

    Texts without words are matched like any others, and duplicate rows get identical results. Rows
    with a null id are included; ``component_id`` is null only if every id in the component is null.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", fingerprint), "simhashes")
    groups = _min_per_component(fingerprints, col("doc_id"), max_distance)
    return lookup_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, by lowest ``doc_id`` with nulls last."""
    row_key = struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("digest"),
    ).alias("identity")
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(row_key, fingerprint), "simhashes")
    groups = _min_per_component(fingerprints, col("identity"), max_distance)
    min_keys = groups.filter(col("own") == col("least")).select(
        col("own").alias("identity")
    )

    canonical = docs.select(row_key, struct("*").alias("row")).join(
        min_keys, "identity", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return (
        canonical.withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .select("row.*")
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges ``(a, b)`` with the connectivity of all distinct pairs within the distance."""
    n_fingerprints = fingerprints.count()
    masks = block_masks(max_distance, n_fingerprints)
    mask = explode(array(*[lit(mask).cast("bigint") for mask in masks])).alias("mask")
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    bucketed = fingerprints.select("fingerprint", mask).select("fingerprint", bucket)

    part_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / tile_side).alias("n_parts")
    )
    skewed_buckets = materialize(
        part_counts.filter(col("n_parts") > 1), "crowded-buckets"
    )
    # Salt skewed buckets into parts and compare each pair of parts in its own tile.
    salt = pmod(xxhash64("fingerprint"), "n_parts")
    tile = xxhash64("bucket", least(salt, "other"), greatest(salt, "other"))
    tiles = (
        bucketed.join(skewed_buckets, "bucket", "left")
        .fillna({"n_parts": 1})
        .withColumn("other", explode(sequence(lit(0), col("n_parts") - 1)))
        .filter((col("other") != salt) | (col("n_parts") == 1))
        .select("fingerprint", tile.alias("tile"))
    )
    n_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_groups = max(n_cores, math.ceil(tiles.count() / _ROWS_PER_GROUP))
    return group_round_robin(tiles, pmod("tile", lit(n_groups))).applyInArrow(
        lambda table: _join_tiles(table, max_distance), "a bigint, b bigint"
    )


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed 64-bit masks; any pair within ``max_distance`` matches under at least one."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")

    def estimate_cost(n_matching: int) -> float:
        n_blocks = max_distance + n_matching
        bucket_size = n_fingerprints / 2 ** (64 * n_matching / n_blocks)
        return math.comb(n_blocks, n_matching) * (_EXPECTED_BUCKET_SIZE + bucket_size)

    n_matching = min(range(1, 9), key=estimate_cost)
    blocks = np.array_split(
        1 << np.arange(64, dtype=np.int64), max_distance + n_matching
    )
    return [
        int(np.concatenate(subset).sum()) for subset in combinations(blocks, n_matching)
    ]


def _count_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in the hashes between consecutive offsets.

    Eight bits are counted at once in one-byte counters (SWAR), over chunks too short to overflow.
    """
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    chunk_counts = np.zeros((len(chunk_offsets), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(
            hashes >> bit & _LOWEST_BIT_OF_EACH_BYTE, chunk_offsets[:-1]
        )
        chunk_counts[1:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    prefix_sums = chunk_counts.reshape(-1, 64).cumsum(axis=0)
    return np.diff(prefix_sums[np.searchsorted(chunk_offsets, offsets)], axis=0)


def _min_per_component(df: DataFrame, value: Column, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint``, its ``own`` minimum and its component's (``least``)."""
    nodes = materialize(
        df.groupBy("fingerprint").agg(F.min(value).alias("own")), "classes"
    )
    components = connected_components(build_hamming_edges(nodes, max_distance))
    labelled = nodes.join(components, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "own", coalesce("component", "fingerprint").alias("component")
    )
    component_mins = labelled.groupBy("component").agg(F.min("own").alias("least"))
    return lookup_join(labelled, component_mins, "component").drop("component")


def _join_tiles(table: pa.Table, max_distance: int) -> pa.Table:
    """Self-join each tile by sorting on tile and comparing rows at increasing offsets."""
    order = np.argsort(table["tile"].to_numpy())
    tiles = table["tile"].to_numpy()[order]
    fingerprints = table["fingerprint"].to_numpy()[order]
    tile_ends = np.searchsorted(tiles, tiles, "right")
    bits = fingerprints.view(np.uint64)
    nodes = first_occurrence_indices(fingerprints)
    roots = np.arange(len(fingerprints))
    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[left + offset < tile_ends[left]]):
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        union_nodes(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table({"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]})
