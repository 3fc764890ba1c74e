"""Exact top-k inner product search between two sets of vectors."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, desc, explode, lit, sequence
from pyspark.sql.types import StructType

from tallyworks.functions.numbers import hash_bucket
from tallyworks.operators.placement import group_round_robin
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.session import get_shuffle_partitions

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_SHARD = 100_000


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    excluded_pairs: DataFrame,
    k: int,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Find the exact top ``k`` candidates by dot product for each query.

    Takes ``(seeker, vector)`` queries, ``(candidate, vector)`` candidates and the distinct
    ``(seeker, candidate)`` pairs to exclude. Returns ``(seeker, candidate, score, place)``.

    Each task multiplies one query shard by one candidate block, both of bounded size, and emits
    only each query's top matches. Nothing is broadcast and the full score matrix is never built.
    """
    n_blocks = max(1, math.ceil(candidates.count() / candidates_per_block))
    min_shards = math.ceil(get_shuffle_partitions(queries.sparkSession) / n_blocks)
    n_shards = max(min_shards, math.ceil(queries.count() / QUERIES_PER_SHARD))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    shard_id = hash_bucket("seeker", n_shards)
    block_id = hash_bucket("candidate", n_blocks)
    exclusions_by_block = excluded_pairs.groupBy("seeker", block_id.alias("block")).agg(
        collect_list("candidate").alias("excluded")
    )
    query_tiles = (
        queries.withColumn("shard", shard_id)
        .withColumn("block", explode_range(n_blocks))
        .join(exclusions_by_block, ["seeker", "block"], "left")
    )
    # Spark cannot cogroup inputs that share a column, as they would if both came from one table.
    candidate_blocks = candidates.select(
        "candidate", col("vector").alias("offer"), block_id.alias("block")
    )
    candidate_tiles = candidate_blocks.withColumn("shard", explode_range(n_shards))

    tile_id = col("shard").cast("bigint") * n_blocks + col("block")
    schema = StructType([queries.schema["seeker"], candidates.schema["candidate"]])
    tile_matches = (
        group_round_robin(query_tiles, tile_id)
        .cogroup(group_round_robin(candidate_tiles, tile_id))
        .applyInArrow(make_top_k_matcher(k), schema.add("score", "double"))
    )
    return top_k_per_group(tile_matches, ["seeker"], [desc("score"), "candidate"], k)


def make_top_k_matcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build an Arrow function that finds each query's top ``k`` candidates within a tile."""
    batch_size = 256

    def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
        return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)

    def match_top_k(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        # Sort both inputs so that ties are broken deterministically.
        queries = queries.sort_by("seeker")
        candidates = candidates.sort_by("candidate")
        candidate_ids = candidates["candidate"].combine_chunks()
        empty_columns = {
            "seeker": queries["seeker"][:0],
            "candidate": candidate_ids[:0],
            "score": np.zeros(0),
        }
        results = [pa.table(empty_columns)]
        if len(candidate_ids) == 0:
            return results[0]
        candidate_matrix = to_matrix(candidates["offer"]).T
        n_matches = min(k, len(candidate_ids))
        for offset in range(0, len(queries), batch_size):
            batch = queries.slice(offset, batch_size).combine_chunks()
            scores = to_matrix(batch["vector"]) @ candidate_matrix

            excluded_cols = pc.index_in(
                pc.list_flatten(batch["excluded"]), candidate_ids
            )
            excluded_rows = pc.list_parent_indices(batch["excluded"]).filter(
                excluded_cols.is_valid()
            )
            scores[excluded_rows.to_numpy(), excluded_cols.drop_null().to_numpy()] = (
                -np.inf
            )

            row_indices = np.repeat(np.arange(len(batch)), n_matches)
            col_indices = np.argpartition(scores, -n_matches, axis=1)[
                :, -n_matches:
            ].ravel()
            top_scores = scores[row_indices, col_indices].astype(np.float64)
            matches = {
                "seeker": batch["seeker"].take(row_indices),
                "candidate": candidate_ids.take(col_indices),
            }
            results.append(
                pa.table({**matches, "score": top_scores}).filter(
                    np.isfinite(top_scores)
                )
            )
        return pa.concat_tables(results)

    return match_top_k
