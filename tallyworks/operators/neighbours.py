"""Approximate nearest neighbours of unit vectors, via an equi-join on inverted file (IVF) cells."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.operators.matching import (
    CANDIDATES_PER_BLOCK,
    QUERIES_PER_SHARD,
    make_top_k_matcher,
)
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

CANDIDATES_PER_CELL = 1_024
N_PROBES = 8
# Limits the data collected to the driver. Past this limit, cells grow and are joined in tiles.
MAX_CENTROIDS = 65_536

_SCORES_PER_STEP = 2**22


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidates_per_cell: int = CANDIDATES_PER_CELL,
    n_probes: int = N_PROBES,
) -> DataFrame:
    """Find the top ``k`` ``(candidate, vector)`` per ``(seeker, vector)``, excluding self-matches.

    Returns ``(seeker, candidate, score, place)`` with exact dot products. Each candidate is assigned
    to the cell of its nearest centroid, and each query probes its ``n_probes`` nearest cells.
    Centroids are sampled from the candidates, so they follow the same distribution.
    """
    n_centroids = min(
        MAX_CENTROIDS, math.ceil(candidates.count() / candidates_per_cell)
    )
    sample = (
        candidates.orderBy(xxhash64("candidate"))
        .limit(n_centroids)
        .select("vector")
        .collect()
    )
    centroids = np.array([row.vector for row in sample], np.float32)
    candidate_cells = materialize(_assign_to_cells(candidates, centroids, 1), "members")
    query_cells = materialize(
        _assign_to_cells(queries, centroids, min(n_probes, n_centroids)), "visitors"
    )

    def count_buckets(df: DataFrame, bucket_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / bucket_size).alias(output_col))

    block_counts = count_buckets(candidate_cells, CANDIDATES_PER_BLOCK, "block")
    grid = materialize(
        block_counts.join(
            count_buckets(query_cells, QUERIES_PER_SHARD, "shard"), "cell"
        ),
        "grid",
    )

    def assign_tiles(
        df: DataFrame, id_col: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucketed = df.join(grid, "cell").withColumn(
            bucket_col, pmod(xxhash64(id_col), bucket_col)
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    query_tiles = assign_tiles(query_cells, "seeker", "shard", "block").withColumn(
        "excluded", array("seeker")
    )
    candidate_tiles = assign_tiles(
        candidate_cells, "candidate", "block", "shard"
    ).withColumnRenamed("vector", "offer")
    match_top_k = make_top_k_matcher(k)
    tile_keys = ["cell", "block", "shard"]

    def match_tile(tile: pa.Table) -> pa.Table:
        is_candidate = tile["offer"].is_valid()
        return match_top_k(
            tile.filter(pc.invert(is_candidate)), tile.filter(is_candidate)
        )

    schema = StructType([queries.schema["seeker"], candidates.schema["candidate"]])
    tile_matches = (
        query_tiles.unionByName(candidate_tiles, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(queries.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(match_tile, schema.add("score", "double"))
    )
    return top_k_per_group(tile_matches, ["seeker"], [desc("score"), "candidate"], k)


def _assign_to_cells(df: DataFrame, centroids: np.ndarray, n_cells: int) -> DataFrame:
    """Replicate each row for its ``n_cells`` nearest centroids, adding their index as ``cell``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if n_cells else ():
            for offset in range(
                0, len(batch), chunk_size := _SCORES_PER_STEP // len(centroids)
            ):
                chunk = batch.slice(offset, chunk_size)
                vectors = (
                    pc.list_flatten(chunk["vector"]).to_numpy().reshape(len(chunk), -1)
                )
                cell_ids = np.argpartition(vectors @ centroids.T, -n_cells)[
                    :, -n_cells:
                ]
                replicated = chunk.take(np.repeat(np.arange(len(chunk)), n_cells))
                yield replicated.append_column("cell", pa.array(cell_ids.ravel()))

    return df.mapInArrow(assign_batches, StructType([*df.schema]).add("cell", "long"))
