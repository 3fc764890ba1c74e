"""Exact item-item cosine similarity between movies, based on their votes.

The pairwise dot products form the Gram matrix of the vote matrix. A self-join on votes would
shuffle one row for every pair of movies that a user rated. Instead, the multiplication is split
into tiles, each covering two movie blocks and one user shard. A task streams a tile in batches
and accumulates its sums in a fixed-size array. This limits skew by spreading highly active users
across blocks and popular movies across shards.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)

from tallyworks.functions.numbers import hash_bucket
from tallyworks.operators.joins import broadcast_if_small, lookup_join
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.ratings.votes import VOTE_KEY
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

MOVIES_PER_BLOCK = 1_024
VOTES_PER_TILE = 4_000_000

_PRODUCTS_PER_STEP = 2**16
_SUMS_SCHEMA = "number bigint, other_number bigint, n_common bigint, product bigint"

_Batches = Iterator[pa.RecordBatch]


def find_similar_movies(
    votes: DataFrame,
    k: int = 10,
    min_common: int = 5,
    movies_per_block: int = MOVIES_PER_BLOCK,
    votes_per_tile: int = VOTES_PER_TILE,
) -> DataFrame:
    """Return each movie's ``k`` most similar movies with at least ``min_common`` common raters.

    ``votes`` is scanned twice. ``movies_per_block`` and ``votes_per_tile`` control task size and
    do not affect the result.
    """
    votes = votes.select(*VOTE_KEY, "rate")
    rate = col("rate").cast("bigint")
    movie_stats = materialize(
        votes.groupBy("movie_id")
        .agg(
            count("*").alias("n_votes"),
            F.sum(rate * rate).cast("double").alias("squares"),
        )
        .filter(col("n_votes") >= min_common),
        "movies",
    )
    n_movies, n_votes = movie_stats.agg(
        count("*"), zeroifnull(F.sum("n_votes"))
    ).first()
    n_blocks = max(1, math.ceil(n_movies / movies_per_block))
    n_shards = max(1, math.ceil(2 * n_votes / n_blocks / votes_per_tile))

    # Index the movies so that divmod(movie_index, n_blocks) gives (slot, block).
    block = hash_bucket("movie_id", n_blocks)
    slot = (
        row_number().over(Window.partitionBy(block).orderBy("movie_id")).cast("bigint")
        - 1
    )
    movie_index = (slot * n_blocks + block).alias("number")
    indexed_movies = materialize(
        movie_stats.select("movie_id", movie_index, "squares"), "movies"
    )
    n_slots = indexed_movies.agg(zeroifnull(F.max("number"))).first()[0] // n_blocks + 1
    indexed_movies = broadcast_if_small(indexed_movies, n_movies)

    def get_partition_count(n_rows: int) -> int:
        return max(
            get_shuffle_partitions(votes.sparkSession),
            math.ceil(n_rows / votes_per_tile),
        )

    eligible_votes = votes.join(indexed_movies, "movie_id").select(
        "user_id", "number", "rate"
    )
    tiles = _build_tiles(
        eligible_votes, n_blocks, n_shards, get_partition_count(4 * n_votes)
    )
    n_tiles = math.comb(n_blocks + 1, 2) * n_shards
    n_partitions = min(n_tiles, get_partition_count(n_votes * n_blocks))
    partitioned = tiles.repartitionById(
        n_partitions, pmod("tile", lit(n_partitions)).cast("int")
    )
    # With a single shard, per-tile counts are final, so min_common can be applied in each tile.
    multiply = _make_tile_multiplier(
        n_blocks, n_slots, min_common if n_shards == 1 else 1
    )
    sums = partitioned.sortWithinPartitions("tile", "user_id").mapInArrow(
        multiply, _SUMS_SCHEMA
    )
    scored_pairs = (
        _aggregate_pair_sums(sums, min_common)
        .join(indexed_movies, "number")
        .join(
            indexed_movies.toDF("other_id", "other_number", "other_squares"),
            "other_number",
        )
        .withColumn(
            "similarity", col("product") / sqrt(col("squares") * col("other_squares"))
        )
    )
    order_by = [F.round("similarity", 9).desc(), "other_id"]
    return top_k_per_group(scored_pairs, ["movie_id"], order_by, k).select(
        "movie_id", "place", "other_id", "n_common", "similarity"
    )


def _build_tiles(
    votes: DataFrame, n_blocks: int, n_shards: int, n_partitions: int
) -> DataFrame:
    """Return one row per tile, user and block, with ``numbers`` and ``rates`` in index order."""
    block_votes = (
        votes.withColumn("block", col("number") % n_blocks)
        .filter(col("user_id").isNotNull())
        .repartition(n_partitions, "user_id", "block")
        .groupBy("user_id", "block")
        .agg(sort_array(collect_list(struct("number", "rate"))).alias("votes"))
    )
    # Replicate votes only to tiles where the same user also has a vote in the other block.
    user_blocks = block_votes.groupBy("user_id").agg(
        collect_list("block").alias("user_blocks")
    )
    paired = lookup_join(block_votes, user_blocks, "user_id")
    paired = paired.withColumn("other", explode("user_blocks"))
    low_block = least("block", "other")
    high_block = greatest("block", "other")
    block_pair_id = shiftright(high_block * (high_block + 1), 1) + low_block
    return paired.select(
        (block_pair_id * n_shards + hash_bucket("user_id", n_shards)).alias("tile"),
        low_block.alias("low_block"),
        high_block.alias("high_block"),
        "user_id",
        col("votes.number").alias("numbers"),
        col("votes.rate").alias("rates"),
    )


def _aggregate_pair_sums(tile_sums: DataFrame, min_common: int) -> DataFrame:
    """Return each qualifying pair's common rater count and dot product, in both directions."""
    pairs = (
        tile_sums.groupBy("number", "other_number")
        .agg(F.sum("n_common").alias("n_common"), F.sum("product").alias("product"))
        .filter(col("n_common") >= min_common)
    )
    swapped_cols = col("other_number").alias("number"), col("number").alias(
        "other_number"
    )
    symmetric_pairs = inline(
        array(struct("number", "other_number"), struct(*swapped_cols))
    )
    return pairs.select(symmetric_pairs, "n_common", "product")


def _make_tile_multiplier(
    n_blocks: int, n_slots: int, min_common: int
) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInArrow`` function that sums rating products within each tile.

    Its input must be sorted by tile and user.
    """

    def rechunk_batches(batches: _Batches) -> Iterator[pa.Table]:
        """Rechunk batches so that no chunk spans tiles or splits a user's rows."""
        pending = []
        for batch in batches:
            table = pa.concat_tables([*pending, pa.table(batch)])
            tile_ids = table["tile"].to_numpy()
            user_ids = table["user_id"].to_numpy()
            last_group_start = np.argmax(
                (tile_ids == tile_ids[-1]) & (user_ids == user_ids[-1])
            )
            boundaries = np.unique(
                [0, *(np.flatnonzero(np.diff(tile_ids)) + 1), last_group_start]
            )
            yield from (table[start:end] for start, end in pairwise(boundaries))
            pending = [table[last_group_start:]]
        yield from pending

    def accumulate_products(
        chunk: pa.Table, blocks: list[int], sums: np.ndarray
    ) -> None:
        lengths = pc.list_value_length(chunk["numbers"]).to_numpy()
        user_ids = np.repeat(chunk["user_id"].to_numpy(), lengths)
        rate = pc.list_flatten(chunk["rates"]).to_numpy().astype(np.int64)
        slot, block = np.divmod(pc.list_flatten(chunk["numbers"]).to_numpy(), n_blocks)
        is_low = block == blocks[0]
        is_high = block == blocks[1]
        row = slot[is_low]
        column = slot[is_high]
        low_rate = rate[is_low]
        high_rate = rate[is_high]

        # Pair each low-block vote with the same user's high-block votes, which are contiguous.
        # On diagonal tiles, where the two blocks are the same, pair it only with later votes.
        end = np.searchsorted(user_ids[is_high], user_ids[is_low], side="right")
        if blocks[0] == blocks[1]:
            pair_counts = end - np.arange(1, len(row) + 1)
        else:
            pair_counts = end - np.searchsorted(
                user_ids[is_high], user_ids[is_low], side="left"
            )

        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PRODUCTS_PER_STEP)) + 1
        )
        for step in map(slice, [0, *boundaries], [*boundaries, None]):
            n_pairs = pair_counts[step]
            high_idx = np.arange(n_pairs.sum()) + np.repeat(
                end[step] - np.cumsum(n_pairs), n_pairs
            )
            flat_idx = np.repeat(row[step] * n_slots, n_pairs) + column[high_idx]
            np.add.at(sums[0], flat_idx, 1)
            np.add.at(
                sums[1],
                flat_idx,
                np.repeat(low_rate[step], n_pairs) * high_rate[high_idx],
            )

    def get_tile_key(chunk: pa.Table) -> list[int]:
        return [chunk[name][0].as_py() for name in ("tile", "low_block", "high_block")]

    def multiply_tiles(batches: _Batches) -> _Batches:
        for (_, *blocks), chunks in groupby(rechunk_batches(batches), get_tile_key):
            sums = np.zeros((2, n_slots * n_slots), dtype=np.int64)
            for chunk in chunks:
                accumulate_products(chunk, blocks, sums)
            qualifying_idx = np.flatnonzero(sums[0] >= max(min_common, 1))
            yield pa.record_batch(
                {
                    "number": qualifying_idx // n_slots * n_blocks + blocks[0],
                    "other_number": qualifying_idx % n_slots * n_blocks + blocks[1],
                    "n_common": sums[0, qualifying_idx],
                    "product": sums[1, qualifying_idx],
                }
            )

    return multiply_tiles
