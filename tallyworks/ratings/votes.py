"""Deduplicate ratings to one vote per user and movie, for use by models and live lists.

A rating is *valid* if it has both IDs and a ``rate`` from 1 to 5. A *vote* is the latest valid
rating for a user-movie pair. Null timestamps sort as oldest, and ties go to the higher rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, shiftleft, shiftright

from tallyworks.operators.placement import repartition_by_keys

LOWEST_RATE, HIGHEST_RATE = 1, 5
MIN_LIKE_RATING = 4
VOTE_KEY = ["user_id", "movie_id"]

# Sorts before every 32-bit timestamp.
_NULL_TIME_SENTINEL = -(2**31) - 1
_RATE_BITS = 3


def is_valid_rating() -> Column:
    """Return whether a rating has both IDs and a ``rate`` from 1 to 5; never null."""
    has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return (
        has_ids
        & col("rate").isNotNull()
        & col("rate").between(LOWEST_RATE, HIGHEST_RATE)
    )


def is_like() -> Column:
    """Return whether a rating is 4 or 5."""
    return col("rate").between(MIN_LIKE_RATING, HIGHEST_RATE)


def encode_rating_sort_key(preferred: Column) -> Column:
    """Pack a valid rating into an integer that sorts by time, then ``preferred``, then ``rate``.

    Spark can use hash aggregation for the max of an integer, whereas a struct requires a sort.
    """
    timestamp = coalesce(col("times").cast("bigint"), lit(_NULL_TIME_SENTINEL))
    preferred_bit = shiftleft(preferred.cast("int"), _RATE_BITS)
    return shiftleft(timestamp, _RATE_BITS + 1) + preferred_bit + col("rate")


def decode_rating_sort_key(sort_key: Column) -> list[Column]:
    """Unpack a key from :func:`encode_rating_sort_key` into ``rate``, ``times``, ``preferred``."""
    return [
        sort_key.bitwiseAND(2**_RATE_BITS - 1).cast("tinyint").alias("rate"),
        nullif(shiftright(sort_key, _RATE_BITS + 1), lit(_NULL_TIME_SENTINEL))
        .cast("int")
        .alias("times"),
        (sort_key.bitwiseAND(2**_RATE_BITS) != 0).alias("preferred"),
    ]


def get_latest_votes(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie as ``(user_id, movie_id, rate, times)``."""
    max_sort_key = F.max(encode_rating_sort_key(lit(False))).alias("latest")
    valid_ratings = repartition_by_keys(
        ratings.filter(is_valid_rating()), ratings.count(), *VOTE_KEY
    )
    votes = valid_ratings.groupBy(*VOTE_KEY).agg(max_sort_key)
    return votes.select(*VOTE_KEY, *decode_rating_sort_key(col("latest"))).drop(
        "preferred"
    )


def train_test_split(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split votes into train and test sets, holding out timestamps divisible by 5 (about 20%)."""
    is_held_out = (col("times") % 5).eqNullSafe(0)
    return votes.filter(~is_held_out), votes.filter(is_held_out)
