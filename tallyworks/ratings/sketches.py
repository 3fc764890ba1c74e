"""Approximate audience overlap between genres, using one bounded-size theta sketch per genre."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import number_rows
from tallyworks.ratings.catalogue import explode_genres
from tallyworks.ratings.votes import is_like

# A theta sketch of 2^14 hashes: at most 256 KiB, and a standard error of 0.8% of the union.
SKETCH_BITS = 14


def build_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(genre, audience)``, a sketch of the users who rated a movie in the genre 4 or 5."""
    likes = ratings.filter(is_like() & col("user_id").isNotNull())
    audience = theta_sketch_agg("user_id", SKETCH_BITS).alias("audience")
    return (
        lookup_join(likes, explode_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(audience)
    )


def estimate_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres."""
    numbered = number_rows(sketches, [], ["genre"], "number")
    left = numbered.select(
        "number", col("genre").alias("genre_a"), col("audience").alias("a")
    )
    right = numbered.filter(col("number") > 1).select(
        explode(sequence(lit(1), col("number") - 1)).alias("number"),
        col("genre").alias("genre_b"),
        col("audience").alias("b"),
    )
    n_union = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    n_intersection = least(theta_sketch_estimate(theta_intersection("a", "b")), n_union)
    return left.join(right, "number").select(
        "genre_a",
        "genre_b",
        n_union.alias("approx_either"),
        n_intersection.alias("approx_both"),
    )
