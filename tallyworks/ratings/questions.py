"""Queries for the three standard rating questions.

Inputs are not deduplicated: duplicate ratings count, and a user or movie listed twice counts
twice. Null or unknown ids match nothing in joins. Means ignore null ratings, and every top-k query
breaks ties deterministically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
)

from tallyworks.functions.numbers import safe_divide
from tallyworks.operators.joins import broadcast_if_small, lookup_join
from tallyworks.ratings.tables import RatingDatabase
from tallyworks.ratings.viewers import join_viewers, weighted_count, weighted_mean_rate
from tallyworks.workspace import materialize

# Default movie for the average-rating-by-age query.
FEATURED_MOVIE_ID = 2116


def average_rating_by_attribute(
    ratings: DataFrame,
    viewers: DataFrame,
    movie_id: int = FEATURED_MOVIE_ID,
    group_col: str = "age",
) -> DataFrame:
    """Return a movie's ``avg_rate`` by a viewers column, sorted by it ascending, nulls first."""
    joined = join_viewers(
        ratings.filter(col("movie_id") == movie_id), viewers, group_col
    )
    return (
        joined.groupBy(group_col)
        .agg(weighted_mean_rate().alias("avg_rate"))
        .orderBy(group_col)
    )


def get_frequently_rated_movies(
    ratings: DataFrame, viewers: DataFrame, sex: str, more_than: int
) -> DataFrame:
    """Return ``(movie_id, avg_rate, rate_cnt)`` for one sex, where ``rate_cnt > more_than``."""
    return (
        join_viewers(ratings, viewers.filter(col("sex") == sex))
        .groupBy("movie_id")
        .agg(weighted_mean_rate().alias("avg_rate"), weighted_count().alias("rate_cnt"))
        .filter(col("rate_cnt") > more_than)
    )


def get_top_rated_movies(
    ratings: DataFrame,
    viewers: DataFrame,
    movies: DataFrame,
    sex: str = "M",
    more_than: int = 50,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` frequently rated catalogue movies for one sex, highest mean first."""
    return (
        movies.join(
            get_frequently_rated_movies(ratings, viewers, sex, more_than), "movie_id"
        )
        .orderBy(desc_nulls_last("avg_rate"), "movie_id", asc_nulls_last("movie_name"))
        .limit(k)
        .select(lit(sex).alias("sex"), "movie_name", "avg_rate", "rate_cnt")
    )


def get_most_active_viewer(
    ratings: DataFrame, viewers: DataFrame, sex: str = "F"
) -> DataFrame:
    """Return ``(user_id, rate_cnt)`` for the viewer of the given sex with the most ratings.

    Ties are broken by lowest user id.
    """
    counts = join_viewers(
        ratings.groupBy("user_id").count(), viewers.filter(col("sex") == sex)
    )
    return (
        counts.select("user_id", (col("count") * col("copies")).alias("rate_cnt"))
        .orderBy(desc("rate_cnt"), "user_id")
        .limit(1)
    )


def filter_ratings_by_sex(
    ratings: DataFrame, viewers: DataFrame, sex: str
) -> DataFrame:
    """Keep ratings whose user has any viewers row of the given sex, without duplicating them."""
    user_ids = viewers.filter(col("sex") == sex).select("user_id").distinct()
    return lookup_join(ratings, user_ids, "user_id", "left_semi")


def get_highest_ratings(ratings: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest ratings, breaking ties by lowest movie id, then lowest user id."""
    order = [
        desc_nulls_last("rate"),
        asc_nulls_last("movie_id"),
        asc_nulls_last("user_id"),
    ]
    return ratings.select("user_id", "movie_id", "rate").orderBy(*order).limit(k)


def compute_top_pick_means(
    candidates: DataFrame, ratings: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Return ``(movie_name, avg_rate)`` over all ratings of the movies in the top ``k`` candidates.

    Movies with the same title are aggregated together. A movie that appears twice in the top ``k``
    or in ``movies`` has double weight.
    """
    pick_counts = (
        get_highest_ratings(candidates, k)
        .groupBy("movie_id")
        .agg(count("*").alias("n_picks"))
    )
    rating_totals = (
        ratings.join(broadcast_if_small(pick_counts, k), "movie_id")
        .groupBy("movie_id", "n_picks")
        .agg(F.sum("rate").alias("rate_sum"), count("rate").alias("n_rates"))
    )
    weight = col("n_picks")
    mean = safe_divide(F.sum(col("rate_sum") * weight), F.sum(col("n_rates") * weight))
    joined = movies.join(broadcast_if_small(rating_totals, k), "movie_id")
    return joined.groupBy("movie_name").agg(mean.alias("avg_rate"))


def get_top_rater_favourites(
    ratings: DataFrame,
    viewers: DataFrame,
    movies: DataFrame,
    sex: str = "F",
    k: int = 10,
) -> DataFrame:
    """Return overall means by title for the top ``k`` ratings of that sex's most active viewer."""
    top_rater = broadcast(get_most_active_viewer(ratings, viewers, sex))
    return compute_top_pick_means(
        ratings.join(top_rater, "user_id", "left_semi"), ratings, movies, k
    )


def get_segment_favourites(
    ratings: DataFrame,
    viewers: DataFrame,
    movies: DataFrame,
    sex: str = "F",
    k: int = 10,
) -> DataFrame:
    """Return overall means by title for the top ``k`` ratings across all viewers of that sex."""
    return compute_top_pick_means(
        filter_ratings_by_sex(ratings, viewers, sex), ratings, movies, k
    )


def answer_questions(database: RatingDatabase) -> DataFrame:
    """Return all three answers as ``(question, label, avg_rate, rate_cnt)``.

    ``label`` is either an age or a movie title.
    """
    # The queries scan the ratings five times in total, so materialize to parse the text only once.
    ratings = materialize(
        database.ratings.select("user_id", "movie_id", "rate"), "ratings"
    )
    users, movies = database.users, database.movies
    title = col("movie_name").alias("label")
    by_age = average_rating_by_attribute(ratings, users).select(
        lit(1).alias("question"), col("age").cast("string").alias("label"), "avg_rate"
    )
    top_rated = get_top_rated_movies(ratings, users, movies).select(
        lit(2).alias("question"), title, "avg_rate", "rate_cnt"
    )
    favourites = get_top_rater_favourites(ratings, users, movies).select(
        lit(3).alias("question"), title, "avg_rate"
    )
    return by_age.unionByName(top_rated, allowMissingColumns=True).unionByName(
        favourites, allowMissingColumns=True
    )
