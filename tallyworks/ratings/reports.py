"""Rating reports by movie, genre, month and viewer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_distinct,
    desc,
    grouping_id,
    lag,
    lit,
    percentile,
    sqrt,
    when,
    zeroifnull,
)

from tallyworks.functions.numbers import safe_divide
from tallyworks.functions.times import SECOND, utc_month
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.ratings.catalogue import explode_genres, get_titles, with_titles
from tallyworks.ratings.viewers import (
    join_viewers,
    weighted_count,
    weighted_rate_totals,
)


def movie_means(ratings: DataFrame) -> DataFrame:
    """Return ``(movie_id, avg_rate, rate_cnt)``. Null ratings are counted but not averaged."""
    return ratings.groupBy("movie_id").agg(
        avg("rate").alias("avg_rate"), F.count("*").alias("rate_cnt")
    )


def movie_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating counts, mean, median and standard deviation for each movie.

    Includes unrated movies and those missing from ``movies``. The statistics are computed from
    a histogram of at most 256 rating values per movie.
    """
    ratings = ratings.filter(col("movie_id").isNotNull())
    rate = col("rate")
    count = col("count").cast("decimal(18,0)")
    n_rates = F.sum(when(rate.isNotNull(), count))
    rate_sum = F.sum(count * rate)
    square_sum = F.sum(count * rate * rate)
    stddev_numerator = sqrt(n_rates * square_sum - rate_sum * rate_sum)
    rating_stats = (
        ratings.groupBy("movie_id", "rate")
        .count()
        .groupBy("movie_id")
        .agg(
            F.sum("count").alias("rate_cnt"),
            safe_divide(rate_sum, n_rates).alias("avg_rate"),
            percentile("rate", 0.5, col("count")).alias("median_rate"),
            safe_divide(stddev_numerator, n_rates).alias("stddev_rate"),
        )
    )
    rater_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_raters")
    )
    titles = get_titles(movies).withColumn("listed", lit(True))
    return titles.join(
        rating_stats.join(rater_counts, "movie_id"), "movie_id", "full"
    ).select(
        "movie_id",
        col("listed").isNotNull().alias("listed"),
        "movie_name",
        zeroifnull("rate_cnt").alias("rate_cnt"),
        zeroifnull("n_raters").alias("n_raters"),
        "avg_rate",
        "median_rate",
        "stddev_rate",
    )


def demographic_cube(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Compute the rating count and mean by movie, sex and age, with all subtotals.

    ``level`` is the grouping ID, which distinguishes subtotals from nulls in the data. It is a
    bitmask of the rolled-up dimensions: 4 for movie, 2 for sex and 1 for age.
    """
    dimensions = ["movie_id", "sex", "age"]
    # The cube expands each input row into eight, so pre-aggregate at the finest grain.
    pre_aggregated = (
        join_viewers(ratings, viewers, "sex", "age")
        .groupBy(*dimensions)
        .agg(weighted_count().alias("rate_cnt"), *weighted_rate_totals())
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("rate_cnt").alias("rate_cnt"),
        safe_divide(F.sum("rate_sum"), F.sum("n_rates")).alias("avg_rate"),
    )
    return cube.select("level", *dimensions, "rate_cnt", "avg_rate")


def top_per_genre(
    ratings: DataFrame, movies: DataFrame, count_threshold: int = 50, k: int = 10
) -> DataFrame:
    """Return each genre's ``k`` top-rated movies with more than ``count_threshold`` ratings."""
    eligible_movies = movie_means(ratings).filter(
        (col("rate_cnt") > count_threshold) & col("avg_rate").isNotNull()
    )
    top_movies = top_k_per_group(
        explode_genres(movies).join(eligible_movies, "movie_id"),
        ["genre"],
        [desc("avg_rate"), "movie_id"],
        k,
    )
    return with_titles(top_movies, movies).select(
        "genre", "place", "movie_id", "movie_name", "avg_rate", "rate_cnt"
    )


def rating_gap(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame, count_threshold: int = 50
) -> DataFrame:
    """Compute women's mean rating minus men's for each movie.

    Only movies with more than ``count_threshold`` ratings from each group are included.
    """

    def count_and_mean(sex: str) -> list[Column]:
        weight = when(col("sex") == sex, col("copies"))
        return [
            F.sum(weight).alias(f"cnt_{sex.lower()}"),
            safe_divide(F.sum(weight * col("rate")), F.sum(weight)).alias(
                f"avg_{sex.lower()}"
            ),
        ]

    non_null_ratings = ratings.filter(
        col("movie_id").isNotNull() & col("rate").isNotNull()
    )
    gaps = (
        join_viewers(non_null_ratings, viewers.filter(col("sex").isin("M", "F")), "sex")
        .groupBy("movie_id")
        .agg(*count_and_mean("M"), *count_and_mean("F"))
        .filter((col("cnt_m") > count_threshold) & (col("cnt_f") > count_threshold))
        .withColumn("gap", col("avg_f") - col("avg_m"))
    )
    return with_titles(gaps, movies).select(
        "movie_id", "movie_name", "cnt_m", "avg_m", "cnt_f", "avg_f", "gap"
    )


def rating_history(ratings: DataFrame) -> DataFrame:
    """Compute each movie's monthly, cumulative and previous-month mean rating by UTC month."""
    month = utc_month(col("times").cast("bigint") * SECOND).alias("month")
    monthly_stats = (
        ratings.dropna(subset=["movie_id", "rate", "times"])
        .groupBy("movie_id", month)
        .agg(F.count("*").alias("rate_cnt"), F.sum("rate").alias("rate_sum"))
        .withColumn("avg_rate", col("rate_sum") / col("rate_cnt"))
    )
    window = Window.partitionBy("movie_id").orderBy("month")
    is_consecutive_month = lag("month").over(window) == add_months("month", -1)
    return monthly_stats.select(
        "movie_id",
        "month",
        "rate_cnt",
        "avg_rate",
        F.sum("rate_cnt").over(window).alias("total_cnt"),
        (F.sum("rate_sum").over(window) / F.sum("rate_cnt").over(window)).alias(
            "total_avg"
        ),
        when(is_consecutive_month, lag("avg_rate").over(window)).alias("previous_avg"),
    )


def viewer_favourites(votes: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's ``k`` top-rated movies, with each movie's overall mean and vote count."""
    movie_stats = with_titles(movie_means(votes), movies).withColumnRenamed(
        "rate_cnt", "n_raters"
    )
    top_k = top_k_per_group(votes, ["user_id"], [desc("rate"), "movie_id"], k)
    return lookup_join(
        top_k.withColumnRenamed("rate", "own_rate"), movie_stats, "movie_id"
    ).select(
        "user_id", "place", "movie_id", "movie_name", "own_rate", "avg_rate", "n_raters"
    )
