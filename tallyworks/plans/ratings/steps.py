"""Individual steps of the three standard rating queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from tallyworks.operators.joins import fits_in_memory, lookup_join
from tallyworks.ratings import questions
from tallyworks.ratings.feeds import filter_feed_by_table
from tallyworks.ratings.reports import movie_means
from tallyworks.ratings.tables import MOVIES_FORMAT, USERS_FORMAT
from tallyworks.ratings.viewers import join_viewers
from tallyworks.sources.catalog import register_text_table
from tallyworks.sources.datasets import read_dataset, read_datasets
from tallyworks.sources.text import (
    DelimitedFormat,
    Field,
    read_delimited,
    write_delimited,
    write_lines,
)
from tallyworks.workspace import create_scratch_database, new_scratch_path


def delivered_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's user files as typed rows."""
    return read_delimited(
        spark, _write_feed_folder(spark, data_dir, "users"), USERS_FORMAT
    )


def delivered_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feed's movie files as a table and read it from the catalog."""
    table_name = f"{create_scratch_database(spark, 'feed')}.movies"
    register_text_table(
        spark, table_name, _write_feed_folder(spark, data_dir, "movies"), MOVIES_FORMAT
    )
    return spark.table(table_name)


def exported_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the ratings through tab-separated text, preserving nulls."""
    ratings = read_dataset(spark, data_dir, "ratings")
    output_dir = new_scratch_path(spark, "export")
    write_delimited(ratings, output_dir)
    fields = [Field(name, data_type) for name, data_type in ratings.dtypes]
    return read_delimited(spark, output_dir, DelimitedFormat(fields, "\t"))


def featured_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ratings of the featured movie."""
    ratings = read_dataset(spark, data_dir, "ratings")
    return ratings.filter(col("movie_id") == questions.FEATURED_MOVIE_ID)


def ratings_with_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to viewer sex and age, collapsing duplicate viewers into a ``copies`` count."""
    return join_viewers(
        *read_datasets(spark, data_dir, "ratings", "viewers"), "sex", "age"
    )


def ratings_by_men(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to male viewers, broadcasting the viewers to avoid a shuffle if small enough."""
    ratings, viewers = read_datasets(spark, data_dir, "ratings", "viewers")
    male_viewers = (
        viewers.filter(col("sex") == "M")
        .groupBy("user_id")
        .agg(count("*").alias("copies"))
    )
    if fits_in_memory(viewers.count()):
        return ratings.join(broadcast(male_viewers), "user_id")
    return lookup_join(ratings, male_viewers, "user_id")


def ratings_by_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to those from female viewers."""
    return questions.filter_ratings_by_sex(
        *read_datasets(spark, data_dir, "ratings", "viewers"), "F"
    )


def mean_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per movie."""
    return movie_means(read_dataset(spark, data_dir, "ratings")).drop("rate_cnt")


def count_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user, including rows with a null ``rate``."""
    ratings = read_dataset(spark, data_dir, "ratings")
    return ratings.groupBy("user_id").agg(count("*").alias("rate_cnt"))


def often_rated_by_men(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with more than 50 ratings from male viewers."""
    return questions.get_frequently_rated_movies(
        *read_datasets(spark, data_dir, "ratings", "viewers"), "M", 50
    )


def labelled_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a literal ``sex`` column to the result of ``often_rated_by_men``."""
    return often_rated_by_men(spark, data_dir).select(lit("M").alias("sex"), "*")


def titled_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join movie titles to each movie's mean rating and rating count."""
    ratings, movies = read_datasets(spark, data_dir, "ratings", "movies")
    return lookup_join(
        movies.select("movie_id", "movie_name"), movie_means(ratings), "movie_id"
    )


def most_active_woman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the female viewer with the most ratings."""
    return questions.get_most_active_viewer(
        *read_datasets(spark, data_dir, "ratings", "viewers")
    )


def highest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest ratings overall."""
    return questions.get_highest_ratings(read_dataset(spark, data_dir, "ratings"), 10)


def means_of_highest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean rating by title for the movies in the ten highest ratings."""
    ratings, movies = read_datasets(spark, data_dir, "ratings", "movies")
    return questions.compute_top_pick_means(ratings, ratings, movies, 10)


def _write_feed_folder(spark: SparkSession, data_dir: str, table: str) -> str:
    output_dir = new_scratch_path(spark, table)
    write_lines(
        filter_feed_by_table(read_dataset(spark, data_dir, "rating_feed"), table),
        output_dir,
    )
    return output_dir
