"""Deduplicate the movies table into one title and one set of genres per movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, split, trim

from tallyworks.functions.text import ascii_lower
from tallyworks.operators.joins import lookup_join


def get_titles(movies: DataFrame) -> DataFrame:
    """Return one ``(movie_id, movie_name)`` per id, using the first non-null name in byte order."""
    valid_movies = movies.filter(col("movie_id").isNotNull())
    return valid_movies.groupBy("movie_id").agg(F.min("movie_name").alias("movie_name"))


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``movie_name`` (null for unmatched movies) without dropping or duplicating rows."""
    return lookup_join(df, get_titles(movies), "movie_id", "left")


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return distinct ``(movie_id, genre)`` pairs, with genres trimmed and ASCII-lowercased."""
    exploded = movies.select(
        "movie_id", explode(split("movie_type", r"\|")).alias("genre")
    )
    normalized = exploded.withColumn("genre", ascii_lower(trim("genre")))
    return normalized.filter(
        col("movie_id").isNotNull() & (col("genre") != "")
    ).distinct()
