"""Catalog definitions for the users, movies and ratings tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.catalog import (
    read_refreshed_table,
    register_text_table,
    ensure_database,
)
from tallyworks.sources.text import DelimitedFormat, Field

# Schemas of the '::'-delimited files, in field order. The column comments are in Chinese.
USERS_FORMAT = DelimitedFormat(
    [
        Field("user_id", "bigint", comment="用户 id"),
        Field("sex", max_length=1, comment="性别"),
        Field("age", "tinyint", comment="年龄"),
        Field("occupation", "tinyint", comment="职业"),
        Field("zipcode", max_length=5, comment="邮编"),
    ],
    separator="::",
)
MOVIES_FORMAT = DelimitedFormat(
    [
        Field("movie_id", "int", comment="电影 ID"),
        Field("movie_name", max_length=1024, comment="电影名"),
        Field("movie_type", comment="电影类型"),
    ],
    separator="::",
)
RATINGS_FORMAT = DelimitedFormat(
    [
        Field("user_id", "bigint", comment="用户 ID"),
        Field("movie_id", "int", comment="电影 ID"),
        Field("rate", "tinyint", comment="评分"),
        Field("times", "int", comment="评分时间"),
    ],
    separator="::",
)
TEXT_FORMATS = {
    "users": USERS_FORMAT,
    "movies": MOVIES_FORMAT,
    "ratings": RATINGS_FORMAT,
}


@dataclass(frozen=True)
class RatingDatabase:
    """A catalog database with the tables ``users``, ``movies`` and ``ratings``, in any format."""

    spark: SparkSession
    name: str

    @classmethod
    def over_text(
        cls, spark: SparkSession, name: str, users: str, movies: str, ratings: str
    ) -> "RatingDatabase":
        """Register the tables over three text directories, creating the database if needed."""
        ensure_database(spark, name)
        for table, directory in {
            "users": users,
            "movies": movies,
            "ratings": ratings,
        }.items():
            register_text_table(
                spark, f"{name}.{table}", directory, TEXT_FORMATS[table]
            )
        return cls(spark, name)

    def table(self, name: str) -> DataFrame:
        """Read a table from this database with an up-to-date file listing."""
        return read_refreshed_table(self.spark, f"{self.name}.{name}")

    @property
    def users(self) -> DataFrame:
        """The users table: ``(user_id, sex, age, occupation, zipcode)``."""
        return self.table("users")

    @property
    def movies(self) -> DataFrame:
        """The movies table: ``(movie_id, movie_name, movie_type)``."""
        return self.table("movies")

    @property
    def ratings(self) -> DataFrame:
        """The ratings table: ``(user_id, movie_id, rate, times)``, with times in epoch seconds."""
        return self.table("ratings")
