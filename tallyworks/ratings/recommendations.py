"""Recommend unseen movies using learned user and movie embeddings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    transform,
    zeroifnull,
)

from tallyworks.functions.vectors import vector_literal, weighted_sum
from tallyworks.operators.matching import find_top_k_matches
from tallyworks.operators.ordered import RunningAggregate, number_rows, with_preceding
from tallyworks.operators.spectral import embed_items
from tallyworks.ratings.votes import VOTE_KEY, is_like
from tallyworks.session import run_concurrently
from tallyworks.workspace import materialize

# These three hyperparameters were tuned on a validation split of training votes, without test data.
EMBEDDING_DIMENSIONS = 8
USER_DAMPING = 80
# A small popularity term is the fallback when embeddings give no signal, e.g. users with no likes.
POPULARITY_WEIGHT = 0.1


@dataclass(frozen=True)
class TasteModel:
    """Saved ``(user_id, vector)`` and ``(movie_id, vector, n_votes)`` embedding tables.

    The dot product of a user and a movie vector scores how likely the user is to like the movie.
    """

    users: DataFrame
    movies: DataFrame

    @classmethod
    def train(cls, votes: DataFrame, folder: str) -> "TasteModel":
        """Fit the model and save it to a new folder. ``votes`` is scanned several times."""
        spark = votes.sparkSession
        likes = (
            votes.filter(is_like())
            .select(*VOTE_KEY, lit(1.0))
            .toDF("owner", "item", "weight")
        )
        embedding = embed_items(likes, EMBEDDING_DIMENSIONS, USER_DAMPING)
        liked_movies = embedding.items.withColumnRenamed("item", "movie_id")
        n_dimensions = len(embedding.strengths)

        users = (
            votes.withColumn("weight", is_like().cast("double"))
            .join(liked_movies, "movie_id", "left")
            .groupBy("user_id")
            .agg(
                _append_popularity(
                    weighted_sum("vector", n_dimensions), lit(POPULARITY_WEIGHT)
                )
            )
        )
        scaled_vector = transform(
            vector_literal(embedding.strengths),
            lambda strength, i: zeroifnull(strength * col("mass") * get("vector", i)),
        )
        share_of_likes = col("degree") / liked_movies.agg(F.sum("degree")).scalar()
        movies = (
            votes.groupBy("movie_id")
            .agg(count("*").alias("n_votes"))
            .join(liked_movies, "movie_id", "left")
            .select(
                "movie_id",
                _append_popularity(scaled_vector, zeroifnull(share_of_likes)),
                "n_votes",
            )
        )
        run_concurrently(
            spark,
            lambda: users.write.parquet(f"{folder}/users"),
            lambda: movies.write.parquet(f"{folder}/movies"),
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TasteModel":
        """Load a model saved by :meth:`train`."""
        return cls(
            spark.read.parquet(f"{folder}/users"),
            spark.read.parquet(f"{folder}/movies"),
        )

    def recommend(self, seen: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` ``(user_id, place, movie_id, score)`` per user, except ``seen``."""
        matches = find_top_k_matches(
            self.users.toDF("seeker", "vector"),
            self.movies.select("movie_id", "vector").toDF("candidate", "vector"),
            seen.select(*VOTE_KEY).toDF("seeker", "candidate"),
            k,
        )
        return matches.select(
            col("seeker").alias("user_id"),
            "place",
            col("candidate").alias("movie_id"),
            "score",
        )

    def hits(
        self,
        recommendations: DataFrame,
        seen: DataFrame,
        held_out: DataFrame,
        k: int = 10,
    ) -> DataFrame:
        """Return one row with hit counts on held-out likes for the model and a popularity baseline.

        The baseline recommends the ``k`` most-voted unseen movies to each known user. A movie
        qualifies if its popularity rank minus the number of seen movies above it is at most ``k``.
        """
        vote_counts = self.movies.select("movie_id", "n_votes")
        popularity_ranks = materialize(
            number_rows(vote_counts, [], [desc("n_votes"), "movie_id"], "rank")
        )
        likes = held_out.filter(is_like()).join(self.users, "user_id", "left_semi")
        votes = seen.select(*VOTE_KEY, lit(1).alias("seen")).union(
            likes.select(*VOTE_KEY, lit(0))
        )
        ranked = with_preceding(
            votes.join(popularity_ranks, "movie_id"),
            ["user_id"],
            ["rank"],
            above=RunningAggregate(F.sum, col("seen")),
        )
        joined = ranked.filter(col("seen") == 0).join(recommendations, VOTE_KEY, "left")
        return joined.agg(
            count("place").alias("hits"),
            count_if(col("rank") - zeroifnull("above") <= k).alias("baseline_hits"),
        )


def _append_popularity(embedding: Column, popularity: Column) -> Column:
    return array_append(embedding, popularity).cast("array<float>").alias("vector")
