"""Baseline rating model: global mean plus movie bias plus user bias.

Votes are scanned several times, so pass a materialized table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, zeroifnull

from tallyworks.functions.numbers import root_mean_square
from tallyworks.operators.iteration import iterate_with_checkpoints
from tallyworks.ratings.graph import VoteGraph, vote_graph
from tallyworks.ratings.votes import HIGHEST_RATE, LOWEST_RATE
from tallyworks.session import run_concurrently
from tallyworks.sources.json_files import read_json, write_json


def compute_adjusted_means(
    votes: DataFrame, shrinkage: float = 5, n_passes: int = 10
) -> DataFrame:
    """Return each movie's raw mean rating and its ``adjusted_rate``, corrected for user bias."""
    with vote_graph(votes) as graph:
        offsets = _fit_movie_offsets(graph, shrinkage, n_passes)
    adjusted_rate = (lit(graph.mean_rate) + col("movie_offset")).alias("adjusted_rate")
    return graph.movies.join(offsets, "movie_id").select(
        "movie_id", "rate_cnt", "avg_rate", adjusted_rate
    )


@dataclass(frozen=True)
class BiasModel:
    """A saved model that predicts the rating for any user-movie pair."""

    mean_rate: float
    movie_offsets: DataFrame
    user_offsets: DataFrame

    @classmethod
    def train(
        cls, votes: DataFrame, folder: str, shrinkage: float = 2, n_passes: int = 3
    ) -> "BiasModel":
        """Fit the model and save it to a new folder.

        The defaults were tuned on a validation split of the training votes, without test data.
        """
        spark = votes.sparkSession
        with vote_graph(votes) as graph:
            movie_offsets = _fit_movie_offsets(graph, shrinkage, n_passes)
            offset = F.sum(_centred_rate(graph) - col("movie_offset")) / (
                F.count("*") + shrinkage
            )
            by_user = graph.votes.with_items(movie_offsets).groupBy("user_id")
            user_offsets = by_user.agg(offset.alias("user_offset"))
            run_concurrently(
                spark,
                lambda: movie_offsets.write.parquet(f"{folder}/movies"),
                lambda: user_offsets.write.parquet(f"{folder}/users"),
            )
        scale_midpoint = (LOWEST_RATE + HIGHEST_RATE) / 2
        write_json(
            spark,
            {"mean_rate": graph.mean_rate or scale_midpoint},
            f"{folder}/model.json",
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BiasModel":
        """Load a model saved by :meth:`train`."""
        return cls(
            read_json(spark, f"{folder}/model.json")["mean_rate"],
            spark.read.parquet(f"{folder}/movies"),
            spark.read.parquet(f"{folder}/users"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rate``, clipped to [1, 5]. Unseen users and movies get a zero offset."""
        estimate = (
            self.mean_rate + zeroifnull("movie_offset") + zeroifnull("user_offset")
        )
        clipped = least(greatest(estimate, lit(LOWEST_RATE)), lit(HIGHEST_RATE))
        return (
            pairs.join(self.movie_offsets, "movie_id", "left")
            .join(self.user_offsets, "user_id", "left")
            .select(*pairs.columns, clipped.alias("predicted_rate"))
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the RMSE of the model and of a global-mean baseline."""
        return predictions.agg(
            F.count("*").alias("n_votes"),
            root_mean_square(col("predicted_rate") - col("rate")).alias("rmse"),
            root_mean_square(self.mean_rate - col("rate")).alias("baseline_rmse"),
        )


def _centred_rate(graph: VoteGraph) -> Column:
    return col("rate") - lit(graph.mean_rate).cast("double")


def _fit_movie_offsets(graph: VoteGraph, shrinkage: float, n_passes: int) -> DataFrame:
    """Alternately fit movie and user offsets, regularized by a pseudo-count of ``shrinkage``."""
    user_offset = col("unexplained") / (col("user_votes") + shrinkage)
    movie_offset = F.sum(_centred_rate(graph) - user_offset) / (
        F.count("*") + shrinkage
    )

    def update_offsets(movie_offsets: DataFrame) -> DataFrame:
        votes = graph.votes.with_owner_sums(
            graph.votes.with_items(movie_offsets),
            unexplained=_centred_rate(graph) - col("movie_offset"),
            user_votes=lit(1),
        )
        return votes.groupBy("movie_id").agg(movie_offset.alias("movie_offset"))

    # User offsets start at zero, so the first pass needs only the per-movie means.
    count = col("rate_cnt")
    initial_offset = (
        (col("avg_rate") - lit(graph.mean_rate)) * count / (count + shrinkage)
    )
    return iterate_with_checkpoints(
        update_offsets,
        graph.movies.select("movie_id", initial_offset.alias("movie_offset")),
        n_passes - 1,
    )
