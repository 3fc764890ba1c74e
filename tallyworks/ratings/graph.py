"""Algorithms on the bipartite user-movie vote graph.

Votes are scanned several times, so pass a materialized table.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tallyworks.operators.iteration import (
    PartitionedLinks,
    prepared_links,
    iterate_with_checkpoints,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.ratings.reports import movie_means
from tallyworks.ratings.votes import VOTE_KEY, is_like
from tallyworks.workspace import materialize


@dataclass(frozen=True)
class VoteGraph:
    """Partitioned votes, per-movie ``avg_rate`` and ``rate_cnt``, and the global mean rating."""

    votes: PartitionedLinks
    movies: DataFrame
    mean_rate: float | None


@contextmanager
def vote_graph(votes: DataFrame) -> Iterator[VoteGraph]:
    """Prepare votes for iterative algorithms. Materialize results before exiting the context."""
    movie_stats = materialize(movie_means(votes), "movies")
    global_mean = F.sum(col("avg_rate") * col("rate_cnt")) / F.sum("rate_cnt")
    n_movies, mean_rate = movie_stats.agg(count("*"), global_mean).first()
    with prepared_links(votes.select(*VOTE_KEY, "rate"), *VOTE_KEY, n_movies) as links:
        yield VoteGraph(links, movie_stats, mean_rate)


def rank_by_random_walk(
    votes: DataFrame, damping: float = 0.85, n_passes: int = 10
) -> DataFrame:
    """Return ``(movie_id, n_likes, score)`` from a PageRank-style random walk over likes.

    Each pass distributes a movie's score evenly among the users who like it, then each user's
    total evenly among the movies they like. Scores sum to 1.
    """
    with vote_graph(votes.filter(is_like())) as graph:
        likes = graph.votes
        uniform_score = 1 / max(graph.votes.n_items, 1)
        incoming_score = F.sum(col("user_score") / col("user_likes"))
        score = (1 - damping) * uniform_score + damping * incoming_score

        def update_scores(movie_scores: DataFrame) -> DataFrame:
            edges = likes.with_owner_sums(
                likes.with_items(movie_scores),
                user_score=col("score") / col("n_likes"),
                user_likes=lit(1),
            )
            return edges.groupBy("movie_id").agg(
                count("*").alias("n_likes"), score.alias("score")
            )

        initial_scores = graph.movies.select(
            "movie_id",
            col("rate_cnt").alias("n_likes"),
            lit(uniform_score).alias("score"),
        )
        return iterate_with_checkpoints(update_scores, initial_scores, n_passes)


def find_k_core(votes: DataFrame, min_votes: int = 5) -> DataFrame:
    """Find the largest subgraph in which every user and movie has at least ``min_votes`` votes.

    Returns ``(kind, member_id, rate_cnt, avg_rate)`` within that k-core. Users and movies with too
    few votes are pruned alternately until convergence. Each pass reads only the remaining votes.
    """
    votes = votes.select(*VOTE_KEY, "rate")
    previous_count = None
    for kind in cycle(["user", "movie"]):
        remaining_votes = lookup_join(
            votes, _get_core_members(votes, kind, min_votes), f"{kind}_id", "left_semi"
        )
        votes = materialize(remaining_votes, "core-votes")
        if (n_votes := votes.count()) == previous_count:
            break
        previous_count = n_votes
    members = _get_core_members(votes, "user", min_votes).union(
        _get_core_members(votes, "movie", min_votes)
    )
    return members.withColumnRenamed("user_id", "member_id")


def _get_core_members(votes: DataFrame, kind: str, min_votes: int) -> DataFrame:
    """Return the users or movies, depending on ``kind``, with at least ``min_votes`` votes."""
    return (
        votes.groupBy(lit(kind).alias("kind"), f"{kind}_id")
        .agg(count("*").alias("rate_cnt"), avg("rate").alias("avg_rate"))
        .filter(col("rate_cnt") >= min_votes)
    )
