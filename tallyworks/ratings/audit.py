"""Data quality checks for nulls, orphaned ids and duplicates that silently distort reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tallyworks.operators.placement import repartition_by_keys
from tallyworks.ratings.votes import HIGHEST_RATE, LOWEST_RATE, VOTE_KEY


def audit_integrity(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``(check_name, n_bad, n_checked)`` for ten independent checks, including passing ones.

    Each check pre-aggregates by row or id, so hot keys cannot skew a join. The partition count
    scales with the number of ratings, and duplicate rows or pairs share one aggregation entry.
    """
    reports = [
        _check_rating_rows(ratings),
        _check_references(ratings, viewers, "user_id", "unknown_user"),
        _check_references(ratings, movies, "movie_id", "unknown_movie"),
        _check_unique(viewers, "user_id", "repeated_user_id"),
        _check_unique(movies, "movie_id", "repeated_movie_id"),
        _check_duplicate_titles(movies),
    ]
    return reduce(DataFrame.unionByName, reports)


def _check_rating_rows(ratings: DataFrame) -> DataFrame:
    n_rows = col("count")
    rate = col("rate")
    n_ratings = ratings.count()
    has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()

    def count_by_keys(df: DataFrame, *keys: str) -> DataFrame:
        return repartition_by_keys(df, n_ratings, *keys).groupBy(*keys).count()

    row_checks = _summarize_checks(
        count_by_keys(ratings, *VOTE_KEY, "rate", "times"),
        null_id=when(~has_ids, n_rows),
        null_rate=when(rate.isNull(), n_rows),
        rate_out_of_range=when(~rate.between(LOWEST_RATE, HIGHEST_RATE), n_rows),
        repeated_rating=n_rows - 1,
    )
    # Rows with a null id form no user-movie pair, so salt them by timestamp to avoid skew.
    pair_counts = count_by_keys(
        ratings.withColumn("times", when(~has_ids, col("times"))), *VOTE_KEY, "times"
    )
    return row_checks.unionByName(
        _summarize_checks(pair_counts, repeated_pair=when(has_ids, n_rows - 1))
    )


def _check_references(
    ratings: DataFrame, dimension: DataFrame, key: str, check_name: str
) -> DataFrame:
    known_keys = dimension.select(key, lit(True).alias("known")).distinct()
    key_counts = ratings.groupBy(key).count().join(known_keys, key, "left")
    is_orphan = col(key).isNotNull() & col("known").isNull()
    return _summarize_checks(key_counts, **{check_name: when(is_orphan, col("count"))})


def _check_unique(df: DataFrame, key: str, check_name: str) -> DataFrame:
    n_duplicates = when(col(key).isNotNull(), col("count") - 1)
    return _summarize_checks(df.groupBy(key).count(), **{check_name: n_duplicates})


def _check_duplicate_titles(movies: DataFrame) -> DataFrame:
    title_counts = movies.groupBy("movie_name").agg(
        count("*").alias("count"),
        count("movie_id").alias("n_with_id"),
        (F.min("movie_id") < F.max("movie_id")).alias("on_several_ids"),
    )
    is_shared = col("movie_name").isNotNull() & col("on_several_ids")
    return _summarize_checks(
        title_counts, shared_name=when(is_shared, col("n_with_id"))
    )


def _summarize_checks(group_counts: DataFrame, **violation_counts: Column) -> DataFrame:
    """Return one summary row per check. Each input row represents ``count`` source rows."""
    totals = group_counts.agg(
        zeroifnull(F.sum("count")).alias("n_checked"),
        *[
            zeroifnull(F.sum(n_bad)).alias(name)
            for name, n_bad in violation_counts.items()
        ],
    )
    checks = totals.unpivot("n_checked", list(violation_counts), "check_name", "n_bad")
    return checks.select("check_name", "n_bad", "n_checked")
