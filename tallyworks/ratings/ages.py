"""Predict whether a viewer is 35 or older from the genres they rate."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    get,
    lit,
    log,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from tallyworks.functions.numbers import hash_bucket
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import RunningAggregate, with_preceding
from tallyworks.operators.placement import repartition_by_keys
from tallyworks.ratings.catalogue import explode_genres
from tallyworks.ratings.votes import get_latest_votes
from tallyworks.workspace import materialize

OLDER_AGE_THRESHOLD = 35
VALID_AGE_RANGE = (1, 100)

# Pseudo-counts that smooth the genre shares and mean ratings of users with few votes.
SHARE_DAMPING, RATE_DAMPING = 20, 3


def predict_age_group(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame, n_folds: int = 5
) -> DataFrame:
    """Return ``(user_id, is_35_plus, probability)`` per user with ratings; the label may be null.

    Predictions are out-of-fold: each fold of users is scored by a diagonal linear discriminant
    fitted on the other folds, so a user's own age never leaks into their probability. Features and
    weights are stored as sparse tables to support any number of genres.
    """
    labels = (
        viewers.filter(col("age").between(*VALID_AGE_RANGE))
        .groupBy("user_id")
        .agg((F.max("age") >= OLDER_AGE_THRESHOLD).alias("is_35_plus"))
    )
    user_ids = ratings.select("user_id").filter(col("user_id").isNotNull()).distinct()
    fold = hash_bucket("user_id", n_folds)
    users = materialize(
        user_ids.join(labels, "user_id", "left").withColumn("fold", fold), "users"
    )
    features = materialize(
        genre_habits(ratings, movies).join(users, "user_id"), "habits"
    )

    train_counts = np.zeros((n_folds, 2))
    for fold_id, is_older, count in (
        users.dropna().groupBy("fold", "is_35_plus").count().collect()
    ):
        train_counts[np.arange(n_folds) != fold_id, int(is_older)] += count
    n_younger, n_older = (
        get(lit(counts), "fold") for counts in train_counts.T.tolist()
    )
    model = _fit_discriminants(features, n_folds, n_younger, n_older)

    intercepts = model.groupBy("fold").agg(F.sum("offset").alias("baseline"))
    dot_products = lookup_join(features, model, ["fold", "genre", "habit"]).groupBy(
        "user_id"
    )
    dot_products = dot_products.agg(
        F.sum(col("value") * col("weight")).alias("evidence")
    )
    prior = log((n_older + 1) / (n_younger + 1))
    log_odds = prior + zeroifnull("baseline") + zeroifnull("evidence")
    scored = lookup_join(
        users.join(dot_products, "user_id", "left"), intercepts, "fold", "left"
    )
    return scored.select(
        "user_id", "is_35_plus", (1 / (1 + exp(-log_odds))).alias("probability")
    )


def genre_habits(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return sparse genre features as ``(user_id, genre, habit, value)``; missing rows mean zero.

    ``habit`` is the feature index: 0 is the genre's share of the user's votes, and 1 is their mean
    rating for the genre minus their overall mean.
    """
    votes = lookup_join(get_latest_votes(ratings), explode_genres(movies), "movie_id")
    # A user has at most one vote per movie, so skew on user_id is bounded by the catalogue size.
    genre_totals = (
        repartition_by_keys(votes, ratings.count(), "user_id")
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("n"), F.sum("rate").alias("sum"))
    )
    n_all, sum_all = (
        F.sum(name).over(Window.partitionBy("user_id")) for name in ("n", "sum")
    )
    user_stats = {"n_all": n_all, "mean": sum_all / n_all}
    share = col("n") / (col("n_all") + SHARE_DAMPING)
    deviation = (col("sum") - col("n") * col("mean")) / (col("n") + RATE_DAMPING)
    features = posexplode(array(share, deviation)).alias("habit", "value")
    return genre_totals.withColumns(user_stats).select("user_id", "genre", features)


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled user count and the area under the ROC curve.

    ``auc`` is the probability that an older user outscores a younger one, counting ties as half.
    """
    n_older = col("n_older")
    n_younger = col("n_younger")
    score_counts = predictions.groupBy("probability").agg(
        count_if(col("is_35_plus")).alias("n_older"),
        count_if(~col("is_35_plus")).alias("n_younger"),
    )
    ranked = with_preceding(
        score_counts,
        [],
        ["probability"],
        younger_below=RunningAggregate(F.sum, n_younger),
    )
    u_statistic = F.sum(n_older * (zeroifnull("younger_below") + n_younger / 2))
    return ranked.agg(
        zeroifnull(F.sum(n_older + n_younger)).alias("n_labelled"),
        try_divide(u_statistic, F.sum(n_older).cast("double") * F.sum(n_younger)).alias(
            "auc"
        ),
    )


def _fit_discriminants(
    features: DataFrame, n_folds: int, n_younger: Column, n_older: Column
) -> DataFrame:
    """Fit the log-odds ``weight`` and intercept term (``offset``) for each fold and feature.

    Folds whose training set contains only one class produce no rows.
    """
    value = col("value")
    is_older = col("is_35_plus")
    stat_exprs = {
        "younger": when(~is_older, value).otherwise(0.0),
        "older": when(is_older, value).otherwise(0.0),
        "squares": value * value,
    }
    train_stats = (
        features.dropna()
        .groupBy(col("fold").alias("own_fold"), "genre", "habit")
        .agg(*[F.sum(expr).alias(name) for name, expr in stat_exprs.items()])
        .withColumn("fold", explode(lit(list(range(n_folds)))))
        .filter((col("fold") != col("own_fold")) & (n_younger > 0) & (n_older > 0))
        .groupBy("fold", "genre", "habit")
        .agg(*[F.sum(name).alias(name) for name in stat_exprs])
    )
    younger_mean = col("younger") / n_younger
    older_mean = col("older") / n_older
    mean = (col("younger") + col("older")) / (n_younger + n_older)
    weight = (older_mean - younger_mean) / (
        col("squares") / (n_younger + n_older) - mean * mean + 1e-9
    )
    model = train_stats.withColumns(
        {"weight": weight, "offset": -weight * (younger_mean + older_mean) / 2}
    )
    return materialize(model.drop(*stat_exprs), "weights")
