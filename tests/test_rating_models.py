"""Tests for rating models and estimates: holdout accuracy, data leakage and edge cases."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.plans.ratings import jobs, sql
from tallyworks.ratings import ages, sketches
from tallyworks.ratings.bias import BiasModel
from tallyworks.ratings.recommendations import TasteModel
from tallyworks.ratings.votes import train_test_split, get_latest_votes
from tallyworks.sources.datasets import read_dataset, read_datasets
from tests.support import (
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_shared_data_dir,
    write_tables,
)

HOLDOUT_SQL = (
    f"SELECT user_id, movie_id, rate FROM ({sql.LATEST_VOTES}) WHERE times % 5 = 0"
)
TRAINING_SQL = (
    f"SELECT user_id, movie_id, rate FROM ({sql.LATEST_VOTES}) EXCEPT {HOLDOUT_SQL}"
)


def get_training_movies_by_user(data_dir: str) -> dict[int, set[int]]:
    movies_by_user = defaultdict(set)
    for user, movie, _ in collect_sorted_rows(run_sql(data_dir, TRAINING_SQL)):
        movies_by_user[user].add(movie)
    return movies_by_user


def test_predictions_outperform_mean_baseline(spark):
    data_dir = get_shared_data_dir("sf0.01")
    predictions = jobs.rating_prediction(spark, data_dir).toPandas()
    mean = np.mean(run_sql(data_dir, TRAINING_SQL)["rate"].to_numpy())
    error = np.linalg.norm(predictions.rate - predictions.predicted_rate)
    assert error <= 0.86 * np.linalg.norm(predictions.rate - mean)


def test_every_holdout_vote_has_prediction_in_rating_range(spark, awkward_dir):
    predictions = jobs.rating_prediction(spark, awkward_dir).where(
        "predicted_rate BETWEEN 1 AND 5"
    )
    assert_results_equal(
        predictions.drop("predicted_rate"), run_sql(awkward_dir, HOLDOUT_SQL)
    )


@pytest.mark.parametrize(
    ("votes", "expected"), [([(1, 1, 5, 1), (2, 2, 4, 1)], 4.5), ([], 3.0)]
)
def test_saved_model_predicts_mean_for_cold_start_pairs(
    spark, tmp_path, votes, expected
):
    BiasModel.train(create_df(spark, "ratings", votes), str(tmp_path))
    cold_start_df = create_df(spark, "user_id bigint, movie_id bigint", [(8, 9)])
    assert collect_sorted_rows(
        BiasModel.load(spark, str(tmp_path)).predict(cold_start_df)
    ) == [(8, 9, expected)]


def test_recommender_outperforms_popularity_baseline_and_reports_correct_hits(
    spark, tmp_path
):
    data_dir = get_shared_data_dir("sf0.01")
    train_df, holdout_df = train_test_split(
        get_latest_votes(read_dataset(spark, data_dir, "ratings"))
    )
    model = TasteModel.train(train_df, str(tmp_path))
    recommendations = model.recommend(train_df)

    seen_by_user = get_training_movies_by_user(data_dir)
    counts = Counter(movie for movies in seen_by_user.values() for movie in movies)
    ranked_movies = sorted(counts, key=lambda movie: (-counts[movie], movie))
    baseline_pairs = {
        (user, movie)
        for user in seen_by_user
        for movie in islice(
            (movie for movie in ranked_movies if movie not in seen_by_user[user]), 10
        )
    }
    liked_pairs = {
        row[:2]
        for row in collect_sorted_rows(run_sql(data_dir, HOLDOUT_SQL))
        if row[2] >= 4
    }
    hits = len(
        liked_pairs
        & set(collect_sorted_rows(recommendations.select("user_id", "movie_id")))
    )
    assert model.hits(recommendations, train_df, holdout_df).first() == (
        hits,
        len(liked_pairs & baseline_pairs),
    )
    assert hits >= 1.2 * len(liked_pairs & baseline_pairs)


def test_every_user_gets_distinct_unseen_movies_ranked_by_score(spark, awkward_dir):
    seen_by_user = get_training_movies_by_user(awkward_dir)
    recs_by_user = defaultdict(list)
    catalogue = set().union(*seen_by_user.values())
    for user, *rec in collect_sorted_rows(
        jobs.movie_recommendations(spark, awkward_dir)
    ):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() == seen_by_user.keys()
    for user, recs in recs_by_user.items():
        ranks, movies, scores = zip(*recs, strict=True)
        assert ranks == tuple(range(1, 11))
        assert len(set(movies) & (catalogue - seen_by_user[user])) == 10
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


def test_recommends_remaining_movies_for_small_catalogue_without_likes(spark, tmp_path):
    votes = create_df(spark, "ratings", [(1, 10, 1, 1), (1, 20, 2, 1), (2, 10, 3, 1)])
    assert collect_sorted_rows(
        TasteModel.train(votes, str(tmp_path)).recommend(votes)
    ) == [(2, 1, 20, 0.0)]


@pytest.mark.parametrize("job", [jobs.rating_prediction, jobs.movie_recommendations])
def test_holdout_ratings_do_not_leak_into_predictions(spark, tmp_path, job):
    data_dir = get_shared_data_dir("sf0.001")
    votes = collect_sorted_rows(run_sql(data_dir, sql.LATEST_VOTES))
    perturbed_votes = [
        (
            user,
            movie,
            rating % 5 + 1 if timestamp is not None and timestamp % 5 == 0 else rating,
            timestamp,
        )
        for user, movie, rating, timestamp in votes
    ]
    rerun_df = job(spark, write_tables(tmp_path, {"ratings": perturbed_votes}))
    assert_results_equal(rerun_df.drop("rate"), job(spark, data_dir).drop("rate"))


def test_age_model_learns_from_rarest_of_sixty_genres(spark):
    movies = [(movie, None, f"genre {movie // 2}") for movie in range(119)]
    viewers = [(user, None, 25 + 20 * (user % 2), None, None) for user in range(300)]
    rng = np.random.default_rng(0)
    ratings = [
        (user, int(movie), 3, 1) for user in range(300) for movie in rng.choice(100, 8)
    ]
    ratings += [(user, 116 + 2 * (user % 2), 3, 1) for user in range(300)]
    tables = {"ratings": ratings, "viewers": viewers, "movies": movies}
    predictions = ages.predict_age_group(
        *[create_df(spark, name, rows) for name, rows in tables.items()]
    )
    assert all(
        row.is_35_plus == (row.probability > 0.5) for row in predictions.collect()
    )


def test_older_viewers_are_ranked_above_younger_ones(spark):
    predictions = jobs.viewer_age_prediction(spark, get_shared_data_dir("sf0.01"))
    older_probs = np.array(
        collect_sorted_rows(predictions.where("is_35_plus").select("probability"))
    )
    younger_probs = np.array(
        collect_sorted_rows(predictions.where("NOT is_35_plus").select("probability"))
    ).T
    auc = np.mean((older_probs > younger_probs) + (older_probs == younger_probs) / 2)
    assert auc >= 0.8
    assert ages.compute_auc(predictions).first().auc == pytest.approx(auc)


def test_viewer_age_does_not_leak_into_own_prediction(spark, awkward_dir):
    ratings, viewers, movies = read_datasets(
        spark, awkward_dir, "ratings", "viewers", "movies"
    )
    predictions = ages.predict_age_group(ratings, viewers, movies).where(
        "probability BETWEEN 0 AND 1"
    )
    labels_sql = """
        SELECT user_id, max(age) FILTER (age BETWEEN 1 AND 100) >= 35 AS is_35_plus
        FROM ratings LEFT JOIN viewers USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
    """
    assert_results_equal(
        predictions.drop("probability"), run_sql(awkward_dir, labels_sql)
    )

    young_viewer = predictions.where("NOT is_35_plus").first()
    relabelled_df = viewers.union(
        create_df(spark, "viewers", [(young_viewer.user_id, None, 80, None, None)])
    )
    rerun_df = ages.predict_age_group(ratings, relabelled_df, movies).where(
        col("user_id") == young_viewer.user_id
    )
    assert rerun_df.first() == (
        young_viewer.user_id,
        True,
        pytest.approx(young_viewer.probability, abs=1e-4),
    )


def test_genre_overlaps_are_exact_for_small_audiences(spark, awkward_dir):
    exact_sql = f"""
        WITH audiences AS (
            SELECT genre, list(DISTINCT user_id) AS users
            FROM ratings JOIN ({sql.MOVIE_GENRES}) USING (movie_id)
            WHERE rate IN (4, 5) AND user_id IS NOT NULL GROUP BY genre)
        SELECT a.genre, b.genre, list_unique(a.users || b.users),
               len(list_intersect(a.users, b.users))
        FROM audiences a JOIN audiences b ON a.genre < b.genre
    """
    estimates = jobs.approx_genre_overlap(spark, awkward_dir)
    expected = run_sql(awkward_dir, exact_sql).rename_columns(estimates.columns)
    assert collect_sorted_rows(estimates) == collect_sorted_rows(expected)


def test_genre_overlaps_are_within_tolerance_for_large_audiences(spark):
    movies = create_df(
        spark, "movie_id int, movie_type string", [*enumerate(["A", "A|B", "B", "C"])]
    )
    likes = spark.range(400_000).selectExpr(
        "id AS user_id", "id % 4 AS movie_id", "5 AS rate"
    )
    actual = collect_sorted_rows(
        sketches.estimate_overlaps(sketches.build_audience_sketches(likes, movies))
    )
    assert [row[:2] for row in actual] == [("a", "b"), ("a", "c"), ("b", "c")]
    expected = [(300_000, 100_000), (300_000, 0), (300_000, 0)]
    np.testing.assert_allclose(
        [row[2:] for row in actual], expected, atol=0.04 * 300_000
    )
