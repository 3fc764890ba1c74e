"""Tests for rating queries, merges and graph algorithms. All data is synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from tallyworks.errors import RejectedRowError
from tallyworks.plans.ratings import jobs, sql
from tallyworks.ratings import feeds, graph, questions
from tallyworks.ratings.similarity import find_similar_movies
from tallyworks.ratings.tables import RatingDatabase
from tallyworks.ratings.viewers import join_viewers
from tallyworks.ratings.votes import get_latest_votes
from tallyworks.sources.datasets import read_dataset, read_datasets
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_results_equal,
    with_failing_column,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
    write_files,
)

FEED_TEXTS = {
    "users": "1::M::25::4::10001\n2::M::35::7::20002\n3::F::25::1::03003\n4::F::18::0::40004\n",
    "movies": '10::Alpha: Part 1::Drama|War\n20::"Beta", The::Comedy\n30::Gamma::\n31::Gamma::\n',
    "ratings": (
        "1::10::5::1\n2::10::3::2\n3::10::4::3\n9::10::1::4\n1::20::5::5\n4::20::5::6\n"
        "1::30::2::7\n3::30::5::8\n3::31::5::9\n1::99::5::10\n2::99::5::11\n"
    ),
}
MERGE_CASES = {
    "ratings": (feeds.merge_rating_feed, feeds.merged_ratings_table, "ratings"),
    "users": (feeds.merge_viewer_feed, feeds.merged_viewers_table, "viewers"),
}


@pytest.fixture
def tables(spark, database, tmp_path):
    folders = {
        name: write_files(tmp_path / name, {"a.dat": text})
        for name, text in FEED_TEXTS.items()
    }
    rating_db = RatingDatabase.over_text(spark, database, **folders)
    return rating_db.ratings, rating_db.users, rating_db.movies


def test_average_rating_by_attribute_excludes_unknown_users(tables):
    ratings, users, _ = tables
    assert questions.average_rating_by_attribute(ratings, users, 10).collect() == [
        (25, 4.5),
        (35, 3.0),
    ]
    by_sex = questions.average_rating_by_attribute(ratings, users, 30, "sex")
    assert by_sex.collect() == [("F", 5.0), ("M", 2.0)]
    assert questions.average_rating_by_attribute(ratings, users, 77).isEmpty()


def test_top_rated_movies_use_strict_threshold_and_exclude_unknown_movies(tables):
    assert collect_sorted_rows(questions.get_top_rated_movies(*tables, "M", 1, 1)) == [
        ("M", "Alpha: Part 1", 4.0, 2)
    ]
    assert questions.get_top_rated_movies(*tables, more_than=2).isEmpty()


def test_top_rater_favourites_are_grouped_by_title(tables):
    assert collect_sorted_rows(questions.get_top_rater_favourites(*tables, k=2)) == [
        ("Gamma", 4.0)
    ]
    assert questions.get_top_rater_favourites(*tables, sex="X").isEmpty()


def test_segment_favourites_break_ties_by_movie(tables):
    actual = questions.get_segment_favourites(*tables, k=2)
    assert collect_sorted_rows(actual) == [('"Beta", The', 5.0), ("Gamma", 3.5)]


def test_query_results_are_sorted(spark, awkward_dir):
    ages = [row.age for row in jobs.rating_by_age(spark, awkward_dir).collect()]
    assert ages == [None, *sorted(ages[1:])]
    avg_ratings = [
        row.avg_rate for row in jobs.top_rated_movies(spark, awkward_dir).collect()
    ]
    assert avg_ratings == sorted(avg_ratings, reverse=True)


def test_movie_filter_is_pushed_down_to_scan(spark, awkward_dir):
    assert "EqualTo(movie_id,2116)" in get_executed_plan(
        jobs.rating_by_age(spark, awkward_dir)
    )


def test_duplicate_join_keys_on_both_sides_do_not_fan_out(spark):
    ratings = create_df(spark, "ratings", [(1, 10, 5, 0)] * 300)
    viewers = create_df(
        spark, "viewers", [(1, "M", 25, 0, str(zipcode)) for zipcode in range(200)]
    )
    assert (
        collect_sorted_rows(join_viewers(ratings, viewers, "age").select("copies"))
        == [(200,)] * 300
    )


def test_votes_keep_latest_valid_rating_per_user_and_movie(spark, awkward_dir):
    votes = get_latest_votes(read_dataset(spark, awkward_dir, "ratings"))
    assert_results_equal(votes, run_sql(awkward_dir, sql.LATEST_VOTES))


@pytest.mark.parametrize("folder", MERGE_CASES)
def test_merge_is_idempotent_and_preserves_table_on_failure(
    spark, awkward_dir, tmp_path, folder
):
    merge, open_table, dataset = MERGE_CASES[folder]
    existing_df, feed = read_datasets(spark, awkward_dir, dataset, "rating_feed")
    lines = feeds.filter_feed_by_table(feed, folder)
    quarantine_path = str(tmp_path / "aside")
    table = open_table(spark, str(tmp_path / "table"))
    merge(existing_df, lines, table, quarantine_path)
    merged_df = table.read().drop("action")
    rejected_rows = collect_sorted_rows(spark.read.parquet(quarantine_path))

    with pytest.raises(RejectedRowError):
        merge(table.read(), lines, table)
    with pytest.raises(SparkRuntimeException):
        merge(with_failing_column(merged_df), lines, table, quarantine_path)
    assert_results_equal(table.read().drop("action"), merged_df)

    merge(table.read(), lines, table, quarantine_path)
    assert_results_equal(table.read().drop("action"), merged_df)
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == rejected_rows
    assert rejected_rows and {row[:3] for row in rejected_rows} <= set(
        collect_sorted_rows(lines)
    )


def test_similarity_is_independent_of_tile_size(spark, awkward_dir):
    votes = get_latest_votes(read_dataset(spark, awkward_dir, "ratings"))
    actual = find_similar_movies(votes, movies_per_block=5, votes_per_tile=150)
    assert_results_equal(actual, run_sql(awkward_dir, sql.SIMILAR_MOVIES))


def test_k_core_prunes_entire_dangling_chain(spark):
    core = [(user, movie, 4, 0) for user in (-1, -2) for movie in (-1, 0)]
    chain = [(user, movie, 1, 0) for user in range(6) for movie in (user, user + 1)]
    assert collect_sorted_rows(
        graph.find_k_core(create_df(spark, "ratings", core + chain), min_votes=2)
    ) == [
        ("movie", -1, 2, 4.0),
        ("movie", 0, 2, 4.0),
        ("user", -2, 2, 4.0),
        ("user", -1, 2, 4.0),
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [(jobs.movie_walk_rank, sql.WALK_RANK), (jobs.rating_dense_core, sql.K_CORE)],
    ids=["walk", "core"],
)
def test_results_are_unchanged_when_catalogue_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch, job, statement
):
    monkeypatch.setattr("tallyworks.operators.joins.MAX_BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_results_equal(job(spark, awkward_dir), run_sql(awkward_dir, statement))


def test_random_walk_leaves_no_cached_dataframes(spark):
    graph.rank_by_random_walk(create_df(spark, "ratings", [(1, 10, 5, 0)]), n_passes=1)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
