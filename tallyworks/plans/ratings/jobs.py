"""Rating workloads."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.ratings import (
    ages,
    audit,
    bias,
    feeds,
    graph,
    questions,
    reports,
    sketches,
)
from tallyworks.ratings.cohorts import cohort_retention
from tallyworks.ratings.recommendations import TasteModel
from tallyworks.ratings.similarity import find_similar_movies
from tallyworks.ratings.tables import TEXT_FORMATS, RatingDatabase
from tallyworks.ratings.votes import train_test_split, get_latest_votes
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import (
    build_data_dictionary,
    register_parquet_table,
    register_text_table,
)
from tallyworks.sources.datasets import (
    SCHEMAS,
    dataset_path,
    read_dataset,
    read_datasets,
)
from tallyworks.sources.json_files import publish_report
from tallyworks.sources.text import write_lines
from tallyworks.streaming.ratings import TopRatedStream, TrendingStream
from tallyworks.streaming.replay import replay_table
from tallyworks.workspace import (
    materialize,
    save_and_read,
    create_scratch_database,
    new_scratch_path,
)


def rating_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register external tables over the feed's three text directories and return their union."""
    database = _create_text_database(spark, data_dir)
    table_dfs = [
        database.table(name).select(lit(name).alias("folder"), "*")
        for name in TEXT_FORMATS
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)


def rating_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feed as external tables with column comments and build a data dictionary."""
    database = create_scratch_database(spark, "feed")
    dictionary_dfs = []
    for feed_table, path in _write_feed_folders(spark, data_dir).items():
        table_name = f"{database}.t_{feed_table.removesuffix('s')}"
        register_text_table(spark, table_name, path, TEXT_FORMATS[feed_table])
        dictionary_dfs.append(build_data_dictionary(spark, table_name))
    return reduce(DataFrame.union, dictionary_dfs)


def rating_report_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three standard rating queries directly on the feed's text files."""
    return questions.answer_questions(_create_text_database(spark, data_dir))


def rating_by_age(
    spark: SparkSession, data_dir: str, movie_id: int = questions.FEATURED_MOVIE_ID
) -> DataFrame:
    """Compute a movie's average rating by viewer age."""
    tables = _create_parquet_database(spark, data_dir)
    return questions.average_rating_by_attribute(tables.ratings, tables.users, movie_id)


def top_rated_movies(
    spark: SparkSession, data_dir: str, sex: str = "M", more_than: int = 50, k: int = 10
) -> DataFrame:
    """Return the ``k`` top-rated movies for ``sex``, among those with over ``more_than`` ratings."""
    tables = _create_parquet_database(spark, data_dir)
    return questions.get_top_rated_movies(
        tables.ratings, tables.users, tables.movies, sex, more_than, k
    )


def top_rater_favourites(
    spark: SparkSession, data_dir: str, sex: str = "F", k: int = 10
) -> DataFrame:
    """Return overall mean ratings for the top ``k`` movies of the most active viewer of ``sex``."""
    tables = _create_parquet_database(spark, data_dir)
    return questions.get_top_rater_favourites(
        tables.ratings, tables.users, tables.movies, sex, k
    )


def segment_favourites(
    spark: SparkSession, data_dir: str, sex: str = "F", k: int = 10
) -> DataFrame:
    """Return overall mean ratings for the movies in the top ``k`` ratings by viewers of ``sex``."""
    tables = _create_parquet_database(spark, data_dir)
    return questions.get_segment_favourites(
        tables.ratings, tables.users, tables.movies, sex, k
    )


def rating_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed ratings into the existing ratings, keeping the latest per user and movie."""
    existing, feed = read_datasets(spark, data_dir, "ratings", "rating_feed")
    work_dir = new_scratch_path(spark, "rating-merge")
    table = feeds.merged_ratings_table(spark, f"{work_dir}/ratings")
    feeds.merge_rating_feed(
        existing,
        feeds.filter_feed_by_table(feed, "ratings"),
        table,
        f"{work_dir}/quarantine",
    )
    return table.read()


def viewer_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed users into the viewers table, keeping one row per user."""
    existing, feed = read_datasets(spark, data_dir, "viewers", "rating_feed")
    work_dir = new_scratch_path(spark, "viewer-merge")
    table = feeds.merged_viewers_table(spark, f"{work_dir}/viewers")
    feeds.merge_viewer_feed(
        existing,
        feeds.filter_feed_by_table(feed, "users"),
        table,
        f"{work_dir}/quarantine",
    )
    return table.read()


def rating_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, orphaned rows and duplicates in the three rating tables."""
    return audit.audit_integrity(
        *read_datasets(spark, data_dir, "ratings", "viewers", "movies")
    )


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per movie, including those unrated or missing from ``movies``."""
    return reports.movie_summary(*read_datasets(spark, data_dir, "ratings", "movies"))


def rating_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ratings by movie, sex and age, with all subtotals."""
    return reports.demographic_cube(
        *read_datasets(spark, data_dir, "ratings", "viewers")
    )


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies per genre, among those with over 50 ratings."""
    return reports.top_per_genre(*read_datasets(spark, data_dir, "ratings", "movies"))


def movie_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare men's and women's mean ratings for movies frequently rated by both."""
    return reports.rating_gap(
        *read_datasets(spark, data_dir, "ratings", "viewers", "movies")
    )


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's monthly and cumulative mean rating."""
    return reports.rating_history(read_dataset(spark, data_dir, "ratings"))


def viewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by month of first rating."""
    return cohort_retention(read_dataset(spark, data_dir, "ratings"))


def viewer_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten top-rated movies with their overall mean ratings."""
    ratings, movies = read_datasets(spark, data_dir, "ratings", "movies")
    return reports.viewer_favourites(get_latest_votes(ratings), movies)


def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of their votes."""
    return find_similar_movies(_materialize_votes(spark, data_dir))


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by a random walk on the bipartite graph of users and the movies they like."""
    return graph.rank_by_random_walk(_materialize_votes(spark, data_dir))


def rating_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k = 5) of the user-movie vote graph."""
    return graph.find_k_core(_materialize_votes(spark, data_dir))


def rating_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each movie's mean rating for user bias."""
    return bias.compute_adjusted_means(_materialize_votes(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a rating model, score the test set and report the prediction error."""
    work_dir = new_scratch_path(spark, "rate-model")
    train_df, test_df = train_test_split(_materialize_votes(spark, data_dir))
    model = bias.BiasModel.train(train_df, f"{work_dir}/model")
    predictions = save_and_read(
        model.predict(test_df.drop("times")), f"{work_dir}/predictions"
    )
    publish_report(model.errors(predictions), f"{work_dir}/report.json")
    return predictions


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recommender, save ten unseen movies per user and report hits on the test set."""
    work_dir = new_scratch_path(spark, "taste-model")
    train_df, test_df = train_test_split(_materialize_votes(spark, data_dir))
    model = TasteModel.train(train_df, f"{work_dir}/model")
    recommendations = save_and_read(
        model.recommend(train_df), f"{work_dir}/recommendations"
    )
    publish_report(
        model.hits(recommendations, train_df, test_df), f"{work_dir}/report.json"
    )
    return recommendations


def viewer_age_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from their ratings whether users are 35 or older, and report the AUC."""
    work_dir = new_scratch_path(spark, "age-model")
    predictions = ages.predict_age_group(
        *read_datasets(spark, data_dir, "ratings", "viewers", "movies")
    )
    predictions = save_and_read(predictions, f"{work_dir}/predictions")
    publish_report(ages.compute_auc(predictions), f"{work_dir}/report.json")
    return predictions


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap of each pair of genres from one saved sketch per genre."""
    genre_sketches = sketches.build_audience_sketches(
        *read_datasets(spark, data_dir, "ratings", "movies")
    )
    return sketches.estimate_overlaps(
        save_and_read(genre_sketches, new_scratch_path(spark, "audiences"))
    )


def stream_top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten top-rated movies per sex from a ratings file stream, across a restart."""
    ratings, viewers, movies = read_datasets(
        spark, data_dir, "ratings", "viewers", "movies"
    )
    work_dir = new_scratch_path(spark, "top-rated-stream")
    job = TopRatedStream(
        spark, f"{work_dir}/inbox", f"{work_dir}/state", viewers, movies
    )
    return replay_table(job, ratings)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trending movies in four-week sliding windows over a file stream, across a restart."""
    work_dir = new_scratch_path(spark, "trending-stream")
    job = TrendingStream(spark, f"{work_dir}/inbox", f"{work_dir}/state")
    return replay_table(job, read_dataset(spark, data_dir, "ratings"))


def _materialize_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_latest_votes(read_dataset(spark, data_dir, "ratings")), "votes"
    )


def _create_parquet_database(spark: SparkSession, data_dir: str) -> RatingDatabase:
    """Register the Parquet datasets as tables in a new database without copying the data."""
    database = create_scratch_database(spark, "ratings")
    for table, dataset in {
        "users": "viewers",
        "movies": "movies",
        "ratings": "ratings",
    }.items():
        path = dataset_path(data_dir, dataset)
        register_parquet_table(spark, f"{database}.{table}", path, SCHEMAS[dataset])
    return RatingDatabase(spark, database)


def _create_text_database(spark: SparkSession, data_dir: str) -> RatingDatabase:
    table_dirs = _write_feed_folders(spark, data_dir)
    return RatingDatabase.over_text(
        spark, create_scratch_database(spark, "feed"), **table_dirs
    )


def _write_feed_folders(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write the feed to one text directory per source table and return the paths by table name."""
    feed = read_dataset(spark, data_dir, "rating_feed")
    root = new_scratch_path(spark, "feed")
    table_dirs = {name: f"{root}/{name}" for name in TEXT_FORMATS}
    write_tasks = [
        partial(write_lines, feeds.filter_feed_by_table(feed, name), table_dirs[name])
        for name in table_dirs
    ]
    run_concurrently(spark, *write_tasks)
    return table_dirs
