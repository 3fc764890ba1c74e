"""Tests that AQE skew join optimization can split hot keys in shuffle joins."""

import pytest

from tallyworks.cells.calls import execute_gets
from tallyworks.index.keywords import extract_keywords
from tallyworks.index.saved import FileIndex
from tallyworks.ratings.questions import get_frequently_rated_movies
from tallyworks.ratings.reports import viewer_favourites
from tallyworks.traffic.timelines import find_quota_crossings
from tests.support import (
    NO_COALESCE_SETTINGS,
    NO_BROADCAST_SETTINGS,
    get_executed_plan,
    settings,
)

# A third of the rows share key 0.
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 0, id)"


@pytest.fixture
def rows(spark):
    """Yield a DataFrame factory taking expressions over ``id``; Spark treats the data as large."""
    skew_join_settings = {
        **NO_BROADCAST_SETTINGS,
        # Skewed partitions are split by map task, so those tasks must not be coalesced into one.
        **NO_COALESCE_SETTINGS,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_settings):
        yield spark.range(30_000, numPartitions=4).selectExpr


def test_frequently_rated_movies_uses_skew_join_for_hot_user(rows):
    ratings_df = rows(
        f"{SKEWED_KEY_EXPR} AS user_id", "xxhash64(id) AS movie_id", "3 AS rate"
    )
    users_df = rows("id AS user_id", "'M' AS sex")
    assert "skew=true" in get_executed_plan(
        get_frequently_rated_movies(ratings_df, users_df, "M", 0)
    )


def test_viewer_favourites_uses_skew_join_for_hot_movie(rows):
    ratings_df = rows(
        "xxhash64(id) AS user_id", f"{SKEWED_KEY_EXPR} AS movie_id", "id % 5 AS rate"
    )
    movies_df = rows("id AS movie_id", "string(id) AS movie_name")
    assert "skew=true" in get_executed_plan(viewer_favourites(ratings_df, movies_df))


def test_execute_gets_uses_skew_join_for_hot_row_key(rows):
    cells_df = rows(
        "id AS row_key",
        "'' AS family",
        "'' AS qualifier",
        "1 AS version",
        "'' AS value",
    )
    gets_df = rows("xxhash64(id) AS call_id", f"{SKEWED_KEY_EXPR} AS row_key")
    assert "skew=true" in get_executed_plan(execute_gets(cells_df, gets_df))


def test_quota_crossings_uses_skew_join_for_hot_phone(rows):
    records_df = rows(
        f"{SKEWED_KEY_EXPR} AS phone",
        "id AS millis",
        "bigint(hash(id)) AS up",
        "0L AS down",
    )
    assert "skew=true" in get_executed_plan(find_quota_crossings(records_df))


def test_extract_keywords_uses_skew_join_for_hot_word(rows):
    postings_df = rows(
        f"{SKEWED_KEY_EXPR} AS word", "xxhash64(id) AS doc_id", "1 AS tf"
    )
    assert "skew=true" in get_executed_plan(extract_keywords(postings_df))


def test_file_index_uses_skew_join_for_document_with_many_files(spark, rows, tmp_path):
    changes_df = rows(
        "id AS change_id",
        f"concat({SKEWED_KEY_EXPR}, '.', id) AS path",
        "md5(hex(id)) AS content",
    )
    index = FileIndex(spark, str(tmp_path))
    assert "skew=true" in get_executed_plan(index.apply_and_compare(changes_df))
