"""Upsert raw batches of ``(line_id, line)`` rows into the stored ratings and viewers tables.

Merges are atomic and idempotent: a failed merge leaves the previous snapshot readable, and
replaying a batch changes no data. ``action`` records what the latest merge did to each row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, max_by, struct, when

from tallyworks.ratings.tables import RATINGS_FORMAT, USERS_FORMAT
from tallyworks.ratings.votes import (
    VOTE_KEY,
    is_valid_rating,
    encode_rating_sort_key,
    decode_rating_sort_key,
)
from tallyworks.sources.quarantine import quarantine_or_fail
from tallyworks.sources.snapshots import SnapshotTable

# Stored rows are deduplicated per user by keeping the greatest, comparing these columns in order.
VIEWER_FIELDS = ["age", "sex", "occupation", "zipcode"]


def filter_feed_by_table(feed: DataFrame, table_name: str) -> DataFrame:
    """Return the lines of a multi-table feed whose ``folder`` matches ``table_name``."""
    return feed.filter(col("folder") == table_name)


def merged_ratings_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the target table for :func:`merge_rating_feed`."""
    schema = "user_id bigint, movie_id bigint, rate tinyint, times int, action string"
    return SnapshotTable(spark, folder, schema)


def merged_viewers_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the target table for :func:`merge_viewer_feed`."""
    schema = "user_id bigint, sex string, age tinyint, occupation tinyint, zipcode string, action string"
    return SnapshotTable(spark, folder, schema)


def merge_rating_feed(
    stored: DataFrame,
    lines: DataFrame,
    target: SnapshotTable,
    quarantine: str | None = None,
) -> None:
    """Upsert ratings, keeping the latest valid rating for each user-movie pair.

    Timestamp ties prefer the feed, then the higher rating. ``stored`` may be ``target.read()``.
    Invalid lines are written to ``quarantine`` if it is set; otherwise they fail the merge.
    """
    feed = RATINGS_FORMAT.parse(lines)
    reason = lit("no_usable_rating").alias("reason")
    quarantine_or_fail(
        feed.filter(~is_valid_rating()).select(*lines.columns, reason), quarantine
    )

    columns = [*VOTE_KEY, "rate", "times"]
    merged = (
        stored.select(*columns, lit(False).alias("from_feed"))
        .unionByName(feed.select(*columns, lit(True).alias("from_feed")))
        .filter(is_valid_rating())
        .groupBy(*VOTE_KEY)
        .agg(
            F.max(encode_rating_sort_key(col("from_feed"))).alias("winner"),
            bool_and("from_feed").alias("is_new"),
        )
        .select(*VOTE_KEY, "is_new", *decode_rating_sort_key(col("winner")))
    )
    target.replace(
        merged.select(*columns, _upsert_action(col("is_new"), col("preferred")))
    )


def merge_viewer_feed(
    stored: DataFrame,
    lines: DataFrame,
    target: SnapshotTable,
    quarantine: str | None = None,
) -> None:
    """Upsert one row per user. A user's last feed line overwrites their stored row, nulls included.

    ``stored`` may be ``target.read()``. Lines without a user id are written to ``quarantine`` if
    it is set; otherwise they fail the merge.
    """
    feed = USERS_FORMAT.parse(lines)
    reason = lit("no_user_id").alias("reason")
    quarantine_or_fail(
        feed.filter(col("user_id").isNull()).select(*lines.columns, reason), quarantine
    )

    viewer = struct(*VIEWER_FIELDS)
    user_versions = (
        stored.select("user_id", viewer.alias("old"))
        .unionByName(
            feed.select("user_id", "line_id", viewer.alias("new")),
            allowMissingColumns=True,
        )
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("old").alias("old"), max_by("new", "line_id").alias("new"))
    )
    action = _upsert_action(col("old").isNull(), col("new") != col("old"))
    merged = user_versions.select(
        "user_id", coalesce("new", "old").alias("viewer"), action
    )
    target.replace(merged.select("user_id", "viewer.*", "action"))


def _upsert_action(is_new: Column, is_changed: Column) -> Column:
    return (
        when(is_new, "inserted")
        .when(is_changed, "updated")
        .otherwise("kept")
        .alias("action")
    )
