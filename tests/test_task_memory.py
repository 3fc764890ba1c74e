"""Tests that per-task aggregation memory stays bounded as input grows. All data is synthetic."""

import pytest

from tallyworks.ratings.ages import genre_habits
from tallyworks.ratings.audit import audit_integrity
from tallyworks.ratings.votes import get_latest_votes
from tests.support import recorded_stages, settings

STEPS = {
    "votes": lambda ratings_df, movies_df: get_latest_votes(ratings_df),
    "habits": genre_habits,
    "audit": lambda ratings_df, movies_df: audit_integrity(
        ratings_df, ratings_df.limit(1), movies_df
    ),
}


@pytest.mark.parametrize("step", STEPS)
def test_task_memory_stays_bounded_as_input_split_grows(spark, monkeypatch, step):
    monkeypatch.setattr(
        "tallyworks.operators.placement.ROWS_PER_TASK", 100_000, raising=False
    )
    movies_df = spark.range(50).selectExpr(
        "id AS movie_id", "'' AS movie_name", "hex(id) AS movie_type"
    )

    def measure_peak_task_bytes(n_ratings: int) -> int:
        ratings_df = spark.range(n_ratings, numPartitions=1).selectExpr(
            "id DIV 5 AS user_id",
            "id % 50 AS movie_id",
            "1 + id % 5 AS rate",
            "int(id) AS times",
        )
        with settings(spark, {"spark.sql.shuffle.partitions": 1}), recorded_stages(
            spark
        ) as stages:
            STEPS[step](ratings_df, movies_df).write.format("noop").mode(
                "append"
            ).save()
        return max(stage.peakExecutionMemory() // stage.numTasks() for stage in stages)

    assert measure_peak_task_bytes(1_600_000) < 1.25 * measure_peak_task_bytes(200_000)
