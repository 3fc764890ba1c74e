"""Tests that vote tiles are aggregated one Arrow batch at a time. All data is synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from tallyworks.plans.ratings import sql
from tallyworks.ratings import similarity
from tallyworks.ratings.votes import get_latest_votes
from tallyworks.sources.datasets import read_dataset
from tests.support import assert_results_equal, run_sql, settings


def test_large_tile_is_aggregated_in_bounded_memory():
    def generate_batches():
        for start in range(0, 500_000, 5_000):
            constants = {"tile": 0, "low_block": 0, "high_block": 0}
            constants |= {"numbers": [0, 1, 2, 3], "rates": [1, 2, 3, 4]}
            columns = {
                name: pa.repeat(value, 5_000) for name, value in constants.items()
            }
            yield pa.record_batch({**columns, "user_id": range(start, start + 5_000)})

    multiply = similarity._make_tile_multiplier(n_blocks=1, n_slots=4, min_common=5)
    list(multiply([next(generate_batches())]))
    tracemalloc.start()
    try:
        (sums,) = multiply(generate_batches())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sums["n_common"].to_pylist() == [500_000] * 6
    assert sums["product"].to_pylist() == [
        500_000 * product for product in (2, 3, 4, 6, 8, 12)
    ]
    assert peak_bytes < 8_000_000


@pytest.mark.parametrize("batch_size", [1, 7])
def test_user_votes_can_span_batch_boundaries(spark, awkward_dir, batch_size):
    votes = get_latest_votes(read_dataset(spark, awkward_dir, "ratings"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        actual = similarity.find_similar_movies(votes, movies_per_block=8)
        assert_results_equal(actual, run_sql(awkward_dir, sql.SIMILAR_MOVIES))
