"""Compare every built-in job expressible in SQL with its reference query on three datasets."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.statements import JOBS_WITH_SQL
from tests.support import (
    NO_BROADCAST_SETTINGS,
    LOW_SKEW_THRESHOLD_SETTINGS,
    assert_results_equal,
    recorded_plans,
    run_sql,
    settings,
    get_shared_data_dir,
)

# Job results must not depend on any of these settings.
ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    **NO_BROADCAST_SETTINGS,
    **LOW_SKEW_THRESHOLD_SETTINGS,
}
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def data_dir(request, spark) -> Iterator[str]:
    if request.param == "generated":
        yield get_shared_data_dir("sf0.01")
    else:
        with settings(
            spark, ADVERSARIAL_SETTINGS if request.param == "awkward" else {}
        ):
            yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir) -> Iterator[dict[Callable, Future]]:
    """Yield a future with the result and all query plans for each selected job.

    Jobs run concurrently because each is mostly idle.
    """

    def run_job(job: Callable) -> tuple:
        with recorded_plans(spark) as plans:
            result = job(spark, data_dir).toArrow()
        return result, "".join(plans)

    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("job", "statement"), JOBS_WITH_SQL, ids=[job.__name__ for job, _ in JOBS_WITH_SQL]
)
def test_job_matches_reference_sql(outcomes, data_dir, job, statement):
    actual, plan = outcomes[job].result()
    assert_results_equal(actual, run_sql(data_dir, statement))
    assert plan and not [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan
    ]
