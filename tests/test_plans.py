"""Tests for properties of the built-in jobs that row comparisons miss. All data is synthetic."""

import datetime

import pytest

from tallyworks.plans.cells import jobs as cell_jobs
from tallyworks.plans.ratings import jobs as rating_jobs
from tallyworks.plans.ratings import steps as rating_steps
from tallyworks.plans.traffic import jobs, sql, steps
from tallyworks.traffic.log import parse_timestamped_records
from tallyworks.traffic.segments import build_usage_profiles
from tallyworks.traffic.tables import DailyTotalsTable
from tests.support import (
    NO_COALESCE_SETTINGS,
    NO_BROADCAST_SETTINGS,
    assert_results_equal,
    get_executed_plan,
    create_df,
    recorded_plans,
    run_sql,
    settings,
    write_tables,
)

# The sum of the first two lines overflows 64 bits; the third, from a different location, brings it
# back into range. The lines come from three files with the same arrival timestamp.
CANCELLING_LOG = [
    (index, f"{index}.log", datetime.datetime(2024, 1, 1), line)
    for index, (millis, location, up_bytes) in enumerate(
        [(1_699_999_199_000, "a", 2**63 - 1), (1_699_999_199_001, "a", 5)]
        + [(1_699_999_201_000, "b", 1 - 2**63)]
    )
    for line in [
        f"{millis}\t200\t{location}\t{location}\thost\tnews\t1\t1\t{up_bytes}\t0"
    ]
]


def test_sorted_totals_are_in_byte_order_across_partitions(spark, awkward_dir):
    with settings(spark, NO_COALESCE_SETTINGS):
        phones = [
            row.phone.encode()
            for row in steps.sorted_totals(spark, awkward_dir).collect()
        ]
    assert len(phones) > 5 and phones == sorted(phones)


def test_small_viewer_table_is_broadcast_without_shuffling_ratings(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_executed_plan(rating_steps.ratings_by_men(spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and plan.count("- Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [jobs.traffic_sessions, jobs.traffic_quota_crossing, jobs.traffic_load_records],
)
def test_log_is_parsed_once(spark, awkward_dir, job):
    with recorded_plans(spark) as plans:
        job(spark, awkward_dir).collect()
    final_plans = "".join(plan.split("== Initial Plan ==")[0] for plan in plans)
    assert final_plans.count("AS _fields") == 1


def test_row_assembly_aggregates_cells_once(spark, awkward_dir):
    with recorded_plans(spark) as plans:
        cell_jobs.cells_rows(spark, awkward_dir).collect()
    assert sum("partial_max" in plan for plan in plans) == 1


def test_movie_similarity_has_no_window_partitioned_by_user(spark, awkward_dir):
    plan = get_executed_plan(rating_jobs.movie_similarity(spark, awkward_dir))
    assert (
        "windowspecdefinition(movie_id" in plan
        and "windowspecdefinition(user_id" not in plan
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.traffic_sessions, sql.SESSIONS),
        (jobs.traffic_quota_crossing, sql.QUOTA_CROSSINGS),
        (jobs.phone_device_groups, sql.DEVICE_GROUPS),
        (jobs.traffic_site_rollup, sql.SITE_ROLLUP),
    ],
    ids=["sessions", "quota", "devices", "sites"],
)
def test_intermediate_sums_can_exceed_64_bits(spark, tmp_path, job, statement):
    log = list(CANCELLING_LOG)
    if job is jobs.traffic_site_rollup:
        log[2] = (*log[2][:3], log[2][3].replace("\t200\t", "\t201\t"))
    data_dir = write_tables(tmp_path, {"flow_log": log})
    assert_results_equal(job(spark, data_dir), run_sql(data_dir, statement))


def test_usage_profile_totals_can_exceed_64_bits(spark):
    profiles = build_usage_profiles(
        parse_timestamped_records(create_df(spark, "flow_log", CANCELLING_LOG[:2]))
    )
    assert profiles.first().log_up == pytest.approx(43.668, abs=0.001)


def test_files_with_same_arrival_time_are_merged_in_two_runs(
    spark, tmp_path, monkeypatch
):
    original_merge = DailyTotalsTable.merge
    merge_results = []
    monkeypatch.setattr(
        DailyTotalsTable,
        "merge",
        lambda *args: merge_results.append(original_merge(*args)),
    )
    log = [(*row[:3], CANCELLING_LOG[1][3]) for row in CANCELLING_LOG]
    totals = jobs.traffic_daily_merge(spark, write_tables(tmp_path, {"flow_log": log}))
    assert merge_results == [1, 2] and totals.first().up == 15
