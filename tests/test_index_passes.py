"""Tests for the number of passes needed to write and parse postings. All text is synthetic."""

import pytest

from tallyworks.index import postings, rendering
from tallyworks.operators.ordered import HOT_GROUP_SETTING, split_hot_groups
from tallyworks.plans.index import jobs, sql
from tests.support import (
    assert_results_equal,
    get_executed_plan,
    create_df,
    recorded_plans,
    recorded_stages,
    collect_sorted_rows,
    run_sql,
    settings,
    write_files,
    write_tables,
)


def test_index_read_back_does_not_scan_postings_table(spark, tmp_path):
    files = [
        (f"{n}.txt", " ".join(f"w{word_id}" for word_id in range(100)))
        for n in range(100)
    ]
    data_dir = write_tables(
        tmp_path, {"text_files": [*files, files[0], ("null.txt", None)]}
    )
    with recorded_stages(spark) as stages:
        actual = jobs.index_read_back(spark, data_dir).toArrow()
    assert_results_equal(actual, run_sql(data_dir, sql.READABLE_POSTINGS))
    assert sum(stage.inputRecords() for stage in stages) < actual.num_rows / 10


@pytest.mark.parametrize("member", [None, "id"])
def test_small_hot_key_set_is_detected_in_one_pass(spark, member):
    df = spark.range(3_000).selectExpr(
        "IF(id < 2000, nullif(id % 2, 0), id) AS key", "id"
    )
    with settings(spark, {HOT_GROUP_SETTING: 200}), recorded_plans(spark) as plans:
        regular_df, hot_df = split_hot_groups(df, ["key"], member=member)
    assert len(plans) == 1
    assert collect_sorted_rows(hot_df.groupBy("key").count()) == [
        (None, 1_000),
        (1, 1_000),
    ]
    assert_results_equal(regular_df.union(hot_df), df)


def test_paged_and_unpaged_writes_match_for_edge_case_postings(spark, tmp_path):
    rows = [(word, str(n), n) for word in ("the", "") for n in range(30)]
    rows += [
        ("the", None, 1),
        ("the", "7", 7),
        ("rare", "1", None),
        ("rare", "2", 2),
    ] * 2
    postings_df = create_df(spark, postings.POSTING_SCHEMA, [*rows, (None, "1", 1)])
    expected = collect_sorted_rows(rendering.render_index(postings_df))
    assert (
        collect_sorted_rows(rendering.write_index(postings_df, str(tmp_path / "whole")))
        == expected
    )
    with settings(spark, {HOT_GROUP_SETTING: 10}):
        assert (
            collect_sorted_rows(
                rendering.write_index(postings_df, str(tmp_path / "paged"))
            )
            == expected
        )


def test_counts_are_validated_without_parsing_every_posting(spark, tmp_path):
    # Intentionally malformed index lines.
    invalid_counts = [2**63, "0" * 20, "", "-1", "+1", " 1", "1 ", "1\r", "١", "1), ("]
    malformed_lines = [f'"a":{{(1,{count}), (2,1)}}' for count in invalid_counts]
    malformed_lines += [f'"a":{{(1,1), (2,{count})}}' for count in invalid_counts] + [
        '"a":{()}',
        '"a":{(1,1), (2)}',
    ]
    valid_lines = [
        f'"big":{{(1,{2**63 - 1}), (2,{10**18 - 1})}}',
        '"":{(,007), (a,1,2), (),3)}',
    ]
    index_dir = write_files(
        tmp_path / "in",
        {"part": "\n".join([*malformed_lines, *valid_lines, valid_lines[0]])},
    )
    parsed_df = rendering.read_index(spark, index_dir, str(tmp_path / "aside"))
    large_count_rows = [("big", "1", 2**63 - 1, 1), ("big", "2", 10**18 - 1, 2)] * 2
    assert collect_sorted_rows(parsed_df) == sorted(
        [("", "", 7, 1), ("", "a,1", 2, 2), ("", ")", 3, 3), *large_count_rows]
    )
    rejected_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "aside")))
    assert [line for line, _ in rejected_rows] == sorted(malformed_lines)
    assert "transform(" not in get_executed_plan(parsed_df)
