"""Tests for cell tables as DataFrames and in the catalog. All student data is synthetic."""

import itertools
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col

from tallyworks.cells import calls, export, reads, serving, students
from tallyworks.cells.model import (
    ALL_VERSIONS,
    CELL_SCHEMA,
    Family,
    parse_family_definitions,
)
from tallyworks.cells.table import CellTable
from tallyworks.cells.writes import accepted_puts
from tallyworks.errors import RejectedRowError, TableError
from tallyworks.plans.cells import jobs, sql
from tallyworks.plans.cells.tables import create_student_table
from tallyworks.sources.datasets import read_dataset, read_datasets
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_results_equal,
    with_failing_column,
    get_executed_plan,
    create_df,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)

PUTS = [
    ("s2", "info", "student_id", 1, "ID-0"),
    ("s2", "info", "class", 2, "1"),
    ("s2", "score", "understanding", 3, "60"),
    ("s2", "score", "programming", 4, "61"),
    ("s1", "info", "student_id", 5, "ID-1"),
    ("s1", "info", "student_id", 6, "ID-2"),
]


@pytest.fixture
def table(spark, database) -> CellTable:
    cell_table = CellTable.create(
        spark, f"{database}.student", [Family("info"), Family("score")]
    )
    cell_table.put(create_df(spark, CELL_SCHEMA, PUTS))
    return cell_table


def collect_versions(cells_df) -> list[int]:
    return [row.version for row in cells_df.collect()]


def list_family_files(table: CellTable, family: str) -> list[Path]:
    sizes_df = table.file_sizes().filter(col("family") == family)
    return sorted(Path(urlparse(row.path).path) for row in sizes_df.collect())


def get_family_codecs(table: CellTable, family: str) -> set[str]:
    return {
        pq.read_metadata(f).row_group(0).column(0).compression
        for f in list_family_files(table, family)
    }


def test_scan_get_and_delete(spark, table):
    assert collect_versions(reads.scan(table.read())) == [6, 2, 1, 4, 3]
    assert sorted(collect_versions(reads.get_row(table.read(), "s2"))) == [1, 2, 3, 4]
    assert reads.get_row(table.read(), "S2").isEmpty()

    table.delete_rows(
        create_df(spark, "row_key string", [("s2",), ("s2",), ("unknown",), (None,)])
    )
    assert collect_versions(reads.scan(table.read())) == [6]


def test_get_row_uses_predicate_pushdown_and_partition_pruning(spark, table):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_executed_plan(
            reads.get_row(table.read().filter("family = 'score'"), "s2")
        )
    assert "EqualTo(row_key,s2)" in plan
    assert (
        "= score)"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_table_is_visible_to_sql_and_other_instances(spark, table):
    assert sorted(collect_versions(spark.sql(f"SELECT version FROM {table.name}"))) == [
        1,
        2,
        3,
        4,
        6,
    ]
    assert list(CellTable(spark, table.name).families()) == ["info", "score"]


def test_create_replaces_existing_table(spark, table):
    CellTable.create(spark, table.name, [Family("secret url")])
    assert table.read().isEmpty()
    assert list(table.families()) == ["secret url"]


def test_drop_deletes_data_and_later_operations_raise(table):
    (table_dir,) = {file.parents[3] for file in list_family_files(table, "info")}
    table.drop()
    assert not table.exists() and not table_dir.exists()
    for operation in (
        table.drop,
        lambda: table.add_family(Family("notes")),
        table.read,
    ):
        with pytest.raises(TableError, match="no table"):
            operation()


def test_family_accepts_puts_only_while_declared(spark, table):
    note_df = create_df(spark, CELL_SCHEMA, [("s1", "notes", "", 7, "")])
    with pytest.raises(RejectedRowError, match="undeclared_family"):
        table.put(note_df)
    table.add_family(Family("notes"))
    table.put(note_df)
    (file,) = list_family_files(table, "notes")

    table.drop_family("notes")
    assert not file.exists()
    with pytest.raises(RejectedRowError, match="undeclared_family"):
        table.put(note_df)
    table.add_family(Family("notes"))
    assert 7 not in collect_versions(table.read())


def test_invalid_family_changes_are_rejected(table):
    with pytest.raises(TableError, match="already has"):
        table.add_family(Family("info"))
    with pytest.raises(TableError, match="has no family"):
        table.alter_family(Family("Info"))
    with pytest.raises(TableError, match="has no family"):
        table.drop_family("notes")
    with pytest.raises(ValueError, match="Compression"):
        Family("info", "zip")


def test_max_versions_applies_immediately_without_restoring_pruned_versions(
    spark, table
):
    table.alter_family(Family("info", max_versions=ALL_VERSIONS))
    table.put(
        create_df(
            spark, CELL_SCHEMA, [("s1", "info", "student_id", n, "x") for n in (0, 9)]
        )
    )
    assert sorted(collect_versions(table.read().filter("row_key = 's1'"))) == [0, 6, 9]
    table.alter_family(Family("info", max_versions=2))
    assert sorted(collect_versions(table.read().filter("row_key = 's1'"))) == [6, 9]


def test_each_family_has_its_own_codec_and_files(spark, table):
    score_files = list_family_files(table, "score")
    table.alter_family(Family("info", "gzip"))
    table.add_family(Family("work", "none"))
    table.put(create_df(spark, CELL_SCHEMA, [("s1", "work", "task", 7, "done")]))
    codecs = [get_family_codecs(table, family) for family in ("info", "score", "work")]
    assert codecs == [{"GZIP"}, {"SNAPPY"}, {"UNCOMPRESSED"}]
    assert list_family_files(table, "score") == score_files


def test_invalid_puts_raise_unless_quarantined(spark, table, tmp_path):
    puts = [
        ("s3", "info", "", 7, ""),
        (None, "info", "a", 8, "x"),
        ("s3", "info", "a", 9, None),
    ]
    with pytest.raises(RejectedRowError):
        table.put(create_df(spark, CELL_SCHEMA, puts))
    assert max(collect_versions(table.read())) == 6

    table.put(create_df(spark, CELL_SCHEMA, puts), str(tmp_path / "aside"))
    assert max(collect_versions(table.read())) == 7
    rejected_df = spark.read.parquet(str(tmp_path / "aside")).select(
        "version", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [(8, "null_row_key"), (9, "null_value")]


def test_failed_delete_leaves_table_unchanged(spark, table):
    with pytest.raises(SparkRuntimeException):
        table.delete_rows(
            with_failing_column(create_df(spark, "row_key string", [("s2",)]))
        )
    assert sorted(collect_versions(table.read())) == [1, 2, 3, 4, 6]


def test_put_is_atomic_across_families(spark, table, monkeypatch):
    def fail_for_score_family(cells_df, family_names):
        return accepted_puts(
            with_failing_column(cells_df) if family_names == ["score"] else cells_df,
            family_names,
        )

    table.alter_family(Family("score", "gzip"))
    monkeypatch.setattr("tallyworks.cells.table.accepted_puts", fail_for_score_family)
    puts = [("s3", family, "", 7, "") for family in ("info", "score")]
    with pytest.raises(SparkRuntimeException):
        table.put(create_df(spark, CELL_SCHEMA, puts))
    assert sorted(collect_versions(table.read())) == [1, 2, 3, 4, 6]


def test_failure_at_any_catalog_call_leaves_table_unchanged(spark, table, monkeypatch):
    keys_df = create_df(spark, "row_key string", [("s2",)])
    rows_before = collect_sorted_rows(table.read())
    original_sql = spark.sql
    for fail_at in itertools.count():
        call_counter = itertools.count()

        def run_or_fail(statement, fail_at=fail_at, call_counter=call_counter):
            if next(call_counter) == fail_at:
                raise OSError("the catalog was lost")
            return original_sql(statement)

        with monkeypatch.context() as patch:
            patch.setattr(spark, "sql", run_or_fail)
            try:
                table.delete_rows(keys_df)
                break
            except OSError:
                patch.undo()
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(spark.table(table.name))
            == rows_before
        )
    assert fail_at > 0
    assert (
        collect_versions(table.read())
        == collect_versions(spark.table(table.name))
        == [6]
    )


def test_single_row_operations_touch_one_bucket_and_vacuum_removes_stale_files(
    spark, table
):
    puts = [
        (f"k{n}", family, "q", 1, "x")
        for n in range(200)
        for family in ("info", "score")
    ]
    table.put(create_df(spark, CELL_SCHEMA, puts))
    files_before = set(table.read().inputFiles())
    bucket_files = set(table.get_row("k7").inputFiles())
    assert (len(files_before), len(bucket_files)) == (16, 2)

    table.put(create_df(spark, CELL_SCHEMA, [("k7", "info", "q", 2, "y")]))
    (replaced_file,) = files_before - set(table.read().inputFiles())
    assert replaced_file in bucket_files
    key_df = create_df(spark, "row_key string", [("k7",)])
    assert sorted(collect_versions(table.get(key_df))) == [1, 2]
    table.delete_rows(key_df)
    assert files_before - set(table.read().inputFiles()) == bucket_files
    assert table.get_row("k7").isEmpty()

    table.vacuum()
    active_files = list_family_files(table, "info") + list_family_files(table, "score")
    assert set(active_files[0].parents[3].rglob("*.parquet")) == set(active_files)


def test_delete_preserves_other_rows_with_many_families(spark, tmp_path):
    cells = [
        (key, f"f{n}", "q", "x", 1) for n in range(1_001) for key in ("stays", "goes")
    ]
    call_log = [(1, "delete", "goes", None, None, None, 2)]
    data_dir = write_tables(tmp_path, {"student_cells": cells, "cell_calls": call_log})
    remaining = collect_sorted_rows(
        jobs.cells_delete(spark, data_dir).select("row_key", "family")
    )
    assert remaining == sorted(cell[:2] for cell in cells if cell[0] == "stays")


def test_served_gets_reflect_earlier_writes(spark, table, tmp_path):
    serving_table = serving.create_initial_table(
        f"{table.name}_served", table.read(), [Family("info")]
    )
    ops = ["get", "put", "get", "delete", "get", "put", "get"]
    call_log = [
        (n, op, "s1", "info", "student_id", f"v{n}", -n) for n, op in enumerate(ops)
    ]
    responses_df = serving.serve_calls(
        serving_table, create_df(spark, "cell_calls", call_log * 2), str(tmp_path)
    )
    outcomes = " ".join(row[3] for row in collect_sorted_rows(responses_df))
    assert outcomes == "found replaced found found missing inserted found"
    fetched_df = spark.read.parquet(str(tmp_path / "cells")).select("call_id", "value")
    assert collect_sorted_rows(fetched_df) == [(0, "ID-2"), (2, "v1"), (6, "v5")]
    assert collect_sorted_rows(serving_table.get_row("s1").select("value")) == [("v5",)]


@pytest.mark.parametrize("bucket_bytes", [3_000, 2**30])
def test_puts_are_idempotent_and_independent_of_batching(
    spark, awkward_dir, monkeypatch, bucket_bytes
):
    cells_df, calls_df, families_df = read_datasets(
        spark, awkward_dir, "student_cells", "cell_calls", "cell_families"
    )
    table = create_student_table(cells_df, parse_family_definitions(families_df))
    monkeypatch.setattr("tallyworks.cells.table.BUCKET_BYTES", bucket_bytes)
    puts_df = accepted_puts(calls.filter_calls_by_op(calls_df, "put"), table.families())
    for batch_df in (
        puts_df.filter("version > 30"),
        puts_df.filter("version <= 30"),
        puts_df,
    ):
        table.put(batch_df)
    assert_results_equal(
        table.read(), run_sql(awkward_dir, sql.UPSERTED_CELLS).drop_columns("origin")
    )


def test_apply_calls_is_idempotent(spark, table, tmp_path):
    call_log = [
        (1, "put", "s2", "info", "class", "2", 8),
        (2, "delete", "s2", None, None, None, 3),
    ]
    call_log = create_df(spark, "cell_calls", call_log)
    first_changes_df = calls.apply_calls(
        table.read(), call_log, table, str(tmp_path / "first")
    )
    second_changes_df = calls.apply_calls(
        table.read(), call_log, table, str(tmp_path / "second")
    )
    assert collect_sorted_rows(first_changes_df.select("qualifier", "change")) == [
        ("class", "update"),
        ("student_id", "delete"),
        ("understanding", "delete"),
    ]
    assert second_changes_df.isEmpty()
    assert sorted(collect_versions(table.read())) == [4, 6, 8]


def test_family_report_matches_stored_data(spark, awkward_dir):
    report_df = jobs.cells_compress(spark, awkward_dir).filter(
        "(stored_bytes > 0) = (n_versions > 0)"
    )
    assert_results_equal(
        report_df.drop("stored_bytes"), run_sql(awkward_dir, sql.FAMILY_CONTENTS)
    )


def test_scan_report_is_written_in_position_order(spark, tmp_path):
    cells_df = create_df(spark, CELL_SCHEMA, PUTS)
    output_dir = tmp_path / "report"
    assert reads.build_scan_report(cells_df).orderBy("position").first().line == (
        "行键: s1\t列簇: info\t列: student_id\t值: ID-2"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        report_df = reads.build_scan_report(
            cells_df, ["row", "family", "column", "100%"]
        )
        reads.write_scan_report(report_df, str(output_dir))
    assert read_output_lines(output_dir) == [
        line for _, line in collect_sorted_rows(report_df.select("position", "line"))
    ]
    assert (
        read_output_lines(output_dir)[1]
        == "row: s2\tfamily: info\tcolumn: class\t100%: 1"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        reads.write_scan_report(report_df, str(output_dir))


def test_key_ranges_are_balanced_sorted_and_complete(spark, awkward_dir, tmp_path):
    cells_df = read_dataset(spark, awkward_dir, "student_cells")
    output_dir = tmp_path / "ranges"
    with settings(spark, NO_COALESCE_SETTINGS):
        ranges = collect_sorted_rows(export.write_key_ranges(cells_df, str(output_dir)))
    expected = sorted((*row[:3], -row[4]) for row in collect_sorted_rows(cells_df))
    assert [range_no for range_no, *_ in ranges] == list(range(1, len(ranges) + 1))
    assert len(ranges) <= 16

    actual = []
    for range_no, first_key, last_key, n_versions in ranges:
        part_files = sorted((output_dir / f"range_no={range_no}").glob("part-*"))
        rows = [
            row
            for part_file in part_files
            for row in pq.ParquetFile(part_file).read().to_pylist()
        ]
        keys = [row["row_key"] for row in rows]
        assert (keys[0], keys[-1], len(keys)) == (first_key, last_key, n_versions)
        assert not actual or actual[-1][0] < first_key
        assert n_versions <= len(expected) / 16 + max(map(keys.count, keys))
        actual += [
            (r["row_key"], r["family"], r["qualifier"], -r["version"]) for r in rows
        ]
    assert actual == expected


def test_regression_is_undefined_for_constant_understanding_mark(spark):
    marks = [("a", 60, 50), ("b", 60, 70), ("c", 80, None), ("d", None, 90)]
    marks = create_df(
        spark, "row_key string, understanding int, programming int", marks
    )
    model = students.MarkModel.fit(marks)
    assert model == students.MarkModel(None, None, 2)
    assert [row.estimate for row in model.estimate(marks).collect()] == [None] * 3
