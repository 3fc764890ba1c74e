"""End-to-end CLI tests covering arguments, output files and exit codes. All inputs are synthetic."""

import pytest

from tallyworks.cli import main, get_builtin_jobs
from tallyworks.plans.cells import sql as cell_sql
from tallyworks.plans.ratings import sql as rating_sql
from tallyworks.plans.traffic import sql as traffic_sql
from tallyworks.sources.datasets import dataset_path
from tallyworks.traffic.tables import RecordTable
from tests.statements import JOBS_WITH_SQL
from tests.support import (
    assert_results_equal,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
    write_files,
)

LINE = "x\t200\tx\tx\tx\tx\tx\tx\t10\t100\n"

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["traffic-totals", "in"],
        ["traffic-totals", "in", "out", "more"],
        ["run", "x", "."],
        ["cells-lifecycle", "school", "student", "calls"],
    ],
)
def test_invalid_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_traffic_totals(tmp_path, capsys):
    arguments = [
        "traffic-totals",
        write_files(tmp_path / "in", {"a": LINE}),
        str(tmp_path / "out"),
    ]
    assert main(arguments) == 0
    assert read_output_lines(tmp_path / "out") == ["200\t10\t100\t110"]
    assert main(arguments) == 1
    assert "already exists" in capsys.readouterr().err


def test_malformed_line_fails_unless_quarantined(tmp_path):
    log_dir = write_files(tmp_path / "in", {"a": f"{LINE}broken\n"})
    for command in (
        ["validate-log", log_dir],
        ["traffic-totals", log_dir, str(tmp_path / "out")],
    ):
        assert main(command) == 1
        assert main([*command, "--quarantine", str(tmp_path / command[0])]) == 0


def test_traffic_table_loads_are_idempotent(spark, awkward_dir, tmp_path, capsys):
    log_path = dataset_path(awkward_dir, "flow_log")
    quarantine_dir = str(tmp_path / "aside")
    for _ in range(2):
        assert (
            main(
                [
                    "load-records",
                    log_path,
                    str(tmp_path / "records"),
                    "--quarantine",
                    quarantine_dir,
                ]
            )
            == 0
        )
        assert main(["merge-deliveries", log_path, str(tmp_path / "daily")]) == 0
    assert capsys.readouterr().out == "Merged 9 deliveries\nMerged 0 deliveries\n"
    records_df = RecordTable(spark, str(tmp_path / "records")).read()
    assert_results_equal(records_df, run_sql(awkward_dir, traffic_sql.TYPED_RECORDS))


def test_rating_report(tmp_path, capsys):
    contents = {
        "users": "1::F::25::0::1",
        "movies": "2116::Alpha::War",
        "ratings": "1::2116::4::0",
    }
    input_dirs = [
        write_files(tmp_path / name, {"a": text}) for name, text in contents.items()
    ]
    assert main(["rating-report", "cinema", *input_dirs]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|1|25|4.0|" in stdout and "|3|Alpha|4.0|" in stdout


def test_index(tmp_path):
    input_dir = write_files(tmp_path / "in", {"1.txt": "a\r\na"})
    assert main(["index", input_dir, str(tmp_path / "lines")]) == 0
    options = ["--whole-files", "--documents-only"]
    assert main(["index", input_dir, str(tmp_path / "whole"), *options]) == 0
    assert main(["index", str(tmp_path / "missing"), str(tmp_path / "none")]) == 1
    assert read_output_lines(tmp_path / "lines") == ['"a":{(1,2)}']
    assert sorted(read_output_lines(tmp_path / "whole")) == ['"a\r":{1}', '"a":{1}']


def test_saved_index_can_be_searched(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"1.txt": "a b", "2.txt": "b\nc", "3.txt": "d"}
    )
    assert main(["save-index", input_dir, str(tmp_path / "index")]) == 0
    assert (
        main(
            [
                "search",
                str(tmp_path / "index"),
                "c b",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "out")).drop("score")
    assert collect_sorted_rows(result_df) == [(1, "2", 2), (2, "1", 1)]


def test_cell_commands_drop_their_tables(spark, awkward_dir, tmp_path):
    cells_path, calls_path = (
        dataset_path(awkward_dir, name) for name in ("student_cells", "cell_calls")
    )
    lifecycle_args = [
        "cells-lifecycle",
        "school",
        "student",
        calls_path,
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(lifecycle_args) == 1
    assert main([*lifecycle_args, "--quarantine", str(tmp_path / "aside")]) == 0
    evolution_args = ["cells-evolution", "school", "student", cells_path, calls_path]
    assert main([*evolution_args, "--output", str(tmp_path / "stages")]) == 0
    stages_df = spark.read.parquet(str(tmp_path / "out"))
    assert_results_equal(stages_df, run_sql(awkward_dir, cell_sql.LIFECYCLE_STAGES))
    assert not spark.catalog.listTables("school")


def test_catch_up_processes_only_new_files(spark, tmp_path):
    for name in ("first", "second"):
        input_dir = write_files(tmp_path / "inbox", {name: LINE})
        arguments = ["catch-up", "phone-totals", input_dir, str(tmp_path / "state")]
        assert main([*arguments, "--output", str(tmp_path / name)]) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "second"))) == [
        ("200", 20, 200, 220, 2)
    ]


def test_builtin_jobs_run_by_name(spark, awkward_dir, tmp_path):
    assert {job for job, _ in JOBS_WITH_SQL} <= set(get_builtin_jobs().values())
    assert (
        main(["run", "rating_by_age", awkward_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert_results_equal(result_df, run_sql(awkward_dir, rating_sql.RATING_BY_AGE))
