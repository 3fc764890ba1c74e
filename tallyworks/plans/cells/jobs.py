"""Cell table workloads."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.cells import (
    calls,
    export,
    profile,
    reads,
    sequences,
    serving,
    students,
    versions,
)
from tallyworks.cells.model import CELL_COLUMNS, parse_family_definitions
from tallyworks.cells.table import CellTable
from tallyworks.cells.writes import accepted_puts, with_origin
from tallyworks.plans.cells.tables import create_student_table, new_table_name
from tallyworks.sources.datasets import read_dataset, read_datasets
from tallyworks.sources.json_files import write_json
from tallyworks.streaming.cells import CellReplicaStream
from tallyworks.streaming.replay import replay_table
from tallyworks.workspace import materialize, save_and_read, new_scratch_path


def cells_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table lifecycle: create, put, scan, get, delete, scan again and drop."""
    call_log = read_dataset(spark, data_dir, "cell_calls")
    return sequences.run_lifecycle(
        new_table_name(spark), call_log, new_scratch_path(spark, "refused")
    )


def cells_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, alter and drop column families on a populated table, then drop the table."""
    cells, call_log = read_datasets(spark, data_dir, "student_cells", "cell_calls")
    return sequences.run_schema_evolution(new_table_name(spark), cells, call_log)


def cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all puts into the table, applying each column family's version limit."""
    cells, call_log = read_datasets(spark, data_dir, "student_cells", "cell_calls")
    table = create_student_table(
        cells, parse_family_definitions(read_dataset(spark, data_dir, "cell_families"))
    )
    puts = calls.filter_calls_by_op(call_log, "put")
    table.put(puts, new_scratch_path(spark, "refused"))
    return with_origin(table.read(), accepted_puts(puts, table.families()))


def cells_put_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly sheets to the table and report the resulting value of each cell."""
    cells, sheets = read_datasets(spark, data_dir, "student_cells", "student_rows")
    table = create_student_table(cells, families=None)
    students.put_sheets(table, sheets, new_scratch_path(spark, "refused"))
    return students.get_sheet_write_results(table.read(), sheets)


def cells_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rows targeted by delete calls and return the remaining cells."""
    cells, call_log = read_datasets(spark, data_dir, "student_cells", "cell_calls")
    table = create_student_table(cells, families=None)
    table.delete_rows(calls.filter_calls_by_op(call_log, "delete"))
    return table.read()


def cells_retain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells with each column family's version limit and rank the retained versions."""
    cells, definitions = read_datasets(
        spark, data_dir, "student_cells", "cell_families"
    )
    return versions.rank_versions(
        create_student_table(cells, parse_family_definitions(definitions)).read()
    )


def cells_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all versions with each column family's compression codec and report on each family."""
    cells, definitions = read_datasets(
        spark, data_dir, "student_cells", "cell_families"
    )
    families = [
        family.keeping_all_versions()
        for family in parse_family_definitions(definitions)
    ]
    return profile.build_family_report(create_student_table(cells, families))


def cells_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply puts and deletes to the stored cells, then write the new state and the net changes."""
    cells, call_log = read_datasets(spark, data_dir, "student_cells", "cell_calls")
    writable_families = _read_family_names(spark, data_dir)
    output_dir = new_scratch_path(spark, "change-feed")
    table = CellTable.create(spark, new_table_name(spark), families=None)
    return calls.apply_calls(
        cells,
        call_log,
        table,
        f"{output_dir}/changes",
        f"{output_dir}/refused",
        writable_families,
    )


def cells_serve_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the calls against the table in order, in two batches, and return the responses."""
    cells, call_log = read_datasets(spark, data_dir, "student_cells", "cell_calls")
    families = parse_family_definitions(read_dataset(spark, data_dir, "cell_families"))
    table = serving.create_initial_table(new_table_name(spark), cells, families)
    min_id, max_id = call_log.agg(F.min("call_id"), F.max("call_id")).fillna(0).first()
    is_first_batch = col("call_id") <= (min_id + max_id) // 2
    output_dir = new_scratch_path(spark, "served")
    first_responses = serving.serve_calls(
        table, call_log.filter(is_first_batch), f"{output_dir}/early"
    )
    return first_responses.union(
        serving.serve_calls(
            table, call_log.filter(~is_first_batch), f"{output_dir}/late"
        )
    )


def cells_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every current cell as a labelled line of text, in key order."""
    report = materialize(reads.build_scan_report(_read_cells(spark, data_dir)), "scan")
    reads.write_scan_report(report, new_scratch_path(spark, "scan-report"))
    return report


def cells_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one record per row key with all its current cells."""
    return reads.assemble_rows(_read_cells(spark, data_dir))


def cells_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cells of the row requested by each get call."""
    cells, call_log = read_datasets(spark, data_dir, "student_cells", "cell_calls")
    return calls.execute_gets(cells, calls.filter_calls_by_op(call_log, "get"))


def cells_get_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time result of each get call, as of its position in the write order."""
    cells, call_log = read_datasets(spark, data_dir, "student_cells", "cell_calls")
    puts = accepted_puts(
        calls.filter_calls_by_op(call_log, "put"), _read_family_names(spark, data_dir)
    )
    deletes = calls.filter_calls_by_op(call_log, "delete")
    gets = calls.filter_calls_by_op(call_log, "get")
    return calls.execute_gets_as_of(cells, puts, deletes, gets)


def cells_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored versions into validity intervals for each cell value."""
    return versions.build_value_history(_read_cells(spark, data_dir))


def cells_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the table's dynamic columns and profile their fill rate and numeric content."""
    return profile.profile_columns(
        *read_datasets(spark, data_dir, "student_cells", "cell_families")
    )


def cells_utf8_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cells as UTF-8 bytes, then read back and decode the export."""
    encoded = export.encode_cells(_read_cells(spark, data_dir).select(*CELL_COLUMNS))
    exported = save_and_read(encoded, new_scratch_path(spark, "binary-cells"))
    return export.decode_cells(export.with_hex_and_size(exported))


def approx_row_key_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as up to 16 sorted key ranges of about equal size, for bulk loading."""
    return export.write_key_ranges(
        _read_cells(spark, data_dir), new_scratch_path(spark, "key-ranges")
    )


def cells_to_student_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sparse cells as a typed table with one row per student."""
    students_df = students.build_student_table(_read_cells(spark, data_dir))
    return save_and_read(students_df, new_scratch_path(spark, "students"))


def class_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students within their class by the sum of their two marks."""
    return students.rank_students_by_class(
        students.build_student_table(_read_cells(spark, data_dir))
    )


def student_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear regression of programming on understanding marks; score all students."""
    students_df = students.build_student_table(_read_cells(spark, data_dir))
    marks = materialize(
        students_df.select("row_key", "understanding", "programming"), "marks"
    )
    model = students.MarkModel.fit(marks)
    write_json(
        spark, asdict(model), f"{new_scratch_path(spark, 'mark-model')}/model.json"
    )
    return model.estimate(marks)


def stream_cells_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the table from a file stream of calls, across a restart."""
    cells, call_log = read_datasets(spark, data_dir, "student_cells", "cell_calls")
    writable_families = _read_family_names(spark, data_dir)
    stream_dir = new_scratch_path(spark, "cell-stream")
    job = CellReplicaStream(
        spark, f"{stream_dir}/inbox", f"{stream_dir}/state", writable_families
    )
    job.seed(cells)
    return replay_table(job, call_log)


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "student_cells")


def _read_family_names(spark: SparkSession, data_dir: str) -> list[str]:
    definitions = read_dataset(spark, data_dir, "cell_families")
    return [family.name for family in parse_family_definitions(definitions)]
