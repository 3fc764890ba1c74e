"""Tests for traffic totals, tables and timelines, using synthetic valid and malformed log lines."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import unix_millis

from tallyworks.cells.table import CellTable
from tallyworks.errors import RejectedRowError
from tallyworks.functions.times import DAY, HOUR, MINUTE
from tallyworks.plans.traffic import sql
from tallyworks.sources.datasets import read_dataset
from tallyworks.sources.storage import Location
from tallyworks.traffic import reports, timelines
from tallyworks.traffic.devices import compute_device_groups
from tallyworks.traffic.log import (
    LogLayout,
    get_malformed_lines,
    parse_timestamped_records,
    parse_valid_records,
    validate_log,
)
from tallyworks.traffic.tables import (
    USAGE_FAMILY,
    DailyTotalsTable,
    RecordTable,
    publish_usage,
)
from tallyworks.traffic.totals import compute_phone_totals, aggregate_log_folder
from tests.awkward import LOG_START
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_results_equal,
    get_executed_plan,
    create_df,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
    settings,
    write_files,
)


def line(phone="200", up="1", down="0", at=0, device="", station="") -> str:
    fields = [LOG_START + at, phone, device, station, "", "", "", "", up, down]
    return "\t".join(map(str, fields))


def create_delivery_df(spark, lines: list[str], day: int = 1):
    delivered_at = datetime.datetime(2024, 3, day, tzinfo=datetime.UTC)
    rows = [
        (day * 1000 + n, f"{day}.log", delivered_at, text)
        for n, text in enumerate(lines)
    ]
    return create_df(spark, "flow_log", rows)


def test_totals_are_written_as_tab_separated_text(spark, tmp_path):
    files = {
        "a.log": "x\t200\tx\tx\tx\tx\tx\tx\t10\t100\tx\nx\t200\tx\tx\t\t\tx\tx\t5\t50\n",
        "b.log": "x\t0100\tx\tx\tx\tx\tx\tx\t3000000000\t-1\tx",
    }
    aggregate_log_folder(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert read_output_lines(tmp_path / "out") == [
        "0100\t3000000000\t-1\t2999999999",
        "200\t15\t150\t165",
    ]


def test_totals_are_in_byte_order_across_part_files(spark, tmp_path):
    phones = ["😀", "\uffee", "", "+1", "1 ", *map(str, range(200))]
    log_dir = write_files(tmp_path / "in", {"a.log": "\n".join(map(line, phones))})
    with settings(spark, NO_COALESCE_SETTINGS):
        aggregate_log_folder(spark, log_dir, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert [
        text.split("\t")[0] for text in read_output_lines(tmp_path / "out")
    ] == sorted(phones)


@pytest.mark.parametrize(
    ("bad_line", "message"),
    [
        ("", "too_few_fields"),
        (line(down=""), "too_few_fields"),
        (line(up="1_2"), "bad_up"),
        (line(down=" 12"), "bad_down"),
        (line(up=str(2**63 - 1)), "beyond 64 bits"),
    ],
)
def test_strict_totals_fail_on_malformed_line_or_overflow(
    spark, tmp_path, bad_line, message
):
    log_dir = write_files(tmp_path / "in", {"a.log": f"{line()}\n{bad_line}\n"})
    with pytest.raises(SparkRuntimeException, match=message):
        aggregate_log_folder(spark, log_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_lenient_totals_aggregate_valid_lines_and_quarantine_malformed_lines(
    spark, tmp_path
):
    bad_line = line(up="7", down="1.5")
    log_dir = write_files(
        tmp_path / "in", {"a.log": "\n".join([line(), bad_line, bad_line])}
    )
    aggregate_log_folder(spark, log_dir, str(tmp_path / "out"), str(tmp_path / "aside"))
    assert read_output_lines(tmp_path / "out") == ["200\t1\t0\t1"]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "aside"))) == [
        (bad_line, "bad_down", 2)
    ]


def test_totals_fail_without_side_effects_if_output_exists(spark, tmp_path):
    log_dir = write_files(tmp_path / "in", {"a.log": "broken"})
    with pytest.raises(FileExistsError):
        aggregate_log_folder(spark, log_dir, str(tmp_path), str(tmp_path / "aside"))
    assert not (tmp_path / "aside").exists()


def test_field_positions_are_configurable(spark):
    records_df = parse_valid_records(
        create_delivery_df(spark, ["3\t4\t200"]), LogLayout(phone=2, up=0, down=1)
    )
    assert collect_sorted_rows(compute_phone_totals(records_df)) == [("200", 3, 4, 7)]


def test_totals_read_one_column_and_split_each_line_once(spark, awkward_dir):
    plan = get_executed_plan(
        compute_phone_totals(
            parse_valid_records(read_dataset(spark, awkward_dir, "flow_log"))
        )
    )
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("split(") == plan.count("Exchange") == 1


def test_field_counts_ignore_trailing_tabs(spark):
    log_df = create_delivery_df(
        spark, ["", "\t\t", "a\t\tb\t", line(down="") + "\t200"]
    )
    assert collect_sorted_rows(
        get_malformed_lines(log_df).select("n_fields", "reason")
    ) == [
        (0, "too_few_fields"),
        (1, "too_few_fields"),
        (3, "too_few_fields"),
        (11, "bad_down"),
    ]
    with pytest.raises(RejectedRowError, match="line_id"):
        validate_log(log_df)


def test_incremental_load_adds_only_new_lines(spark, awkward_dir, tmp_path):
    log_df = read_dataset(spark, awkward_dir, "flow_log")
    quarantine_dir = str(tmp_path / "aside")
    table = RecordTable(spark, str(tmp_path / "records"))
    for batch_df in (log_df.filter("line_id < 500"), log_df, log_df):
        table.load(batch_df, quarantine_dir)
    assert_results_equal(table.read(), run_sql(awkward_dir, sql.TYPED_RECORDS))
    assert (
        table.read().count() + spark.read.parquet(quarantine_dir).count()
        == log_df.count()
    )


def test_strict_load_with_malformed_line_writes_nothing(spark, tmp_path):
    table = RecordTable(spark, str(tmp_path))
    with pytest.raises(RejectedRowError):
        table.load(create_delivery_df(spark, [line(), "broken"]))
    assert table.read().isEmpty()


def test_late_arriving_data_rewrites_only_affected_day_partition(spark, tmp_path):
    initial_df = create_delivery_df(spark, [line(up="1"), line(up="2", at=DAY)], day=1)
    combined_df = initial_df.union(
        create_delivery_df(spark, [line(up="10"), line(up="10")], day=2)
    )
    table = DailyTotalsTable(spark, str(tmp_path))
    assert table.merge(initial_df) == 1
    original_files = set(table.read().inputFiles())

    assert table.merge(combined_df) == 1
    assert table.merge(combined_df) == 0
    assert collect_sorted_rows(table.read().select("up", "n_lines")) == [
        (2, 1),
        (21, 3),
    ]
    assert [
        "2024-02-26" in path for path in original_files & set(table.read().inputFiles())
    ] == [True]


def test_merge_that_fails_before_commit_can_be_retried(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("the machine was lost")

    DailyTotalsTable(spark, str(tmp_path)).merge(
        create_delivery_df(spark, [line(up="1")], day=2)
    )
    older_delivery_df = create_delivery_df(spark, [line(up="10")], day=1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Location, "publish_text", fail_publish)
        DailyTotalsTable(spark, str(tmp_path)).merge(older_delivery_df)

    reopened_table = DailyTotalsTable(spark, str(tmp_path))
    assert reopened_table.merged_deliveries().count() == 1
    assert reopened_table.merge(older_delivery_df) == 1
    assert collect_sorted_rows(reopened_table.read().select("up", "n_lines")) == [
        (11, 2)
    ]


def test_publish_usage_is_idempotent(spark, database, awkward_dir):
    table = CellTable.create(spark, f"{database}.usage", [USAGE_FAMILY])
    for _ in range(2):
        publish_usage(
            parse_timestamped_records(read_dataset(spark, awkward_dir, "flow_log")),
            table,
        )
    assert_results_equal(table.read(), run_sql(awkward_dir, sql.USAGE_CELLS))


def test_publish_usage_overwrites_day_with_corrected_totals(spark, database):
    table = CellTable.create(spark, f"{database}.usage", [USAGE_FAMILY])
    publish_usage(
        parse_timestamped_records(create_delivery_df(spark, [line(up="9")])), table
    )
    publish_usage(
        parse_timestamped_records(
            create_delivery_df(spark, [line(up="9"), line(up="1")])
        ),
        table,
    )
    assert collect_sorted_rows(
        table.read().filter("qualifier = 'up'").select("value")
    ) == [("10",)]


def test_gap_equal_to_timeout_continues_session(spark):
    time_offsets = [0, 30 * MINUTE, 60 * MINUTE, 90 * MINUTE + 1]
    log_df = create_delivery_df(
        spark,
        [line(at=at, station=s) for at, s in zip(time_offsets, "ABAC", strict=True)],
    )
    sessions_df = timelines.sessionize(parse_timestamped_records(log_df))
    assert collect_sorted_rows(sessions_df.select("n_lines", "n_stations")) == [
        (1, 1),
        (3, 2),
    ]


def test_corrections_neither_cause_nor_undo_a_quota_crossing(spark):
    lines = [line("cancelled", up) for up in ("100", "-100")]
    lines += [line("undone", "100", at=1), line("undone", "-100", at=2)]
    lines += [
        line("later", "-50"),
        line("later", "120", at=1),
        line("later", "30", at=5 * HOUR),
    ]
    crossings_df = timelines.find_quota_crossings(
        parse_timestamped_records(create_delivery_df(spark, lines)), allowance=100
    )
    crossing_offset_ms = unix_millis("crossed_at") - LOG_START
    assert collect_sorted_rows(
        crossings_df.select("phone", "total", crossing_offset_ms, "bytes_at_crossing")
    ) == [
        ("cancelled", 0, None, None),
        ("later", 100, 5 * HOUR, 100),
        ("undone", 0, 1, 100),
    ]


def test_station_peak_is_an_idle_slot_when_all_traffic_is_negative(spark):
    log_df = create_delivery_df(spark, [line(up="-5"), line(up="-1", at=5 * MINUTE)])
    peaks_df = reports.compute_station_peaks(parse_timestamped_records(log_df))
    peak_offset_ms = unix_millis("peak_at") - LOG_START
    assert collect_sorted_rows(
        peaks_df.select("busy_slots", "peak_bytes", peak_offset_ms)
    ) == [(2, 0, 10 * MINUTE)]


def test_spike_threshold_is_exclusive(spark):
    lines = [
        line(phone, "2", at=day * DAY) for phone in ("at", "over") for day in range(3)
    ]
    lines += [line("at", "10", at=7 * DAY), line("over", "11", at=7 * DAY)]
    spikes_df = reports.detect_usage_spikes(
        parse_timestamped_records(create_delivery_df(spark, lines))
    )
    assert collect_sorted_rows(spikes_df.drop("day")) == [("over", 11, 3, 2.0)]


def test_phones_transitively_linked_by_devices_form_one_group(spark):
    chain_lines = [
        line(f"{n:03}", device=f"D{n + offset}") for n in range(60) for offset in (0, 1)
    ]
    log_df = create_delivery_df(
        spark, [*chain_lines, line("alone"), line("apart"), line("", device="D0")]
    )
    groups_df = (
        compute_device_groups(parse_valid_records(log_df)).drop("phone").distinct()
    )
    assert collect_sorted_rows(groups_df) == [
        ("000", 60, 120),
        ("alone", 1, 1),
        ("apart", 1, 1),
    ]
