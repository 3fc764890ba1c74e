"""Traffic workloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.cells.table import CellTable
from tallyworks.operators.ordered import number_rows
from tallyworks.sources.datasets import read_dataset
from tallyworks.sources.json_files import publish_report
from tallyworks.sources.text import write_lines
from tallyworks.streaming.replay import replay_table
from tallyworks.streaming.traffic import (
    CleanLogStream,
    LogStream,
    PhoneTotalsStream,
    StationHoursStream,
)
from tallyworks.traffic import (
    devices,
    forecast,
    handovers,
    reports,
    sketches,
    timelines,
)
from tallyworks.traffic.log import (
    parse_timestamped_records,
    parse_valid_records,
    validate_log,
)
from tallyworks.traffic.segments import SegmentModel, build_usage_profiles
from tallyworks.traffic.tables import (
    DELIVERY_KEY_COLUMNS,
    USAGE_FAMILY,
    DailyTotalsTable,
    RecordTable,
    publish_usage,
)
from tallyworks.traffic.totals import read_totals, aggregate_log_folder
from tallyworks.workspace import (
    materialize,
    save_and_read,
    create_scratch_database,
    new_scratch_path,
)


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per phone from a directory of log files and write the totals as sorted text."""
    work_dir = new_scratch_path(spark, "traffic-totals")
    write_lines(_read_log(spark, data_dir), f"{work_dir}/logs")
    aggregate_log_folder(
        spark, f"{work_dir}/logs", f"{work_dir}/totals", f"{work_dir}/quarantine"
    )
    return read_totals(spark, f"{work_dir}/totals")


def traffic_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail in strict mode and return them with the failure reason."""
    quarantine_dir = new_scratch_path(spark, "malformed-lines")
    validate_log(_read_log(spark, data_dir), quarantine_dir)
    malformed = spark.read.parquet(quarantine_dir)
    return malformed.select("line_id", "log_file", "reason", "n_fields", "line")


def traffic_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines into a typed table partitioned by event date."""
    work_dir = new_scratch_path(spark, "traffic-records")
    table = RecordTable(spark, f"{work_dir}/records")
    table.load(_read_log(spark, data_dir), f"{work_dir}/quarantine")
    return table.read()


def traffic_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge deliveries into daily totals per phone: the older half, then the rest."""
    log = _read_log(spark, data_dir)
    deliveries = materialize(log.select(*DELIVERY_KEY_COLUMNS).distinct(), "deliveries")
    ranked = number_rows(deliveries, [], ["delivered_at", "log_file"], "place")
    first_batch = materialize(
        ranked.filter(2 * col("place") <= deliveries.count()), "deliveries"
    )
    table = DailyTotalsTable(spark, new_scratch_path(spark, "daily-totals"))
    table.merge(log.join(first_batch, DELIVERY_KEY_COLUMNS, "left_semi"))
    table.merge(log)
    return table.read()


def traffic_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log file's malformed, undated, late and resent lines."""
    return reports.audit_files(_read_log(spark, data_dir))


def traffic_top_phones_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten phones by bytes, with their share of that day's traffic."""
    return reports.get_top_phones_by_bytes(
        parse_timestamped_records(_read_log(spark, data_dir))
    )


def traffic_site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and distinct phones per host, per category and overall."""
    return reports.compute_site_rollup(parse_valid_records(_read_log(spark, data_dir)))


def traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each phone's traffic, splitting on inactivity gaps of over 30 minutes."""
    return timelines.sessionize(parse_timestamped_records(_read_log(spark, data_dir)))


def traffic_quota_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each phone exhausted its monthly data quota."""
    return timelines.find_quota_crossings(
        parse_timestamped_records(_read_log(spark, data_dir))
    )


def traffic_station_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's daily peak and 95th-percentile load, for capacity planning."""
    return reports.compute_station_peaks(
        parse_timestamped_records(_read_log(spark, data_dir))
    )


def traffic_station_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily phone handovers between stations."""
    return handovers.count_station_handovers(
        parse_timestamped_records(_read_log(spark, data_dir))
    )


def traffic_usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each phone's daily usage relative to the preceding week."""
    return reports.detect_usage_spikes(
        parse_timestamped_records(_read_log(spark, data_dir))
    )


def traffic_totals_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each phone's last seven daily totals as a cell table."""
    table = CellTable.create(
        spark, f"{create_scratch_database(spark, 'phones')}.usage", [USAGE_FAMILY]
    )
    publish_usage(parse_timestamped_records(_read_log(spark, data_dir)), table)
    return table.read()


def phone_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of phones linked by shared devices, with totals for each."""
    return devices.compute_device_groups(
        parse_valid_records(_read_log(spark, data_dir))
    )


def phone_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model with five usage segments, and assign each phone to a segment."""
    profiles = materialize(
        build_usage_profiles(parse_timestamped_records(_read_log(spark, data_dir))),
        "profiles",
    )
    model = SegmentModel.fit(profiles)
    model.save(spark, f"{new_scratch_path(spark, 'segments')}/model.json")
    return model.assign(profiles)


def station_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each station's connection forecast on the log's last day and report the RMSE."""
    work_dir = new_scratch_path(spark, "forecast")
    backtest = forecast.backtest_last_day(
        parse_timestamped_records(_read_log(spark, data_dir))
    )
    backtest = save_and_read(backtest, f"{work_dir}/hours")
    publish_report(forecast.compute_forecast_rmse(backtest), f"{work_dir}/report.json")
    return backtest.drop("flat")


def approx_site_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's distinct phones, per day and overall, from saved daily sketches."""
    daily_sketches = sketches.build_audience_sketches(
        parse_timestamped_records(_read_log(spark, data_dir))
    )
    return sketches.estimate_audience(
        save_and_read(daily_sketches, new_scratch_path(spark, "audiences"))
    )


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of connection size per site category."""
    return sketches.estimate_size_quantiles(
        parse_valid_records(_read_log(spark, data_dir))
    )


def stream_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per phone from a log file stream, across a restart."""
    return _replay_log(PhoneTotalsStream, spark, data_dir)


def stream_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly load per station from a log file stream, across a restart."""
    return _replay_log(StationHoursStream, spark, data_dir)


def stream_traffic_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a log file stream across a restart so each distinct line is billed once."""
    return _replay_log(CleanLogStream, spark, data_dir)


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "flow_log")


def _replay_log(
    stream_cls: type[LogStream], spark: SparkSession, data_dir: str
) -> DataFrame:
    work_dir = new_scratch_path(spark, "log-stream")
    job = stream_cls(spark, f"{work_dir}/inbox", f"{work_dir}/state")
    return replay_table(job, _read_log(spark, data_dir).select("line"))
